-- Business keys for which two or more distinct records were created.
WITH r AS (SELECT DISTINCT * FROM create_responses WHERE success AND id IS NOT NULL)
SELECT object, source_table, key_value,
    list_sort(list(DISTINCT id)) AS ids,
    count(DISTINCT id) AS records,
    min(sent_at) AS first_created
FROM r
GROUP BY object, source_table, key_value
HAVING count(DISTINCT id) > 1
