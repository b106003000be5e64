-- Failed creates by error class (first entry's text before ': '), with the
-- keys affected and how many of them succeeded after a failure of that class.
WITH r AS (SELECT DISTINCT * FROM create_responses),
f AS (
    SELECT *,
        CASE WHEN len(errors) = 0 THEN NULL
             WHEN strpos(errors[1], ': ') > 0 THEN substr(errors[1], 1, strpos(errors[1], ': ') - 1)
             ELSE errors[1] END AS error_class
    FROM r WHERE NOT success
),
per_key AS (
    SELECT error_class, object, source_table, key_value, count(*) AS n, min(sent_at) AS first_fail
    FROM f GROUP BY error_class, object, source_table, key_value
),
ok AS (
    SELECT object, source_table, key_value, max(sent_at) AS last_ok
    FROM r WHERE success GROUP BY object, source_table, key_value
)
SELECT error_class, sum(n)::BIGINT AS failures, count(*) AS keys,
    count(*) FILTER (WHERE last_ok > first_fail) AS later_succeeded
FROM per_key LEFT JOIN ok USING (object, source_table, key_value)
GROUP BY error_class
