-- Account business keys held by two or more target records, and the id kept.
SELECT AccountNumber, count(*) AS records, list_sort(list(Id)) AS ids, max(Id) AS kept_id
FROM tgt_account
WHERE AccountNumber IS NOT NULL
GROUP BY AccountNumber
HAVING count(*) > 1
