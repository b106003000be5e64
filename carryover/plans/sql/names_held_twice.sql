-- Account names carried by two or more staged rows. Both registers copy their name column into
-- Name, so the staged names are the contractor and operator names, repeated rows included.
WITH staged AS (
    SELECT contractor_name AS Name FROM src_contractors
    UNION ALL
    SELECT operator_name AS Name FROM src_operators
)
SELECT Name, count(*) AS dup_count
FROM staged
WHERE Name IS NOT NULL
GROUP BY Name
HAVING count(*) > 1
