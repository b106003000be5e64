-- Per Account name held by two or more staged rows: the group's size and the row that stays
-- eligible, which is the one with the greatest target id (rows without one last), then the
-- smallest AccountNumber. Staged keys are 'C-' or 'O-' before the register's id, and a row's
-- target id is the greatest Id of the target records holding its key.
WITH staged AS (
    SELECT 'C-' || contractor_id AS AccountNumber, contractor_name AS Name, 'src_contractors' AS source_table
    FROM src_contractors
    UNION ALL
    SELECT 'O-' || operator_id, operator_name, 'src_operators'
    FROM src_operators
),
ids AS (
    SELECT AccountNumber, max(Id) AS id
    FROM tgt_account
    WHERE AccountNumber IS NOT NULL
    GROUP BY AccountNumber
),
ranked AS (
    SELECT s.Name, s.AccountNumber, s.source_table, i.id,
        count(*) OVER (PARTITION BY s.Name) AS group_size,
        row_number() OVER (
            PARTITION BY s.Name ORDER BY i.id DESC NULLS LAST, s.AccountNumber ASC NULLS LAST
        ) AS position
    FROM staged s
    LEFT JOIN ids i ON i.AccountNumber = s.AccountNumber
    WHERE s.Name IS NOT NULL
)
SELECT Name, group_size, AccountNumber, source_table, id
FROM ranked
WHERE position = 1 AND group_size > 1
