-- Each mine's open spell that began last, and its number of open spells.
WITH s AS (SELECT DISTINCT * FROM src_operators WHERE end_date IS NULL),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY mine_id
            ORDER BY begin_date DESC NULLS LAST, operator_id DESC, operator_name DESC NULLS LAST
        ) AS rn,
        count(*) OVER (PARTITION BY mine_id) AS open_spells
    FROM s
)
SELECT mine_id, operator_id, operator_name, begin_date, open_spells
FROM ranked
WHERE rn = 1
