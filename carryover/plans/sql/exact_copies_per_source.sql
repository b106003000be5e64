-- Rows, distinct rows and exact copies of each source table.
WITH counts AS (
    SELECT 'src_contractors' AS table_name, (SELECT count(*) FROM src_contractors) AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM src_contractors)) AS distinct_rows
    UNION ALL
    SELECT 'src_mines', (SELECT count(*) FROM src_mines), (SELECT count(*) FROM (SELECT DISTINCT * FROM src_mines))
    UNION ALL
    SELECT 'src_operators', (SELECT count(*) FROM src_operators), (SELECT count(*) FROM (SELECT DISTINCT * FROM src_operators))
    UNION ALL
    SELECT 'src_addresses', (SELECT count(*) FROM src_addresses), (SELECT count(*) FROM (SELECT DISTINCT * FROM src_addresses))
)
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows FROM counts
