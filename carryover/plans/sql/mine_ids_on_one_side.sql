-- Mine ids found only among addresses or only among mines, with their row counts.
WITH a AS (SELECT mine_id, count(*) AS n FROM src_addresses GROUP BY mine_id),
m AS (SELECT mine_id, count(*) AS n FROM src_mines GROUP BY mine_id)
SELECT mine_id, 'address_only' AS side, n AS rows
FROM a WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.mine_id = a.mine_id)
UNION ALL
SELECT mine_id, 'mine_only' AS side, n AS rows
FROM m WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.mine_id = m.mine_id)
