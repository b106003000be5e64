-- One final create outcome per business key: any success wins (latest sent,
-- then greatest id); otherwise the latest failure (latest sent, then latest
-- received, then smallest errors text).  Repeated deliveries count once.
WITH r AS (SELECT DISTINCT * FROM create_responses),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY object, source_table, key_value
            ORDER BY success DESC, sent_at DESC,
                CASE WHEN success THEN id END DESC NULLS LAST,
                CASE WHEN NOT success THEN received_at END DESC NULLS LAST,
                CASE WHEN NOT success THEN to_json(errors)::VARCHAR END ASC NULLS LAST
        ) AS rn,
        count(*) OVER (PARTITION BY object, source_table, key_value) AS attempts,
        max(sent_at) OVER (PARTITION BY object, source_table, key_value) AS last_sent_at
    FROM r
)
SELECT object, source_table, key_value, success,
    CASE WHEN success THEN id END AS id, errors, attempts, last_sent_at
FROM ranked
WHERE rn = 1
