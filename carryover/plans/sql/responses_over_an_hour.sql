-- Distinct responses answered more than an hour after sending, and whether a
-- response of a later run was received before them.
WITH r AS (SELECT DISTINCT * FROM create_responses)
SELECT r.run_id, r.key_value, r.success, r.sent_at, r.received_at,
    (epoch_us(r.received_at) - epoch_us(r.sent_at)) // 1000000 AS delay_seconds,
    EXISTS (SELECT 1 FROM r AS later WHERE later.run_id > r.run_id AND later.received_at < r.received_at) AS overtaken
FROM r
WHERE epoch_us(r.received_at) - epoch_us(r.sent_at) > 3600000000
