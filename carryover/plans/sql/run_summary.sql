-- Per load run: distinct responses, successes, failures, first send, last answer.
WITH r AS (SELECT DISTINCT * FROM create_responses)
SELECT run_id, min(object) AS object, min(source_table) AS source_table,
    count(*) AS responses,
    count(*) FILTER (WHERE success) AS succeeded,
    count(*) FILTER (WHERE NOT success) AS failed,
    min(sent_at) AS first_sent_at, max(received_at) AS last_received_at
FROM r
GROUP BY run_id
