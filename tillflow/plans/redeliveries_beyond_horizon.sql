-- Ids whose consecutive distinct deliveries were published more than ten minutes apart.
WITH deliveries AS (
    SELECT DISTINCT
        message_id,
        publish_time,
        nullif((list_filter(attributes, lambda a: a.key = 'id'))[1].value, '') AS id
    FROM pos_messages
),
gaps AS (
    SELECT
        id,
        epoch_us(publish_time)
            - lag(epoch_us(publish_time)) OVER (PARTITION BY id ORDER BY publish_time, message_id) AS gap_us
    FROM deliveries
    WHERE id IS NOT NULL
)
SELECT
    id,
    count(*) AS deliveries,
    max(gap_us) / 1000000.0 AS max_gap_seconds,
    count(*) FILTER (WHERE gap_us > 600000000) AS beyond
FROM gaps
GROUP BY id
HAVING max(gap_us) > 600000000
