-- Dedup within a ten-minute event-time horizon: a delivery of an id passes when the previous
-- delivery of that id was published more than ten minutes earlier (or there is none).
WITH deliveries AS (
    SELECT DISTINCT
        message_id,
        publish_time,
        nullif((list_filter(attributes, lambda a: a.key = 'id'))[1].value, '') AS id
    FROM pos_messages
),
gaps AS (
    SELECT
        message_id,
        publish_time,
        id,
        epoch_us(publish_time)
            - lag(epoch_us(publish_time)) OVER (PARTITION BY id ORDER BY publish_time, message_id) AS gap_us
    FROM deliveries
    WHERE id IS NOT NULL
)
SELECT message_id, publish_time, id FROM gaps WHERE gap_us IS NULL OR gap_us > 600000000
UNION ALL
SELECT message_id, publish_time, id FROM deliveries WHERE id IS NULL
