-- One surviving delivery per usable id attribute: earliest publish_time, then smallest message_id.
-- Deliveries without a usable id (none, NULL or empty) are keyed by message_id, so all pass.
WITH deliveries AS (
    SELECT
        message_id,
        publish_time,
        nullif((list_filter(attributes, lambda a: a.key = 'id'))[1].value, '') AS id
    FROM pos_messages
),
ranked AS (
    SELECT
        message_id,
        publish_time,
        id,
        row_number() OVER (
            PARTITION BY CASE WHEN id IS NOT NULL THEN 'i:' || id ELSE 'm:' || message_id END
            ORDER BY publish_time, message_id
        ) AS pick
    FROM deliveries
)
SELECT message_id, publish_time, id FROM ranked WHERE pick = 1
