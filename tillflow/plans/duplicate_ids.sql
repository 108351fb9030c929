-- Usable ids carried by two or more distinct message ids, with the span of their publish times.
WITH deliveries AS (
    SELECT
        message_id,
        publish_time,
        nullif((list_filter(attributes, lambda a: a.key = 'id'))[1].value, '') AS id
    FROM pos_messages
)
SELECT
    id,
    count(DISTINCT message_id) AS deliveries,
    min(publish_time) AS first_publish,
    max(publish_time) AS last_publish
FROM deliveries
WHERE id IS NOT NULL
GROUP BY id
HAVING count(DISTINCT message_id) >= 2
