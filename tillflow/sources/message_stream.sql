-- Every row of the message table under the envelope: attributes as a map, payload unchanged.
SELECT
    message_id,
    publish_time,
    map_from_entries(attributes) AS attributes,
    payload
FROM pos_messages
