-- Drop-folder files as messages: non-empty files whose path ends in '.json', case-sensitive.
SELECT
    path AS message_id,
    modification_time AS publish_time,
    NULL::MAP(VARCHAR, VARCHAR) AS attributes,
    content AS payload
FROM order_files
WHERE suffix(path, '.json') AND length > 0
