-- The latest loyalty response per barcode (ties: greatest response text, NULL lowest) and the row count.
WITH ranked AS (
    SELECT
        barcode,
        response_time,
        response,
        count(*) OVER (PARTITION BY barcode) AS responses,
        row_number() OVER (
            PARTITION BY barcode ORDER BY response_time DESC, response DESC NULLS LAST
        ) AS pick
    FROM loyalty_responses
)
SELECT barcode, response_time, response, responses FROM ranked WHERE pick = 1
