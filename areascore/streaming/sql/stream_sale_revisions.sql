-- uses: parsed_sales
WITH quotes AS (
    SELECT dealing_number, property_id, download_date_time AS valid_from, max(price) AS price
    FROM parsed_sales
    WHERE is_valid AND dealing_number IS NOT NULL AND property_id IS NOT NULL
    GROUP BY ALL
), run_starts AS (
    SELECT * FROM quotes
    QUALIFY price IS DISTINCT FROM
            lag(price) OVER (PARTITION BY dealing_number, property_id ORDER BY valid_from)
)
SELECT dealing_number, property_id, row_number() OVER history::INT AS version_no, price, valid_from,
       lead(valid_from) OVER history AS valid_to, price - lag(price) OVER history AS price_change
FROM run_starts
WINDOW history AS (PARTITION BY dealing_number, property_id ORDER BY valid_from)
QUALIFY count(*) OVER (PARTITION BY dealing_number, property_id) > 1
