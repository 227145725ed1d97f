-- uses: parsed_sales
SELECT * FROM parsed_sales WHERE download_date_time < DATE '2026-01-01'
