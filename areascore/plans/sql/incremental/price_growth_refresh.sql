-- uses: price_growth, staged_sale_records
SELECT * FROM price_growth JOIN (
    SELECT suburb_id,
           CASE WHEN NOT bool_or(download_date_time < DATE '2026-04-01'
                                 AND sold >= DATE '2025-05-17') THEN 'inserted'
                WHEN bool_or(download_date_time >= DATE '2026-04-01'
                             AND (sold >= DATE '2025-05-17' OR sold <= DATE '2022-05-17'))
                THEN 'updated' ELSE 'unchanged' END AS change
    FROM staged_sale_records GROUP BY suburb_id) USING (suburb_id)
