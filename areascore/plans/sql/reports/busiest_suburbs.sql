-- uses: staged_sale_records
SELECT row_number() OVER (ORDER BY n_sales DESC, suburb_name)::INT AS position, *
FROM (SELECT suburb_name, count(*) AS n_sales, round_even(median(price), 0)::BIGINT AS median_12m,
             max(sold) AS latest_sale
      FROM staged_sale_records WHERE sold >= DATE '2025-05-17' GROUP BY ALL)
WHERE n_sales >= 5
QUALIFY position <= 10
