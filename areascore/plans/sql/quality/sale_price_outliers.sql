-- uses: staged_sale_records
WITH centred AS (
    SELECT suburb_id, sold, price, median(ln(price)) OVER yearly AS m,
           count(*) OVER yearly AS n_group
    FROM staged_sale_records
    WINDOW yearly AS (PARTITION BY suburb_id, year(sold))
), spread AS (
    SELECT *, median(abs(ln(price) - m)) OVER (PARTITION BY suburb_id, year(sold)) AS d FROM centred
)
SELECT suburb_id, sold AS contract_date, price, exp(m) AS typical_price, n_group,
       (ln(price) - m) / (1.4826 * nullif(d, 0)) AS robust_z
FROM spread
WHERE n_group >= 10 AND d >= 1e-9 AND abs(robust_z) > 3.5
