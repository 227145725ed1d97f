-- uses: sales_staging
SELECT * FROM sales_staging WHERE contract_date <= DATE '2022-05-17'
