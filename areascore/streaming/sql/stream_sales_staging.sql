-- The stream must end with the table that the batch job builds.
-- uses: sales_staging
SELECT * FROM sales_staging
