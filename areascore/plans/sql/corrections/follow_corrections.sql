-- variant: corrected = fact_metrics(staged_sale_records=corrected_sales)
SELECT * FROM corrected
