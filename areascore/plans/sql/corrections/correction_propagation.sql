-- variant: one = suburb_readings(staged_sale_records=corrected_sales, delivered_sales=first_delivery)
-- variant: two = suburb_readings(staged_sale_records=corrected_sales, delivered_sales=first_two_deliveries)
-- variant: three = suburb_readings(staged_sale_records=corrected_sales)
SELECT 1 AS delivery, * FROM one UNION ALL SELECT 2, * FROM two UNION ALL SELECT 3, * FROM three
