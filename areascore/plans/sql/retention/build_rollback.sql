-- variant: oldest = full_rebuild(staged_sale_records=earlier_sales)
-- variant: middle = full_rebuild(staged_sale_records=sales_known_half_a_year_ago)
-- variant: newest = full_rebuild(staged_sale_records=sales_known_today)
SELECT action_no, output_name, as_of, n_builds, n_rows, n_suburbs, control_total
FROM (VALUES (1, DATE '2025-05-17', 1), (2, DATE '2025-11-17', 2), (3, DATE '2026-05-17', 3),
             (4, DATE '2026-05-17', 2), (5, DATE '2025-11-17', 2)) t(action_no, as_of, n_builds)
JOIN (SELECT DATE '2025-05-17' AS as_of, * FROM oldest
      UNION ALL SELECT DATE '2025-11-17', * FROM middle
      UNION ALL SELECT DATE '2026-05-17', * FROM newest) USING (as_of)
