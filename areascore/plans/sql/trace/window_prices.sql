-- uses: current_window_sales, base_window_sales
SELECT suburb_id, coalesce(c.n, 0) AS n_current, coalesce(b.n, 0) AS n_base,
       c.price AS median_current, b.price AS median_base
FROM (SELECT suburb_id, count(*) AS n, median(price) AS price
      FROM current_window_sales GROUP BY ALL) c
FULL JOIN (SELECT suburb_id, count(*) AS n, median(price) AS price
           FROM base_window_sales GROUP BY ALL) b USING (suburb_id)
