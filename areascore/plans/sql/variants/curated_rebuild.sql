-- uses: curated_sales, ranked_facts
-- variant: cleaned = ranked_facts(staged_sale_records=curated_sales)
SELECT suburb_id, coalesce(n, 0) AS n_kept, n_sales_12m, median_sale_price_12m, price_5yr_cagr,
       composite, rank, plain_median, plain_rank
FROM (SELECT suburb_id, n_sales_12m, median_sale_price_12m, price_5yr_cagr,
             max(composite) AS composite, min(rank) AS rank FROM cleaned GROUP BY ALL)
FULL JOIN (SELECT suburb_id, median_sale_price_12m AS plain_median, min(rank) AS plain_rank
           FROM ranked_facts GROUP BY ALL) USING (suburb_id)
LEFT JOIN (SELECT suburb_id, count(*) AS n FROM curated_sales GROUP BY ALL) USING (suburb_id)
