-- uses: ranked_facts, ranked_shortlist
SELECT (SELECT count(*) FROM ranked_facts WHERE eligible) AS n_in_scope,
       max(suburb_name) FILTER (position = 1) AS top_suburb,
       max(composite) FILTER (position = 1) AS top_score,
       median(median_sale_price_12m) AS top5_median_price,
       median(commute_minutes_cbd) AS top5_median_commute
FROM ranked_shortlist
WHERE position <= 5
