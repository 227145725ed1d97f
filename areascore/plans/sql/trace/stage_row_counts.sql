-- uses: boundary_scope_report, sales_load_report, census_staging, crime_rates, commute_proxy
-- uses: staged_sale_records, price_growth, star_join, fact_metrics
WITH counts AS (
    SELECT (SELECT count(*) FROM crime_rates) AS n_rates,
           (SELECT count(offences_12mo) FROM crime_rates) AS n_matched,
           (SELECT count(suburb) FROM crime_counts) AS n_named,
           (SELECT count(*) FROM staged_sale_records
            WHERE sold >= DATE '2025-05-17' OR sold <= DATE '2022-05-17') AS n_counted,
           (SELECT count(*) FROM star_join) AS n_star
), steps AS (
    SELECT [('boundaries_with_shape', n_records, n_with_shape),
            ('boundaries_in_state', n_with_shape, n_in_state),
            ('boundaries_in_box', n_in_state, n_in_scope),
            ('sales_valid', n_raw, n_valid),
            ('sales_staged', n_valid, n_staged),
            ('population_in_scope', (SELECT count(*) FROM census_g01),
             (SELECT count(*) FROM census_staging WHERE in_g01)),
            ('medians_in_scope', (SELECT count(*) FROM census_g02),
             (SELECT count(*) FROM census_staging WHERE in_g02)),
            ('crime_named', (SELECT count(*) FROM crime_counts), n_named),
            ('crime_summed', n_named, (SELECT count(DISTINCT suburb) FROM crime_counts)),
            ('crime_joined', n_in_scope, n_rates),
            ('crime_matched', n_rates, n_matched),
            ('crime_rated', n_matched, (SELECT count(crime_per_1000) FROM crime_rates)),
            ('commutes', n_in_scope, (SELECT count(distance_km) FROM commute_proxy)),
            ('sales_in_windows', n_staged, n_counted),
            ('prices_per_suburb', n_counted, (SELECT count(*) FROM price_growth)),
            ('star_joined', n_in_scope, n_star),
            ('facts_priced', n_star, (SELECT count(*) FROM fact_metrics))] AS listed
    FROM boundary_scope_report, sales_load_report, counts
)
SELECT step_no::INT AS step_no, s[1] AS step, s[2]::BIGINT AS n_in, s[3]::BIGINT AS n_out
FROM (SELECT generate_subscripts(listed, 1) AS step_no, unnest(listed) AS s FROM steps)
