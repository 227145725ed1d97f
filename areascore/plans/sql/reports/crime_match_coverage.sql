-- uses: crime_rates
SELECT count(*) AS n_rows, count(offences_12mo) AS n_matched, count(crime_per_1000) AS n_rated,
       n_rows - n_rated AS n_suppressed
FROM crime_rates
