-- uses: crime_rates
SELECT side,
       row_number() OVER (PARTITION BY side
                          ORDER BY sign * round(crime_per_1000, 9), suburb_name, suburb_id)::INT
           AS position,
       suburb_id, suburb_name, total_pop, offences_12mo,
       round(crime_per_1000::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS crime_per_1000
FROM (SELECT *, unnest(['lowest', 'highest']) AS side, unnest([1, -1]) AS sign FROM crime_rates)
WHERE crime_per_1000 IS NOT NULL AND total_pop >= 1000
QUALIFY position <= 5
