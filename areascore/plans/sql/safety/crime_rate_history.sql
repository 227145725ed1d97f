-- uses: monthly_offences, census_staging
SELECT y.*, if(total_pop >= 500, offences / total_pop * 1000, NULL) AS crime_per_1000,
       offences / nullif(lag(offences) OVER (PARTITION BY suburb_id ORDER BY crime_year), 0) - 1
           AS yearly_change
FROM (SELECT suburb_id, year(month_start)::INT AS crime_year, sum(offences)::BIGINT AS offences
      FROM monthly_offences GROUP BY ALL) y
LEFT JOIN census_staging USING (suburb_id)
