-- uses: crime_records, area_dimension
SELECT *, offences / sum(offences) OVER (PARTITION BY suburb_id) AS share,
       share / (sum(offences) OVER (PARTITION BY category) / sum(offences) OVER ())
           AS concentration,
       rank() OVER (PARTITION BY suburb_id ORDER BY offences DESC)::INT AS category_rank
FROM (SELECT suburb_id, coalesce(offence_category, 'unknown') AS category,
             sum(offences)::BIGINT AS offences
      FROM crime_records JOIN area_dimension ON suburb_name_norm = name_key GROUP BY ALL)
WHERE offences > 0
