-- uses: parsed_sales, crime_records, area_dimension, named_boundaries
WITH counted AS (
    SELECT source, name_key, count(*) AS n_rows,
           name_key.replace(' (nsw)', '').replace('  ', ' ') AS cleaned
    FROM (SELECT 'sales' AS source, name_key FROM parsed_sales
          UNION ALL SELECT 'crime', coalesce(name_key, '') FROM crime_records)
    GROUP BY ALL
)
SELECT source, name_key, n_rows,
       CASE WHEN name_key = '' THEN 'blank'
            WHEN cleaned IN (SELECT suburb_name_norm FROM area_dimension) THEN 'format'
            WHEN cleaned IN (SELECT suburb_name_norm FROM named_boundaries) THEN 'out_of_scope'
            ELSE 'unknown' END AS cause
FROM counted
WHERE name_key NOT IN (SELECT suburb_name_norm FROM area_dimension)
