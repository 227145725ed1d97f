-- One monthly series per suburb, all spellings together.
-- uses: crime_cells, crime_records, area_dimension
SELECT suburb_id, month_start, coalesce(sum(offences), 0)::BIGINT AS offences
FROM crime_cells
JOIN (SELECT DISTINCT suburb, name_key FROM crime_records) USING (suburb)
JOIN area_dimension ON suburb_name_norm = name_key
GROUP BY ALL
