-- uses: crime_records
SELECT suburb, sum(offences)::BIGINT AS offences_12mo, name_key
FROM crime_records
WHERE suburb IS NOT NULL
GROUP BY ALL
