-- uses: unmatched_localities, area_dimension
WITH lost AS (
    SELECT name_key, sum(n_rows)::BIGINT AS n_rows
    FROM unmatched_localities WHERE cause = 'unknown' GROUP BY ALL
), known AS (
    SELECT suburb_id, split_part(suburb_name_norm, ' (', 1) AS short FROM area_dimension
), alphabet AS (
    -- DuckDB counts edits in bytes, so each character in use is first given a one-byte stand-in.
    SELECT string_agg(letter, '' ORDER BY n) AS letters, string_agg(chr(n), '' ORDER BY n) AS bytes
    FROM (SELECT letter, row_number() OVER ()::INT AS n
          FROM (SELECT unnest(split(name_key, '')) AS letter FROM lost
                UNION SELECT unnest(split(short, '')) FROM known WHERE short <> ''))
), closest AS (
    SELECT name_key, suburb_id, levenshtein(a, b)::INT AS distance
    FROM (SELECT name_key, translate(name_key, letters, bytes) AS a FROM lost, alphabet)
    JOIN (SELECT suburb_id, translate(short, letters, bytes) AS b FROM known, alphabet)
      ON levenshtein(a, b) <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY name_key)
)
SELECT name_key, n_rows, min(suburb_id) AS suburb_id, min(distance) AS distance,
       count(distance) AS n_tied
FROM lost LEFT JOIN closest USING (name_key)
GROUP BY name_key, n_rows
