-- uses: raw_pillars, pillar_statistics
SELECT suburb_id, pillar, raw_value,
       if(raw_value IS NULL, NULL, least(greatest(raw_value, p01), p99)) AS clipped_value,
       if(p01 = p99, 50, 100 * (clipped_value - p01) / (p99 - p01)) AS score
FROM (SELECT * FROM raw_pillars UNPIVOT INCLUDE NULLS (raw_value FOR name IN (COLUMNS('_raw$'))))
JOIN pillar_statistics ON name = pillar || '_raw'
