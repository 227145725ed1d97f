-- uses: raw_pillars
SELECT * EXCLUDE (affordability_raw, commute_raw, growth_raw, lifestyle_raw) FROM raw_pillars
