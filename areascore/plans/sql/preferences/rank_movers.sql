-- uses: parsed_sales, area_dimension, raw_pillars, ranked_facts
WITH earlier_prices AS (
    SELECT suburb_id, median(price) FILTER (sold >= DATE '2024-05-17') AS price_then,
           (1200000 - price_then) / price_then AS headroom,
           if(count(*) FILTER (sold >= DATE '2024-05-17') >= 3
                  AND count(*) FILTER (sold <= DATE '2021-05-17') >= 3,
              (price_then / median(price) FILTER (sold <= DATE '2021-05-17')) ** 0.2 - 1,
              NULL) AS growth
    FROM parsed_sales JOIN area_dimension ON suburb_name_norm = name_key
    WHERE is_valid AND sold >= DATE '2020-05-17' AND download_date_time < DATE '2025-05-17'
    GROUP BY suburb_id
), bounded AS (
    -- Per pillar: the raw value, then its lower and upper bound.
    SELECT suburb_id, price_then,
           [list_prepend(headroom, quantile_cont(headroom, [0.01, 0.99]) OVER ()),
            list_prepend(commute_raw, quantile_cont(commute_raw, [0.01, 0.99]) OVER ()),
            list_prepend(lifestyle_raw, quantile_cont(lifestyle_raw, [0.01, 0.99]) OVER ()),
            list_prepend(growth, quantile_cont(growth, [0.01, 0.99]) OVER ())] AS pillars
    FROM raw_pillars LEFT JOIN earlier_prices USING (suburb_id)
), earlier AS (
    SELECT suburb_id, 0.35 * s[1] + 0.20 * s[2] + 0.25 * s[3] + 0.20 * s[4] AS composite,
           rank() OVER (ORDER BY round(composite, 9) DESC) AS rank
    FROM (SELECT suburb_id,
                 [CASE WHEN p[2] = p[3] THEN 50 WHEN p[1] > p[3] THEN 100
                       WHEN p[1] >= p[2] THEN 100 * (p[1] - p[2]) / (p[3] - p[2]) ELSE 0 END
                  FOR p IN pillars] AS s
          FROM bounded WHERE price_then IS NOT NULL)
)
SELECT suburb_id, rank_now, rank_before, composite_now, composite_before,
       rank_before - rank_now AS rank_gain,
       CASE WHEN rank_before IS NULL THEN 'entered' WHEN rank_now IS NULL THEN 'left'
            ELSE ['down', 'same', 'up'][sign(rank_gain) + 2] END AS movement
FROM (SELECT suburb_id, min(rank) AS rank_now, max(composite) AS composite_now
      FROM ranked_facts GROUP BY ALL)
FULL JOIN (SELECT suburb_id, min(rank) AS rank_before, max(composite) AS composite_before
           FROM earlier GROUP BY ALL) USING (suburb_id)
