-- uses: lifestyle_index
WITH signals AS (
    SELECT suburb_id,
           if(total_dwellings > 0, (owned_outright + owned_mortgage) / total_dwellings, NULL)
               AS owner_share,
           if(min(owner_share) OVER () < max(owner_share) OVER (),
              (owner_share - avg(owner_share) OVER ()) / stddev_pop(owner_share) OVER (),
              0) AS owner_z,
           list_avg([low_crime_z, income_z, owner_z]) AS x
    FROM lifestyle_index LEFT JOIN census_g37 ON suburb_id = replace(sal_code_2021, 'SAL', '')
)
SELECT suburb_id, owner_share, owner_z, x AS lifestyle_raw,
       CASE WHEN lo = hi THEN 50 WHEN x < lo THEN 0 WHEN x > hi THEN 100
            ELSE 100 * (x - lo) / (hi - lo) END AS lifestyle_norm
FROM (SELECT *, quantile_cont(x, 0.01) OVER () AS lo, quantile_cont(x, 0.99) OVER () AS hi
      FROM signals)
