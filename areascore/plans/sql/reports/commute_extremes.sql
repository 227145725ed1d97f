-- uses: commute_proxy
SELECT side,
       row_number() OVER (PARTITION BY side
                          ORDER BY sign * round(distance_km, 9), suburb_name, suburb_id)::INT
           AS position,
       suburb_id, suburb_name, round(distance_km, 2) AS km, round(commute_minutes_cbd, 1) AS minutes
FROM (SELECT *, unnest(['closest', 'farthest']) AS side, unnest([1, -1]) AS sign FROM commute_proxy)
QUALIFY position <= 5
