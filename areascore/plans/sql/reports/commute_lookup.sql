-- uses: commute_proxy
SELECT row_number() OVER (ORDER BY round(distance_km, 9), suburb_name, suburb_id)::INT AS position,
       suburb_id, suburb_name, round(distance_km, 2) AS km, round(commute_minutes_cbd, 1) AS minutes
FROM commute_proxy
WHERE suburb_name IN ('Quorrambel', 'Quorrambel Beach', 'Vexholm', 'Tindrawell')
