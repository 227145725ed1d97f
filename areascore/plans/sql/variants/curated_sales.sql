-- uses: single_sales, area_dimension, locality_match_suggestions
WITH named AS (
    SELECT suburb_name_norm AS name, list(suburb_id) AS ids FROM area_dimension GROUP BY ALL
), located AS (
    SELECT sold, price,
           coalesce(exact.ids, cleaned.ids, if(n_tied = 1, [suburb_id], NULL)) AS candidates
    FROM single_sales
    LEFT JOIN locality_match_suggestions USING (name_key)
    LEFT JOIN named exact ON exact.name = name_key
    LEFT JOIN named cleaned ON cleaned.name = replace(replace(name_key, ' (nsw)', ''), '  ', ' ')
    WHERE is_valid AND sold >= DATE '2021-05-17'
), centred AS (
    SELECT candidates[1] AS suburb_id, sold, price,
           abs(ln(price) - median(ln(price)) OVER (PARTITION BY suburb_id, year(sold))) AS distance
    FROM located WHERE len(candidates) = 1
)
SELECT suburb_id, sold, price FROM centred
WINDOW yearly AS (PARTITION BY suburb_id, year(sold))
QUALIFY count(*) OVER yearly < 10 OR median(distance) OVER yearly < 1e-9
     OR distance <= 3.5 * 1.4826 * median(distance) OVER yearly
