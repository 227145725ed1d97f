-- uses: staged_sale_records
SELECT suburb_id, sold AS contract_date, price, rank() OVER (ORDER BY price DESC) AS price_rank,
       if(deviation = 0, 0, (price - mean) / deviation) AS price_z,
       least(greatest(price, lo), hi) AS price_clipped,
       if(lo = hi, 50, 100 * (price_clipped - lo) / (hi - lo)) AS price_norm
FROM (SELECT *, avg(price) OVER () AS mean, stddev_pop(price) OVER () AS deviation,
             quantile_cont(price, 0.01) OVER () AS lo, quantile_cont(price, 0.99) OVER () AS hi
      FROM staged_sale_records)
