-- Every raw sale with its name key, typed price and date, and whether it is valid.
SELECT *,
       lower(regexp_replace(coalesce(property_locality, ''),
                            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS name_key,
       CASE WHEN regexp_full_match(purchase_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND (abs(try_cast(purchase_price AS DOUBLE)) < 2 ** 63
                  OR try_cast(purchase_price AS BIGINT) IS NOT NULL)
            THEN try_cast(purchase_price AS DOUBLE) END AS amount,
       CASE WHEN abs(amount) >= 2 ** 53 THEN try_cast(purchase_price AS BIGINT)
            ELSE round_even(amount, 0)::BIGINT END AS price,
       CASE WHEN regexp_full_match(contract_date, '\d{4}-\d\d-\d\d') AND contract_date >= '0001'
            THEN try_cast(contract_date AS DATE) END AS sold,
       coalesce(nature_of_property = 'R' AND amount > 1000 AND sold IS NOT NULL, false) AS is_valid
FROM property_sales
