-- The latest record of each sale that is alone in its dealing, typed and keyed.
-- variant: latest = sales_upsert()
-- variant: parsed = parsed_sales()
SELECT DISTINCT dealing_number, property_id, name_key, sold, price, is_valid
FROM parsed p
WHERE EXISTS (
    FROM (FROM latest QUALIFY count(*) OVER (PARTITION BY dealing_number) = 1) w
    WHERE (w.dealing_number, w.property_id) = (p.dealing_number, p.property_id)
      AND (w.purchase_price, w.contract_date, w.nature_of_property, w.property_locality)
          IS NOT DISTINCT FROM
          (p.purchase_price, p.contract_date, p.nature_of_property, p.property_locality))
