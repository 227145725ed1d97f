-- uses: area_dimension
SELECT suburb_id, suburb_name,
       p.sal_code_2021 IS NOT NULL AS in_g01, m.sal_code_2021 IS NOT NULL AS in_g02,
       tot_p_p AS total_pop, median_tot_hhd_inc_weekly AS median_hhd_inc_weekly,
       median_rent_weekly, median_age_persons AS median_age
FROM area_dimension
LEFT JOIN census_g01 p ON suburb_id = replace(p.sal_code_2021, 'SAL', '')
LEFT JOIN census_g02 m ON suburb_id = replace(m.sal_code_2021, 'SAL', '')
WHERE in_g01 OR in_g02
