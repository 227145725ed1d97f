-- Every crime record with its name key and the offences of its last twelve month columns.
SELECT suburb, offence_category,
       lower(regexp_replace(suburb, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS name_key,
       coalesce(list_sum(cells[-12:]), 0)::BIGINT AS offences
FROM (SELECT suburb, offence_category,
             list_value(*COLUMNS(* EXCLUDE (suburb, offence_category, subcategory))) AS cells
      FROM crime_counts)
