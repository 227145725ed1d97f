-- Every cell of the crime table, null ones too.
SELECT suburb, offence_category, subcategory,
       strptime(header, '%b_%Y')::DATE AS month_start, offences
FROM crime_counts UNPIVOT INCLUDE NULLS (
    offences FOR header IN (COLUMNS(* EXCLUDE (suburb, offence_category, subcategory))))
