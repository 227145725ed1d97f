SELECT suburb, offence_category, subcategory, COLUMNS('_2025$'),
       coalesce(list_sum(list_value(*COLUMNS('_2025$'))), 0)::BIGINT AS offences
FROM crime_counts
