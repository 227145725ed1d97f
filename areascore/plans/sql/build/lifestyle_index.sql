-- uses: lifestyle_rows
SELECT suburb_id, low_crime_z, income_z, lifestyle_raw FROM lifestyle_rows
