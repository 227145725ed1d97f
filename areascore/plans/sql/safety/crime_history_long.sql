-- uses: crime_cells
SELECT * FROM crime_cells WHERE offences <> 0
