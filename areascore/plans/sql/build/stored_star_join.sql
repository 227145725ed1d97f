-- uses: star_join
SELECT * FROM star_join
