-- uses: full_rebuild
SELECT * FROM full_rebuild
