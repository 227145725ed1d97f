-- The stream must end with the shortlist that the batch job gives.
-- uses: ranked_shortlist
SELECT * FROM ranked_shortlist
