-- uses: fact_metrics
SELECT *, row_number() OVER (ORDER BY n_filled DESC, column_name)::INT AS position
FROM (SELECT count(COLUMNS(*)) FROM fact_metrics) UNPIVOT (n_filled FOR column_name IN (COLUMNS(*)))
