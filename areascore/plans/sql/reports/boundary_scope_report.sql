-- uses: area_dimension
SELECT count(*) AS n_records,
       count(*) FILTER (NOT has_shape) AS n_without_shape,
       count(*) FILTER (has_shape) AS n_with_shape,
       count(*) FILTER (has_shape AND ste_code21 = '1') AS n_in_state,
       (SELECT count(*) FROM area_dimension) AS n_in_scope
FROM (SELECT *, coalesce(NOT isnan(lon_min + lat_min + lon_max + lat_max), false) AS has_shape
      FROM suburb_boundaries)
