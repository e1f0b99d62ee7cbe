-- Reference SQL (DuckDB) of the pricing status of each sale.
SELECT f.source_year, f.id_mutation,
       CASE
         WHEN f.id_mutation IS NULL THEN 'no_id'
         WHEN s.n_types >= 2 THEN 'multitype'
         WHEN f.valeur_fonciere IS NULL THEN 'no_price'
         WHEN coalesce(s.area, 0.0) = 0 THEN 'no_area'
         WHEN NOT isfinite(f.valeur_fonciere / coalesce(s.area, 0.0)) THEN 'not_finite'
         WHEN f.code_type_local IS NULL OR f.code_type_local NOT IN (1, 2, 4) THEN 'type_not_reported'
         WHEN f.month IS NULL OR f.month NOT BETWEEN 1 AND 12 THEN 'undated'
         ELSE 'reported'
       END AS status
FROM first_rows f JOIN summary s
  ON f.source_year = s.source_year AND f.id_mutation IS NOT DISTINCT FROM s.id_mutation
