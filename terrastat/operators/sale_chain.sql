-- Common steps of the reference SQL statements (DuckDB dialect), written as
-- CTEs over the views transfer_rows and revised_rows: sale rows, per-sale
-- summary, first rows, priced sales (default and strict readings), and the
-- rows counted and priced at each geographic level.
sale_rows AS (
    SELECT row_ord, source_year, id_mutation,
           TRY_CAST(split_part(date_mutation, '-', 2) AS INTEGER) AS month,
           code_departement, code_commune,
           substr(id_parcelle, 1, 10) AS code_section,
           code_type_local, type_local, valeur_fonciere, surface_reelle_bati
    FROM transfer_rows
    WHERE nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement', 'Adjudication')
),
type_groups AS (
    SELECT source_year, id_mutation, code_type_local,
           count(*) AS n_rows, sum(surface_reelle_bati) AS area
    FROM sale_rows
    GROUP BY source_year, id_mutation, code_type_local
),
summary AS (
    SELECT source_year, id_mutation,
           sum(n_rows) AS n_rows,
           count(*) FILTER (WHERE code_type_local IS NOT NULL AND n_rows >= 2) AS n_types,
           count(code_type_local) AS n_codes,
           sum(area) AS area
    FROM type_groups
    GROUP BY source_year, id_mutation
),
first_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_year, id_mutation ORDER BY row_ord) AS rn
        FROM sale_rows
    ) WHERE rn = 1
),
priced_any AS (
    SELECT f.source_year, f.id_mutation, f.month, f.code_departement, f.code_commune,
           f.code_section, f.code_type_local, f.type_local, f.valeur_fonciere,
           coalesce(s.area, 0.0) AS surface_totale_mutation,
           f.valeur_fonciere / nullif(coalesce(s.area, 0.0), 0.0) AS prix_m2,
           s.n_types, s.n_codes
    FROM first_rows f JOIN summary s
      ON f.source_year = s.source_year AND f.id_mutation = s.id_mutation
),
priced AS (
    SELECT * EXCLUDE (n_types, n_codes) FROM priced_any
    WHERE n_types < 2 AND prix_m2 IS NOT NULL AND isfinite(prix_m2)
),
priced_strict AS (
    SELECT * EXCLUDE (n_types, n_codes) FROM priced_any
    WHERE n_codes < 2 AND prix_m2 IS NOT NULL AND isfinite(prix_m2)
),
counted AS (
    SELECT 'departement' AS echelle_geo, code_departement AS code_geo, * FROM sale_rows
    UNION ALL SELECT 'commune', code_commune, * FROM sale_rows
    UNION ALL SELECT 'section', code_section, * FROM sale_rows
),
counted_local AS (
    SELECT * FROM counted
    WHERE code_geo IS NOT NULL AND type_local IS NOT NULL
      AND code_type_local IN (1, 2, 4) AND month BETWEEN 1 AND 12
),
years AS (
    SELECT DISTINCT source_year FROM transfer_rows
),
spine AS (
    SELECT y.source_year, m.month, t.code_type_local
    FROM years y, (SELECT generate_series AS month FROM generate_series(1, 12)) m,
         (VALUES (1), (2), (4)) t(code_type_local)
)
