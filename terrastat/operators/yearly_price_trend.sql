-- Reference SQL (DuckDB) of the twelve-month median prices against a year earlier.
, placed AS (
    SELECT 'departement' AS echelle_geo, code_departement AS code_geo, * FROM {priced} WHERE type_local IS NOT NULL
    UNION ALL SELECT 'commune', code_commune, * FROM {priced} WHERE type_local IS NOT NULL
    UNION ALL SELECT 'section', code_section, * FROM {priced} WHERE type_local IS NOT NULL
    UNION ALL SELECT 'nation', 'all', * FROM {priced}
),
ends AS (
    SELECT y.source_year * 12 + m AS e FROM years y, generate_series(0, 11) g(m)
    WHERE (y.source_year * 12 + m - 11) // 12 IN (SELECT source_year FROM years)
),
trend AS (
    SELECT e, echelle_geo, code_geo, code_type_local, count(*) AS n_priced, median(prix_m2) AS med
    FROM placed JOIN ends ON e - (source_year * 12 + month - 1) BETWEEN 0 AND 11
    WHERE code_geo IS NOT NULL AND code_type_local IN (1, 2, 4) AND month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT printf('%04d-%02d', t.e // 12, t.e % 12 + 1) AS annee_mois, t.echelle_geo, t.code_geo, t.code_type_local, t.n_priced,
       round_even(t.med, 0) AS med_prix_m2, t.med / nullif(b.med, 0) AS ratio_year
FROM trend t LEFT JOIN trend b
  ON b.e = t.e - 12 AND b.echelle_geo = t.echelle_geo AND b.code_geo = t.code_geo AND b.code_type_local = t.code_type_local
