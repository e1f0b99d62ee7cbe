-- Reference SQL (DuckDB) of the quartiles and confidence ranges of the report's prices.
, placed AS (
    SELECT 'departement' AS echelle_geo, code_departement AS code_geo, * FROM {priced} WHERE type_local IS NOT NULL
    UNION ALL SELECT 'commune', code_commune, * FROM {priced} WHERE type_local IS NOT NULL
    UNION ALL SELECT 'section', code_section, * FROM {priced} WHERE type_local IS NOT NULL
    UNION ALL SELECT 'nation', 'all', * FROM {priced}
),
spreads AS (
    SELECT source_year, month, echelle_geo, code_geo, code_type_local, list_sort(list(prix_m2)) AS v, count(*) AS n,
           quantile_cont(prix_m2, [0.25, 0.5, 0.75]) AS q
    FROM placed
    WHERE code_geo IS NOT NULL AND code_type_local IN (1, 2, 4) AND month BETWEEN 1 AND 12
    GROUP BY ALL
),
ranked AS (
    SELECT *, floor(n / 2 - sqrt(n))::BIGINT AS r FROM spreads
)
SELECT printf('%04d-%02d', source_year, month) AS annee_mois, echelle_geo, code_geo, code_type_local, n AS n_priced,
       q[1] AS p25_prix_m2, q[2] AS p50_prix_m2, q[3] AS p75_prix_m2,
       CASE WHEN r >= 1 THEN v[r] END AS low_prix_m2, CASE WHEN r >= 1 THEN v[n + 1 - r] END AS high_prix_m2
FROM ranked
