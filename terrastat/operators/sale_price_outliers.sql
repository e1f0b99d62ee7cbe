-- Reference SQL (DuckDB) of the sales priced outside the percentiles of their group.
, compared AS (
    SELECT * FROM {priced}
    WHERE code_type_local IN (1, 2, 4) AND month BETWEEN 1 AND 12 AND type_local IS NOT NULL AND code_departement IS NOT NULL
),
bounds AS (
    SELECT source_year, month, code_departement, code_type_local, count(*) AS n_priced,
           quantile_cont(prix_m2, 0.01) AS p01_prix_m2, quantile_cont(prix_m2, 0.99) AS p99_prix_m2
    FROM compared GROUP BY ALL
)
SELECT c.source_year, id_mutation, c.month, c.code_departement, code_commune, c.code_type_local, valeur_fonciere,
       surface_totale_mutation, prix_m2, n_priced, p01_prix_m2, p99_prix_m2,
       CASE WHEN prix_m2 < p01_prix_m2 THEN 'low' ELSE 'high' END AS side
FROM compared c JOIN bounds USING (source_year, month, code_departement, code_type_local)
WHERE prix_m2 < p01_prix_m2 OR prix_m2 > p99_prix_m2
