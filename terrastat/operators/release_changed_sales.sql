-- Reference SQL (DuckDB) of the sales the re-issue adds, removes or changes.
, stacked AS (
    SELECT * EXCLUDE (row_ord, loaded_at), 1 AS o, 0 AS n FROM transfer_rows
    WHERE id_mutation IS NOT NULL AND source_year IN (SELECT DISTINCT source_year FROM revised_rows)
    UNION ALL
    SELECT * EXCLUDE (row_ord, loaded_at), 0, 1 FROM revised_rows WHERE id_mutation IS NOT NULL
),
per_row AS (
    SELECT source_year, id_mutation, sum(o) AS o, sum(n) AS n FROM stacked
    GROUP BY source_year, id_mutation, date_mutation, nature_mutation, valeur_fonciere,
             code_postal, code_commune, nom_commune, code_departement, ancien_nom_commune,
             id_parcelle, code_type_local, type_local, surface_reelle_bati,
             nombre_pieces_principales, code_nature_culture_speciale, nature_culture_speciale,
             surface_terrain
),
per_sale AS (
    SELECT source_year, id_mutation, CAST(sum(o) AS BIGINT) AS n_old, CAST(sum(n) AS BIGINT) AS n_new,
           bool_or(o <> n) AS differs
    FROM per_row GROUP BY source_year, id_mutation
)
SELECT source_year, id_mutation,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change,
       n_old, n_new
FROM per_sale WHERE differs
