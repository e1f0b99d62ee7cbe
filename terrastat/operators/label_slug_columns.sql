-- Reference SQL (DuckDB) of the report column names derived from the chosen labels.
, label_rows AS (
    SELECT source_year, code_type_local, type_local, count(*) AS n_rows
    FROM transfer_rows
    WHERE code_type_local IS NOT NULL AND type_local IS NOT NULL
    GROUP BY source_year, code_type_local, type_local
),
dictionary AS (
    SELECT source_year, code_type_local, arg_min(type_local, (n_rows, type_local)) AS type_local
    FROM label_rows
    GROUP BY source_year, code_type_local
),
slugs AS (
    SELECT source_year, code_type_local,
           replace(replace(translate(lower(split_part(type_local, ' ', 1)), 'àâäçéèêëîïôöùûü', 'aaaceeeeiioouuu'), 'œ', 'oe'), 'æ', 'ae') AS slug
    FROM dictionary
    WHERE code_type_local IN (1, 2, 4)
)
SELECT source_year, code_type_local, slug,
       'nb_ventes_' || slug AS count_column,
       'moy_prix_m2_' || slug AS mean_column,
       'med_prix_m2_' || slug AS median_column
FROM slugs
