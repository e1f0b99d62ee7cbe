-- Reference SQL (DuckDB) of the per-file header check.
, headers AS (
    SELECT file_path, string_split(line, ',') AS h FROM transfer_lines WHERE line_no = 1
),
required AS (
    SELECT ['id_mutation', 'date_mutation', 'code_departement', 'code_commune', 'id_parcelle',
            'nature_mutation', 'code_type_local', 'type_local', 'valeur_fonciere', 'surface_reelle_bati'] AS r
)
SELECT file_path,
       TRY_CAST(regexp_extract(file_path, 'full_([0-9]{4})', 1) AS INTEGER) AS source_year,
       CAST(len(h) AS INTEGER) AS n_columns,
       list_sort(list_filter(r, lambda x: NOT list_contains(h, x))) AS missing_columns,
       list_filter(h, lambda x: NOT list_contains(r, x)) AS extra_columns,
       len(list_filter(r, lambda x: NOT list_contains(h, x))) = 0 AS ok
FROM headers, required
