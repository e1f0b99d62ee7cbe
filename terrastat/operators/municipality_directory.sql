-- Reference SQL (DuckDB) of current and former names and codes of municipalities.
, now AS (
    SELECT code_commune, arg_max(nom_commune, (source_year, row_ord)) AS nom_commune,
           arg_max(code_departement, (source_year, row_ord)) AS code_departement
    FROM transfer_rows GROUP BY code_commune
),
lists AS (
    SELECT t.code_commune,
           list_distinct(list(ancien_nom_commune) || list(CASE WHEN t.nom_commune <> n.nom_commune THEN t.nom_commune END)) AS names,
           list_distinct(list(CASE WHEN NOT starts_with(id_parcelle, t.code_commune) THEN substr(id_parcelle, 1, 5) END)) AS codes,
           list_distinct(list(code_postal)) AS postal
    FROM transfer_rows t JOIN now n USING (code_commune) GROUP BY t.code_commune
)
SELECT code_commune, nom_commune, code_departement,
       list_sort(names) AS anciens_noms, list_sort(codes) AS anciens_codes, list_sort(postal) AS codes_postaux
FROM now JOIN lists USING (code_commune)
