-- Reference SQL (DuckDB) of the groups of identical rows.
SELECT source_year, id_mutation, min(row_ord) AS first_row_ord, count(*) AS n_rows
FROM transfer_rows
GROUP BY source_year, id_mutation, date_mutation, nature_mutation, valeur_fonciere,
         code_postal, code_commune, nom_commune, code_departement, ancien_nom_commune,
         id_parcelle, code_type_local, type_local, surface_reelle_bati,
         nombre_pieces_principales, code_nature_culture_speciale, nature_culture_speciale,
         surface_terrain, loaded_at
HAVING count(*) >= 2
