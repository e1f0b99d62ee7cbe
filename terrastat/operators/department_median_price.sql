-- Reference SQL (DuckDB) of the department median slice.
SELECT source_year, month, code_geo AS code_departement, code_type_local, n_priced, med_prix_m2
FROM local_prices WHERE echelle_geo = 'departement'
