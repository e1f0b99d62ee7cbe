-- Reference SQL (DuckDB) of the rows whose geographic codes do not nest.
SELECT row_ord, 'commune' AS mismatch, source_year, code_departement, code_commune, id_parcelle
FROM transfer_rows
WHERE code_commune IS NULL OR code_departement IS NULL OR NOT starts_with(code_commune, code_departement)
UNION ALL
SELECT row_ord, 'parcelle', source_year, code_departement, code_commune, id_parcelle
FROM transfer_rows
WHERE id_parcelle IS NOT NULL AND NOT starts_with(id_parcelle, code_commune)
