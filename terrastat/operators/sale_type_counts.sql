-- Reference SQL (DuckDB) of the rows per sale and type code.
SELECT source_year, id_mutation, code_type_local, n_rows FROM type_groups
WHERE id_mutation IS NOT NULL AND code_type_local IS NOT NULL
