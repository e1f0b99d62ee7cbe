-- Reference SQL (DuckDB) of the sales excluded as multi-type.
SELECT source_year, id_mutation, n_types FROM summary
WHERE id_mutation IS NOT NULL AND n_types >= 2
