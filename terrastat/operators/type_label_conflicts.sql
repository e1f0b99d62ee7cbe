-- Reference SQL (DuckDB) of the type codes with several labels in a file year.
SELECT source_year, code_type_local, type_local, n_rows FROM (
    SELECT source_year, code_type_local, type_local, count(*) AS n_rows,
           count(*) OVER (PARTITION BY source_year, code_type_local) AS n_labels
    FROM transfer_rows
    WHERE code_type_local IS NOT NULL AND type_local IS NOT NULL
    GROUP BY source_year, code_type_local, type_local
) WHERE n_labels >= 2
