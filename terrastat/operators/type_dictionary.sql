-- Reference SQL (DuckDB) of the label chosen per file year and type code
-- (fewest rows; on a tie, the smaller label).
, label_rows AS (
    SELECT source_year, code_type_local, type_local, count(*) AS n_rows
    FROM transfer_rows
    WHERE code_type_local IS NOT NULL AND type_local IS NOT NULL
    GROUP BY source_year, code_type_local, type_local
),
dictionary AS (
    SELECT source_year, code_type_local,
           arg_min(type_local, (n_rows, type_local)) AS type_local,
           count(*) AS n_labels,
           min(n_rows) AS n_rows
    FROM label_rows
    GROUP BY source_year, code_type_local
)
SELECT * FROM dictionary
