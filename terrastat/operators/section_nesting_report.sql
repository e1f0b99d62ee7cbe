-- Reference SQL (DuckDB) of the sale rows whose section has another municipality's code.
SELECT source_year, code_commune, count(*) AS n_rows,
       count(*) FILTER (WHERE code_section IS NULL) AS n_no_section,
       count(*) FILTER (WHERE NOT starts_with(code_section, code_commune)) AS n_foreign,
       count(*) FILTER (WHERE NOT starts_with(code_section, code_commune)) / count(*) AS share_foreign
FROM sale_rows GROUP BY source_year, code_commune
