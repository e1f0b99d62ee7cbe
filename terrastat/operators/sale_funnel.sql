-- Reference SQL (DuckDB) of the pricing funnel per file year.
SELECT y.source_year,
       CAST(coalesce(sum(s.n_rows), 0) AS BIGINT) AS n_sale_rows,
       CAST(coalesce(sum(s.n_rows) FILTER (WHERE s.id_mutation IS NULL OR s.n_types < 2), 0) AS BIGINT) AS n_after_exclusion,
       CAST(count(s.source_year) AS BIGINT) AS n_first_rows
FROM years y LEFT JOIN summary s ON s.source_year = y.source_year
GROUP BY y.source_year
