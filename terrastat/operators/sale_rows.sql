-- Reference SQL (DuckDB) of the sale rows.
SELECT * FROM sale_rows
