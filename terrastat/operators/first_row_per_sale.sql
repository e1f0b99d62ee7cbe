-- Reference SQL (DuckDB) of the first row of each sale.
SELECT * FROM first_rows
