-- Reference SQL (DuckDB) of the priced sales.
SELECT * FROM priced
