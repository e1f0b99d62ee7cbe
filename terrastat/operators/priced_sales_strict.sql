-- Reference SQL (DuckDB) of the priced sales under the strict reading.
SELECT * FROM priced_strict
