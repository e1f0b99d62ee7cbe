-- Reference SQL (DuckDB) of the national statistics.
SELECT * FROM national_stats
