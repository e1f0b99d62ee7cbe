-- Reference SQL (DuckDB) of the statistics below the nation.
SELECT * FROM area_stats
