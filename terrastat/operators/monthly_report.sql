-- Reference SQL (DuckDB) of the monthly report.
SELECT * FROM report
