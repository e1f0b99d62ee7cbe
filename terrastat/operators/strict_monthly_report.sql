-- Reference SQL (DuckDB) of the monthly report under the strict reading.
SELECT * FROM report
