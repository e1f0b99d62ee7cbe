-- Reference SQL (DuckDB) of the monthly report after the re-issue.
SELECT * FROM report
