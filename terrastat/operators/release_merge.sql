-- Reference SQL (DuckDB) of the transfer rows after the re-issue.
SELECT 'current' AS origin, * FROM transfer_rows
WHERE source_year NOT IN (SELECT DISTINCT source_year FROM revised_rows)
UNION ALL
SELECT 'revised' AS origin, * FROM revised_rows
