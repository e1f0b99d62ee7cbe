-- Reference SQL (DuckDB) of the sales dated in another year than their file.
, dated_first AS (
    SELECT source_year, TRY_CAST(split_part(date_mutation, '-', 1) AS INTEGER) AS date_year
    FROM (
        SELECT source_year, id_mutation, date_mutation,
               row_number() OVER (PARTITION BY source_year, id_mutation ORDER BY row_ord) AS rn
        FROM transfer_rows
        WHERE nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement', 'Adjudication')
          AND id_mutation IS NOT NULL
    ) WHERE rn = 1
)
SELECT source_year, date_year, count(*) AS n_sales
FROM dated_first
WHERE date_year IS NOT NULL AND date_year <> source_year
GROUP BY source_year, date_year
