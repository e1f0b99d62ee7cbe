-- Reference SQL (DuckDB) of the sale rows that no report period can hold.
SELECT row_ord, source_year, id_mutation, date_mutation,
       CASE WHEN date_mutation IS NULL OR date_mutation = '' THEN 'missing'
            WHEN TRY_CAST(split_part(date_mutation, '-', 2) AS INTEGER) IS NOT NULL THEN 'month_out_of_range'
            ELSE 'unreadable' END AS reason
FROM transfer_rows
WHERE nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement', 'Adjudication')
  AND coalesce(TRY_CAST(split_part(date_mutation, '-', 2) AS INTEGER) BETWEEN 1 AND 12, false) = false
