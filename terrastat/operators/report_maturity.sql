-- Reference SQL (DuckDB) of the national figures as known month by month: every cut-off is
-- computed on its own, from the rows loaded before it.
, cuts AS (
    SELECT source_year, month, code_type_local, k AS months_after,
           make_date(source_year, month, 1)::TIMESTAMP + to_months((k + 1)::INTEGER) AS cut
    FROM spine, generate_series(0, 24) g(k)
),
known AS (
    SELECT c.cut, t.source_year, t.id_mutation, t.row_ord, t.code_type_local, t.surface_reelle_bati, t.valeur_fonciere,
           TRY_CAST(split_part(t.date_mutation, '-', 2) AS INTEGER) AS month
    FROM (SELECT DISTINCT source_year, cut FROM cuts) c JOIN transfer_rows t
      ON t.source_year = c.source_year AND t.loaded_at::TIMESTAMP < c.cut
    WHERE t.nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement', 'Adjudication')
),
known_types AS (
    SELECT cut, source_year, id_mutation, code_type_local, count(*) AS n, sum(surface_reelle_bati) AS area
    FROM known GROUP BY ALL
),
known_sales AS (
    SELECT cut, source_year, id_mutation, coalesce(sum(area), 0.0) AS area
    FROM known_types WHERE id_mutation IS NOT NULL
    GROUP BY cut, source_year, id_mutation
    HAVING count(*) FILTER (WHERE code_type_local IS NOT NULL AND n >= 2) < 2
),
known_prices AS (
    SELECT f.cut, f.source_year, f.month, f.code_type_local, f.valeur_fonciere / nullif(s.area, 0.0) AS prix_m2
    FROM (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY cut, source_year, id_mutation ORDER BY row_ord) = 1) f
    JOIN known_sales s USING (cut, source_year, id_mutation)
),
known_stats AS (
    SELECT cut, source_year, month, code_type_local, round_even(avg(prix_m2), 0) AS moy, round_even(median(prix_m2), 0) AS med
    FROM known_prices WHERE isfinite(prix_m2) GROUP BY ALL
),
known_rows AS (
    SELECT cut, source_year, month, code_type_local, count(*) AS n FROM known GROUP BY ALL
),
all_rows AS (
    SELECT source_year, month, code_type_local, count(*) AS total FROM sale_rows GROUP BY ALL
)
SELECT source_year, month, code_type_local, months_after, coalesce(n, 0) AS nb_ventes,
       moy AS moy_prix_m2, med AS med_prix_m2, coalesce(n, 0) / total AS share_known
FROM cuts
LEFT JOIN known_rows USING (cut, source_year, month, code_type_local)
LEFT JOIN known_stats USING (cut, source_year, month, code_type_local)
LEFT JOIN all_rows USING (source_year, month, code_type_local)
