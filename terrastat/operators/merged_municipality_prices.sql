-- Reference SQL (DuckDB) of the yearly prices of municipalities as they stand today.
, steps AS (
    SELECT m.code, m.last.code_commune AS now
    FROM (
        SELECT substr(id_parcelle, 1, 5) AS code, max(struct_pack(y := source_year, o := row_ord, code_commune := code_commune)) AS last
        FROM transfer_rows WHERE length(id_parcelle) >= 5 AND substr(id_parcelle, 1, 5) <> code_commune GROUP BY 1
    ) m LEFT JOIN (
        SELECT code_commune AS code, max(struct_pack(y := source_year, o := row_ord)) AS used FROM transfer_rows GROUP BY 1
    ) u ON u.code = m.code
    WHERE u.used IS NULL OR struct_pack(y := m.last.y, o := m.last.o) > u.used
),
chains AS (
    SELECT s0.code, coalesce(s5.now, s4.now, s3.now, s2.now, s1.now, s0.now) AS now
    FROM steps s0
    LEFT JOIN steps s1 ON s1.code = s0.now
    LEFT JOIN steps s2 ON s2.code = s1.now
    LEFT JOIN steps s3 ON s3.code = s2.now
    LEFT JOIN steps s4 ON s4.code = s3.now
    LEFT JOIN steps s5 ON s5.code = s4.now
)
SELECT coalesce(c.now, p.code_commune) AS code_commune, source_year, code_type_local, count(*) AS n_priced,
       round_even(median(prix_m2), 0) AS med_prix_m2, list_sort(list(DISTINCT p.code_commune)) AS codes
FROM {priced} p LEFT JOIN chains c ON c.code = p.code_commune
WHERE code_type_local IN (1, 2, 4) AND month BETWEEN 1 AND 12 AND type_local IS NOT NULL
GROUP BY 1, 2, 3
