-- Reference SQL (DuckDB): statistics per level key over the priced sales named
-- {priced}; follows the CTEs of sale_chain.sql.
priced_levels AS (
    SELECT 'departement' AS echelle_geo, code_departement AS code_geo, * FROM {priced}
    UNION ALL SELECT 'commune', code_commune, * FROM {priced}
    UNION ALL SELECT 'section', code_section, * FROM {priced}
),
local_prices AS (
    SELECT echelle_geo, code_geo, source_year, month, code_type_local,
           round_even(avg(prix_m2), 0) AS moy_prix_m2,
           round_even(median(prix_m2), 0) AS med_prix_m2,
           count(*) AS n_priced
    FROM priced_levels
    WHERE code_geo IS NOT NULL AND type_local IS NOT NULL
      AND code_type_local IN (1, 2, 4) AND month BETWEEN 1 AND 12
    GROUP BY echelle_geo, code_geo, source_year, month, code_type_local
),
local_counts AS (
    SELECT echelle_geo, code_geo, source_year, month, code_type_local,
           count(valeur_fonciere) AS nb_ventes
    FROM counted_local
    GROUP BY echelle_geo, code_geo, source_year, month, code_type_local
),
area_stats AS (
    SELECT c.echelle_geo, c.source_year, c.month, c.code_geo, c.code_type_local,
           c.nb_ventes, p.moy_prix_m2, p.med_prix_m2
    FROM local_counts c LEFT JOIN local_prices p
      USING (echelle_geo, code_geo, source_year, month, code_type_local)
),
national_counts AS (
    SELECT source_year, month, code_type_local, count(*) AS nb_ventes
    FROM sale_rows
    WHERE code_type_local IN (1, 2, 4) AND month BETWEEN 1 AND 12
    GROUP BY source_year, month, code_type_local
),
national_prices AS (
    SELECT source_year, month, code_type_local,
           round_even(avg(prix_m2), 0) AS moy_prix_m2,
           round_even(median(prix_m2), 0) AS med_prix_m2
    FROM {priced}
    WHERE code_type_local IN (1, 2, 4) AND month BETWEEN 1 AND 12
    GROUP BY source_year, month, code_type_local
),
national_stats AS (
    SELECT s.source_year, s.month, s.code_type_local,
           CAST(coalesce(c.nb_ventes, 0) AS BIGINT) AS nb_ventes,
           p.moy_prix_m2, p.med_prix_m2
    FROM spine s
    LEFT JOIN national_counts c USING (source_year, month, code_type_local)
    LEFT JOIN national_prices p USING (source_year, month, code_type_local)
),
all_stats AS (
    SELECT echelle_geo, code_geo, source_year, month, code_type_local,
           nb_ventes, moy_prix_m2, med_prix_m2
    FROM area_stats
    UNION ALL
    SELECT 'nation', 'all', source_year, month, code_type_local,
           nb_ventes, moy_prix_m2, med_prix_m2
    FROM national_stats
),
report AS (
    SELECT code_geo,
           max(nb_ventes) FILTER (WHERE code_type_local = 2) AS nb_ventes_appartement,
           max(nb_ventes) FILTER (WHERE code_type_local = 4) AS nb_ventes_local,
           max(nb_ventes) FILTER (WHERE code_type_local = 1) AS nb_ventes_maison,
           max(moy_prix_m2) FILTER (WHERE code_type_local = 2) AS moy_prix_m2_appartement,
           max(moy_prix_m2) FILTER (WHERE code_type_local = 4) AS moy_prix_m2_local,
           max(moy_prix_m2) FILTER (WHERE code_type_local = 1) AS moy_prix_m2_maison,
           max(med_prix_m2) FILTER (WHERE code_type_local = 2) AS med_prix_m2_appartement,
           max(med_prix_m2) FILTER (WHERE code_type_local = 4) AS med_prix_m2_local,
           max(med_prix_m2) FILTER (WHERE code_type_local = 1) AS med_prix_m2_maison,
           echelle_geo,
           printf('%04d-%02d', source_year, month) AS annee_mois
    FROM all_stats
    GROUP BY echelle_geo, code_geo, source_year, month
    HAVING echelle_geo = 'nation' OR count(moy_prix_m2) > 0
)
