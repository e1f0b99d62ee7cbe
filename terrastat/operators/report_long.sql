-- Reference SQL (DuckDB) of the report in long form.
SELECT annee_mois, echelle_geo, code_geo, 1 AS code_type_local, 'maison' AS type_slug,
       nb_ventes_maison AS nb_ventes, moy_prix_m2_maison AS moy_prix_m2, med_prix_m2_maison AS med_prix_m2
FROM report
UNION ALL
SELECT annee_mois, echelle_geo, code_geo, 2, 'appartement',
       nb_ventes_appartement, moy_prix_m2_appartement, med_prix_m2_appartement
FROM report
UNION ALL
SELECT annee_mois, echelle_geo, code_geo, 4, 'local',
       nb_ventes_local, moy_prix_m2_local, med_prix_m2_local
FROM report
