-- Reference SQL (DuckDB) of the null and blank profile per file year.
SELECT source_year, column_name,
       count(*) AS n_rows,
       count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE NOT numeric AND v IS NOT NULL AND regexp_full_match(v, '\s*')) AS n_blank
FROM (
    SELECT source_year, u.column_name, u.v, u.numeric FROM transfer_rows,
    LATERAL (VALUES
        ('id_mutation', id_mutation, false),
        ('date_mutation', date_mutation, false),
        ('nature_mutation', nature_mutation, false),
        ('valeur_fonciere', CAST(valeur_fonciere AS VARCHAR), true),
        ('code_departement', code_departement, false),
        ('code_commune', code_commune, false),
        ('id_parcelle', id_parcelle, false),
        ('code_type_local', CAST(code_type_local AS VARCHAR), true),
        ('type_local', type_local, false),
        ('surface_reelle_bati', CAST(surface_reelle_bati AS VARCHAR), true)
    ) u(column_name, v, numeric)
)
GROUP BY source_year, column_name
