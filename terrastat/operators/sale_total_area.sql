-- Reference SQL (DuckDB) of the total built area per kept sale.
SELECT source_year, id_mutation, coalesce(area, 0.0) AS surface_totale_mutation FROM summary
WHERE id_mutation IS NOT NULL AND n_types < 2
