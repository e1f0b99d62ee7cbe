"""Column names, defaults and schemas shared by the whole library.

The French column names of the public transfer files are the data contract and
are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Kinds of transfer that count as sales, compared exactly.
SALE_KINDS = ("Vente", "Vente en l'état futur d'achèvement", "Adjudication")

# Property type codes that the report covers, with the column suffix of each:
# 1 house, 2 flat, 4 commercial premises (3, outbuildings, is never reported).
REPORTED_TYPES = (1, 2, 4)
TYPE_SLUGS = {1: "maison", 2: "appartement", 4: "local"}

# A sale is identified by its file year and its id; the same id in two file
# years is two unrelated sales.
SALE_KEY = ("source_year", "id_mutation")

# Geographic levels below the nation: report name and the column holding the code.
GEO_LEVELS = (
    ("departement", "code_departement"),
    ("commune", "code_commune"),
    ("section", "code_section"),
)
NATION = ("nation", "all")

# Report order of the levels.
LEVEL_RANK = {"departement": 0, "commune": 1, "section": 2, "nation": 3}

# Minimum number of rows that a property type must have in a sale for it to
# count towards the multi-type exclusion (the default reading).
MULTITYPE_MIN_ROWS = 2

# The ten input columns the report uses.
USED_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "code_departement",
    "code_commune",
    "id_parcelle",
    "code_type_local",
    "type_local",
    "surface_reelle_bati",
)
NUMERIC_USED_COLUMNS = ("valeur_fonciere", "code_type_local", "surface_reelle_bati")

# Columns of a typed transfer row read from raw CSV text, in output order.
CSV_COLUMNS = (
    ("id_mutation", "string"),
    ("date_mutation", "string"),
    ("nature_mutation", "string"),
    ("valeur_fonciere", "double"),
    ("adresse_nom_voie", "string"),
    ("code_postal", "string"),
    ("code_commune", "string"),
    ("nom_commune", "string"),
    ("code_departement", "string"),
    ("ancien_nom_commune", "string"),
    ("id_parcelle", "string"),
    ("code_type_local", "int"),
    ("type_local", "string"),
    ("surface_reelle_bati", "double"),
    ("nombre_pieces_principales", "int"),
    ("code_nature_culture_speciale", "string"),
    ("nature_culture_speciale", "string"),
    ("surface_terrain", "double"),
)
CSV_NUMBER_COLUMNS = tuple(name for name, kind in CSV_COLUMNS if kind != "string")

# Columns a raw file's header must carry for the report.
REQUIRED_CSV_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "code_departement",
    "code_commune",
    "id_parcelle",
    "nature_mutation",
    "code_type_local",
    "type_local",
    "valeur_fonciere",
    "surface_reelle_bati",
)

# Field texts read as a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>")

# Columns of the stored transfer tables.
TRANSFER_SCHEMA = T.StructType(
    [
        T.StructField("row_ord", T.LongType()),
        T.StructField("source_year", T.IntegerType()),
        T.StructField("id_mutation", T.StringType()),
        T.StructField("date_mutation", T.StringType()),
        T.StructField("nature_mutation", T.StringType()),
        T.StructField("valeur_fonciere", T.DoubleType()),
        T.StructField("code_postal", T.StringType()),
        T.StructField("code_commune", T.StringType()),
        T.StructField("nom_commune", T.StringType()),
        T.StructField("code_departement", T.StringType()),
        T.StructField("ancien_nom_commune", T.StringType()),
        T.StructField("id_parcelle", T.StringType()),
        T.StructField("code_type_local", T.IntegerType()),
        T.StructField("type_local", T.StringType()),
        T.StructField("surface_reelle_bati", T.DoubleType()),
        T.StructField("nombre_pieces_principales", T.IntegerType()),
        T.StructField("code_nature_culture_speciale", T.StringType()),
        T.StructField("nature_culture_speciale", T.StringType()),
        T.StructField("surface_terrain", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The wide report, in file order.
STAT_PREFIXES = ("nb_ventes_", "moy_prix_m2_", "med_prix_m2_")
REPORT_SLUG_ORDER = ("appartement", "local", "maison")
REPORT_COLUMNS = (
    ("code_geo",)
    + tuple(prefix + slug for prefix in STAT_PREFIXES for slug in REPORT_SLUG_ORDER)
    + ("echelle_geo", "annee_mois")
)
STAT_COLUMNS = tuple(c for c in REPORT_COLUMNS if c.startswith(STAT_PREFIXES))
REPORT_KEY = ("annee_mois", "echelle_geo", "code_geo")
REPORT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType() if name in ("code_geo", "echelle_geo", "annee_mois") else (T.LongType() if name.startswith("nb_") else T.DoubleType()))
        for name in REPORT_COLUMNS
    ]
)
