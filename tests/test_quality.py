"""Hand-worked cases of the data quality views, over rows made up for the tests."""

from helpers import spark_rows
from pyspark.sql import functions as F

from terrastat.operators import quality as Q
from terrastat.operators import report as R
from terrastat.operators import sales as S
from terrastat.schema import REPORT_COLUMNS, REPORT_SCHEMA

COLUMNS = (
    "row_ord long, source_year int, id_mutation string, date_mutation string, nature_mutation string, valeur_fonciere double, "
    "code_departement string, code_commune string, id_parcelle string, code_type_local int, type_local string, surface_reelle_bati double"
)


def rows(spark, *changes):
    """Sales of one house each, with the given changes to a plain row."""
    plain = dict(source_year=2020, id_mutation="s", date_mutation="2020-05-01", nature_mutation="Vente", valeur_fonciere=1.0, code_departement="01",
                 code_commune="01001", id_parcelle="01001000AA0001", code_type_local=1, type_local="Maison", surface_reelle_bati=10.0)
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    filled = [{**plain, "row_ord": i, **change} for i, change in enumerate(changes)]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in filled], COLUMNS)


def test_geo_code_mismatches(spark):
    t = rows(spark, {}, {"code_departement": "02"}, {"id_parcelle": "01002000AA0001"}, {"id_parcelle": None}, {"code_departement": "2", "id_parcelle": "x"})
    assert [(r.row_ord, r.mismatch) for r in Q.geo_code_mismatches(t).orderBy("row_ord", "mismatch").collect()] == [
        (1, "commune"), (2, "parcelle"), (4, "commune"), (4, "parcelle"),
    ]


def test_column_profile(spark):
    t = rows(spark, {}, {"id_mutation": None}, {"type_local": " "}, {"type_local": ""}, {"source_year": 2021, "valeur_fonciere": None})
    got = {(r.source_year, r.column_name): (r.n_rows, r.n_null, r.n_blank) for r in Q.column_profile(t).collect()}
    assert got[2020, "id_mutation"] == (4, 1, 0)
    assert got[2020, "type_local"] == (4, 0, 2)
    assert got[2021, "valeur_fonciere"] == (1, 1, 0)
    assert len(got) == 20


def test_repeated_sale_rows(spark):
    t = rows(spark, {}, {"id_mutation": "t"}, {}, {"id_mutation": "t", "valeur_fonciere": None}, {"id_mutation": "t", "valeur_fonciere": None}, {})
    assert spark_rows(Q.repeated_rows(t)) == [(2020, "s", 0, 3), (2020, "t", 3, 2)]


def test_off_year_sales(spark):
    t = rows(
        spark,
        {"date_mutation": "2019-12-31"},
        {"id_mutation": "a", "date_mutation": "2020-01-01"},
        {"id_mutation": "a", "date_mutation": "2019-01-01"},  # not its first row
        {"id_mutation": "b", "date_mutation": "2019-02-01"},
        {"id_mutation": "c", "date_mutation": None},
        {"id_mutation": None, "date_mutation": "2019-02-01"},
    )
    assert spark_rows(Q.off_year_sales(S.sale_rows(t, extra=["date_mutation"]))) == [(2020, 2019, 2)]


def test_section_nesting_and_municipalities(spark):
    t = rows(spark, {}, {"id_parcelle": None}, {"id_parcelle": "01009000AA0001"}, {"code_commune": "01002"})
    assert spark_rows(Q.section_nesting(S.sale_rows(t))) == [(2020, "01001", 3, 1, 1, round(1 / 3, 6)), (2020, "01002", 1, 0, 1, 1.0)]
    named = t.withColumns({
        "nom_commune": F.when(F.col("row_ord") == 0, "Old").otherwise("New"),
        "ancien_nom_commune": F.when(F.col("row_ord") == 2, "Older"),
        "code_postal": F.lit(None).cast("string"),
    })
    assert spark_rows(Q.municipality_directory(named))[0] == ("01001", "New", "01", ("Old", "Older"), ("01009",), ())


def test_report_long(spark):
    wide = spark.createDataFrame([("01", 2, None, 5, 10.0, None, 30.0, 11.0, None, 31.0, "departement", "2020-01")], REPORT_SCHEMA)
    assert wide.columns == list(REPORT_COLUMNS)
    got = {r.code_type_local: (r.type_slug, r.nb_ventes, r.moy_prix_m2, r.med_prix_m2) for r in R.report_long(wide).collect()}
    assert got == {1: ("maison", 5, 30.0, 31.0), 2: ("appartement", 2, 10.0, 11.0), 4: ("local", None, None, None)}
