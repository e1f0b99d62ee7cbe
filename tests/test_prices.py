"""Hand-worked cases of prices over time and of their spread.  All sales are made up."""

from datetime import datetime

from terrastat.operators import maturity, prices

PRICED = (
    "source_year int, id_mutation string, month int, code_departement string, code_commune string, code_section string, "
    "code_type_local int, type_local string, valeur_fonciere double, surface_totale_mutation double, prix_m2 double"
)


def priced(spark, sales):
    """Sales of one department without a section: (file year, month, price per m²)."""
    rows = [(y, f"{y}-{i}", m, "01", None, None, 1, "Maison", p, 1.0, p) for i, (y, m, p) in enumerate(sales)]
    return spark.createDataFrame(rows, PRICED)


def test_yearly_trend(spark):
    """A window needs all its months within the file years; 2020 has none before it."""
    sales = [(2020, 3, 100.0), (2020, 12, 300.0), (2021, 2, 200.0), (2021, 12, 401.0)]
    years = spark.createDataFrame([(2020,), (2021,)], "source_year int")
    found = prices.yearly_trend(priced(spark, sales), years).where("echelle_geo = 'departement'")
    windows = {r.annee_mois: (r.n_priced, r.med_prix_m2, r.ratio_year) for r in found.collect()}
    assert sorted(windows) == ["2020-12", *(f"2021-{m:02d}" for m in range(1, 13))]
    assert windows["2020-12"] == (2, 200.0, None)
    assert windows["2021-02"] == (3, 200.0, None)
    assert windows["2021-03"] == (2, 250.0, None)
    assert windows["2021-12"] == (2, 300.0, 300.5 / 200)


def test_price_outliers(spark):
    """Of 101 prices, the 1st and 99th percentile are the second and the second last."""
    found = prices.price_outliers(priced(spark, [(2020, 1, float(p)) for p in range(100, 201)] + [(2020, 2, 5.0), (2020, 3, 7.0), (2020, 3, 7.0)]))
    assert sorted((r.prix_m2, r.side, r.n_priced, r.p01_prix_m2, r.p99_prix_m2) for r in found.collect()) == [(100.0, "low", 101, 101.0, 199.0), (200.0, "high", 101, 101.0, 199.0)]


def test_price_ranges(spark):
    """Nine values: ranks 9 / 2 - 3 = 1 and 9.  Five values: no such range."""
    sales = [(2020, 1, 10.0 * p) for p in range(1, 10)] + [(2020, 2, 10.0 * p) for p in range(1, 6)]
    found = {r.annee_mois: tuple(r)[4:] for r in prices.price_ranges(priced(spark, sales)).where("code_geo = 'all'").collect()}
    assert found == {"2020-01": (9, 30.0, 50.0, 70.0, 10.0, 90.0), "2020-02": (5, 20.0, 30.0, 40.0, None, None)}


def test_maturity_of_a_month(spark):
    """One sale arrives in two parts: its first row, another area and a second type come late."""
    kinds = {1: "Maison", 2: "Appartement"}
    rows = [
        # order, id, code, area, price, loaded
        (2, "a", 1, 50.0, 1000.0, datetime(2020, 1, 31, 23, 59)),
        (1, "a", 1, 50.0, 3000.0, datetime(2020, 3, 1)),
        (3, "b", 1, 10.0, 100.0, datetime(2020, 2, 1)),
        (4, "c", 1, 10.0, 900.0, datetime(2020, 1, 5)),
        (5, "c", 1, 10.0, 900.0, datetime(2020, 1, 5)),
        (6, "c", 2, 10.0, 900.0, datetime(2020, 1, 5)),
        (7, "c", 2, 10.0, 900.0, datetime(2020, 5, 5)),
        (8, "d", 1, 10.0, 800.0, datetime(2024, 5, 5)),
        (9, None, 1, 10.0, 800.0, datetime(2020, 1, 5)),
    ]
    schema = (
        "row_ord long, source_year int, id_mutation string, date_mutation string, nature_mutation string, valeur_fonciere double, "
        "code_departement string, code_commune string, id_parcelle string, code_type_local int, type_local string, surface_reelle_bati double, loaded_at timestamp"
    )
    table = [(n, 2020, i, "2020-01-05", "Vente", p, "01", "01001", None, c, kinds[c], a, t) for n, i, c, a, p, t in rows]
    found = maturity.report_maturity(spark.createDataFrame(table, schema), spark.createDataFrame([(2020,)], "source_year int"))
    january = {r.months_after: tuple(r)[4:] for r in found.where("month = 1 and code_type_local = 1").collect()}
    # At first a costs 20 and c 30 per m²; then b joins with 10; a then costs 30; c is excluded at last.
    assert january[0] == (4, 25.0, 25.0, 4 / 7)
    assert january[1] == (5, 20.0, 20.0, 5 / 7)
    assert january[2] == (6, 23.0, 30.0, 6 / 7)
    assert january[4] == (6, 20.0, 20.0, 6 / 7)
    assert january[24] == january[4] and len(january) == 25
    assert found.count() == 12 * 3 * 25
    assert {tuple(r)[4:] for r in found.where("month = 2").collect()} == {(0, None, None, None)}
