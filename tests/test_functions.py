from pyspark.sql import functions as F

from terrastat import functions as TF


def test_sale_month_reads_second_field(spark):
    dates = ["2021-03-15", "15-06-2017", "2017/05/12", None, "", "2021-13-01", "2021- 7-01", "2021-05"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    got = [r[0] for r in df.select(TF.sale_month("d")).collect()]
    assert got == [3, 6, None, None, None, 13, 7, 5]


def test_date_year(spark):
    df = spark.createDataFrame([("2020-03-15",), ("15-06-2017",), ("x-1",), (None,)], "d string")
    assert [r[0] for r in df.select(TF.date_year("d")).collect()] == [2020, 15, None, None]


def test_section_code(spark):
    df = spark.createDataFrame([("01001000AA0001",), ("0100",), (None,)], "p string")
    assert [r[0] for r in df.select(TF.section_code("p")).collect()] == ["01001000AA", "0100", None]


def test_price_per_m2_nulls_zero_area_and_infinity(spark):
    rows = [(100.0, 50.0), (None, 50.0), (100.0, 0.0), (0.0, 50.0), (1e308, 1e-308), (100.0, None)]
    df = spark.createDataFrame(rows, "p double, a double")
    got = [r[0] for r in df.select(TF.price_per_m2("p", "a")).collect()]
    assert got == [2.0, None, None, 0.0, None, None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(2500.5,), (2501.5,), (2500.4,), (-0.5,)], "v double")
    assert [r[0] for r in df.select(TF.round_half_even("v")).collect()] == [2500.0, 2502.0, 2500.0, -0.0]


def test_label_slug(spark):
    labels = ["Maison", "Appartement", "Local industriel. commercial ou assimilé", "Dépendance", "Élément œuvre", "Maison individuelle"]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    assert [r[0] for r in df.select(TF.label_slug("l")).collect()] == [
        "maison",
        "appartement",
        "local",
        "dependance",
        "element",
        "maison",
    ]
    df2 = spark.createDataFrame([("Œuvre",), ("Cæsar x",)], "l string")
    assert [r[0] for r in df2.select(TF.label_slug("l")).collect()] == ["oeuvre", "caesar"]


def test_period_label(spark):
    df = spark.createDataFrame([(2021, 3), (2021, 12)], "y int, m int")
    assert [r[0] for r in df.select(TF.period_label("y", "m")).collect()] == ["2021-03", "2021-12"]


def test_is_blank(spark):
    df = spark.createDataFrame([("",), ("  ",), ("\t",), ("a",), (None,)], "t string")
    assert [r[0] for r in df.select(TF.is_blank(F.col("t"))).collect()] == [True, True, True, False, None]
