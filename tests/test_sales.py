"""Pricing rules on small invented sales."""

from pyspark.sql import functions as F

from terrastat.operators import quality as Q
from terrastat.operators import report as R
from terrastat.operators import sales as S

SCHEMA = (
    "row_ord long, source_year int, id_mutation string, date_mutation string, nature_mutation string, "
    "valeur_fonciere double, code_departement string, code_commune string, id_parcelle string, "
    "code_type_local int, type_local string, surface_reelle_bati double"
)


def rows(spark, data):
    full = []
    for i, (year, sid, code, price, area, *rest) in enumerate(data):
        label = {1: "Maison", 2: "Appartement", 3: "Dépendance", 4: "Local"}.get(code)
        if rest:
            label = rest[0]
        full.append((i, year, sid, f"{year}-05-02", "Vente", price, "01", "01001", "01001000AA0001", code, label, area))
    return spark.createDataFrame(full, SCHEMA)


def priced_ids(df, strict=False):
    return {(r.source_year, r.id_mutation): r.prix_m2 for r in S.priced_sales(S.sale_rows(df), strict=strict).collect()}


def test_two_houses_and_one_flat_kept_by_default_excluded_in_strict_mode(spark):
    df = rows(spark, [(2020, "s", 1, 300000.0, 50.0), (2020, "s", 1, 300000.0, 50.0), (2020, "s", 2, 300000.0, 50.0)])
    assert priced_ids(df) == {(2020, "s"): 2000.0}
    assert priced_ids(df, strict=True) == {}


def test_two_types_with_two_rows_each_excluded(spark):
    df = rows(spark, [(2020, "s", 2, 1.0, 1.0), (2020, "s", 2, 1.0, 1.0), (2020, "s", 3, 1.0, None), (2020, "s", 3, 1.0, None), (2020, "s", 1, 1.0, 1.0)])
    summary = S.sale_summary(S.sale_rows(df))
    assert [(r.id_mutation, r.n_types) for r in S.multitype_sales(summary).collect()] == [("s", 2)]
    assert priced_ids(df) == {}


def test_id_reused_across_years_is_two_sales(spark):
    df = rows(spark, [(2020, "s", 1, 100000.0, 100.0), (2021, "s", 2, 300000.0, 100.0)])
    assert priced_ids(df) == {(2020, "s"): 1000.0, (2021, "s"): 3000.0}


def test_zero_price_kept_and_zero_area_dropped(spark):
    df = rows(spark, [(2020, "a", 1, 0.0, 50.0), (2020, "b", 1, 100.0, 0.0), (2020, "c", 1, None, 50.0), (2020, "d", 1, 10.0, None)])
    assert priced_ids(df) == {(2020, "a"): 0.0}
    status = {r.id_mutation: r.status for r in S.pricing_status(S.sale_summary(S.sale_rows(df)), (1, 2, 4)).collect()}
    assert status == {"a": "reported", "b": "no_area", "c": "no_price", "d": "no_area"}


def test_first_row_is_taken_whole(spark):
    # The first row has no price and is an outbuilding; later rows are not used to fill it.
    df = rows(spark, [(2020, "s", 3, None, None), (2020, "s", 1, 100000.0, 100.0)])
    first = S.first_rows(S.sale_summary(S.sale_rows(df))).collect()
    assert [(r.code_type_local, r.valeur_fonciere) for r in first] == [(3, None)]
    assert priced_ids(df) == {}


def test_label_conflict_picks_least_frequent_label(spark):
    df = rows(spark, [(2020, f"s{i}", 1, 1.0, 1.0, "Maison") for i in range(3)] + [(2020, "v", 1, 1.0, 1.0, "Villa")])
    d = Q.type_dictionary(df).collect()
    assert [(r.code_type_local, r.type_local, r.n_labels, r.n_rows) for r in d] == [(1, "Villa", 2, 1)]
    conflicts = sorted((r.type_local, r.n_rows) for r in Q.type_label_conflicts(df).collect())
    assert conflicts == [("Maison", 3), ("Villa", 1)]


def test_no_repeated_pair_and_missing_type_do_not_fail(spark):
    df = rows(spark, [(2020, "a", 1, 100.0, 1.0), (2020, "b", 2, 100.0, 1.0)])
    report = R.monthly_report(df)
    national = report.where(F.col("echelle_geo") == "nation").collect()
    assert len(national) == 12
    may = [r for r in national if r.annee_mois == "2020-05"][0]
    assert (may.nb_ventes_local, may.moy_prix_m2_local, may.nb_ventes_maison) == (0, None, 1)


def test_null_date_does_not_fail_and_is_quarantined(spark):
    df = rows(spark, [(2020, "a", 1, 100.0, 1.0)]).withColumn("date_mutation", F.lit(None).cast("string"))
    assert R.monthly_report(df).where(F.col("echelle_geo") != "nation").count() == 0
    undated = Q.undated_sale_rows(S.sale_rows(df, extra=["date_mutation"])).collect()
    assert [(r.id_mutation, r.reason) for r in undated] == [("a", "missing")]


def test_repartitioning_changes_nothing(spark, data_dir):
    import os

    from terrastat.sources.tables import read_table

    t = read_table(spark, os.path.join(data_dir, "sf0.001"), "transfer_rows")
    a = R.monthly_report(t)
    b = R.monthly_report(t.repartition(7, "code_commune"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
