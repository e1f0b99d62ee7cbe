"""The legacy file format and the inputs on which the legacy job stops."""

import os

import pytest
from pyspark.sql import functions as F
from test_golden import transfers

from terrastat.operators import legacy as LEG


def test_legacy_lines_use_float_format_for_columns_with_gaps(spark, workdir):
    lines = [r.line for r in LEG.write_legacy_report(spark, transfers(spark), os.path.join(workdir, "legacy")).orderBy("line_no").collect()]
    # The nation brings the last two columns: no commercial premises were priced in January.
    assert lines[0] == (
        "code_geo,nb_ventes_appartement,nb_ventes_local,nb_ventes_maison,moy_prix_m2_appartement,moy_prix_m2_maison,"
        "med_prix_m2_appartement,med_prix_m2_maison,echelle_geo,moy_prix_m2_local,med_prix_m2_local,annee_mois"
    )
    assert lines[1] == "01,4.0,0.0,6.0,,4000.0,,3000.0,departement,,,2021-01"
    assert lines[-1] == "all,0.0,0.0,0.0,,,,,nation,,,2021-12"
    assert len(lines) == 25


def test_local_figures_stay_under_their_own_label(spark, workdir):
    # One house has an invented variant label, which the year's dictionary picks as the rarer one.
    t = transfers(spark).withColumn("type_local", F.when(F.col("row_ord") == 0, "Villa").otherwise(F.col("type_local")))
    lines = [r.line.split(",") for r in LEG.write_legacy_report(spark, t, os.path.join(workdir, "legacy")).orderBy("line_no").collect()]
    january = {(r["echelle_geo"], r["code_geo"]): r for r in (dict(zip(lines[0], line)) for line in lines[1:]) if r["annee_mois"] == "2021-01"}
    local, nation = january["departement", "01"], january["nation", "all"]
    assert (local["nb_ventes_maison"], local["nb_ventes_villa"], local["moy_prix_m2_villa"]) == ("5.0", "1.0", "2000.0")
    assert (nation["nb_ventes_maison"], nation["nb_ventes_villa"]) == ("", "6.0")


def test_float_text(spark):
    df = spark.createDataFrame([(2500.0,), (1.25e16,), (1e16,), (None,)], "v double")
    assert [r.t for r in df.select(LEG.float_text(F.col("v")).alias("t")).collect()] == ["2500.0", "1.25e+16", "1e+16", None]


def test_failures_of_the_legacy_job(spark, workdir):
    t = transfers(spark)
    causes = {r.cause for r in LEG.legacy_failures(t).collect()}
    assert causes == set()
    no_date = t.withColumn("date_mutation", F.when(F.col("row_ord") == 3, None).otherwise(F.col("date_mutation")))
    assert "undated_sale_row" in {r.cause for r in LEG.legacy_failures(no_date).collect()}
    single = t.where(~F.col("id_mutation").isin("2021-2", "2021-3", "2021-4", "2021-5"))
    assert "no_repeated_pair" in {r.cause for r in LEG.legacy_failures(single).collect()}
    with pytest.raises(LEG.LegacyFormatError):
        LEG.write_legacy_report(spark, no_date, os.path.join(workdir, "x"), fail_like_legacy=True)
