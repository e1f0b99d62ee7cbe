"""Prices over time, their spread, and prices that stand out, over priced sales."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions import in_report_period, period_label, round_half_even
from terrastat.operators.ranks import middle, middle_ranks, percentile, percentile_ranks, rank_values
from terrastat.operators.stats import STAT_KEY, expand_levels
from terrastat.schema import REPORTED_TYPES, SALE_KEY
from terrastat.session import staged, tasks_for

GROUP = ["source_year", "month", "code_departement", "code_type_local"]
MONTHS = range(1, 13)
TASK_SALES = 100_000  # sales that one task repeats for their levels and years


def _dealt(priced: DataFrame) -> DataFrame:
    """``priced`` in parts of a bounded number of sales, for steps that make many rows of each."""
    return priced.repartition(tasks_for(priced.sparkSession, priced.count(), TASK_SALES), *SALE_KEY)


def price_outliers(priced: DataFrame, types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Sales whose price per m² lies outside the 1st to 99th percentile of their
    department, month and type (exact percentiles, interpolated linearly)."""
    compared = priced.where(
        F.col("code_type_local").isin(list(types)) & in_report_period("month") & F.col("type_local").isNotNull() & F.col("code_departement").isNotNull()
    )
    bounds = rank_values(compared, GROUP, "prix_m2", {"n_priced": F.lit(1)}, percentile_ranks("p01", "n_priced", 1) | percentile_ranks("p99", "n_priced", 99))
    bounds = bounds.select(*GROUP, "n_priced", percentile("p01", "n_priced", 1).alias("p01_prix_m2"), percentile("p99", "n_priced", 99).alias("p99_prix_m2"))
    side = F.when(F.col("prix_m2") < F.col("p01_prix_m2"), "low").when(F.col("prix_m2") > F.col("p99_prix_m2"), "high")
    return compared.join(bounds, GROUP).withColumn("side", side).where(F.col("side").isNotNull()).select(
        "source_year", "id_mutation", "month", "code_departement", "code_commune", "code_type_local",
        "valeur_fonciere", "surface_totale_mutation", "prix_m2", "n_priced", "p01_prix_m2", "p99_prix_m2", "side",
    )


def price_ranges(priced: DataFrame) -> DataFrame:
    """Quartiles of the price per m² of every area, month and type, and the range in which
    its median lies with about 95 % confidence.

    The range rests on ranks alone: of n independent prices, the true median lies between
    ranks ``n / 2 - sqrt(n)`` and its mirror image, whatever the distribution.  Groups too
    small for such a range have null bounds.
    """
    quartiles = {"p25_prix_m2": 25, "p50_prix_m2": 50, "p75_prix_m2": 75}

    def low(n):
        return F.floor(n / 2 - F.sqrt(n))

    ranks = {"low_prix_m2": ("n_priced", low), "high_prix_m2": ("n_priced", lambda n: n + 1 - low(n))}
    for name, percent in quartiles.items():
        ranks |= percentile_ranks(name, "n_priced", percent)
    found = rank_values(expand_levels(_dealt(priced), ["prix_m2"]), STAT_KEY, "prix_m2", {"n_priced": F.lit(1)}, ranks)
    return found.select(
        period_label("source_year", "month").alias("annee_mois"),
        "echelle_geo",
        "code_geo",
        "code_type_local",
        "n_priced",
        *[percentile(name, "n_priced", percent).alias(name) for name, percent in quartiles.items()],
        "low_prix_m2",
        "high_prix_m2",
    )


def yearly_trend(priced: DataFrame, years: DataFrame) -> DataFrame:
    """Median price per m² over twelve months for every area and type, against a year earlier.

    A window ends with each month whose twelve months all lie in the file years of ``years``.
    The twelve windows that end in one calendar year share one ordering of the prices of that
    year and the year before, so a sale is placed twice, not once for each of its windows.
    """
    place = ["echelle_geo", "code_geo", "code_type_local"]
    rows = expand_levels(_dealt(priced), ["prix_m2"]).select("*", F.explode(F.array("source_year", F.col("source_year") + 1)).alias("end_year"))
    same_year = F.col("end_year") == F.col("source_year")
    inside = {f"n{m}": F.when(same_year == (F.col("month") <= m), 1).otherwise(0) for m in MONTHS}
    ranks = {name: rank for m in MONTHS for name, rank in middle_ranks(f"median{m}", f"n{m}").items()}
    # A table of file years is always small.
    ends = years.join(years.select((F.col("source_year") + 1).alias("source_year"), F.lit(True).alias("follows")), "source_year", "left").fillna(False)
    ends = F.broadcast(ends.withColumnRenamed("source_year", "end_year"))
    found = rank_values(rows.join(ends, "end_year"), [*place, "end_year", "follows"], "prix_m2", inside, ranks)
    windows = F.inline(F.array(*[F.struct(F.lit(m).alias("month"), F.col(f"n{m}").alias("n"), middle(f"median{m}").alias("median")) for m in MONTHS]))
    stats = staged(found.select(*place, "end_year", "follows", windows).where("n > 0 and (follows or month = 12)").drop("follows"), "yearly-medians")
    earlier = stats.select(*place, (F.col("end_year") + 1).alias("end_year"), "month", F.col("median").alias("before"))
    return stats.join(earlier, [*place, "end_year", "month"], "left").select(
        period_label("end_year", "month").alias("annee_mois"),
        *place,
        F.col("n").alias("n_priced"),
        round_half_even("median").alias("med_prix_m2"),
        F.when(F.col("before") != 0, F.col("median") / F.col("before")).alias("ratio_year"),
    )
