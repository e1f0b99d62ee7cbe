"""Typical prices of small areas, steadied by the larger area around them.

A section with three sales says little about its prices, its municipality a good deal.  How much
each counts follows from two variances: that of prices within sections, and that of sections within
their municipality.  Everything is done in logarithms, so differences are shares of the price, and
sales of earlier years are first carried to one price level.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions import in_report_period
from terrastat.operators.median import median_stats
from terrastat.operators.municipalities import CODE_LENGTH
from terrastat.schema import REPORTED_TYPES
from terrastat.session import staged

TYPE, COMMUNE, SECTION = ["code_type_local"], ["commune", "code_type_local"], ["code_section", "commune", "code_type_local"]
LARGEST = 1.0  # a difference (in logarithms) that counts no more in the variances: prices typed wrong


def _medians(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    return median_stats(df, keys, value).select(*keys, F.col("n").alias(f"{name}_n"), F.col("mean").alias(f"{name}_mean"), F.col("median").alias(name))


def at_next_level(sold: DataFrame) -> DataFrame:
    """``sold`` with ``level``: the logarithm of the price, carried to the year after the last.

    The yearly levels of a type are medians of the differences to each municipality's median,
    so a year with more sales in dear places does not pass for a dear year.
    """
    placed = sold.join(_medians(sold, COMMUNE, "price", "usual"), COMMUNE).withColumn("apart", F.col("price") - F.col("usual"))
    yearly = staged(_medians(placed, [*TYPE, "source_year"], "apart", "year"), "price-levels")
    first, last = F.min_by("year", "source_year"), F.max_by("year", "source_year")
    growth = F.coalesce(F.try_divide(last - first, F.max("source_year") - F.min("source_year")), F.lit(0.0))
    shifts = yearly.join(yearly.groupBy(*TYPE).agg((last + growth).alias("next")), TYPE).select(*TYPE, "source_year", (F.col("next") - F.col("year")).alias("shift"))
    # One row for each type and file year: always a small table.
    return sold.join(F.broadcast(shifts), [*TYPE, "source_year"]).withColumn("level", F.col("price") + F.col("shift"))


def section_estimates(priced: DataFrame, latest_year: int | None, types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Per section and type, the number and median of its prices per m² before ``latest_year``,
    and an estimate of its typical price in that year.

    The more sales a section has, the less its municipality counts in the estimate.
    """
    sold = priced.where(
        F.col("code_type_local").isin(list(types)) & in_report_period("month") & (F.col("prix_m2") > 0)
        & F.col("type_local").isNotNull() & F.col("code_section").isNotNull() & (F.col("source_year") < F.lit(latest_year))
    )
    sold = sold.select("code_section", F.substring("code_section", 1, CODE_LENGTH).alias("commune"), *TYPE, "source_year", "prix_m2", F.ln("prix_m2").alias("price"))
    levels = staged(at_next_level(staged(sold, "known-sales")), "known-sales")
    sections = staged(_medians(levels, SECTION, "level", "section").join(_medians(levels, COMMUNE, "level", "around"), COMMUNE), "section-levels")

    def square(difference: F.Column) -> F.Column:
        return F.pow(F.greatest(F.least(difference, F.lit(LARGEST)), F.lit(-LARGEST)), 2)

    inside = levels.join(sections.select(*SECTION, "section_mean"), SECTION).groupBy(*TYPE).agg(F.sum(square(F.col("level") - F.col("section_mean"))).alias("inside"))
    between = sections.groupBy(*TYPE).agg(
        F.sum("section_n").alias("n"), F.count("*").alias("sections"), F.sum(F.col("section_n") * square(F.col("section_mean") - F.col("around_mean"))).alias("between")
    )
    within = F.coalesce(F.try_divide("inside", F.col("n") - F.col("sections")), F.lit(0.0))
    variances = inside.join(between, TYPE).select(*TYPE, within.alias("within"), "n", "sections", "between")
    # The means of sections differ by chance too; that part is taken off.
    variances = variances.select(*TYPE, "within", F.greatest((F.col("between") - F.col("within") * F.col("sections")) / F.col("n"), F.lit(0.0)).alias("apart"))

    own = F.coalesce(F.try_divide(F.col("section_n") * F.col("apart"), F.col("section_n") * F.col("apart") + F.col("within")), F.lit(0.0))
    medians = median_stats(levels, ["code_section", *TYPE], "prix_m2").select("code_section", *TYPE, F.col("median").alias("med_prix_m2"))
    return sections.join(F.broadcast(variances), TYPE).join(medians, ["code_section", *TYPE]).select(
        "code_section",
        *TYPE,
        F.col("section_n").alias("n_priced"),
        "med_prix_m2",
        F.exp(own * F.col("section") + (1 - own) * F.col("around")).alias("prix_m2_estime"),
    )
