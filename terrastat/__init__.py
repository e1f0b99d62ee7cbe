"""Monthly property-price statistics from property-transfer records, on Spark.

The library turns yearly transfer files (one row per property unit or parcel of
a sale) into a monthly market report: per file year, month, area and property
type, the number of sale rows and the rounded mean and exact median price per
square metre.  Every step is a ``DataFrame -> DataFrame`` function made of Spark
built-ins, so one lazy plan covers all years and runs unchanged from a laptop to
a cluster.

Sub-packages:

* ``functions``  column expressions (month, section, price per m2, rounding, slugs)
* ``sources``    parquet tables, raw CSV text parsing, the report CSV sink
* ``operators``  sale pricing, statistics, medians, report shaping, data quality,
                 re-issue handling
* ``plans``      end-to-end jobs that write tables and reports
* ``streaming``  Structured Streaming versions of ingestion and the report
"""

from terrastat.schema import (
    REPORT_COLUMNS,
    REPORTED_TYPES,
    SALE_KINDS,
    SALE_KEY,
)

__all__ = ["REPORT_COLUMNS", "REPORTED_TYPES", "SALE_KINDS", "SALE_KEY"]
