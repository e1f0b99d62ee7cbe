"""Streams give the batch results, also across a stop and restart."""

import os

from helpers import spark_rows
from pyspark.sql import functions as F

from terrastat.operators import report as R
from terrastat.operators import sales as S
from terrastat.schema import TRANSFER_SCHEMA
from terrastat.sources import csv_lines as C
from terrastat.sources.tables import read_table
from terrastat.streaming import csv_ingest, priced_sales, report
from terrastat.streaming.runs import RunStore


def _land(root, lines_by_file):
    for rel, lines in lines_by_file.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")


def test_csv_ingest_stream_restarts_without_loss_or_duplicates(spark, data_dir, workdir):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "transfer_lines")
    by_file = {}
    for r in lines.orderBy("file_path", "line_no").collect():
        by_file.setdefault(r.file_path, []).append(r.line)
    files = sorted(by_file)
    landing, typed, quarantine, ckpt = (os.path.join(workdir, p) for p in ("landing", "typed", "quarantine", "ckpt"))
    _land(landing, {f: by_file[f] for f in files[:3]})
    csv_ingest.start_csv_ingest(spark, landing, typed, quarantine, ckpt, max_files_per_trigger=2, available_now=True).awaitTermination()
    # Restart with the same checkpoint after more files have landed.
    _land(landing, {f: by_file[f] for f in files[3:]})
    csv_ingest.start_csv_ingest(spark, landing, typed, quarantine, ckpt, max_files_per_trigger=2, available_now=True).awaitTermination()
    classified = C.classify_lines(lines)
    assert spark_rows(csv_ingest.read_ingested(spark, typed)) == spark_rows(C.typed_rows(classified))
    assert spark_rows(csv_ingest.read_quarantine(spark, quarantine)) == spark_rows(C.quarantined(classified))


def test_report_stream_with_late_rows_equals_batch_report(spark, data_dir, workdir):
    transfers = read_table(spark, os.path.join(data_dir, "sf0.001"), "transfer_rows")
    landing, store, ckpt = (os.path.join(workdir, p) for p in ("landing", "store", "ckpt"))
    cut = transfers.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    for half in (transfers.where(F.col("loaded_at") <= cut), transfers.where(F.col("loaded_at") > cut)):
        half.repartitionByRange(3, "loaded_at").write.mode("append").parquet(landing)
        stream = report.transfer_stream(spark, landing, TRANSFER_SCHEMA, max_files_per_trigger=2)
        report.start_report_stream(stream, store, ckpt, available_now=True).awaitTermination()
    assert spark_rows(report.read_report(spark, store)) == spark_rows(R.monthly_report(transfers))


def test_runs_are_merged_and_survive_crashes(spark, workdir):
    """Each batch adds 1 to a key.  Some merges are lost before their marker, some batches run twice."""

    def store(merge):
        return RunStore(spark, f"{workdir}/runs", "k int, n long, part int", ["part"], merge, width=2)

    def add_up(rows):
        return rows.groupBy("k", "part").agg(F.sum("n").alias("n"))

    def crash(rows):
        raise RuntimeError("made up: the job dies while it merges")

    assert store(add_up).last() == -1 and store(add_up).read().count() == 0
    for batch_id in range(8):
        rows = spark.createDataFrame([(batch_id % 3, 1, 0), (7, 1, 1)], "k int, n long, part int")
        if batch_id in (1, 5):
            try:
                store(crash).add(rows, batch_id)
            except RuntimeError:
                assert add_up(store(add_up).read()).where("k = 7").first().n == batch_id + 1
        store(add_up).add(rows if batch_id != 6 else rows.limit(0), batch_id)
        if batch_id == 3:
            store(add_up).add(rows, batch_id)
        runs = store(add_up)
        assert runs.last() == batch_id
        assert len(runs._cover(0, batch_id)) == bin(batch_id + 1).count("1")
        assert {r.k: r.n for r in add_up(runs.read()).collect()}[7] == batch_id + 1 - (batch_id >= 6)
    assert {r.k: r.n for r in runs.read().collect()} == {0: 2, 1: 3, 2: 2, 7: 7}
    assert {r.k: r.n for r in add_up(runs.read(2)).collect()} == {0: 1, 1: 1, 2: 1, 7: 3}


def test_sales_whose_rows_arrive_apart(spark, data_dir, workdir):
    """The stream ends at the batch result, whatever the cuts, and revises and withdraws sales."""
    rows = read_table(spark, os.path.join(data_dir, "odd"), "register_rows").where("source_year = 2020")
    expected = spark_rows(S.priced_sales(S.sale_rows(rows)))
    for cuts in (1, 3):
        parts = rows.withColumn("turn", F.pmod(F.xxhash64("row_ord"), F.lit(cuts)))
        for batch_id in range(cuts):
            priced_sales.price_batch(parts.where(F.col("turn") == batch_id).drop("turn"), batch_id, f"{workdir}/{cuts}")
        assert spark_rows(priced_sales.read_priced_sales(spark, f"{workdir}/{cuts}")) == expected
    changes = priced_sales.sale_changes(spark, f"{workdir}/3", 2)
    before = priced_sales.read_priced_sales(spark, f"{workdir}/3", 1).select("id_mutation")
    assert changes.where("prix_m2 is null").join(before, "id_mutation").count() > 0
    assert changes.where("prix_m2 is not null").join(before, "id_mutation").count() > 0
