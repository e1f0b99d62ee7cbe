"""Raw CSV lines: by-name reading, quarantine reasons, split files, the report file."""

import csv
import io
import os
import re

import duckdb
import pytest
from helpers import spark_rows
from pyspark.sql import functions as F
from test_golden import transfers

from terrastat.operators import report as R
from terrastat.plans import batch
from terrastat.plans import jobs as J
from terrastat.schema import CSV_COLUMNS, NULL_TOKENS, REPORT_COLUMNS
from terrastat.sources import csv_lines as C
from terrastat.sources import report_csv as RC
from terrastat.sources.tables import read_years

NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]*)?$")


def brute_force(lines):
    """Reading rules applied line by line with Python's csv module."""
    files = {}
    for fp, no, line in lines:
        files.setdefault(fp, []).append((no, line))
    typed, rejected = {}, {}
    for fp, body in files.items():
        header_line = dict(body)[1]
        header = header_line.split(",")
        year = int(re.search(r"full_([0-9]{4})", fp).group(1))
        for no, line in body:
            if no == 1:
                continue
            key = (fp, no)
            if line.strip() == "":
                rejected[key] = "blank"
                continue
            if line == header_line:
                rejected[key] = "header"
                continue
            if next(csv.reader([line + "\n", '"\n'])) != next(csv.reader([line])):  # a quote is still open
                rejected[key] = "unclosed_quote"
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(header):
                rejected[key] = "field_count"
                continue
            rec = dict(zip(header, fields))
            out, bad = {"file_path": fp, "line_no": no, "source_year": year}, False
            for name, kind in CSV_COLUMNS:
                v = rec.get(name)
                v = None if v in NULL_TOKENS else v
                if kind != "string" and v is not None:
                    if not NUMBER.match(v):
                        bad = True
                        break
                    v = float(v) if kind == "double" else int(float(v))
                out[name] = v
            if bad:
                rejected[key] = "bad_number"
            else:
                typed[key] = out
    return typed, rejected


def check_lines(spark, lines_df):
    lines = [tuple(r) for r in lines_df.select("file_path", "line_no", "line").collect()]
    typed, rejected = brute_force(lines)
    classified = C.classify_lines(lines_df)
    got_typed = {(r.file_path, r.line_no): r.asDict() for r in C.typed_rows(classified).collect()}
    got_rejected = {(r.file_path, r.line_no): r.reason for r in C.quarantined(classified).collect()}
    assert got_typed == typed
    assert got_rejected == rejected
    assert len(got_typed) + len(got_rejected) == sum(1 for _, no, _ in lines if no != 1)


def test_odd_lines_match_brute_force(spark, data_dir):
    check_lines(spark, spark.read.parquet(os.path.join(data_dir, "odd", "transfer_lines.parquet")))


def test_crafted_lines(spark):
    # Invented lines: quoted commas and quotes, null tokens, '1.0' codes, a decimal comma, bad lines.
    header = "id_mutation,valeur_fonciere,code_type_local,adresse_nom_voie,code_departement,extra"
    body = [
        'a1,100.5,1.0,"RUE ""HAUTE"", BAT A",01,x',
        "a2,NA,2,N/A,2A,",
        'a3,"303606,26",1,RUE,01,x',
        "",
        "   ",
        header,
        'a4,10,1,"RUE OUVERTE,01,x',
        "a5,10,1,RUE",
        "a6,-7.,None,RUE,<NA>,#N/A",
    ]
    rows = [("full_2019/chunk-000.csv", 1, header)] + [("full_2019/chunk-000.csv", i + 2, line) for i, line in enumerate(body)]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    check_lines(spark, df)
    typed = {r.id_mutation: r for r in C.typed_rows(C.classify_lines(df)).collect()}
    assert typed["a1"].adresse_nom_voie == 'RUE "HAUTE", BAT A' and typed["a1"].code_type_local == 1
    assert typed["a2"].valeur_fonciere is None and typed["a2"].adresse_nom_voie is None
    assert typed["a6"].valeur_fonciere == -7.0 and typed["a6"].code_departement is None
    reasons = {r.line_no: r.reason for r in C.quarantined(C.classify_lines(df)).collect()}
    assert reasons == {4: "bad_number", 5: "blank", 6: "blank", 7: "header", 8: "unclosed_quote", 9: "field_count"}


def test_schema_check(spark):
    rows = [("full_2018/chunk-000.csv", 1, "type_local,id_mutation,Date_Mutation,x"), ("full_2018/chunk-000.csv", 2, "a,b,c,d")]
    out = C.schema_check(spark.createDataFrame(rows, "file_path string, line_no long, line string")).collect()[0]
    assert out.source_year == 2018 and out.n_columns == 4 and out.ok is False
    assert out.extra_columns == ["Date_Mutation", "x"]
    assert out.missing_columns == sorted(
        ["date_mutation", "code_departement", "code_commune", "id_parcelle", "nature_mutation", "code_type_local", "valeur_fonciere", "surface_reelle_bati"]
    )


def _write_files(root, files):
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_read_csv_lines_numbers_split_files(spark, workdir):
    lines = [f"line number {i}," + "x" * (i % 7) for i in range(1, 3001)]
    _write_files(workdir, {"full_2020/chunk-000.csv": "\n".join(lines) + "\n", "full_2021/chunk-001.csv": "h\nv\n"})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = C.read_csv_lines(spark, workdir)
        assert got.rdd.getNumPartitions() > 3
        rows = {(r.file_path, r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = {("full_2020/chunk-000.csv", i): text for i, text in enumerate(lines, start=1)}
    expected.update({("full_2021/chunk-001.csv", 1): "h", ("full_2021/chunk-001.csv", 2): "v"})
    assert rows == expected


def test_ingest_job_writes_partitioned_tables_and_rejects_missing_year(spark, data_dir, workdir):
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "transfer_lines.parquet"))
    typed, quarantine = os.path.join(workdir, "typed"), os.path.join(workdir, "quarantine")
    J.ingest_csv(lines, typed, quarantine, years=[2017, 2018])
    assert sorted(p for p in os.listdir(typed) if p.startswith("source_year=")) == ["source_year=2017", "source_year=2018"]
    n_stored = spark.read.parquet(typed).count()
    assert n_stored == C.typed_rows(C.classify_lines(lines)).where(F.col("source_year").isin(2017, 2018)).count()
    J.ingest_csv(lines, typed, quarantine, years=[2017, 2018])
    assert spark.read.parquet(typed).count() == n_stored
    try:
        J.ingest_csv(lines, typed, quarantine, years=[2016])
        raise AssertionError("a missing year must fail")
    except FileNotFoundError:
        pass


def lines_of(spark, *bodies, year=2020):
    header = "id_mutation,valeur_fonciere,adresse_nom_voie"
    rows = [(f"full_{year}/a.csv", i, line) for i, line in enumerate([header, *bodies], start=1)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_every_character_of_a_quoted_field_counts(spark):
    df = lines_of(spark, '"x"y,5,r', 'a"b,5,r', 'a"b,"5,r', '"x""z"" ",5,"""q"""', '"open,5,r')
    check_lines(spark, df)
    classified = C.classify_lines(df)
    assert [r.id_mutation for r in C.typed_rows(classified).orderBy("line_no").collect()] == ["xy", 'a"b', 'x"z" ']
    assert {r.line_no: r.reason for r in C.quarantined(classified).collect()} == {4: "unclosed_quote", 6: "unclosed_quote"}


def test_ingesting_a_year_again_replaces_all_its_rows(spark, workdir):
    typed, quarantine = f"{workdir}/typed", f"{workdir}/quarantine"

    def ids():
        good = read_years(spark, typed, "source_year int, id_mutation string")
        bad = read_years(spark, quarantine, "source_year int, line string")
        return sorted(map(tuple, good.collect())), sorted(map(tuple, bad.collect()))

    J.ingest_csv(lines_of(spark, "other,1,r", year=2019), typed, quarantine)
    J.ingest_csv(lines_of(spark, "a,1,r", "b,x,r"), typed, quarantine)
    assert ids() == ([(2019, "other"), (2020, "a")], [(2020, "b,x,r")])
    J.ingest_csv(lines_of(spark, "a,1,r", "b,2,r"), typed, quarantine)
    assert ids() == ([(2019, "other"), (2020, "a"), (2020, "b")], [])
    J.ingest_csv(lines_of(spark, "a,y,r"), typed, quarantine)
    assert ids() == ([(2019, "other")], [(2020, "a,y,r")])


def test_nothing_accepted_or_undated_gives_empty_tables(spark, workdir):
    spark_tables = f"{workdir}/tables"
    lines_of(spark, "a,y,r").write.parquet(f"{spark_tables}/transfer_lines.parquet")
    transfers(spark).write.parquet(f"{spark_tables}/transfer_rows.parquet")
    assert batch.ingest_csv_lines(spark, spark_tables).collect() == []
    assert batch.report_from_csv_lines(spark, spark_tables).count() == 0
    assert batch.undated_sale_rows(spark, spark_tables).collect() == []
    transfers(spark).limit(0).write.mode("overwrite").parquet(f"{workdir}/none/transfer_rows.parquet")
    assert batch.undated_sale_rows(spark, f"{workdir}/none").collect() == []


def test_report_from_files_with_their_own_columns(spark, workdir):
    names = [c for c in transfers(spark).columns if c not in ("row_ord", "source_year")]
    for year, order in ((2020, names), (2021, names[::-1])):
        rows = [[("" if r[c] is None else str(r[c])) for c in order] for r in transfers(spark).orderBy("row_ord").collect()]
        text = io.StringIO()
        csv.writer(text, lineterminator="\n").writerows([order, *rows])
        _write_files(workdir, {f"files/full_{year}/x.csv": text.getvalue()})
    report = batch.report_from_csv_files(spark, f"{workdir}/files", f"{workdir}/out")
    assert report.count() == 2 * R.monthly_report(transfers(spark)).count()
    one = batch.report_from_csv_files(spark, f"{workdir}/files", f"{workdir}/one", years=[2021])
    assert spark_rows(one) == spark_rows(R.monthly_report(transfers(spark)))
    assert len([f for f in os.listdir(f"{workdir}/one/csv") if f.endswith(".csv")]) == 1
    with pytest.raises(FileNotFoundError):
        batch.report_from_csv_files(spark, f"{workdir}/files", f"{workdir}/two", years=[2018])


def test_very_large_report_values(spark):
    values = [9.3e18, 1.5e40, 1e300, 12000000.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(RC.whole_number(F.col("v")).alias("t"))
    got = [r.t for r in df.collect()]
    assert [None if t is None else float(t) for t in got] == values
    assert all(t is None or t.isdigit() for t in got)


def test_report_csv_round_trip(spark, workdir):
    data = [
        ("2A", None, 0, 3, None, None, 12000000.0, None, None, 1500.0, "departement", "2021-03"),
        ("all", 0, 0, 3, None, None, 1500.0, None, None, 1500.0, "nation", "2021-03"),
        ("01", 4, 0, 6, 2500.0, None, 4000.0, 2500.0, None, 3000.0, "departement", "2021-01"),
        ("a,b", 1, None, None, 2.0, None, None, 2.0, None, None, "section", "2021-01"),
    ]
    schema = ", ".join(f"{c} {'string' if c in ('code_geo', 'echelle_geo', 'annee_mois') else ('long' if c.startswith('nb_') else 'double')}" for c in REPORT_COLUMNS)
    report = spark.createDataFrame(data, schema)
    folder = os.path.join(workdir, "out", "report")
    lines = [tuple(r) for r in J.write_report_csv(spark, report, folder).orderBy("line_no").collect()]
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0]), encoding="utf-8") as fh:
        text = fh.read()
    assert [line for _, line in lines] == text.rstrip("\n").split("\n")
    assert [n for n, _ in lines] == [1, 2, 3, 4, 5]
    assert lines[0][1] == ",".join(REPORT_COLUMNS)
    assert lines[1][1] == "01,4,0,6,2500,,4000,2500,,3000,departement,2021-01"
    assert lines[2][1] == '"a,b",1,,,2,,,2,,,section,2021-01'
    assert lines[3][1] == "2A,,0,3,,,12000000,,,1500,departement,2021-03"
    assert lines[4][1] == "all,0,0,3,,,1500,,,1500,nation,2021-03"
    con = duckdb.connect()
    back = con.execute(f"SELECT * FROM read_csv('{folder}/*.csv', header=true, all_varchar=true)").fetchall()
    assert len(back) == 4
