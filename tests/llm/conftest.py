import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])


@pytest.fixture(scope="session", autouse=True)
def library_on_workers():
    """Python workers import the library from the same place as the tests."""
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark(library_on_workers, request):
    import tempfile

    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="terrastat-test-checkpoints-"))
    yield session


# Small invented texts with nulls, blanks, repeated rows, other scripts and one long text.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today"),
    (2, "The  quick brown\tfox jumps over the lazy dog near the river bank today"),
    (3, "Der schnelle braune Fuchs springt über den faulen Hund"),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "漢字 and emoji 😀 <|endoftext|> it's"),
    (8, "word " * 30_000),
    (9, "The quick brown fox jumps over the lazy dog near the river bank today"),
    (10, "x" * 20_000),
    (10, "x" * 20_000),
    (None, "no id here"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with extra columns whose names the operators use themselves."""
    rows = [(i, t, "a", 1.5, "b") for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, id double, bucket string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
