from pyspark.sql import functions as F

import corpus_pipeline
from terrastat.session import staged


def test_stages_keep_columns_and_drop_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        assert 0.8 * left < docs.count() <= left, name
        left = docs.count()
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == left
    assert tokens.where(~F.col("restored")).count() == 0


def test_near_copies_from_eighty_hundredths_on_are_dropped(spark):
    """Two changed words leave 86 of 106 shingles in common (0.81), three leave 81 of 111 (0.73)."""
    words = [f"word{i}" for i in range(100)]

    def edited(name, *places):
        return " ".join(name if i in places else w for i, w in enumerate(words))

    docs = spark.createDataFrame([(1, " ".join(words)), (2, edited("new", 30, 60)), (3, edited("other", 20, 50, 80))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]
