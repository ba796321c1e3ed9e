"""A budget of whole passes uses every document."""

from pyspark.sql import functions as F

from aerolytics.llm import mixing


def test_rounding_loses_no_source(spark):
    words = next(n for n in range(1, 200) if n * 0.7 / 0.7 < n)
    docs = spark.createDataFrame([(1, " ".join(["word"] * words), "a")], "doc_id long, text string, source string")
    used = mixing.mixed(docs, {"site": F.col("source")}, {("a",): 0.7}).collect()
    assert [(r.row.doc_id, r.epoch) for r in used] == [(1, 0)]
