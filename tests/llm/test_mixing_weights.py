"""How close a mix comes to its weights when single documents are large beside the budgets."""

import random

from pyspark.sql import functions as F

from aerolytics.llm import mixing


def test_long_documents_do_not_pull_a_domain_below_its_weight(spark):
    # Made-up documents: 100 sources of ten documents each, half of them in either domain.
    pick = random.Random(2)
    rows = [(i, "word " * pick.randint(20, 200), f"s{i % 100}", "ab"[i % 2]) for i in range(1000)]
    docs = spark.createDataFrame([*rows, *[(None, "word " * 50 + str(i), "s0", "a") for i in range(20)]],
                                 "doc_id long, text string, source string, domain string")
    levels = {"top": F.col("domain"), "site": F.col("source")}
    used = mixing.mixed(docs, levels, {("a",): 1.0, ("b",): 3.0}, budget_share=0.5).groupBy("top").agg(F.sum("tokens"))
    tokens = dict(tuple(r) for r in used.collect())
    assert 2.8 < tokens["b"] / tokens["a"] < 3.2
