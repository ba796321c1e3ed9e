"""Wildcards and merged branches in the tree of URL templates. All URLs and labels are made up."""

from pyspark.sql import functions as F

from aerolytics.llm.urls import judged_urls, template_purity

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def test_names_of_a_varied_folder_are_wildcards(spark):
    # Most pages of the folder are known to be bad; their names hold no digits.
    pages = [("x.org", ["offers", c * 3], 1 if i < 16 else None) for i, c in enumerate(LETTERS)]
    pages += [("x.org", ["about", c], 0) for c in "abc"] * 4
    got = {tuple(r.template): r.badness for r in template_purity(
        spark.createDataFrame(pages, "host string, template array<string>, bad int")).collect()}
    assert all(got["offers", c * 3] > 0.5 for c in LETTERS)
    assert all(got["about", c] < 0.5 for c in "abc")


def test_branches_that_labels_do_not_tell_apart_share_their_purity(spark):
    # One bad page says little about "c"; together with "a" and "b" it is as bad as they are.
    pages = [("x.org", ["a"], 1)] * 9 + [("x.org", ["b"], 1)] * 8 + [("x.org", ["c"], 1)] + [("x.org", ["d"], 0)] * 30
    got = {r.template[0]: r.badness for r in template_purity(
        spark.createDataFrame(pages, "host string, template array<string>, bad int")).collect()}
    assert got["a"] == got["b"] == got["c"] > 0.5 > got["d"]


def test_every_url_gets_one_verdict(spark):
    urls = [None, "", "no address", "https://", "https://x.org", "https://x.org//", *[f"https://x.org/{c}/{c}" for c in LETTERS]] * 2
    got = judged_urls(spark.createDataFrame([(u,) for u in urls], "url string"), [("block", "x.org/a/")])
    assert got.count() == len(urls)
    assert {r[0] for r in got.where("verdict = 'block'").select(F.col("row.url")).collect()} == {"https://x.org/a/a"}
    assert judged_urls(spark.createDataFrame([], "url string"), []).count() == 0
