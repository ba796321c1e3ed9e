"""Templates are told apart at any depth of a path."""

from aerolytics.llm import urls


def test_branches_far_down_have_their_own_verdict(spark):
    deep, kinds = "example.org/a/b/c/d/e", {"good": "allow", "bad": "block"}
    pages = [f"http://{deep}/{kind}/{page}" for kind in kinds for page in [*range(20), "about", "more"]]
    rules = [(verdict, f"{deep}/{kind}/{k}") for kind, verdict in kinds.items() for k in range(10)]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    found = {r.row.url: r.verdict for r in urls.judged_urls(rows, rules).collect()}
    assert found == {page: kinds[page.split("/")[-2]] for page in pages}
