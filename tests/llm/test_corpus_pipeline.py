"""What the last stage of the corpus pipeline hands on."""

import random
import zlib

import pytest

import corpus_pipeline


def test_sequences_hold_their_tokens(spark):
    docs = spark.createDataFrame([(1, "some words to train on"), (2, None)], "doc_id long, text string")
    rows = corpus_pipeline.sequences(spark, docs, "").collect()
    assert len(rows) == 2
    for row in rows:
        assert len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.crc32


def made_up_documents():
    """Made-up documents: 30 of their own, a near copy, an exact one, a shared line and odd rows."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdefghijklmnoprstuvw", k=7))
    line = lambda n: " ".join(word() for _ in range(n))
    texts = [line(120) for _ in range(30)]
    shared = line(15)
    texts[3] += "\n" + shared
    texts[7] += "\n" + shared
    near = texts[0].rsplit(" ", 1)[0] + " ending"
    return [*texts, near, texts[1], None, "", "too short", "again and " * 100]


def test_stopped_run_goes_on_where_it_ended(spark, tmp_path, monkeypatch):
    rows = [(i, t, "en", f"src{i % 3}", i) for i, t in enumerate(made_up_documents())]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row long").write.parquet(
        str(tmp_path / "documents.parquet"))
    ran, stages = [], corpus_pipeline.STAGES

    def noted(name, stage, fails):
        def step(*args):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, step

    folder = str(tmp_path / "run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(n, s, i == 2) for i, (n, s) in enumerate(stages)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(n, s, False) for n, s in stages])
    out = corpus_pipeline.run(spark, str(tmp_path), folder).collect()
    names = [n for n, _ in stages]
    assert ran == names[:3] + names[2:]
    kept = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/2/0").collect() if r.text}
    assert len(kept) == 30 and len(kept.keys() & {0, 30}) == len(kept.keys() & {1, 31}) == 1
    assert {r.doc_id for r in out} <= set(range(32)) and max(r.offset + r.length for r in out) <= 2048
