"""The corpus operators applied to whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.llm import exact_dedup, fingerprints, licenses, lines, mixing, packing, passages, personal_data, quality, urls
from aerolytics.llm import near_duplicates as duplicates
from aerolytics.llm.text import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one of its exact copies that stays."""
    return exact_dedup.exact_copies(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    rows = quality.measured(_table(spark, data_dir, "documents"))
    rows = stored(rows.select(F.struct("row.doc_id").alias("row"), "host", "quality", "base_failed"))
    return quality.judged(rows, quality.host_rates(rows)).select(
        "row.doc_id", "quality.*", "base_failed", "kept")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and statements of every document."""
    found = licenses.license_statements(_table(spark, data_dir, "documents"))
    starts = F.transform("phrases", lambda p: p["start"])
    base = F.transform("phrases", lambda p: p["label"])
    more = F.coalesce(F.transform("found", lambda x: x["label"]), F.array().cast("array<string>"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["sure"])),
                   F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).cast("double").alias("score"))


#: Weights of the domains and of the languages within them; 1 where none is given.
WEIGHTS = {("hub",): 1.0, ("sites",): 3.0, ("hub", "en"): 2.0, ("sites", "en"): 2.0}


def source_levels() -> dict[str, Column]:
    """Domain, language and site; the site ``src0`` is a domain of its own, called hub."""
    domain = F.when(F.col("source") == "src0", "hub").when(F.col("source").isNotNull(), "sites")
    return {"domain": domain, "language": F.col("lang"), "site": F.col("source")}


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every use of a document in a mix with target weights by domain, language and source."""
    levels = source_levels()
    return mixing.mixed(_table(spark, data_dir, "documents"), levels, WEIGHTS).select(
        "row.doc_id", *levels, "tokens", "epoch")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.packed(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.col("crc32").alias("ids_crc32"),
        "sequence_id", "offset")


#: What is known beforehand about parts of the web; a longer entry overrules a shorter one.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return urls.judged_urls(_table(spark, data_dir, "pages"), URL_RULES).select(
        "row.page_id", "host", "path", "rule", "verdict", "badness")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.personal_spans(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.array_sort(F.filter(F.concat("base", "added"), lambda s: s["kind"] == kind))
    every = F.concat(*[of_kind(kind) for kind in personal_data.KINDS])
    return found.select(F.col("id").alias("doc_id"), *map(count, personal_data.KINDS),
                        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed(every).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages that stand earlier in the corpus."""
    found = passages.repeated_passages(_table(spark, data_dir, "documents")).withColumn("kept", passages.remaining_words())
    n = F.size("words").cast("long")
    return found.select(F.col("id").alias("doc_id"), n.alias("n_words"), (n - F.size("kept")).alias("n_removed"),
                        F.sha2(F.array_join("kept", " ").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return duplicates.near_duplicates(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id")


def near_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without lines that nearly repeat an earlier one."""
    found = lines.near_lines(_table(spark, data_dir, "documents"))
    return found.select("row.doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                        F.size("gone").cast("long").alias("n_removed"),
                        F.sha2(lines.remaining_text().cast("binary"), 256).alias("kept_sha256"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of documents that it links to."""
    return fingerprints.fingerprint_groups(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
