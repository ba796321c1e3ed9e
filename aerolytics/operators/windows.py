"""Row numbering within groups that stays balanced when one group is huge.

``row_number() over (partition by keys order by ...)`` sends every group to one task,
so a group holding a large share of the rows is sorted by a single task. Here the rows
are instead range-partitioned on the grouping and ordering columns together, which
splits even one huge group across many partitions in its sort order. Each partition
numbers its rows locally; a group that continues from earlier partitions then adds
the row counts it has there. Only groups cut by a partition boundary need that
offset, at most one per boundary, so the offset table is bounded by the partition
count and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.session import work_root


def _ranged(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int) -> DataFrame:
    """``df`` range-partitioned on ``keys`` then ``order`` into ``n`` parts, with ``_pid``.

    The split points come from a random sample that is drawn again on every evaluation,
    so two reads of an unmaterialized range partitioning can disagree on where a group
    is cut. The partitioned rows are therefore checkpointed once to the shared folder and
    every later step reads the same ``_pid``; a lost executor re-reads them rather than
    re-sampling.
    """
    work_root(df.sparkSession)
    sort_cols = [F.asc_nulls_first(c) for c in (*keys, *order)]
    return (df.repartitionByRange(n, *sort_cols)
            .withColumn("_pid", F.spark_partition_id())
            .checkpoint(eager=True))


def _join_on_group(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``_pid`` and ``keys``, matching NULL keys to NULL keys (NULLs form a group).

    ``right`` is small (bounded by the partition count) and is broadcast.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    cond = F.col("_pid") == F.col("_r__pid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    joined = left.join(F.broadcast(renamed), cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    extra = [c for c in right.columns if c != "_pid" and c not in keys]
    return joined.select(*left.columns, *[F.col(f"_r_{c}").alias(c) for c in extra])


def semi_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose ``keys`` occur in ``right``, NULL matching NULL."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left_semi")


def balanced_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                        name: str = "row_num", partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row within its ``keys`` group,
    in ``order`` (ascending, NULL first). Rows tied on every column may be numbered in
    any order among themselves."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(df, keys, order, n)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*[F.asc_nulls_first(c) for c in order])))
    counts = ranged.groupBy("_pid", *keys).agg(F.count("*").alias("_n"))
    # Groups present in more than one partition: at most one per partition boundary.
    spanning = counts.groupBy(*keys).agg(F.count("*").alias("_parts")).where(F.col("_parts") > 1)
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (semi_on_keys(counts, spanning.drop("_parts"), keys)
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_pid", *keys, "_offset"))
    joined = _join_on_group(local, offsets, keys, "left") if keys else local
    return (joined.withColumn(name, (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("int"))
            .drop("_pid", "_local", "_offset"))


def balanced_lag(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                 prefix: str = "prev_", partitions: int | None = None, part: str | None = None) -> DataFrame:
    """``df`` plus ``prefix + c`` for each of ``cols``: that column of the previous row in
    the same ``keys`` group, in ``order`` (ascending, NULL first); NULL on a group's
    first row. ``order`` should make rows of a group distinct, or ties are broken
    arbitrarily.

    Like ``balanced_row_number``, the rows are range-partitioned on the grouping and
    ordering columns together, so one huge group is split over many tasks in its sort
    order. Each partition takes the previous row locally; its very first row may continue
    the group that the partition before it ends with. One row per partition tells how each
    ends, and this table is broadcast. ``part`` names a column that keeps the number of each
    row's partition, for ``total_before``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(df, keys, order, n)
    local_w = Window.partitionBy("_pid", *keys).orderBy(*[F.asc_nulls_first(c) for c in order])
    # One partition per task, which also serves later steps that work on ``_pid``.
    local = ranged.repartitionById(n, "_pid").withColumn("_first", F.row_number().over(local_w) == 1)
    for c in cols:
        local = local.withColumn(prefix + c, F.lag(c).over(local_w))
    group = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])
    ends = ranged.groupBy("_pid").agg(F.max_by(F.struct(group.alias("group"), F.struct(*cols).alias("row")), F.struct(*keys, *order)).alias("_end"))
    carried = ends.select("_pid", F.lag("_end").over(Window.orderBy("_pid")).alias("_carried"))
    continues = F.col("_first") & F.col("_carried.group").eqNullSafe(group)
    joined = local.join(F.broadcast(carried), "_pid").withColumns(
        {prefix + c: F.when(continues, F.col("_carried.row")[c]).otherwise(F.col(prefix + c)) for c in cols})
    return (joined.withColumnRenamed("_pid", part) if part else joined.drop("_pid")).drop("_first", "_carried")


def total_before(df: DataFrame, order: str | Sequence[str], value: str, name: str, partitions: int | None = None,
                 part: str | None = None) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over all rows with a smaller ``order``.

    The values of ``order`` are distinct and not missing. The rows are range-partitioned;
    each partition adds up its own rows and the totals of the partitions before it, of which
    there is one row per partition. Rows that ``balanced_lag`` has put in this order already
    stay where they are; ``part`` is their column with the number of the partition.
    """
    order = [order] if isinstance(order, str) else [*order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_pid", F.col(part)) if part else _ranged(df, [], order, n)
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_pid").agg(F.sum(value).alias("_sum"))
    offsets = totals.select("_pid", F.coalesce(F.sum("_sum").over(before(Window.orderBy("_pid"))), F.lit(0)).alias("_offset"))
    local = F.coalesce(F.sum(value).over(before(Window.partitionBy("_pid").orderBy(*order))), F.lit(0))
    return (ranged.withColumn("_local", local).join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_local") + F.col("_offset")).drop("_pid", "_local", "_offset"))
