"""Balanced row numbering equals the plain window, also when one group dominates.

The rows are made up for the tests.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerolytics.operators.windows import balanced_lag, balanced_row_number, total_before


def _plain(df, keys, order):
    return df.withColumn("row_num", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def test_one_group_holding_a_third_of_the_rows(spark):
    hot = [("HOT", 7, i % 500, f"{i % 3}A") for i in range(3000)]
    cold = [(f"T{i}", i % 50, i % 4, "1A") for i in range(6000)]
    nulls = [(None, 7, i, None) for i in range(30)]
    df = spark.createDataFrame(hot + cold + nulls, "ticket_no string, flight_id bigint, boarding_no int, "
                                                   "seat_no string")
    keys, order = ["ticket_no", "flight_id"], ["boarding_no", "seat_no"]
    got = balanced_row_number(df, keys, order, partitions=16)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, _plain(df, keys, order).collect()),
                                                                key=str)
    hot_numbers = sorted(r.row_num for r in got.where("ticket_no = 'HOT'").collect())
    assert hot_numbers == list(range(1, 3001))
    sizes = got.where("ticket_no = 'HOT'").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1


def test_empty_and_single_partition(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "k string, v int")
    assert balanced_row_number(df.where("false"), ["k"], ["v"]).count() == 0
    got = {(r.k, r.v): r.row_num for r in balanced_row_number(df, ["k"], ["v"], partitions=1).collect()}
    assert got == {("a", 1): 1, ("a", 2): 2, ("b", 1): 1}


def test_balanced_lag_equals_the_plain_window(spark):
    hot = [("HOT", i, f"A{i % 7}") for i in range(4000)]
    cold = [(f"T{i % 900}", i, f"B{i % 5}") for i in range(3000)]
    nulls = [(None, i, None) for i in range(40)]
    df = spark.createDataFrame(hot + cold + nulls, "k string, v bigint, x string")
    w = Window.partitionBy("k").orderBy("v")
    want = {(r.k, r.v): (r.prev_v, r.prev_x) for r in
            df.withColumn("prev_v", F.lag("v").over(w)).withColumn("prev_x", F.lag("x").over(w)).collect()}
    for parts in (1, 16, 64):
        got = {(r.k, r.v): (r.prev_v, r.prev_x) for r in
               balanced_lag(df, ["k"], ["v"], ["v", "x"], partitions=parts).collect()}
        assert got == want
    assert balanced_lag(df.where("false"), ["k"], ["v"], ["v"]).count() == 0


def test_row_numbers_agree_across_many_parts_and_null_groups(spark):
    hot = [("HOT", i) for i in range(4000)]
    cold = [(f"T{i % 900}", i) for i in range(3000)]
    nulls = [(None, i) for i in range(400)]
    df = spark.createDataFrame(hot + cold + nulls, "k string, v bigint")
    want = {(r.k, r.v): r.row_num for r in _plain(df, ["k"], ["v"]).collect()}
    for parts in (16, 64):
        got = {(r.k, r.v): r.row_num for r in balanced_row_number(df, ["k"], ["v"], partitions=parts).collect()}
        assert got == want


@pytest.mark.parametrize("parts", [1, 5, 40])
def test_totals_stay_in_the_parts_of_the_previous_rows(spark, parts):
    rows = [("HOT", i) for i in range(900)] + [(f"T{i % 90}", i) for i in range(300)] + [(None, i) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    lagged = balanced_lag(df, ["k"], ["v"], ["v"], partitions=parts, part="part").withColumn("first", F.col("prev_v").isNull().cast("int"))
    numbered = total_before(lagged, ["k", "v"], "first", "earlier", part="part")
    ordered, groups, want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])), set(), {}
    for k, v in ordered:
        want[k, v] = len(groups)
        groups.add(k)
    assert {(r.k, r.v): r.earlier for r in numbered.collect()} == want
    # One shuffle puts every part into a task of its own; both steps work there.
    plan = numbered._jdf.queryExecution().executedPlan().toString().split("Scan ExistingRDD")[0]
    assert plan.count("- Exchange ") == 1
