"""Streaming jobs: final results equal the batch aggregate, and restarts resume exactly."""

import os

import duckdb

from aerolytics.schemas import SCHEMAS
from aerolytics.streaming import jobs


def _split_copy(spark, src_dir, dst_dir, name, parts):
    """Copy table ``name`` into ``dst_dir`` as a folder of ``parts`` files, in stored order."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{src_dir}/{name}.parquet")
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    folder = f"{dst_dir}/{name}.parquet"
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/_part{i}")
    return folder


def _stage(folder, i):
    """Make part ``i`` visible to the stream by moving it out of its hidden staging folder."""
    staged = f"{folder}/_part{i}"
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            os.replace(f"{staged}/{f}", f"{folder}/part{i}-{f}")


def test_daily_bookings_resume_without_double_counting(spark, sf001, scratch):
    folder = _split_copy(spark, sf001, scratch, "bookings", 3)
    _stage(folder, 0)
    first = {r.book_day: r.bookings for r in jobs.daily_bookings(spark, scratch).collect()}
    _stage(folder, 1)
    _stage(folder, 2)
    final = jobs.daily_bookings(spark, scratch).collect()
    again = jobs.daily_bookings(spark, scratch).collect()
    expected = duckdb.connect().execute(jobs.DAILY_BOOKINGS_SQL.replace(
        "FROM bookings", f"FROM '{sf001}/bookings.parquet'")).fetchall()
    assert sorted(tuple(r) for r in final) == sorted(expected, key=lambda r: (r[0] is None, r[0]))
    assert sorted(final, key=str) == sorted(again, key=str)
    assert sum(first.values()) < sum(r.bookings for r in final)


def test_boarding_dedup_and_counts_survive_restart(spark, sf001, scratch):
    folder = _split_copy(spark, sf001, scratch, "boarding_passes", 2)
    _stage(folder, 0)
    jobs.dedup_boarding_passes(spark, scratch)
    jobs.flight_boarding(spark, scratch)
    _stage(folder, 1)
    dedup = jobs.dedup_boarding_passes(spark, scratch)
    counts = jobs.flight_boarding(spark, scratch).collect()
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT flight_id, boarding_no "
                    f"FROM '{sf001}/boarding_passes.parquet')").fetchone()[0]
    assert dedup.count() == n
    assert dedup.select("flight_id", "boarding_no").distinct().count() == n
    expected = con.execute(jobs.FLIGHT_BOARDING_SQL.replace(
        "FROM boarding_passes", f"FROM '{sf001}/boarding_passes.parquet'")).fetchall()
    assert sorted(tuple(r) for r in counts) == sorted(expected)


def test_hourly_delays_count_late_rows(spark, sf001, scratch):
    folder = _split_copy(spark, sf001, scratch, "flights", 2)
    _stage(folder, 0)
    jobs.hourly_departure_delays(spark, scratch)
    _stage(folder, 1)
    got = jobs.hourly_departure_delays(spark, scratch)
    expected = duckdb.connect().execute(jobs.HOURLY_DEPARTURE_DELAYS_SQL.replace(
        "FROM flights", f"FROM '{sf001}/flights.parquet'")).fetchall()
    assert got.count() == len(expected)
    assert got.agg({"departed_flights": "sum"}).first()[0] == sum(r[2] for r in expected)


def test_airport_traffic_resumes_and_empty_stream(spark, sf001, scratch):
    folder = _split_copy(spark, sf001, scratch, "flights", 2)
    assert jobs.airport_daily_traffic(spark, scratch).count() == 0
    _stage(folder, 0)
    jobs.airport_daily_traffic(spark, scratch)
    _stage(folder, 1)
    got = jobs.airport_daily_traffic(spark, scratch).collect()
    expected = duckdb.connect().execute(jobs.AIRPORT_DAILY_TRAFFIC_SQL.replace(
        "FROM flights", f"FROM '{sf001}/flights.parquet'")).fetchall()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_changelog_snapshots_keep_the_newest_row_per_key(spark, scratch):
    # Made-up changelog: batch b updates keys b % 3 and 5 with value 10 * b.
    from aerolytics.streaming.runtime import latest_per_key

    schema = "k int, v bigint"
    out = f"{scratch}/log"

    def write(b):
        spark.createDataFrame([(b % 3, 10 * b), (5, 10 * b)], schema).write.parquet(
            f"{out}/changes/batch_id={b}")

    def expected(last):
        newest = {}
        for b in range(last + 1):
            newest[b % 3] = 10 * b
            newest[5] = 10 * b
        return newest

    for b in range(5):
        write(b)
    got = {r.k: r.v for r in latest_per_key(spark, out, ["k"], ["v"], schema, snapshot_every=3).collect()}
    assert got == expected(4)
    assert os.path.exists(f"{out}/snapshots/upto=4/_SUCCESS")
    for b in range(5, 7):
        write(b)
    got = {r.k: r.v for r in latest_per_key(spark, out, ["k"], ["v"], schema, snapshot_every=3).collect()}
    assert got == expected(6)
    assert not os.path.exists(f"{out}/snapshots/upto=6")
    # An interrupted snapshot (no _SUCCESS marker) is ignored.
    os.makedirs(f"{out}/snapshots/upto=9")
    got = {r.k: r.v for r in latest_per_key(spark, out, ["k"], ["v"], schema, snapshot_every=3).collect()}
    assert got == expected(6)
