"""CSV export round trips, cleaning writes and the ingest summary.

The rows are made up for the tests.
"""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolytics.plans import cleaning
from aerolytics.sources.csv import read_csv, write_csv

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("code", "model", "note")])


def test_csv_round_trip_keeps_every_value(spark, scratch):
    rows = [("007", '{"en": "Jet, long", "ru": "Джет \\"A\\""}', "  padded  "),
            ("X1", "", None), (None, "Zürich d'Or", "\\N"), ("0", "multi\nline", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_export_job_reports_clean_round_trip(spark, odd, scratch):
    rows = {r.table_name: r for r in cleaning.export_cleaned_tables(spark, odd, out_dir=scratch).collect()}
    for name in ("aircrafts_data", "airports_data"):
        r = rows[name]
        assert r.rows_written == r.rows_read_back and r.mismatched_rows == 0


def test_rerun_replaces_cleaned_table(spark, odd, scratch):
    first = cleaning.clean_airports(spark, odd, out_dir=scratch).count()
    second = cleaning.clean_airports(spark, odd, out_dir=scratch).count()
    assert first == second == 240


def test_ingest_summary_adds_up(spark, odd, scratch):
    for r in cleaning.ingest_fact_tables(spark, odd, out_dir=scratch).collect():
        assert r.rows_read == r.rows_kept + r.rows_quarantined + r.repeats_dropped
    kept = spark.read.parquet(f"{scratch}/ingest/ticket_flights")
    assert kept.count() == kept.distinct().count()


def test_refresh_resumes_and_matches_direct_runs(spark, odd, scratch):
    from aerolytics.plans import refresh, revenue

    steps = (refresh.RAW_STEPS[0], ("total_revenue", revenue.total_revenue),
             ("airport_summary", revenue.airport_summary))
    run = refresh.analysis_refresh(spark, odd, scratch, steps=steps).collect()
    first, paths = {r.step: r.rows for r in run}, {r.step: r.path for r in run}
    again = {r.step: r.rows for r in refresh.analysis_refresh(spark, odd, scratch, steps=steps).collect()}
    assert first == again == {"audit_data_quality": 35, "total_revenue": 1, "airport_summary": 240}
    stored = spark.read.parquet(paths["airport_summary"]).collect()
    assert sorted(map(tuple, stored), key=str) == sorted(map(tuple, revenue.airport_summary(spark, odd).collect()),
                                                         key=str)


def test_reports_of_a_refresh_share_the_totals_per_flight(spark, odd, scratch):
    from aerolytics.plans import refresh, revenue

    plans = []

    def job(session, data_dir):
        out = revenue.aircraft_revenue(session, data_dir)
        plans.append(out._jdf.queryExecution().withCachedData().toString())
        return out

    run = refresh.analysis_refresh(spark, odd, scratch, steps=(("first", job), ("second", job))).collect()
    assert len(plans) == 2 and all("InMemoryRelation" in plan for plan in plans)
    direct = revenue.aircraft_revenue(spark, odd)
    assert "InMemoryRelation" not in direct._jdf.queryExecution().withCachedData().toString()
    for row in run:
        assert sorted(map(str, spark.read.parquet(row.path).collect())) == sorted(map(str, direct.collect()))


def test_refresh_runs_again_once_a_table_has_changed(spark, odd, scratch):
    from aerolytics.plans import refresh, revenue
    from aerolytics.schemas import TABLE_NAMES

    for name in TABLE_NAMES:
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    steps = (("total_revenue", revenue.total_revenue),)

    def stored():
        run = refresh.analysis_refresh(spark, f"{scratch}/in", f"{scratch}/out", steps=steps).first()
        return spark.read.parquet(run.path)

    before = stored()
    total = before.first().total_revenue
    # A made-up leg.
    legs = spark.read.parquet(f"{scratch}/in/ticket_flights.parquet")
    spark.createDataFrame([("T-new", 1, "Economy", 1_000_000)], "ticket_no string, flight_id long, fare_conditions string, "
                          "amount long").select(*[F.col(f.name).cast(f.dataType) for f in legs.schema]).write.mode(
        "append").parquet(f"{scratch}/in/ticket_flights.parquet")
    assert stored().first().total_revenue == total + 1_000_000
    assert before.first().total_revenue == total


def test_second_run_leaves_the_first_result_readable(spark, odd):
    first = cleaning.clean_flights(spark, odd)
    rows = first.count()
    assert cleaning.clean_flights(spark, odd).count() == rows
    assert len(first.collect()) == rows


def test_schema_overview_shows_the_columns_that_files_have(spark, odd, scratch):
    from aerolytics.plans import audit
    from aerolytics.schemas import TABLE_NAMES

    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        if name == "seats":
            df = df.select(F.lit(1.5).alias("pitch"), "seat_no")
        df.write.parquet(f"{scratch}/{name}.parquet")
    rows = audit.schema_overview(spark, scratch).where("table_name = 'seats'").orderBy("position").collect()
    assert [(r.column_name, r.position) for r in rows] == [("pitch", 1), ("seat_no", 2)]
