"""The copy of the tables with stand-ins, over the sample tables."""

import os
from pathlib import Path

from aerolytics.plans.publishing import REPLACED, _changed, _short, pseudonymize_tables
from aerolytics.sources.tables import read_table


def test_public_tables_hide_numbers_and_keep_the_rest(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = pseudonymize_tables(spark, source, str(tmp_path), b"made up").collect()
    assert {(r.table_name, r.column_name) for r in rows} == {(t, c) for t, names in REPLACED.items() for c in names}
    for r in rows:
        given = read_table(spark, source, r.table_name)
        assert r.rows_written == given.count() and r.exposed_rows == 0
        assert r.values_after == r.values_before == given.where(f"{r.column_name} is not null").select(r.column_name).distinct().count()
    hidden = lambda folder: read_table(spark, folder, "tickets").drop(*REPLACED["tickets"])
    assert hidden(source).exceptAll(hidden(f"{tmp_path}/public")).isEmpty()


def test_stand_ins_take_half_their_length_on_disk(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pseudonymize_tables(spark, source, str(tmp_path), b"made up").collect()
    tickets = read_table(spark, source, "tickets").where("length(ticket_no) > 7").count()
    written = sum(f.stat().st_size for f in Path(f"{tmp_path}/public/tickets.parquet").glob("*.parquet"))
    # A ticket has three stand-ins of 64 characters; some bookings and passengers repeat.
    assert written < tickets * 3 * 40


def test_short_values_stay_apart(spark):
    values = ["0", "", None, "ab" * 32, "AB" * 32, "ab" * 31, "12" * 32, "\u00e9"]
    short = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x string").select(_short("x")).collect()]
    assert len(set(short)) == len(values) and short[2] is None and len(short[3]) == 33


def test_reports_differ_by_repeated_rows(spark):
    rows = spark.createDataFrame([("a", 1.5), ("a", 1.5), (None, None)], "x string, y double")
    assert not _changed(rows, rows) and _changed(rows, rows.distinct()) and _changed(rows.distinct(), rows)
