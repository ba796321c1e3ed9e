"""Small hand-made tables for unit tests. Every code, name and amount is made up."""

from aerolytics.schemas import SCHEMAS

T0 = "2026-07-01 10:00:00+03"


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def flight(fid, no="SV0001", dep="AAA", arr="BBB", craft="C01", sched=T0, actual="\\N",
           status="Scheduled", sched_arr="2026-07-01 12:00:00+03", actual_arr="\\N"):
    return (fid, no, sched, sched_arr, dep, arr, status, craft, actual, actual_arr)


def airport(code, en="Some Airport", city_en="Some City"):
    return (code, f'{{"en": "{en}", "ru": "x"}}', f'{{"en": "{city_en}", "ru": "x"}}', "(37.5,55.7)",
            "Europe/Moscow")
