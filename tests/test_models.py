"""Predictive jobs: held-out accuracy of the delay model and an exact seasonal pattern."""

import datetime as dt

from pyspark.sql import functions as F

from aerolytics.operators import modeling
from aerolytics.sources.tables import read_table
from builders import T0, flight, table


def test_delay_model_learns_a_planted_pattern(spark):
    # Made-up flights: delay is 10 minutes per hour of the day plus small noise.
    rows = [(i, f"SV{i % 40:04d}", "AAA", "BBB", "C01", "Arrived", f"2026-05-{1 + i % 28:02d} {h:02d}:00:00",
             f"{h}", f"{1 + i % 7}", float(10 * h + (i % 5) - 2))
            for i, h in ((i, i % 24) for i in range(2400))]
    df = spark.createDataFrame(rows, "flight_id long, flight_no string, departure_airport string, "
                               "arrival_airport string, aircraft_code string, status string, "
                               "scheduled_departure string, hour string, weekday string, delay double")
    df = df.withColumn("route", F.lit("AAA-BBB"))
    train, test = df.randomSplit([0.75, 0.25], seed=3)
    scored = modeling.fit_delay_model(train).transform(test)
    mse = scored.agg(F.avg((F.col("prediction") - F.col("delay")) ** 2)).first()[0]
    assert mse < 5.0


def test_only_flights_still_to_depart_are_predicted(spark):
    # Made-up flights; two that are over lack their departure time.
    flown = [flight(i, actual=T0, status="Arrived") for i in range(40)]
    df = table(spark, "flights", [*flown, flight(50), flight(51, status="Arrived"), flight(52, status="Departed"),
                                  flight(53, status="Cancelled"), flight(54, status="Delayed")])
    assert {r.flight_id for r in modeling.delay_prediction(df).collect()} == {50, 54}


def test_delay_model_does_not_fit_noise(spark, sf001):
    features = modeling.delay_features(read_table(spark, sf001, "flights")).where(F.col("delay").isNotNull())
    train, test = features.randomSplit([0.8, 0.2], seed=7)
    scored = modeling.fit_delay_model(train).transform(test)
    mean = train.agg(F.avg("delay")).first()[0]
    err = scored.agg(F.avg((F.col("prediction") - F.col("delay")) ** 2).alias("model"),
                     F.avg((F.lit(mean) - F.col("delay")) ** 2).alias("mean")).first()
    assert err.model <= 1.05 * err.mean


def test_boarding_model_beats_the_average_rate_on_later_flights(spark):
    # Made-up flights of 30 days: one service loses a third of its passengers, the other few.
    rows = [(d, 2 * d + s, f"SV{s}", "AAA-BBB", fare, "8", str(1 + d % 7), 60, 60 - (20 if s else 3) - (d + len(fare)) % 3)
            for d in range(30) for s in (0, 1) for fare in ("Economy", "Business")]
    sold = spark.createDataFrame(rows, "day int, flight_id int, flight_no string, route string, fare_conditions string, hour string, "
                                 "weekday string, sold long, boarded long")
    past, later = sold.where("day < 22"), sold.where("day >= 22")
    rate = past.agg(F.sum("boarded") / F.sum("sold")).first()[0]
    error = lambda p: F.avg(F.abs(F.col("sold") * p - F.col("boarded")))
    found = modeling.boarding_chances(modeling.fit_boarding_model(past), later)
    model, average = found.agg(error(F.col("chance")), error(F.lit(rate))).first()
    assert model < 1.5 < 8 < average


def test_flights_sell_as_many_legs_as_their_seats_allow(spark):
    # Made-up legs: every second passenger of a departed flight boards.
    flights = [flight(i, actual=T0, status="Arrived") for i in range(10)] + [flight(20), flight(21), flight(22, craft="C02")]
    legs = [(f"t{f}-{i}", f, "Economy", 100) for f in [*range(10), 20, 22] for i in range(20)]
    passes = [(f"t{f}-{i}", f, i, f"{i}A") for f in range(10) for i in range(0, 20, 2)]
    seats = [("C01", f"{i}A", "Economy") for i in range(30)]
    tables = [table(spark, n, r) for n, r in (("flights", flights), ("seats", seats), ("ticket_flights", legs * 2),
                                              ("boarding_passes", passes * 2))]
    found = {r.flight_id: r for r in modeling.no_show_prediction(*tables).collect()}
    assert set(found) == {20, 21, 22}
    assert (found[20].sold_legs, found[20].expected_boardings, found[20].expected_no_shows) == (20, 10.0, 10.0)
    best = max(n for n in range(100) if n * 0.5 + 1.645 * (n * 0.25) ** 0.5 <= 30)
    assert (found[20].seats, found[20].sell_up_to) == (30, best)
    assert (found[21].sold_legs, found[21].sell_up_to, found[22].seats, found[22].sell_up_to) == (0, None, None, None)


def test_models_without_history_predict_nothing_special(spark):
    ahead = table(spark, "flights", [flight(1)])
    assert [r.predicted_delay_minutes for r in modeling.delay_prediction(ahead).collect()] == [0.0]


def test_forecast_repeats_an_exact_weekly_pattern(spark):
    start = dt.date(2026, 3, 2)
    # Made-up history: every weekday has its own fixed volume for ten weeks.
    rows = [("Economy", start + dt.timedelta(days=i), float((i % 7) + 1), float(100 * ((i % 7) + 1)))
            for i in range(70)]
    daily = spark.createDataFrame(rows, "booking_class string, day date, bookings double, sales double")
    out = modeling.seasonal_forecast(daily, horizon_days=14, half_life_weeks=4).collect()
    assert len(out) == 14
    for r in out:
        offset = (r.forecast_date - start).days % 7
        assert r.bookings_forecast == offset + 1
        assert r.sales_forecast == 100 * (offset + 1)
