"""Predictive jobs: departure delays, no-shows and booking demand.

All of them learn from group-bys. Delays and no-shows are explained by effects of route,
service, hour and the like; the forecast is a seasonal profile of the booking history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.functions.expressions import delay_minutes, wall_clock
from aerolytics.operators.effects import EffectsModel, category_counts, fit_effects
from aerolytics.operators.facts import departed, distinct_legs, seat_capacity

DELAY_CATEGORIES = ("route", "flight_no", "aircraft_code", "hour", "weekday")
#: What the chance that a sold leg boards depends on.
BOARDING_CATEGORIES = ("route", "flight_no", "fare_conditions", "hour", "weekday")
#: Statuses of flights that will not depart any more.
OVER = ("Departed", "Arrived", "Cancelled")


def delay_features(flights: DataFrame) -> DataFrame:
    """Flights with the model's inputs and the observed delay (NULL if not flown).

    Inputs are the route, service, aircraft, wall-clock hour and weekday of the
    scheduled departure, all categorical.
    """
    sched = wall_clock("scheduled_departure")
    return flights.select(
        "flight_id", "flight_no", "departure_airport", "arrival_airport", "aircraft_code", "status",
        sched.alias("scheduled_departure"),
        F.concat_ws("-", "departure_airport", "arrival_airport").alias("route"),
        F.hour(sched).cast("string").alias("hour"),
        F.dayofweek(sched).cast("string").alias("weekday"),
        delay_minutes(sched, wall_clock("actual_departure")).cast("double").alias("delay"),
    ).where(F.col("scheduled_departure").isNotNull())


def fit_delay_model(features: DataFrame) -> EffectsModel:
    """Fit the delay of flown flights as a mean plus effects of ``DELAY_CATEGORIES``."""
    delay = F.col("delay")
    counts = category_counts(features.where(delay.isNotNull()), DELAY_CATEGORIES, F.lit(1), delay, delay * delay)
    return fit_effects(counts, DELAY_CATEGORIES)


def predict_delays(model: EffectsModel, features: DataFrame) -> DataFrame:
    """Predicted delay in minutes for each row of ``features``."""
    return (model.transform(features)
            .select("flight_id", "flight_no", "departure_airport", "arrival_airport", "aircraft_code",
                    "scheduled_departure", F.col("prediction").alias("predicted_delay_minutes")))


def delay_prediction(flights: DataFrame) -> DataFrame:
    """Learn delays from flown flights and predict them for flights not yet flown.

    Flights not yet flown are those without an actual departure whose status is none of
    ``OVER``.
    """
    features = delay_features(flights)
    model = fit_delay_model(features)
    pending = features.where(F.col("delay").isNull() & ~F.col("status").isin(*OVER))
    return predict_delays(model, pending).orderBy("scheduled_departure", "flight_id")


def boarding_counts(legs: DataFrame, passes: DataFrame) -> DataFrame:
    """``flight_id, fare_conditions, sold, boarded``: sold legs and those with a boarding pass.

    Legs meet their passes on ticket and flight together, so a crowded flight spreads over
    many tasks. Repeated legs and passes count once.
    """
    keys = ["ticket_no", "flight_id"]
    boarded = passes.select(*keys).distinct().withColumn("_boarded", F.lit(1))
    return (legs.select(*keys, "fare_conditions", "amount").repartition(*keys).distinct()
            .join(boarded, keys, "left")
            .groupBy("flight_id", "fare_conditions")
            .agg(F.count("*").alias("sold"), F.count("_boarded").alias("boarded")))


def fit_boarding_model(sold: DataFrame) -> EffectsModel:
    """Fit the chance that a leg boards from ``sold`` and ``boarded`` legs per flight and class."""
    # A leg's outcome is 0 or 1, so its square is the outcome itself.
    boarded = F.col("boarded")
    return fit_effects(category_counts(sold, BOARDING_CATEGORIES, F.col("sold"), boarded, boarded), BOARDING_CATEGORIES)


def boarding_chances(model: EffectsModel, sold: DataFrame) -> DataFrame:
    """``sold`` plus ``chance``, the probability that one of its legs boards."""
    return model.transform(sold).withColumn(
        "chance", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction"))).drop("prediction")


def no_show_prediction(flights: DataFrame, seats: DataFrame, legs: DataFrame, passes: DataFrame,
                       caution: float = 1.645) -> DataFrame:
    """Expected boardings of every flight still to depart, and how many legs it can sell.

    The chance that a leg boards is learned from departed flights. A flight's chances add up
    to ``expected_boardings``. ``sell_up_to`` is the largest number of legs whose boardings,
    plus ``caution`` standard deviations, fit the seats; with the default, one flight in
    twenty would have to turn passengers away. It is NULL without a seat map or sold legs.
    """
    features = delay_features(flights)
    places = boarding_counts(legs, passes)
    past = features.join(departed(flights).select("flight_id"), "flight_id", "left_semi").join(places, "flight_id")
    model = fit_boarding_model(past)
    ahead = features.where(F.col("delay").isNull() & ~F.col("status").isin(*OVER))
    known = ["flight_id", "flight_no", "route", "aircraft_code", "scheduled_departure"]
    per_flight = (boarding_chances(model, ahead.join(places.drop("boarded"), "flight_id", "left"))
                  .groupBy(*known)
                  .agg(F.coalesce(F.sum("sold"), F.lit(0)).alias("sold_legs"),
                       F.coalesce(F.sum(F.col("sold") * F.col("chance")), F.lit(0.0)).alias("expected_boardings"))
                  .join(seat_capacity(seats), "aircraft_code", "left"))
    chance = F.col("expected_boardings") / F.nullif(F.col("sold_legs"), F.lit(0))
    # n * p + c * sqrt(n * p * (1 - p)) = seats, solved for the root of n.
    spread = caution * F.sqrt(chance * (1 - chance))
    root = (F.sqrt(spread * spread + 4 * chance * F.col("total_seats")) - spread) / F.nullif(2 * chance, F.lit(0.0))
    return per_flight.select(
        *known, "sold_legs", F.round("expected_boardings", 2).alias("expected_boardings"),
        F.round(F.col("sold_legs") - F.col("expected_boardings"), 2).alias("expected_no_shows"),
        F.col("total_seats").alias("seats"), F.floor(root * root + 1e-9).alias("sell_up_to"),
    ).orderBy("scheduled_departure", "flight_id")


def daily_class_demand(bookings: DataFrame, tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """``booking_class, day, bookings, sales`` for every day of each class's history.

    A booking counts on its wall-clock booking day in every class it bought a leg of;
    sales are the fares of those legs. Days without bookings are filled with zeros
    between the first and last booking day of the class.
    """
    per_ticket = (distinct_legs(legs)
                  .groupBy("ticket_no", F.col("fare_conditions").alias("booking_class"))
                  .agg(F.sum("amount").alias("sales")))
    per_booking = (per_ticket.join(tickets.select("ticket_no", "book_ref"), "ticket_no")
                   .groupBy("book_ref", "booking_class").agg(F.sum("sales").alias("sales"))
                   .join(bookings.select("book_ref", F.to_date(wall_clock("book_date")).alias("day")),
                         "book_ref")
                   .where(F.col("day").isNotNull()))
    daily = (per_booking.groupBy("booking_class", "day")
             .agg(F.count("*").alias("bookings"), F.sum("sales").alias("sales")))
    spans = (daily.groupBy("booking_class")
             .agg(F.min("day").alias("first"))
             .join(F.broadcast(daily.agg(F.max("day").alias("last"))), F.lit(True))
             .select("booking_class", F.explode(F.sequence("first", "last")).alias("day")))
    return (spans.join(daily, ["booking_class", "day"], "left")
            .select("booking_class", "day",
                    F.coalesce("bookings", F.lit(0)).cast("double").alias("bookings"),
                    F.coalesce("sales", F.lit(0)).cast("double").alias("sales")))


def seasonal_forecast(daily: DataFrame, horizon_days: int = 28, half_life_weeks: float = 4.0) -> DataFrame:
    """Forecast each class's next ``horizon_days`` from its weekly pattern.

    The forecast for a day is the weighted average of the same weekday over the class's
    whole history; a week counts half as much as one ``half_life_weeks`` later. Every
    class's forecast begins after the last day of the table, whichever class that day has.
    """
    # One row joins every class.
    last = (daily.select("booking_class").distinct()
            .join(F.broadcast(daily.agg(F.max("day").alias("last"))), F.lit(True)))
    weight = F.pow(F.lit(0.5), F.floor(F.date_diff("last", "day") / 7) / half_life_weeks)
    weighted = lambda c: F.round(F.sum(F.col(c) * weight) / F.sum(weight), 6).alias(f"{c}_forecast")
    profile = (daily.join(last, "booking_class").groupBy("booking_class", F.dayofweek("day").alias("dow"))
               .agg(weighted("bookings"), weighted("sales")))
    horizon = last.select("booking_class",
                          F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days)))
                          .alias("forecast_date"))
    return (horizon.join(profile.withColumnRenamed("dow", "_dow"),
                         (horizon["booking_class"] == profile["booking_class"])
                         & (F.dayofweek(horizon["forecast_date"]) == F.col("_dow")), "left")
            .select(horizon["booking_class"], "forecast_date",
                    F.date_format("forecast_date", "EEEE").alias("day_name"),
                    F.coalesce("bookings_forecast", F.lit(0.0)).alias("bookings_forecast"),
                    F.coalesce("sales_forecast", F.lit(0.0)).alias("sales_forecast"))
            .orderBy("booking_class", "forecast_date"))


def booking_demand_forecast(bookings: DataFrame, tickets: DataFrame, legs: DataFrame,
                            horizon_days: int = 28, half_life_weeks: float = 4.0) -> DataFrame:
    """Daily bookings and sales per class for the weeks after the history ends."""
    return seasonal_forecast(daily_class_demand(bookings, tickets, legs), horizon_days, half_life_weeks)
