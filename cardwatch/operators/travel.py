"""How fast clients get from one city to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cardwatch.operators.rules import micros

DAY = 86_400


def city_travel_times(enriched: DataFrame, history: DataFrame) -> DataFrame:
    """Per pair of cities: trips, those under an hour, and the 5% and 50% shortest times in seconds.

    A trip leads from one use of a passport to its next use in another city, or
    joins two cities used in the same second. ``history`` holds each terminal's
    validity intervals; online terminals place nobody.

    A passport's uses are cut by day, and each day starts from the last use of the
    days before, so a busy passport spreads over many tasks.
    """
    places = history.filter("terminal_city is not null and terminal_type <> 'ETERM'").select(
        F.col("terminal_id").alias("terminal"), "terminal_city", "effective_from", "effective_to")
    uses = enriched.filter("passport is not null").select("passport", "terminal", "event_dt").distinct().join(
        places, "terminal").filter(F.to_date("event_dt").between(F.col("effective_from"), F.col("effective_to")))
    at = F.floor(micros("event_dt") / 1_000_000)
    stops = uses.groupBy("passport", at.alias("at")).agg(F.collect_set("terminal_city").alias("cities")).withColumn(
        "day", F.floor(F.col("at") / DAY)).withColumn("stop", F.struct("at", "cities"))

    days = stops.groupBy("passport", "day").agg(F.max_by("stop", "at").alias("last"))
    days = days.select("passport", "day", F.lag("last").over(Window.partitionBy("passport").orderBy("day")).alias("before"))
    earlier = F.lag("stop").over(Window.partitionBy("passport", "day").orderBy("at"))
    stops = stops.withColumn("earlier", earlier).join(days, ["passport", "day"]).withColumn(
        "earlier", F.coalesce("earlier", "before"))

    def pairs(others, seconds):
        return F.flatten(F.transform("cities", lambda a: F.transform(others, lambda b: F.struct(
            F.least(a, b).alias("city_a"), F.greatest(a, b).alias("city_b"), seconds.alias("seconds")))))

    same = pairs(F.col("cities"), F.lit(0).cast("long"))
    moved = F.when(F.col("earlier").isNotNull(), pairs(F.col("earlier.cities"), F.col("at") - F.col("earlier.at")))
    trips = stops.select(F.explode(F.array_distinct(F.concat(same, F.coalesce(moved, F.array())))).alias("t")).select(
        "t.*").filter("city_a <> city_b")

    # Equal times are counted first; what is sorted has at most one row per pair and second.
    times = trips.groupBy("city_a", "city_b", "seconds").agg(F.count(F.lit(1)).alias("n"))
    pair = Window.partitionBy("city_a", "city_b")
    times = times.withColumn("total", F.sum("n").over(pair)).withColumn("within", F.sum("n").over(pair.orderBy("seconds")))

    def shortest(percent: int):
        return F.min(F.when(F.col("within") * 100 >= F.col("total") * percent, F.col("seconds")))

    return times.groupBy("city_a", "city_b").agg(
        F.sum("n").alias("trip_count"), F.sum(F.when(F.col("seconds") < 3600, F.col("n")).otherwise(0)).alias("under_hour_count"),
        shortest(5).alias("p05_seconds"), shortest(50).alias("p50_seconds"))
