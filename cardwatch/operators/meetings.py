"""Cards of different clients used within minutes of each other at the same terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardwatch.operators.rules import micros


def cards_used_together(enriched: DataFrame, snapshots: DataFrame, minutes: int = 10, places: int = 2) -> DataFrame:
    """Pairs of cards that meet at ``places`` or more terminals, with the first time that they met.

    Two cards meet where both are used successfully at most ``minutes`` apart.
    Online terminals bring nobody together and are left out, and so are cards
    seen at fewer than ``places`` terminals, which cannot be in the result.

    Time is cut into bands of ``minutes``. A use can only meet later uses of its
    own and the next band, so uses are joined on terminal and band instead of
    terminal alone. This also spreads a busy terminal over many tasks.
    """
    width = minutes * 60_000_000
    here = snapshots.filter("terminal_type is not null and terminal_type <> 'ETERM'").select(
        F.col("terminal_id").alias("terminal")).distinct()
    uses = (enriched.filter("oper_result = 'SUCCESS'").select("terminal", "card_num", "client_id", "event_dt").distinct()
            .join(here, "terminal", "left_semi"))
    moving = uses.groupBy("card_num", "terminal").agg(F.lit(1)).groupBy("card_num").agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") >= places)
    uses = uses.join(moving, "card_num", "left_semi").withColumn("at", micros("event_dt")).withColumn(
        "band", F.floor(F.col("at") / width))
    earlier = uses.withColumn("band", F.explode(F.array("band", F.col("band") + 1))).alias("a")
    later = uses.alias("b")
    pair = ((F.col("a.terminal") == F.col("b.terminal")) & (F.col("a.band") == F.col("b.band"))
            & (F.col("b.at") - F.col("a.at")).between(0, width) & (F.col("a.client_id") != F.col("b.client_id")))
    met = earlier.join(later, pair).select(
        F.least("a.card_num", "b.card_num").alias("card_a"), F.greatest("a.card_num", "b.card_num").alias("card_b"),
        F.col("a.terminal").alias("terminal"), F.col("a.event_dt").alias("event_dt"))
    return (met.groupBy("card_a", "card_b", "terminal").agg(F.min("event_dt").alias("event_dt"))
            .groupBy("card_a", "card_b").agg(F.count(F.lit(1)).alias("terminal_count"), F.min("event_dt").alias("first_event_dt"))
            .filter(F.col("terminal_count") >= places))
