"""Deposits that leave an account again soon, as on accounts lent to criminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cardwatch.operators.rules import micros

DAY = 86_400
DEPOSIT, WITHDRAWAL, DEADLINE = 0, 1, 2


def pass_through_accounts(transactions: DataFrame, cards: DataFrame, hours: int = 24) -> DataFrame:
    """Per account with deposits: their number and sum, and the part withdrawn at most ``hours`` later.

    A withdrawal uses up the oldest deposited money that is still there. What
    exceeds it comes from other funds and never counts against later deposits.

    The deposited money forms one queue, so running sums tell who used what. Of
    all withdrawals up to a moment, the queue has paid the total less the highest
    excess over the deposits so far. Each deposit gets a deadline ``hours`` later;
    the amount paid by then, less all older deposits, is the part of it that is
    gone. An account's events are cut by day and each day starts from the sums of
    the days before, so a busy account spreads over many tasks.
    """
    at = F.floor(micros("transaction_date") / 1_000_000)
    owned = cards.filter("account is not null").select("card_num", "account").distinct()
    moves = (transactions.filter("oper_result = 'SUCCESS' and oper_type in ('DEPOSIT', 'WITHDRAW') and amount is not null "
                                 "and transaction_date is not null").join(owned, "card_num"))
    moves = moves.groupBy("account", at.alias("at"), (F.col("oper_type") == "DEPOSIT").alias("paid_in")).agg(
        F.sum("amount").cast("decimal(22,2)").alias("amount"), F.count(F.lit(1)).alias("n"))

    def event(kind: int, time, n=F.lit(0)):
        return F.struct(F.lit(kind).alias("kind"), time.alias("at"), n.cast("long").alias("n"))

    both = F.array(event(DEPOSIT, F.col("at"), F.col("n")), event(DEADLINE, F.col("at") + hours * 3600))
    events = moves.select("account", "amount", F.explode(F.when(F.col("paid_in"), both).otherwise(
        F.array(event(WITHDRAWAL, F.col("at"))))).alias("e")).select("account", "amount", "e.*")
    kinds = {"paid_in": DEPOSIT, "taken": WITHDRAWAL, "due": DEADLINE}
    so_far = Window.partitionBy("account", "day").orderBy("at", "kind")
    rows = events.withColumn("day", F.floor(F.col("at") / DAY)).select("*", *(
        F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("amount"))).over(so_far), F.lit(0)).cast("decimal(22,2)").alias(name)
        for name, k in kinds.items())).withColumn("excess", F.max(F.col("taken") - F.col("paid_in")).over(so_far))

    by_day = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("account", "day").agg(*(F.max(c).alias(c) for c in [*kinds, "excess"]))
    days = days.select("account", "day", "excess", *(
        F.coalesce(F.sum(c).over(by_day), F.lit(0)).cast("decimal(22,2)").alias(f"old_{c}") for c in kinds))
    highest = F.max(F.col("old_taken") - F.col("old_paid_in") + F.col("excess")).over(by_day)
    days = days.withColumn("old_excess", F.greatest(F.lit(0), highest)).drop("excess")

    now = rows.join(days, ["account", "day"])
    excess = F.greatest("old_excess", F.col("old_taken") - F.col("old_paid_in") + F.col("excess"))
    used = F.col("old_taken") + F.col("taken") - excess
    gone = used - (F.col("old_due") + F.col("due") - F.col("amount"))
    gone = F.when(F.col("kind") == DEADLINE, F.greatest(F.lit(0), F.least(gone, F.col("amount"))))
    deposited = F.when(F.col("kind") == DEPOSIT, F.col("amount"))
    return now.groupBy("account").agg(
        F.sum("n").alias("deposit_count"), F.sum(deposited).cast("decimal(22,2)").alias("deposited_amount"),
        F.sum(gone).cast("decimal(22,2)").alias("passed_amount")).filter("deposit_count > 0")
