"""Exact and approximate distribution statistics.

Exact percentiles avoid gathering a whole group in one task: values are
counted per distinct value, counted again per coarse bucket, and only the few
buckets that hold a requested rank are ordered value by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardwatch.session import checkpoint_root


def _value_bucket(v: Column) -> Column:
    """Coarse, order-preserving bucket of a non-negative cent amount: digit count and
    leading three digits, so a bucket spans a 0.1% to 1% slice of the value range."""
    cents = (v * 100).cast("long")
    digits = F.length(cents.cast("string"))
    lead = (cents / F.pow(F.lit(10), F.greatest(digits - 3, F.lit(0)))).cast("long")
    return digits * 1000 + lead


def exact_percentiles(df: DataFrame, group: str, value: str, quantiles: dict[str, int]) -> DataFrame:
    """Nearest-rank percentiles: for each group and q, the smallest value a such that
    at least q*n of the group's n values are <= a.

    ``quantiles`` maps an output column to q in percent (for example
    ``{"p50": 50}``); ranks use integer arithmetic, ceil(n * q / 100).
    Values must be non-negative amounts.
    """
    vals = df.filter(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).alias("v"))
    # Counts per distinct value feed both the bucket totals and the search
    # inside the target buckets; checkpointing them (to the shared checkpoint
    # folder) scans the input once and cuts the lineage.
    checkpoint_root(df.sparkSession)
    per_value = vals.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    per_value = per_value.withColumn("b", _value_bucket(F.col("v")))
    per_bucket = per_value.groupBy("g", "b").agg(F.sum("c").alias("bc"))
    w = Window.partitionBy("g").orderBy("b")
    per_bucket = (per_bucket.withColumn("upto", F.sum("bc").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                  .withColumn("n", F.sum("bc").over(Window.partitionBy("g"))))
    qs = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(pct).alias("pct")) for name, pct in quantiles.items()])
    targets = (per_bucket.select("g", "b", "bc", "upto", "n", F.explode(qs).alias("q"))
               .withColumn("rank", F.expr("(n * q.pct + 99) div 100"))
               .filter((F.col("upto") - F.col("bc") < F.col("rank")) & (F.col("rank") <= F.col("upto")))
               .select("g", "b", "n", F.col("q.name").alias("name"), "rank",
                       (F.col("upto") - F.col("bc")).alias("before")))
    # The group key may be null (its own group), so the join compares it null-safely.
    t = targets.withColumnRenamed("g", "tg").withColumnRenamed("b", "tb")
    inside = per_value.join(t, F.col("g").eqNullSafe(F.col("tg")) & (F.col("b") == F.col("tb")))
    wv = Window.partitionBy("g", "name").orderBy("v")
    inside = inside.withColumn("at", F.col("before") + F.sum("c").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
    picked = inside.filter(F.col("at") >= F.col("rank")).groupBy("g", "n", "name").agg(F.min("v").alias("v"))
    out = picked.groupBy("g", "n").pivot("name", list(quantiles)).agg(F.first("v"))
    return out.select(F.col("g").alias(group), F.col("n").cast("bigint").alias("n"),
                      *[F.col(name) for name in quantiles])


def approx_percentiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float],
                       accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna percentiles per group: rank error at most n / ``accuracy``;
    each result is one of the group's values. The count ``n`` is exact."""
    qs = list(quantiles.values())
    per = df.filter(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), qs, accuracy).alias("ps"))
    return per.select(group, F.col("n").cast("bigint"),
                      *[F.col("ps")[i].cast("double").alias(name) for i, name in enumerate(quantiles)])


def approx_distinct(df: DataFrame, keys: list, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-count estimate of ``value`` per key (relative error ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias("approx"))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counting per key with partial aggregation is cheaper than a sketch here:
    each map task emits one row per key it saw, and the total is one scalar
    subquery. Counts are exact, so they meet any error bound.
    """
    rows = df.filter(F.col(key).isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    per = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per.filter(F.col("n") >= F.lit(share) * total).select(key, F.col("n").cast("double").alias("est_count"))
