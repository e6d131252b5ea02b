"""Checks and lists over the client, account and card master tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, functions as F


def shared_passports(clients: DataFrame) -> DataFrame:
    """Passport numbers recorded for more than one client, with those clients' IDs."""
    return (clients.filter(F.col("passport_num").isNotNull())
            .groupBy("passport_num")
            .agg(F.count(F.lit(1)).alias("client_count"), F.sort_array(F.collect_list("client_id")).alias("client_ids"))
            .filter(F.col("client_count") >= 2))


def expiry_watchlist(rows: DataFrame, date_col: str, as_of: date, horizon_days: int) -> DataFrame:
    """Rows whose ``date_col`` lies in [as_of, as_of + horizon_days], with ``days_left``."""
    start = F.lit(as_of)
    end = F.date_add(start, horizon_days)
    return (rows.filter((F.col(date_col) >= start) & (F.col(date_col) <= end))
            .withColumn("days_left", F.datediff(F.col(date_col), start).cast("int")))


def passport_expiry_watchlist(clients: DataFrame, as_of: date, horizon_days: int = 30) -> DataFrame:
    return expiry_watchlist(clients, "passport_valid_to", as_of, horizon_days).select(
        "client_id", "passport_num", "passport_valid_to", "days_left")


def account_expiry_watchlist(accounts: DataFrame, as_of: date, horizon_days: int = 30) -> DataFrame:
    return expiry_watchlist(accounts, "valid_to", as_of, horizon_days).select(
        "account", "client", "valid_to", "days_left")


def cards_per_client(clients: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Accounts and cards of each client, zero when none."""
    acc = accounts.groupBy(F.col("client").alias("client_id")).agg(F.count(F.lit(1)).alias("account_count"))
    crd = (cards.select("account").join(accounts.select("account", F.col("client").alias("client_id")), "account")
           .groupBy("client_id").agg(F.count(F.lit(1)).alias("card_count")))
    return (clients.select("client_id").join(acc, "client_id", "left").join(crd, "client_id", "left")
            .select("client_id", F.coalesce("account_count", F.lit(0)).cast("bigint").alias("account_count"),
                    F.coalesce("card_count", F.lit(0)).cast("bigint").alias("card_count")))


def client_master_quality(clients: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per data-quality check with the number of offending rows (zero included)."""
    holders = clients.groupBy("passport_num").agg(F.count(F.lit(1)).alias("holders"))
    shared = (clients.filter(F.col("passport_num").isNotNull()).join(holders, "passport_num")
              .filter(F.col("holders") > 1))
    client_ids = clients.select(F.col("client_id").alias("client")).distinct()
    account_ids = accounts.select("account").distinct()
    with_accounts = accounts.select(F.col("client").alias("client_id")).distinct()
    checks = [
        ("client_null_passport", clients.filter(F.col("passport_num").isNull())),
        ("client_shared_passport", shared),
        ("client_no_passport_expiry", clients.filter(F.col("passport_valid_to").isNull())),
        ("account_unknown_client", accounts.join(client_ids, "client", "left_anti")),
        ("card_unknown_account", cards.join(account_ids, "account", "left_anti")),
        ("client_without_account", clients.join(with_accounts, "client_id", "left_anti")),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("check_name"), "row_count")
               for name, df in checks]
    return reduce(DataFrame.unionByName, counted)


def blacklisted_clients(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clients whose passport is blacklisted (exact text), with the listing date."""
    return clients.join(blacklist, "passport_num").select("client_id", "passport_num", "entry_dt",
                                                          "passport_valid_to")
