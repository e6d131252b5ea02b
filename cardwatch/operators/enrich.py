"""Attach card, account and client to typed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardwatch.functions.parsing import full_name

ENRICHED_COLUMNS = ["transaction_id", "event_dt", "amount", "oper_type", "oper_result", "terminal", "card_num",
                    "account", "account_valid_to", "client_id", "passport", "passport_valid_to", "fio", "phone"]


def card_profile(cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                 blacklist: DataFrame | None = None) -> DataFrame:
    """One row per card that reaches a known account and client.

    The three master tables are joined to each other first, so the large fact
    table is joined once, to a table the size of the card list. With a
    blacklist the passport's listing date rides along as ``entry_dt``.
    """
    profile = (cards.select("card_num", "account")
               .join(accounts.select("account", F.col("valid_to").alias("account_valid_to"),
                                     F.col("client").alias("client_id")), "account")
               .join(clients.select("client_id", F.col("passport_num").alias("passport"), "passport_valid_to",
                                    full_name("last_name", "first_name", "patronymic").alias("fio"), "phone"),
                     "client_id"))
    if blacklist is not None:
        listed = blacklist.select(F.col("passport_num").alias("passport"), "entry_dt")
        profile = profile.join(listed, "passport", "left")
    return profile


def enrich_transactions(facts: DataFrame, profile: DataFrame, keep: tuple = ()) -> DataFrame:
    """Fact rows joined to their card profile by exact card number; unknown cards drop out.

    Spark picks the join: it broadcasts a profile known to be small, and
    otherwise shuffles both sides on the card number and splits the partition
    of a hot card. ``keep`` names extra fact columns to carry along.
    """
    extra = [c for c in ("entry_dt",) if c in profile.columns]
    joined = facts.join(profile, "card_num")
    return joined.select(
        *keep, "transaction_id", F.col("transaction_date").alias("event_dt"), "amount", "oper_type", "oper_result",
        "terminal", "card_num", "account", "account_valid_to", "client_id", "passport", "passport_valid_to",
        "fio", "phone", *extra)


def orphan_transactions(facts: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Fact rows the rules never see, with the first missing link: card, account or client."""
    card_links = cards.select("card_num", F.col("account").alias("card_account"), F.lit(True).alias("card_ok"))
    account_links = accounts.select(F.col("account").alias("card_account"), F.col("client").alias("acct_client"),
                                    F.lit(True).alias("account_ok"))
    client_links = clients.select(F.col("client_id").alias("acct_client"), F.lit(True).alias("client_ok"))
    # What each known card lacks follows from the master tables alone; the facts are joined once.
    cards_seen = (card_links.join(account_links, "card_account", "left").join(client_links, "acct_client", "left")
                  .select("card_num", "card_ok", F.when(F.col("account_ok").isNull(), F.lit("unknown_account"))
                          .when(F.col("client_ok").isNull(), F.lit("unknown_client")).alias("missing")))
    linked = facts.select("transaction_id", "card_num").join(cards_seen, "card_num", "left")
    reason = F.when(F.col("card_ok").isNull(), F.lit("unknown_card")).otherwise(F.col("missing"))
    return linked.select("transaction_id", "card_num", reason.alias("reason")).filter(F.col("reason").isNotNull())
