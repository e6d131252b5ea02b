"""Publish the warehouse without personal data."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.functions.pseudonyms import pseudonym
from cardwatch.plans import fraud, terminals
from cardwatch.session import scratch_dir
from cardwatch.sources.tables import load_inputs

# Columns that identify somebody, with the kind of their text. One kind has the same pseudonyms everywhere.
IDENTIFIERS = {
    "facts": {"card_num": "card"},
    "blacklist": {"passport_num": "passport"},
    "terminal_history": {},
    "clients": {"client_id": "client", "passport_num": "passport", "phone": "phone"},
    "accounts": {"account": "account", "client": "client"},
    "cards": {"card_num": "card", "account": "account"},
    "fraud_report": {"passport": "passport", "phone": "phone"},
}
ERASED = {"last_name", "first_name", "patronymic", "fio", "date_of_birth"}


def without_personal_data(rows: DataFrame, identifiers: dict[str, str], secret: str) -> DataFrame:
    """``rows`` with pseudonyms in the identifying columns and nulls for names and dates of birth."""
    kinds = dict(rows.dtypes)
    return rows.withColumns({c: pseudonym(F.col(c), kind, secret) for c, kind in identifiers.items()} | {
        c: F.lit(None).cast(kinds[c]) for c in rows.columns if c in ERASED})


def publish_pseudonymised_warehouse(spark: SparkSession, data_dir: str, run_time: str = fraud.DEFAULT_RUN_TIME,
                                    secret: str | None = None, out: str | None = None) -> DataFrame:
    """Write a copy of all warehouse tables without personal data to the new folder ``out``; returns its facts.

    Joins between the copies match the same rows as between the originals. Give
    the same ``secret`` to each run whose copies should join to each other; by
    default a run makes its own and forgets it. The secret is part of the query
    plans, so keep this job's event log as safe as the originals.
    """
    out, secret = out or scratch_dir(spark, "published"), secrets.token_hex(32) if secret is None else secret
    inp = load_inputs(spark, data_dir)
    originals = {
        "facts": fraud.clean_transactions(spark, data_dir), "blacklist": fraud.load_passport_blacklist(spark, data_dir),
        "terminal_history": terminals.load_terminal_history(spark, data_dir), "clients": inp.clients,
        "accounts": inp.accounts, "cards": inp.cards, "fraud_report": fraud.fraud_report(spark, data_dir, run_time)}
    for name, rows in originals.items():
        without_personal_data(rows, IDENTIFIERS[name], secret).write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/facts")
