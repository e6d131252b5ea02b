"""Fixed schemas of the input tables and of the warehouse tables.

Identifiers stay text: client IDs carry a ``VIP-`` prefix and 20-digit account
numbers overflow a long. Timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(), "date": DateType(), "bigint": LongType(), "int": IntegerType(),
    "timestamp_ntz": TimestampNTZType(), "decimal(10,2)": DecimalType(10, 2), "boolean": BooleanType(),
}


def _struct(columns: str) -> StructType:
    """``"name type, name type"`` with the simple type names used in this module."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", columns):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# Master data.
CLIENTS = _struct(
    "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
    "passport_num string, passport_valid_to date, phone string, create_dt date, update_dt date")
ACCOUNTS = _struct("account string, valid_to date, client string, create_dt date, update_dt date")
CARDS = _struct("card_num string, account string, create_dt date, update_dt date")

# Raw feeds as staged: every transaction column but the ID is text.
TXN_FEED = _struct(
    "transaction_id bigint, transaction_date string, amount string, card_num string, oper_type string, "
    "oper_result string, terminal string, file_name string")
BLACKLIST_FEED = _struct("passport string, date timestamp_ntz, file_name string")
TERMINAL_SNAPSHOTS = _struct(
    "terminal_id string, terminal_type string, terminal_city string, terminal_address string, file_name string")

# Raw transaction lines read from text files: all text.
TXN_FILE_COLUMNS = ["transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result",
                    "terminal"]
TXN_STAGING = _struct(
    "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, "
    "oper_result string, terminal string, file_name string")
TERMINAL_STAGING = _struct(
    "terminal_id string, terminal_type string, terminal_city string, terminal_address string, effective_from date")

# Warehouse tables.
FACT_TRANSACTION = _struct(
    "transaction_id string, transaction_date timestamp_ntz, amount decimal(10,2), card_num string, "
    "oper_type string, oper_result string, terminal string, file_name string")
PASSPORT_BLACKLIST = _struct("passport_num string, entry_dt date")
TERMINAL_HISTORY = _struct(
    "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
    "effective_from date, effective_to date, deleted_flg int")
FRAUD_REPORT = _struct(
    "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, report_dt timestamp_ntz")
FRAUD_SUMMARY = _struct(
    "event_date date, type_fraud string, count_fraud_operation int, report_dt timestamp_ntz")

INPUT_SCHEMAS = {
    "card_holders": CLIENTS,
    "card_accounts": ACCOUNTS,
    "bank_cards": CARDS,
    "txn_feed": TXN_FEED,
    "blacklist_feed": BLACKLIST_FEED,
    "terminal_snapshots": TERMINAL_SNAPSHOTS,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, cast to its types, in its order.

    Casting text to a decimal or timestamp here would hide bad values, so
    callers type raw text with :mod:`cardwatch.functions.parsing` first.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
