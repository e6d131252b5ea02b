"""Read the stored input tables with their fixed schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
folder. Reads are lazy: filters and column choices of the jobs reach the
Parquet scan, so a job reads only the columns and row groups it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwatch import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, conformed to its fixed schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = schemas.INPUT_SCHEMAS.get(name)
    return schemas.conform(df, schema) if schema is not None else df


@dataclass(frozen=True)
class Inputs:
    """The six tables of one data folder, as lazy DataFrames."""

    clients: DataFrame
    accounts: DataFrame
    cards: DataFrame
    txn_feed: DataFrame
    blacklist_feed: DataFrame
    terminal_snapshots: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        clients=read_table(spark, data_dir, "card_holders"),
        accounts=read_table(spark, data_dir, "card_accounts"),
        cards=read_table(spark, data_dir, "bank_cards"),
        txn_feed=read_table(spark, data_dir, "txn_feed"),
        blacklist_feed=read_table(spark, data_dir, "blacklist_feed"),
        terminal_snapshots=read_table(spark, data_dir, "terminal_snapshots"),
    )
