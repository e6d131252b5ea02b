"""Files load whatever their age, and consumers of one warehouse do not disturb each other."""

import os

import pytest

from cardwatch.functions.parsing import amount_is_valid, date_from_file_name, timestamp_is_valid
from cardwatch.operators.graph import connected_groups
from cardwatch.plans.warehouse import Warehouse, ingest_transactions, read_facts
from cardwatch.schemas import TXN_FILE_COLUMNS
from cardwatch.sources.text_files import read_transaction_files
from cardwatch.streaming.jobs import stream_card_sessions, stream_city_hourly_counts


def deliver(inbox, day, modified):
    """A made-up daily file with one row."""
    values = {"transaction_id": str(day), "transaction_date": f"2025-03-{day:02d} 10:00:00", "amount": "1,50"}
    path = os.path.join(inbox, f"transactions_{day:02d}032025.txt")
    with open(path, "w") as f:
        f.write(";".join(TXN_FILE_COLUMNS) + "\n" + ";".join(values.get(c, "x") for c in TXN_FILE_COLUMNS) + "\n")
    os.utime(path, (modified, modified))


def test_a_file_older_than_the_last_one_still_loads(spark, scratch):
    inbox, wh = os.path.join(scratch, "in"), Warehouse(os.path.join(scratch, "wh"))
    os.makedirs(inbox)
    deliver(inbox, 20, 1_741_000_000)
    ingest_transactions(spark, inbox, wh)
    deliver(inbox, 1, 1_741_000_000 - 30 * 86_400)
    ingest_transactions(spark, inbox, wh)
    assert {r["transaction_id"] for r in read_facts(spark, wh).collect()} == {"1", "20"}


def test_columns_follow_the_header_and_values_stay_as_delivered(spark, scratch):
    # Made-up lines: columns in reverse order with one more, a quoted value and an empty one.
    names = list(reversed(TXN_FILE_COLUMNS)) + ["remark"]
    values = {c: c for c in names} | {"card_num": '"C"', "amount": "", "terminal": 'a""b '}
    path = os.path.join(scratch, "transactions_01032025.txt")
    with open(path, "w") as f:
        f.write(";".join(names) + "\n" + (";".join(values[c] for c in names) + "\n") * 2)
    deliver(scratch, 2, 1_741_000_000)
    rows = [r.asDict() for r in read_transaction_files(spark, scratch).filter("file_name like '%01032025.txt'").collect()]
    expected = {c: values[c] or None for c in TXN_FILE_COLUMNS} | {"file_name": "transactions_01032025.txt"}
    assert rows == [expected, expected]
    with open(os.path.join(scratch, "transactions_03032025.txt"), "w") as f:
        f.write("transaction_id;amount\n1;2\n")
    with pytest.raises(Exception, match="no full header"):
        read_transaction_files(spark, scratch).collect()


def test_streams_keep_rows_of_any_delay(spark, scratch):
    inbox = os.path.join(scratch, "in")
    os.makedirs(inbox)
    for k, day in enumerate((20, 21, 1)):
        deliver(inbox, day, 1_741_000_000 + k)
    cities = spark.createDataFrame([("x", "X")], "terminal_id string, terminal_city string")
    counts = stream_city_hourly_counts(spark, inbox, Warehouse(os.path.join(scratch, "wh")), cities).collect()
    assert sorted((r["hour"].day, r["terminal_city"], r["txn_count"]) for r in counts) == [(1, "X", 1), (20, "X", 1), (21, "X", 1)]
    sessions = stream_card_sessions(spark, inbox, Warehouse(os.path.join(scratch, "wh"))).collect()
    assert sorted((r["session_start"].day, r["txn_count"]) for r in sessions) == [(1, 1), (20, 1), (21, 1)]


def test_values_and_names_must_match_to_the_end(spark):
    row = spark.createDataFrame([("2025-03-01 10:00:00\n", "1,5\n", "terminals_01032025 (1).xlsx", "a_01032025.xlsx")],
                                "t string, a string, f string, g string")
    got = row.select(timestamp_is_valid("t"), amount_is_valid("a"), date_from_file_name("f").isNull(),
                     date_from_file_name("g").isNotNull()).first()
    assert tuple(got) == (False, False, True, True)


def test_a_long_chain_of_clients_is_one_group(spark):
    rows = [(f"{k:04d}", f"p{k // 2}", f"t{(k + 1) // 2}") for k in range(300)] + [("9999", None, None)]
    groups = connected_groups(spark.createDataFrame(rows, "client_id string, passport_num string, phone string")).collect()
    assert {(r["group_id"], r["group_size"]) for r in groups} == {("0000", 300), ("9999", 1)} and len(groups) == 301
