"""Boundary cases of cleaning, terminal history and the four rules, on small hand-built rows.

All names, passports, cards and terminals below are made up for the tests.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest


from cardwatch import schemas
from cardwatch.operators import blacklist as bl, enrich as en, facts as fa, rules as ru
from cardwatch.operators import terminals as te

RUN = "2025-03-31 00:00:00"


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.TXN_FEED)


@pytest.mark.parametrize("text,expected", [
    ("1046,40", Decimal("1046.40")), ("1046.40", Decimal("1046.40")), ("1046,405", Decimal("1046.41")),
    ("1046,404", Decimal("1046.40")), (" 12,5 ", Decimal("12.50")), ("7", Decimal("7.00")),
    ("99999999,99", Decimal("99999999.99")), ("99999999,995", "bad"), ("150000000,00", "bad"),
    ("1 046,40", "bad"), ("12,", "bad"), ("-5,00", "bad"), ("1,2,3", "bad"), ("", "bad"), (None, None),
    ("0,0049999", Decimal("0.00")),
])
def test_amount_typing(spark, text, expected):
    df = feed_rows(spark, [(1, "2025-03-01 10:00:00", text, "C", "PAYMENT", "SUCCESS", "T", "f_01032025.txt")])
    clean = fa.clean_transactions(df).collect()
    bad = fa.quarantine_transactions(df).collect()
    if expected == "bad":
        assert not clean and bad[0].reason == "bad_amount"
    else:
        assert not bad and clean[0].amount == expected


@pytest.mark.parametrize("text,ok", [
    ("2025-03-01 10:00:00", True), ("2024-02-29 23:59:59", True), ("2025-02-30 10:15:00", False),
    ("2025-03-01 24:00:00", False), ("31.03.2025 9:05", False), ("2025-03-1O 12:00:00", False), ("", False),
    (None, False), ("2025-03-01T10:00:00", False), ("2025-03-01 10:00:00.5", False),
])
def test_timestamp_typing(spark, text, ok):
    df = feed_rows(spark, [(1, text, "1,00", "C", "PAYMENT", "SUCCESS", "T", "f_01032025.txt")])
    assert (fa.clean_transactions(df).count() == 1) == ok
    if not ok:
        assert fa.quarantine_transactions(df).first().reason == "bad_timestamp"


def test_bad_timestamp_wins_and_copies_stay(spark):
    df = feed_rows(spark, [(1, "bad", "x", "C", "P", "S", "T", "f"), (2, "2025-03-01 10:00:00", "1,00", "C", "P",
                                                                       "S", "T", "f")] + [
        (3, "2025-03-01 10:00:00", "2,00", "C", "P", "S", "T", "f")] * 2)
    assert fa.quarantine_transactions(df).first().reason == "bad_timestamp"
    assert fa.clean_transactions(df).filter("transaction_id = '3'").count() == 2


def test_blacklist_earliest_dated_listing(spark):
    rows = [("P1", datetime(2025, 3, 2), "f1"), ("P1", datetime(2025, 3, 1), "f2"), ("P2", None, "f1"),
            ("P2", datetime(2025, 3, 2), "f2"), ("P3", None, "f1"), ("P1 ", datetime(2025, 3, 5), "f1")]
    df = spark.createDataFrame(rows, schemas.BLACKLIST_FEED)
    got = {r.passport_num: r.entry_dt for r in bl.earliest_blacklist(df).collect()}
    assert got == {"P1": date(2025, 3, 1), "P2": date(2025, 3, 2), "P3": None, "P1 ": date(2025, 3, 5)}


OPEN = date(5999, 12, 31)


def _history(spark, addresses, cities=None):
    rows = []
    for day, addr in enumerate(addresses, start=1):
        if addr == "-":
            continue
        city = cities[day - 1] if cities else "X"
        rows.append(("T1", "POS", city, addr, f"terminals_{day:02d}032025.xlsx"))
    df = spark.createDataFrame(rows, schemas.TERMINAL_SNAPSHOTS)
    return sorted(((r.terminal_address, r.effective_from.day, "open" if r.effective_to == OPEN else r.effective_to.day,
                    r.deleted_flg) for r in te.terminal_history(df).collect()), key=str)


@pytest.mark.parametrize("addresses,expected", [
    (["A", "A", "A"], [("A", 1, "open", 0)]),
    (["A", "B", "B"], [("A", 1, 1, 1), ("B", 2, "open", 0)]),
    (["A", "A", "B"], [("A", 1, "open", 0), ("A", 2, 2, 1), ("B", 3, "open", 0)]),
    (["A", "B", "A"], [("A", 1, 1, 1), ("A", 3, "open", 0), ("B", 2, 2, 1)]),
    (["A", "A", "B", "A"], [("A", 1, "open", 0), ("A", 2, 2, 1), ("B", 3, 3, 1)]),
    (["A", "A", "-"], [("A", 1, "open", 0)]),
])
def test_terminal_history_change_rule(spark, addresses, expected):
    assert _history(spark, addresses) == sorted(expected, key=str)


def test_terminal_history_null_address_and_city_only(spark):
    got = _history(spark, ["A", None, "B"])
    assert sorted(got, key=str) == sorted([("A", 1, "open", 0), (None, 2, 2, 1), ("B", 3, "open", 0)], key=str)
    assert _history(spark, ["A", "A"], cities=["X", "Y"]) == [("A", 1, "open", 0)]


def _world(spark, txns, passport_valid_to=None, account_valid_to=None, listed=None, cities=None,
           second_client=False):
    """One client (passport P1) with account A1 and cards C1, C2; transactions as (id, ts, amount, card,
    result, terminal)."""
    clients = [("1", "Ivanov", "Ivan", None, date(1980, 1, 1), "P1", passport_valid_to, "+7 1", None, None)]
    if second_client:
        clients.append(("2", "Petrov", "Petr", "P", date(1980, 1, 1), "P1", None, "+7 2", None, None))
    accounts = [("A1", account_valid_to, "1", None, None)] + ([("A2", None, "2", None, None)] if second_client else [])
    cards = [("C1", "A1", None, None), ("C2", "A1", None, None)] + ([("C3", "A2", None, None)] if second_client else [])
    feed = [(i, ts, amt, card, "PAYMENT", res, term, "transactions_01032025.txt")
            for i, ts, amt, card, res, term in txns]
    listings = [("P1", datetime.combine(listed, datetime.min.time()), "b")] if listed else []
    snaps = []
    for term, city_list in (cities or {"T1": ["X"]}).items():
        for k, city in enumerate(city_list, start=1):
            snaps.append((term, "POS", city, f"addr {k}" if len(city_list) > 1 else "addr", f"terminals_{k:02d}032025.xlsx"))
    c = spark.createDataFrame(clients, schemas.CLIENTS)
    a = spark.createDataFrame(accounts, schemas.ACCOUNTS)
    k = spark.createDataFrame(cards, schemas.CARDS)
    f = fa.clean_transactions(spark.createDataFrame(feed, schemas.TXN_FEED))
    b = bl.earliest_blacklist(spark.createDataFrame(listings, schemas.BLACKLIST_FEED))
    s = spark.createDataFrame(snaps, schemas.TERMINAL_SNAPSHOTS)
    enriched = en.enrich_transactions(f, en.card_profile(k, a, c, blacklist=b))
    return ru.attach_city_profile(enriched, te.terminal_city_profile(te.terminal_history(s)))


def _hits(rows, rule):
    return sorted(r.event_dt.strftime("%d %H:%M:%S") for r in ru.rule_hits(rows, RUN, rules=(rule,)).collect())


@pytest.mark.parametrize("pvt,listed,avt,ts,result,card,r1,r2", [
    (date(2025, 3, 1), None, date(2025, 3, 1), "2025-03-01 23:59:59", "SUCCESS", "C1", 0, 0),
    (date(2025, 3, 1), None, date(2025, 3, 1), "2025-03-02 00:00:00", "SUCCESS", "C1", 1, 1),
    (None, None, None, "2025-03-02 12:00:00", "SUCCESS", "C1", 0, 0),
    (None, date(2025, 3, 2), None, "2025-03-02 12:00:00", "SUCCESS", "C1", 0, 0),
    (None, date(2025, 3, 1), None, "2025-03-02 12:00:00", "SUCCESS", "C1", 1, 0),
    (date(2025, 3, 1), date(2025, 3, 1), None, "2025-03-02 12:00:00", "SUCCESS", "C1", 1, 0),
    (date(2025, 3, 1), None, date(2025, 3, 1), "2025-03-02 12:00:00", "REJECT", "C1", 1, 1),
    (date(2025, 3, 1), None, date(2025, 3, 1), "2025-03-02 12:00:00", "SUCCESS", "C9", 0, 0),
])
def test_passport_and_account_rules(spark, pvt, listed, avt, ts, result, card, r1, r2):
    rows = _world(spark, [(1, ts, "10,00", card, result, "T1")], passport_valid_to=pvt, account_valid_to=avt,
                  listed=listed)
    assert len(_hits(rows, ru.INVALID_PASSPORT)) == r1
    assert len(_hits(rows, ru.INVALID_ACCOUNT)) == r2


@pytest.mark.parametrize("txns,expected", [
    ([("X", "10:00:00"), ("Y", "10:59:59")], ["01 10:59:59"]),
    ([("X", "10:00:00"), ("Y", "11:00:00")], []),
    ([("X", "10:00:00"), ("Y", "10:10:00"), ("Y", "10:20:00")], ["01 10:10:00"]),
    ([("X", "10:00:00"), ("Y", "10:10:00"), ("X", "10:20:00")], ["01 10:10:00", "01 10:20:00"]),
    ([("X", "10:00:00"), ("?", "10:10:00"), ("Y", "10:20:00")], []),
])
def test_different_city(spark, txns, expected):
    terms = {"X": "TX", "Y": "TY", "?": "T?"}
    rows = [(i, f"2025-03-01 {t}", "1,00", "C1", "SUCCESS", terms[c]) for i, (c, t) in enumerate(txns, start=10)]
    world = _world(spark, rows, cities={"TX": ["X"], "TY": ["Y"]})
    assert _hits(world, ru.DIFFERENT_CITY) == expected


def test_deliveries_of_one_transaction_that_differ_pair_by_history_date(spark):
    # Made-up re-delivery of one ID without its amount, at a terminal listed in two cities.
    world = _world(spark, [(1, "2025-03-01 10:00:00", "1,00", "C1", "SUCCESS", "T1"),
                           (1, "2025-03-01 10:00:00", None, "C1", "SUCCESS", "T1")], cities={"T1": ["X", "Y"]})
    assert _hits(world, ru.DIFFERENT_CITY) == ["01 10:00:00"]
    # Made-up re-delivery that names a terminal without history: it follows the known one.
    world = _world(spark, [(1, "2025-03-01 10:00:00", "1,00", "C1", "SUCCESS", "T1"),
                           (2, "2025-03-01 10:10:00", "1,00", "C1", "SUCCESS", "A?"),
                           (2, "2025-03-01 10:10:00", "1,00", "C1", "SUCCESS", "T2"),
                           (3, "2025-03-01 10:20:00", "1,00", "C1", "SUCCESS", "T1")],
                   cities={"T1": ["X"], "T2": ["Y"]})
    assert _hits(world, ru.DIFFERENT_CITY) == ["01 10:10:00"]


def test_different_city_across_cards_midnight_and_moved_terminal(spark):
    world = _world(spark, [(1, "2025-03-01 10:00:00", "1,00", "C1", "SUCCESS", "TX"),
                           (2, "2025-03-01 10:10:00", "1,00", "C2", "SUCCESS", "TY")],
                   cities={"TX": ["X"], "TY": ["Y"]})
    assert _hits(world, ru.DIFFERENT_CITY) == ["01 10:10:00"]
    world = _world(spark, [(1, "2025-03-01 23:50:00", "1,00", "C1", "SUCCESS", "TX"),
                           (2, "2025-03-02 00:10:00", "1,00", "C1", "SUCCESS", "TY")],
                   cities={"TX": ["X"], "TY": ["Y"]})
    assert _hits(world, ru.DIFFERENT_CITY) == ["02 00:10:00"]
    # A terminal whose history holds two cities flags its own single transaction once.
    world = _world(spark, [(1, "2025-03-01 10:00:00", "1,00", "C1", "SUCCESS", "TM")], cities={"TM": ["X", "Y"]})
    assert _hits(world, ru.DIFFERENT_CITY) == ["01 10:00:00"]


def test_shared_passport_is_one_sequence(spark):
    world = _world(spark, [(1, "2025-03-01 10:00:00", "1,00", "C1", "SUCCESS", "TX"),
                           (2, "2025-03-01 10:10:00", "1,00", "C3", "SUCCESS", "TY")],
                   cities={"TX": ["X"], "TY": ["Y"]}, second_client=True)
    hits = ru.rule_hits(world, RUN, rules=(ru.DIFFERENT_CITY,)).collect()
    assert [h.fio for h in hits] == ["Petrov Petr P"]


@pytest.mark.parametrize("seq,expected", [
    ([(400, "R", "10:00:00"), (300, "R", "10:05:00"), (200, "R", "10:10:00"), (100, "S", "10:19:59")], ["01 10:19:59"]),
    ([(400, "R", "10:00:00"), (300, "R", "10:05:00"), (200, "R", "10:10:00"), (100, "S", "10:20:00")], []),
    ([(400, "R", "10:00:00"), (300, "R", "10:01:00"), (300, "R", "10:02:00"), (100, "S", "10:03:00")], []),
    ([(300, "R", "10:00:00"), (200, "R", "10:01:00"), (100, "S", "10:02:00")], []),
    ([(50, "R", "09:00:00"), (400, "R", "10:00:00"), (300, "R", "10:01:00"), (200, "R", "10:02:00"),
      (100, "S", "10:03:00")], ["01 10:03:00"]),
    ([(400, "R", "10:00:00"), (300, "R", "10:01:00"), (250, "S", "10:02:00"), (200, "R", "10:03:00"),
      (100, "S", "10:04:00")], []),
    ([(400, "R", "10:00:00"), (300, "R", "10:01:00"), (200, "R", "10:02:00"), (100, "S", "10:03:00"),
      (50, "S", "10:04:00")], ["01 10:03:00"]),
])
def test_amount_guessing(spark, seq, expected):
    res = {"R": "REJECT", "S": "SUCCESS"}
    rows = [(i, f"2025-03-01 {t}", f"{a},00", "C1", res[r], "T1") for i, (a, r, t) in enumerate(seq, start=10)]
    assert _hits(_world(spark, rows), ru.AMOUNT_GUESSING) == expected


def test_amount_guessing_is_case_sensitive_and_spans_cards(spark):
    rows = [(10, "2025-03-01 10:00:00", "400,00", "C1", "REJECT", "T1"),
            (11, "2025-03-01 10:01:00", "300,00", "C2", "REJECT", "T1"),
            (12, "2025-03-01 10:02:00", "200,00", "C1", "REJECT", "T1"),
            (13, "2025-03-01 10:03:00", "100,00", "C2", "SUCCESS", "T1")]
    assert _hits(_world(spark, rows), ru.AMOUNT_GUESSING) == ["01 10:03:00"]
    rows[3] = (13, "2025-03-01 10:03:00", "100,00", "C2", "success", "T1")
    assert _hits(_world(spark, rows), ru.AMOUNT_GUESSING) == []


def test_sequences_cross_time_buckets(spark):
    # The split into time buckets must not lose a predecessor just before a bucket edge.
    rows = [(10, "2025-03-01 05:50:00", "400,00", "C1", "REJECT", "TX"),
            (11, "2025-03-01 05:55:00", "300,00", "C1", "REJECT", "TX"),
            (12, "2025-03-01 05:59:59", "200,00", "C1", "REJECT", "TX"),
            (13, "2025-03-01 06:00:00", "100,00", "C1", "SUCCESS", "TY")]
    world = _world(spark, rows, cities={"TX": ["X"], "TY": ["Y"]})
    assert _hits(world, ru.AMOUNT_GUESSING) == ["01 06:00:00"]
    assert _hits(world, ru.DIFFERENT_CITY) == ["01 06:00:00"]


def test_rule_plans_have_no_cartesian_product_or_python(spark):
    world = _world(spark, [(1, "2025-03-02 12:00:00", "10,00", "C1", "SUCCESS", "T1")])
    plan = ru.rule_hits(world, RUN)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
