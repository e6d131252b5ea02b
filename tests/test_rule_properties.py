"""The sequence rules agree with a direct evaluation on random passports, whatever the time split.

All rows are made up for the test.
"""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings, strategies as st

from cardwatch.operators import rules as ru

RUN = "2025-03-31 00:00:00"
BASE = datetime(2025, 3, 1, 4, 0, 0)
# Terminal -> cities of its history rows in effective_from order (None: no history at all).
TERMINALS = {"T1": ["X"], "T2": ["Y"], "T3": ["X", "Y"], "T4": None, "T5": [None]}

row = st.tuples(
    st.sampled_from(["P1", "P2", None]),
    st.integers(min_value=0, max_value=200),          # minutes after BASE
    st.sampled_from(list(TERMINALS)),
    st.sampled_from([100, 200, 300, 400, 500]),
    st.sampled_from(["REJECT", "SUCCESS", "success"]),
    st.integers(min_value=1, max_value=3),            # copies
)


def _enriched(spark, rows):
    data = []
    for i, (passport, minutes, term, amount, result, copies) in enumerate(rows):
        for _ in range(copies):
            data.append((str(1000 + i), BASE + timedelta(minutes=minutes), Decimal(amount), result, term, "C1",
                         passport, f"fio {passport}", "phone"))
    df = spark.createDataFrame(data, "transaction_id string, event_dt timestamp_ntz, amount decimal(10,2), "
                                     "oper_result string, terminal string, card_num string, passport string, "
                                     "fio string, phone string")
    prof = [(t, BASE.date(), c[0], c[-1], sum(1 for a, b in zip(c, c[1:]) if a and b and a != b))
            for t, c in TERMINALS.items() if c is not None]
    profile = spark.createDataFrame(prof, "terminal_id string, first_from date, first_city string, last_city string, "
                                          "inner_changes int")
    return ru.attach_city_profile(df, profile), data


def _direct(data):
    """City rule over explicit (transaction, history row) pairs, guessing rule over rows."""
    hits = Counter()
    key = lambda r: (r[1], r[0], r[4] or "￿", r[5], r[2], r[3])
    for passport in {r[6] for r in data}:
        seq = sorted([r for r in data if r[6] == passport], key=key)
        pairs = []
        for r in seq:
            cities = TERMINALS[r[4]] or [None]
            pairs += [(r, c) for c in cities]
        # Pairs of identical copies interleave; cities repeat per copy, so order by row key then city index.
        pairs.sort(key=lambda p: key(p[0]) + ((TERMINALS[p[0][4]] or [None]).index(p[1]),))
        for (prev, pc), (cur, cc) in zip(pairs, pairs[1:]):
            if pc is not None and cc is not None and pc != cc and prev[1] > cur[1] - timedelta(hours=1):
                hits[(cur[1], passport, "diff_town")] += 1
        for i in range(3, len(seq)):
            a, b, c, d = seq[i - 3], seq[i - 2], seq[i - 1], seq[i]
            if (d[3] == "SUCCESS" and a[3] == b[3] == c[3] == "REJECT" and a[2] > b[2] > c[2] > d[2]
                    and a[1] > d[1] - timedelta(minutes=20)):
                hits[(d[1], passport, "amount_selection")] += 1
    return hits


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=14))
def test_sequence_rules_match_direct_evaluation(spark, rows):
    enriched, data = _enriched(spark, rows)
    hits = ru.rule_hits(enriched, RUN, rules=(ru.DIFFERENT_CITY, ru.AMOUNT_GUESSING), split=timedelta(hours=1))
    got = Counter((h.event_dt, h.passport, h.event_type) for h in hits.collect())
    assert got == _direct(data)
