"""Money that passes through an account, against a plain queue of deposits."""

from collections import deque
from datetime import datetime, timedelta

import numpy as np

from cardwatch.operators.accounts import pass_through_accounts


def passed(events, hours):
    """Take each withdrawal from the oldest deposits left."""
    queue, total = deque(), 0
    for at, kind, amount in sorted(events):
        if kind == "DEPOSIT":
            queue.append([at, amount])
            continue
        while amount and queue:
            part = min(amount, queue[0][1])
            total += part if at - queue[0][0] <= timedelta(hours=hours) else 0
            amount -= part
            queue[0][1] -= part
            if not queue[0][1]:
                queue.popleft()
    return total


def test_passed_money_equals_plain_queue(spark):
    rng = np.random.default_rng(12)
    rows, events = [], {}
    for k in range(1500):  # made-up moves, many at the same hour
        card, kind = f"c{rng.integers(0, 12)}", str(rng.choice(["DEPOSIT", "WITHDRAW"]))
        at, amount = datetime(2025, 3, 1) + timedelta(hours=int(rng.integers(0, 400))), int(rng.integers(1, 90))
        rows.append((card, at, kind, "SUCCESS", amount))
        events.setdefault(f"a{int(card[1:]) // 2}", []).append((at, kind, amount))
    rows += [("c1", None, "DEPOSIT", "SUCCESS", 5), ("c1", at, "DEPOSIT", "REJECT", 5), ("c1", at, "DEPOSIT", "SUCCESS", None),
             ("other", at, "DEPOSIT", "SUCCESS", 5), ("lone", at, "WITHDRAW", "SUCCESS", 5), (None, at, "DEPOSIT", "SUCCESS", 5)]
    moves = spark.createDataFrame(rows, "card_num string, transaction_date timestamp_ntz, oper_type string, oper_result string, n int")
    moves = moves.selectExpr("*", "cast(n as decimal(10,2)) as amount")
    cards = spark.createDataFrame([(f"c{k}", f"a{k // 2}") for k in range(12)] + [("other", None), ("lone", "b")],
                                  "card_num string, account string")
    for hours in (0, 5, 24, 60):
        got = {r["account"]: r for r in pass_through_accounts(moves, cards, hours).collect()}
        assert got.keys() == events.keys()
        for account, own in events.items():
            paid_in = [amount for _, kind, amount in own if kind == "DEPOSIT"]
            assert (got[account]["deposit_count"], got[account]["deposited_amount"]) == (len(paid_in), sum(paid_in))
            assert got[account]["passed_amount"] == passed(own, hours)
