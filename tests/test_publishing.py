"""The published warehouse holds no personal data and joins like the original."""

import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.pseudonyms import pseudonym
from cardwatch.plans import fraud, publishing
from cardwatch.sources.tables import load_inputs

TEXTS = ["4111", "4111 ", "a", "A", "", "é", None]
PERSONAL = {"last_name", "first_name", "patronymic", "fio", "date_of_birth"}


@pytest.mark.parametrize("secret", ["s", "long secret " * 9])  # made up for the test
def test_pseudonym_is_a_keyed_hash(spark, secret):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", pseudonym(F.col("t"), "card", secret).alias("p"))
    for r in rows.collect():
        want = None if r["t"] is None else hmac.new(secret.encode(), f"card:{r['t']}".encode(), "sha256").hexdigest()
        assert r["p"] == want
    with pytest.raises(ValueError):
        pseudonym(F.col("t"), "card", "")


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_copies_join_like_the_originals(spark, request, scratch, which):
    data_dir = request.getfixturevalue(which)
    facts = publishing.publish_pseudonymised_warehouse(spark, data_dir, secret="made up", out=f"{scratch}/copy")
    copy = {name: spark.read.parquet(f"{scratch}/copy/{name}") for name in publishing.IDENTIFIERS}
    inp, original = load_inputs(spark, data_dir), fraud.clean_transactions(spark, data_dir)
    assert facts.dtypes == original.dtypes
    counted = lambda df: Counter(df.drop("card_num").collect())
    assert counted(facts) == counted(original)
    chain = lambda f, k, a, c, b: (f.join(k, "card_num").join(a, "account").join(c, F.col("client") == F.col("client_id"))
                                   .join(b, "passport_num", "left").groupBy("transaction_id", "entry_dt").count())
    ours = chain(facts, copy["cards"], copy["accounts"], copy["clients"], copy["blacklist"])
    theirs = chain(original, inp.cards, inp.accounts, inp.clients, fraud.load_passport_blacklist(spark, data_dir))
    assert Counter(ours.collect()) == Counter(theirs.collect())
    report = fraud.fraud_report(spark, data_dir)
    assert copy["fraud_report"].count() == report.count()
    assert copy["fraud_report"].join(copy["clients"], "phone").count() == report.join(inp.clients, "phone").count()
    for rows in copy.values():
        for c in PERSONAL & set(rows.columns):
            assert rows.filter(F.col(c).isNotNull()).isEmpty()
