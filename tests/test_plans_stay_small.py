"""What moves between tasks: numbers instead of text, and each row once."""

import re

from pyspark.sql import functions as F

from cardwatch.operators import facts


def _feed(spark):
    # Made-up feed rows: two that differ only in which value is missing, and one repeated row.
    rows = [(1, "2025-03-01 10:00:00", "5", None, "x", "SUCCESS", "T1"), (1, "2025-03-01 10:00:00", "5", "x", None, "SUCCESS", "T1"),
            (2, "2025-03-01 11:00:00", "bad", "x", "x", "SUCCESS", "T1"), (2, "2025-03-01 11:00:00", "bad", "x", "x", "SUCCESS", "T1")]
    schema = ("transaction_id long, transaction_date string, amount string, card_num string, oper_type string, oper_result string, "
              "terminal string")
    return spark.createDataFrame(rows, schema).withColumn("file_name", F.lit("transactions_01032025.txt"))


def test_feed_validation_groups_on_hashes(spark):
    found = facts.validate_transaction_feed(_feed(spark))
    row = found.first()
    assert (row.row_count, row.bad_amount_rows, row.repeated_rows, row.verdict) == (4, 2, 1, "reject")
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("terminal" in k for k in keys), keys
