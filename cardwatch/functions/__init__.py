"""Column expressions shared by the operators."""

from cardwatch.functions.parsing import (
    amount_is_valid, amount_ok, date_from_file_name, full_name, money, parse_amount, parse_timestamp,
    rounded_amount, run_time, timestamp_is_valid,
)
