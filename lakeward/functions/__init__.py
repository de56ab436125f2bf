"""Column expressions: every function takes and returns ``pyspark.sql.Column`` and stays JVM-side."""

from lakeward.functions.dates import calendar_age, days_between, null_if_before
from lakeward.functions.numeric import (
    clean_amount, exact_difference, fit_decimal, non_negative, null_if_negative, round_amount, round_sum,
)
from lakeward.functions.text import (
    digits_only, full_address, normalized_email, strip_whitespace, tax_id_key,
)

__all__ = [
    "calendar_age", "clean_amount", "days_between", "digits_only", "exact_difference", "fit_decimal", "full_address",
    "non_negative", "normalized_email", "null_if_before", "null_if_negative", "round_amount",
    "round_sum", "strip_whitespace", "tax_id_key",
]
