"""Column expressions built only from Spark's built-in functions (no Python UDFs)."""

from tabinsight.functions.dates import date_parts, days_since, parse_date, valid_date_text
from tabinsight.functions.hashing import hash_bucket, hash_rank_key
from tabinsight.functions.numeric import abs_error, clean_number, null_flag, round_measure
from tabinsight.functions.vectors import vector_elements

__all__ = [
    "abs_error",
    "clean_number",
    "date_parts",
    "days_since",
    "hash_bucket",
    "hash_rank_key",
    "null_flag",
    "parse_date",
    "round_measure",
    "valid_date_text",
    "vector_elements",
]
