"""Column expressions shared by the operators and jobs."""

from feedloom.functions.nulls import NULL_TOKENS, null_token_to_null, normalize_nulls
from feedloom.functions.text import canonical_name, error_class, file_stem, first_line
from feedloom.functions.time import bucket_start, seconds_between

__all__ = [
    "NULL_TOKENS",
    "null_token_to_null",
    "normalize_nulls",
    "file_stem",
    "first_line",
    "error_class",
    "canonical_name",
    "bucket_start",
    "seconds_between",
]
