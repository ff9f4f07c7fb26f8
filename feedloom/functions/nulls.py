"""Textual null markers of CSV fields.

Feed files are produced by tools that spell a missing value in many ways. The loader treats
exactly the markers below as NULL; look-alikes such as ``None``, ``-`` or a single blank are
real values. Matching is exact: case and surrounding blanks matter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 18 field texts read as NULL: the empty field plus the default NA markers of the
# common dataframe CSV readers.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)


def null_token_to_null(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """``c`` with every null marker replaced by NULL (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(list(tokens)), col)


def normalize_nulls(df: DataFrame, columns: Iterable[str], tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Replace null markers by NULL in the given text columns, keeping column order."""
    targets = set(columns)
    toks = list(tokens)
    return df.select(
        *[null_token_to_null(F.col(c), toks).alias(c) if c in targets else F.col(c) for c in df.columns]
    )
