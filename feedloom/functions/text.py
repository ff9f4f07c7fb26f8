"""Text expressions: file stems, first lines, error classes and canonical product names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stem(c: Column | str) -> Column:
    """File name without its last extension.

    The last ``.`` splits stem and extension unless it is the first character
    (``.profile`` stays whole); ``a.csv.gz`` gives ``a.csv``; case is kept.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"(?s)^(.+)\.[^.]*$", "$1")


def first_line(c: Column | str) -> Column:
    """Text before the first line break (CR or LF); the whole text when there is none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(col, r"^([^\r\n]*)", 1)


def error_class(c: Column | str) -> Column:
    """Error class of an exception text: its first line up to the first ``:``."""
    return F.regexp_extract(first_line(c), r"^([^:]*)", 1)


@F.pandas_udf(T.StringType())
def _nfc_casefold(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def canonical_name(c: Column | str) -> Column:
    """Name in Unicode NFC form, surrounding white space removed, lower-cased.

    Spark has no Unicode normalisation function, so this one step runs as an Arrow-batched
    pandas UDF; it is applied to distinct names only, never to every catalog row.
    """
    col = F.col(c) if isinstance(c, str) else c
    return _nfc_casefold(col)
