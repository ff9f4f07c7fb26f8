"""Time expressions independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_start(c: Column | str, seconds: int) -> Column:
    """Start of the tumbling interval of ``seconds`` holding timestamp ``c``.

    Intervals are aligned to the Unix epoch, so 300 gives 5-minute windows aligned to whole
    hours and 3600 whole UTC hours, whatever the session time zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col) / F.lit(step)) * F.lit(step))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in (fractional) seconds."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)
