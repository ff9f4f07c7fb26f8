"""Landing-manifest checks: export time, arrival lag and overtaking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.time import seconds_between


def exported_at(file_name: str = "file_name"):
    """UTC export time written in a feed file name as ``yyyyMMdd'T'HHmmss``."""
    stamp = F.regexp_extract(F.col(file_name), r"(\d{8}T\d{6})", 1)
    return F.when(stamp != "", F.to_timestamp(F.concat(stamp, F.lit("Z")), "yyyyMMdd'T'HHmmssX"))


def arrival_report(files: DataFrame) -> DataFrame:
    """Per file: export time, arrival, lag in seconds and whether a later export of the same
    kind arrived earlier (which makes arrival order differ from export order)."""
    f = files.select("file_name", "kind", exported_at().alias("exported_at"), "arrived_at")
    later = Window.partitionBy("kind").orderBy(F.unix_micros("exported_at")).rangeBetween(1, Window.unboundedFollowing)
    return f.select(
        "file_name",
        "kind",
        "exported_at",
        "arrived_at",
        seconds_between("arrived_at", "exported_at").alias("lag_s"),
        F.coalesce(F.min("arrived_at").over(later) < F.col("arrived_at"), F.lit(False)).alias("overtaken"),
    )
