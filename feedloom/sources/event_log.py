"""The task event log as a table laid out by event time, so that a period reads only its own part."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import names_beside

_HOUR = 3600 * 1_000_000


def store_events(log: DataFrame, path: str) -> None:
    """Write an event log with one folder for each hour of ``ts`` (UTC).

    Rows are dealt out by time, so a busy hour is written by several tasks. Copies of an event share its
    ``ts`` and stay in one hour.
    """
    placed = log.withColumn("hour", F.expr(f"unix_micros(ts) div {_HOUR}")).repartitionByRange("ts", "event_id")
    placed.sortWithinPartitions("hour", "ts").write.mode("append").partitionBy("hour").parquet(path)


def read_events(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Events with ``start`` <= ``ts`` < ``end``; only folders of these hours are read. Times without a zone are UTC."""
    low, high = _micros(start), _micros(end)
    hours = F.col("hour").between(low // _HOUR, (high - 1) // _HOUR)
    return spark.read.parquet(path).where(hours & (F.col("ts") >= F.timestamp_micros(F.lit(low))) & (F.col("ts") < F.timestamp_micros(F.lit(high)))).drop("hour")


def last_event(spark: SparkSession, path: str) -> datetime | None:
    """The greatest ``ts`` of the log (UTC), from its last hour alone."""
    hours = [int(name[5:]) for name in names_beside(spark, f"{path}/x") if name.startswith("hour=") and name[5:].isdigit()]
    if not hours:
        return None
    latest = spark.read.parquet(f"{path}/hour={max(hours)}").agg(F.max(F.unix_micros("ts"))).first()[0]
    return datetime.fromtimestamp(latest // 1_000_000, timezone.utc).replace(microsecond=latest % 1_000_000)


def _micros(time: datetime) -> int:
    time = time if time.tzinfo else time.replace(tzinfo=timezone.utc)
    return int(time.replace(microsecond=0).timestamp()) * 1_000_000 + time.microsecond
