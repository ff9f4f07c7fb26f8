"""Catalog tables held in an external relational database, through Spark's JDBC source.

Writes and reads run in parallel on the executors, one connection per partition. A keyed merge
goes through a staging table: the incoming rows are written in parallel to
``<target>_staging_<run>``, then one set-based ``MERGE`` statement and the staging table's
``DROP`` run in a single transaction. Only those SQL statements pass through the Spark driver,
never the rows. Connection strings and properties are never logged; :func:`redact` masks
credentials for messages.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources.tables import new_run_id


def redact(url: str) -> str:
    """A connection string with passwords and user-info removed, safe for messages."""
    url = re.sub(r"(?i)(password|pwd)=[^;&]*", r"\1=***", url)
    return re.sub(r"//[^/@]+@", "//***@", url)


def quote_ident(name: str, quote: str = '"') -> str:
    """Quote an identifier (``schema.table`` parts separately), doubling embedded quotes."""
    return ".".join(quote + part.replace(quote, quote * 2) + quote for part in name.split("."))


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "append",
               properties: Mapping[str, str] | None = None, batchsize: int = 10_000,
               num_partitions: int | None = None, column_types: str | None = None) -> None:
    """Write ``df`` to ``table``; ``num_partitions`` caps concurrent connections."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batchsize))
    if num_partitions:
        w = w.option("numPartitions", str(num_partitions))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()


def read_jdbc(spark: SparkSession, url: str, table: str, *, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetchsize: int = 10_000) -> DataFrame:
    """Read ``table``, split into ``num_partitions`` ranges of ``partition_column`` when given."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", str(fetchsize))
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
             .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()


def merge_sql(target: str, staging: str, keys: Sequence[str], columns: Sequence[str], quote: str = '"') -> str:
    """One set-based ``MERGE``: stored rows with the staged row's key (plain equality, so keys with
    a NULL part never match) take its other columns; other staged rows are inserted."""
    def q(c: str) -> str:
        return quote_ident(c, quote)

    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in columns if c not in keys)
    cols = ", ".join(q(c) for c in columns)
    vals = ", ".join(f"s.{q(c)}" for c in columns)
    matched = f" WHEN MATCHED THEN UPDATE SET {sets}" if sets else ""
    return (f"MERGE INTO {quote_ident(target, quote)} t USING {quote_ident(staging, quote)} s ON ({on})"
            f"{matched} WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def run_in_transaction(spark: SparkSession, url: str, statements: Sequence[str],
                       properties: Mapping[str, str] | None = None) -> None:
    """Run SQL statements on one connection in one transaction (rolled back on error)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def merge_into(spark: SparkSession, source: DataFrame, url: str, target: str, keys: Sequence[str], *,
               properties: Mapping[str, str] | None = None, num_partitions: int | None = None,
               quote: str = '"') -> str:
    """Merge ``source`` (one row per key) into ``target`` through a parallel-written staging table.

    Returns the staging table's name (already dropped when this returns normally).
    """
    staging = f"{target}_staging_{new_run_id()}"
    write_jdbc(source, url, quote_ident(staging, quote), mode="errorifexists", properties=properties, num_partitions=num_partitions)
    drop = f"DROP TABLE {quote_ident(staging, quote)}"
    try:
        run_in_transaction(spark, url, [merge_sql(target, staging, keys, source.columns, quote), drop], properties)
    except Exception:
        run_in_transaction(spark, url, [drop], properties)
        raise
    return staging
