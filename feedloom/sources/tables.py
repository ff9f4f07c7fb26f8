"""Path-based Parquet tables and the CSV dumps the jobs write.

A table is a folder of Parquet files. A run first writes its whole change beside the table: new rows
to ``<table>.add-<run>``, a new version to ``<table>.next-<run>``. Feed jobs then log the run, which
decides that the change counts, and move it in. A run that stops before the log changes nothing; one
that stops after it is finished by the next (:func:`settle_table`). A replaced version is kept as
``<table>.prev-<run>`` for recovery and removed only by the operator's retention policy. One writer
per table is assumed.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedloom.session import make_path, names_beside, path_exists, rename_path

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

# Options that make Spark's CSV writer and reader round-trip text exactly: doubled quotes,
# no trimming of blanks, NULL as an empty field and empty text as a quoted empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table; a missing table raises, unless a ``schema`` is given (then it is empty)."""
    if schema is not None and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType = CATALOG_SCHEMA) -> None:
    """Create an empty table with ``schema`` unless one exists."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def create_table(df: DataFrame, path: str) -> None:
    """Write a new table; fails when it exists."""
    df.write.mode("errorifexists").parquet(path)


def create_table_by(df: DataFrame, column: str, path: str) -> None:
    """Write a new table with one folder for each value of ``column``."""
    df.write.mode("errorifexists").partitionBy(column).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str, run_id: str | None = None) -> str:
    """Replace the table at ``path`` by ``df`` (which may read ``path`` itself).

    The new version is written completely before the old one is moved aside; returns where the
    previous version was kept (empty text when there was none).
    """
    run_id = run_id or new_run_id()
    df.write.mode("errorifexists").parquet(f"{path}.next-{run_id}")
    return swap_in(spark, path, run_id)


def swap_in(spark: SparkSession, path: str, run_id: str) -> str:
    """Put the version that ``run_id`` wrote in place of the table."""
    previous = ""
    if table_exists(spark, path):
        previous = f"{path}.prev-{run_id}"
        rename_path(spark, path, previous)
    rename_path(spark, f"{path}.next-{run_id}", path)
    return previous


def move_in(spark: SparkSession, path: str, run_id: str) -> None:
    """Add the files that ``run_id`` wrote to the table; those already moved are not there any more."""
    staged = f"{path}.add-{run_id}"
    for name in names_beside(spark, f"{staged}/x"):
        if name.startswith("part-"):
            rename_path(spark, f"{staged}/{name}", f"{path}/{name}")


def move_in_by(spark: SparkSession, staged: str, column: str, root: str) -> None:
    """Add the files of :func:`create_table_by` to one table for each value in ``root``, in the order they were written."""
    for folder in sorted(names_beside(spark, f"{staged}/x")):
        if folder.startswith(f"{column}="):
            table = f"{root}/{unquote(folder[len(column) + 1 :])}"
            make_path(spark, table)
            for name in sorted(names_beside(spark, f"{staged}/{folder}/x")):
                if name.startswith("part-"):
                    rename_path(spark, f"{staged}/{folder}/{name}", f"{table}/{name}")


def settle_table(spark: SparkSession, path: str, log_path: str | None = None) -> None:
    """Finish or undo what a stopped run left, before the table is read again."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    beside = names_beside(spark, path)
    runs = {kind: [n[len(name) + len(kind) + 2 :] for n in beside if n.startswith(f"{name}.{kind}-")]
            for kind in ("add", "next", "prev")}
    if name not in beside and runs["prev"]:  # stopped between the two renames of a swap
        last = runs["prev"][0]
        rename_path(spark, f"{path}.{'next' if last in runs['next'] else 'prev'}-{last}", path)
        runs["next"] = [run for run in runs["next"] if run != last]
    if log_path and (runs["add"] or runs["next"]) and path_exists(spark, log_path):
        logged = {r.run_id for r in spark.read.parquet(log_path).select("run_id").distinct().collect()}
        for run in runs["next"]:
            if run in logged:
                swap_in(spark, path, run)
        for run in runs["add"]:
            if run in logged:
                move_in(spark, path, run)


def write_csv(df: DataFrame, path: str, partition_by: str | list[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Headed CSV that reads back to the same texts (see ``CSV_WRITE_OPTIONS``)."""
    w = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.csv(path)


def read_csv_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with the given schema (partition columns included)."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .option("lineSep", "\n")
        .csv(path)
    )
