"""Reading folders of headed CSV feed files.

Feed files in one landing folder do not share a header: columns come in any order, some files
carry extra columns and some lack one. Spark's CSV reader binds a declared schema by position
and takes a single header for the whole folder, so this module reads every record of every
file positionally (the header line included) and binds values to names per file:

1. One scan reads all files with a wide positional schema (``_c0`` .. ``_cK``), with
   ``multiLine`` parsing so quoted commas, doubled quotes and line breaks survive, plus the
   file's path and split start from ``_metadata`` and a per-partition increasing id.
2. A small aggregate per input split (one row per split, not per record) gives each split's
   record count, first id and -- for the split at offset 0 -- the header record.
3. Each record's 1-based position in its file is its offset inside the split plus the records of
   earlier splits of the same file; position 0 is the header. Values are bound to column names
   by comparing the file's header entries, entirely with JVM-side expressions.

The scan is persisted so the split statistics and the records come from one parse. With
``multiline=True`` (the default, needed for quoted line breaks) a file is never split; with
``multiline=False`` large one-line-per-record files split across tasks and the split offsets
keep the positions exact. Compressed files are decompressed by extension (``.gz``, ``.bz2``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEED_COLUMNS: tuple[str, ...] = ("name", "sku", "description", "category")

# A field value that never occurs in a feed; used as the reader's NULL marker when empty text
# and empty fields must stay distinguishable (empty field -> NULL, quoted "" -> empty text).
_NO_NULL_MARKER = "\u0000"


@dataclass
class FeedScan:
    """Result of one scan of a folder of CSV files.

    ``records``: one row per data record -- ``file_path``, ``file_name``, ``row_no`` (1-based
    position in the file) and one text column per requested name (NULL when the file's header
    lacks it). ``files``: one row per file -- ``file_path``, ``file_name``, ``header`` (array of
    column names in file order, a missing name as empty text), ``records`` (data records, header
    excluded) and ``widest`` (fields of the longest record).
    """

    records: DataFrame
    files: DataFrame
    positional: DataFrame
    width: int
    _raw: DataFrame

    def release(self) -> None:
        """Drop the persisted parse once every output has been written."""
        self._raw.unpersist()


def _raw_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    multiline: bool,
    keep_empty_text: bool,
    max_columns: int,
    line_sep: str | None,
    encoding: str,
) -> DataFrame:
    reader = spark.read.schema(positional_schema(max_columns)).options(
        **csv_reader_options(multiline, keep_empty_text, line_sep, encoding)
    )
    if isinstance(paths, str):
        paths = [paths]
    return with_positions(reader.csv(list(paths)), max_columns)


def csv_reader_options(multiline: bool = True, keep_empty_text: bool = False, line_sep: str | None = None,
                       encoding: str = "UTF-8") -> dict[str, str]:
    """Reader options for positional reads of headed feed files (batch or stream)."""
    opts = {
        "header": "false",
        "multiLine": str(multiline).lower(),
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": encoding,
    }
    if keep_empty_text:
        opts["nullValue"] = _NO_NULL_MARKER
    if line_sep:
        opts["lineSep"] = line_sep
    return opts


def header_width(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> int:
    """Number of fields in the longest header line of these files (1 when all are empty).

    The files are read as plain lines for this, which splits even multi-line CSV files over tasks.
    A header name holding a comma only makes the scan wider than needed.
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    lines = reader.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        (F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))).alias("commas"),
        (F.length(F.replace("value", F.lit('"'), F.lit('""'))) - F.length("value")).alias("quotes"),
    )
    firsts = lines.where("split = 0").groupBy("file").agg(
        F.min_by("commas", "id").alias("commas"), F.min_by("quotes", "id").alias("quotes")
    )
    widest = firsts.agg(F.max("commas").alias("commas"), F.max(F.col("quotes") % 2).alias("open")).first()
    if widest["open"]:
        raise ValueError("a header has a line break inside a quoted name; pass max_columns")
    return (widest["commas"] or 0) + 1


def positional_schema(max_columns: int) -> str:
    return ", ".join(f"_c{i} STRING" for i in range(max_columns))


def with_positions(raw: DataFrame, max_columns: int) -> DataFrame:
    """Positional fields plus file path, name, split start and a per-partition increasing id."""
    return raw.select(
        *[F.col(f"_c{i}") for i in range(max_columns)],
        F.col("_metadata.file_path").alias("file_path"),
        plain_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.monotonically_increasing_id().alias("_id"),
    )


def _bind(header: Column, values: Sequence[Column], name: str) -> Column:
    """Value of column ``name``: the field at the header position holding ``name``."""
    expr = None
    for i, v in enumerate(values):
        cond = header.getItem(i) == F.lit(name)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr


def plain_name(name: Column) -> Column:
    """A file name as it was given; Spark reports a blank in it as ``%20``."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def scan_feed(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Iterable[str] = FEED_COLUMNS,
    *,
    multiline: bool = True,
    keep_empty_text: bool = False,
    max_columns: int | None = None,
    line_sep: str | None = None,
    encoding: str = "UTF-8",
    headed: bool = True,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> FeedScan:
    """Scan headed CSV files, binding fields to ``columns`` by each file's own header.

    With ``headed=False`` the first line of a file is a record. Its fields have no names then, so use
    ``positional``, pass ``max_columns``, and leave ``columns`` empty.

    An empty field reads as NULL. With ``keep_empty_text=True`` a quoted empty field ``""``
    reads as empty text instead, so exports that distinguish NULL from empty text round-trip.
    The widest header decides how many fields are read, unless ``max_columns`` does. Zero-byte
    files are listed in ``files`` with an empty header.
    """
    max_columns = max_columns or header_width(spark, paths, line_sep) + 1  # one more shows overlong records
    raw = _raw_scan(
        spark,
        paths,
        multiline=multiline,
        keep_empty_text=keep_empty_text,
        max_columns=max_columns,
        line_sep=line_sep,
        encoding=encoding,
    )
    scan = bind_headers(raw, columns, max_columns, storage_level, headed=headed)
    # Spark's scans skip files without a byte, so these are found in its file listing
    listed = spark.createDataFrame([(f,) for f in spark.read.text(paths if isinstance(paths, str) else list(paths)).inputFiles()], "file_path string")
    plain = lambda path: F.regexp_replace(path, "^(\\w+):/+", "$1:/")  # file:/ and file:/// are the same
    read = scan.files.select(plain("file_path").alias("read"))
    blank = listed.join(read, plain("file_path") == F.col("read"), "left_anti").select(
        "file_path",
        plain_name(F.element_at(F.split("file_path", "/"), -1)).alias("file_name"),
        F.lit(None).cast("timestamp").alias("modified_at"),
        F.array().cast("array<string>").alias("header"),
        F.lit(0).cast("long").alias("records"),
        F.lit(0).alias("widest"),
    )
    scan.files = scan.files.unionByName(blank)
    return scan


def bind_headers(raw: DataFrame, columns: Iterable[str], max_columns: int,
                 storage_level: StorageLevel | None = StorageLevel.MEMORY_AND_DISK,
                 max_broadcast_splits: int = 100_000, headed: bool = True) -> FeedScan:
    """Bind positional records (see :func:`with_positions`) to names by each file's header.

    Works on a batch read and on one micro-batch of a file stream alike. The split table (one
    row per input split) is computed once and broadcast when it has at most ``max_broadcast_splits`` rows.
    """
    columns = list(columns)
    # A non-splittable file (multi-line CSV, gzip) is parsed by one task. Positions are fixed by
    # then, so the parsed records are spread over the cluster before binding and deduplication
    # whenever there are fewer input partitions than cores.
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < parallelism:
        raw = raw.repartition(parallelism)
    if storage_level is not None:
        raw = raw.persist(storage_level)
    values = [F.col(f"_c{i}") for i in range(max_columns)]

    # Hash aggregate (fixed-width buffers only): one row per input split, no sort of the records.
    splits = raw.groupBy("file_path", "file_name", "_split").agg(
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("_n"),
        F.min("_id").alias("_first_id"),
        F.max(F.greatest(F.lit(0), *[F.when(v.isNotNull(), i + 1) for i, v in enumerate(values)])).alias("_widest"),
    )
    # One row per input split. When they are few, later joins see their size, so that no record is shuffled for them.
    rows = splits.limit(max_broadcast_splits + 1).toArrow()
    few, bound = rows.num_rows <= max_broadcast_splits, values
    if few:
        splits = raw.sparkSession.createDataFrame(rows, splits.schema)
    # The header is the first record of each file's first split: one row per file.
    first_ids = splits.where(F.col("_split") == 0).select(F.col("_first_id").alias("_id"))
    if few:
        first_ids = F.broadcast(first_ids)
    headers = raw.join(first_ids, "_id", "left_semi").select("file_path", F.array(*values).alias("_header_raw"))
    by_file = Window.partitionBy("file_path").orderBy("_split")
    splits = splits.join(headers, "file_path", "left").select(
        "file_path",
        "file_name",
        "modified_at",
        "_split",
        "_first_id",
        F.coalesce(F.sum("_n").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        "_header_raw",
        F.sum("_n").over(Window.partitionBy("file_path")).alias("_total"),
        F.max("_widest").over(Window.partitionBy("file_path")).alias("widest"),
    )
    if few:  # every later step starts from the splits, so they are computed once
        rows = splits.toArrow()
        bound = values[: max([1, *rows["widest"].to_pylist()])]  # no header is wider than its file's longest record
        splits = raw.sparkSession.createDataFrame(rows, splits.schema)
    # a blank name keeps its place in the header; blanks after the last name are the reader's padding
    named = F.transform("_header_raw", lambda x, i: F.when(x.isNotNull(), i + 1).otherwise(0))
    header = F.transform(F.slice("_header_raw", 1, F.array_max(named)), lambda x: F.coalesce(x, F.lit("")))
    lines = int(headed)  # before the first record
    if not headed:
        header = F.array().cast("array<string>")

    files = (
        splits.where(F.col("_split") == 0)
        .select("file_path", "file_name", "modified_at", header.alias("header"),
                (F.col("_total") - lines).alias("records"), "widest")
    )

    split_side = splits.select("file_path", "_split", "_first_id", "_before", "_header_raw")
    if few:  # else a shuffle join
        split_side = F.broadcast(split_side)
    positioned = raw.join(split_side, ["file_path", "_split"])
    row_no = F.col("_before") + (F.col("_id") - F.col("_first_id")) + (1 - lines)
    positioned = positioned.where(row_no > 0).select(
        "file_path", "file_name", row_no.alias("row_no"), "_header_raw", *values
    )
    records = positioned.select(
        "file_path",
        "file_name",
        "row_no",
        *[_bind(F.col("_header_raw"), bound, c).alias(c) for c in columns],
    )
    return FeedScan(records=records, files=files, positional=positioned, width=max_columns, _raw=raw)


def read_feed(spark: SparkSession, paths: str | Sequence[str], columns: Iterable[str] = FEED_COLUMNS,
              **options) -> DataFrame:
    """Records of the CSV files under ``paths`` (see :func:`scan_feed`), as one DataFrame."""
    return scan_feed(spark, paths, columns, **options).records


def slice_records(records: DataFrame, offset: int, limit: int) -> DataFrame:
    """Records at 1-based positions ``offset + 1`` .. ``offset + limit`` of each file."""
    return records.where((F.col("row_no") > offset) & (F.col("row_no") <= offset + limit))


def infer_column_types(scan: FeedScan, null_tokens: Sequence[str]) -> DataFrame:
    """Per file and header column, the narrowest type that holds every non-NULL value.

    ``bigint`` when every value is an optionally signed integer that fits 64 bits, else
    ``double`` when every value is a decimal number (or inf/infinity), else ``boolean`` when
    every value is a spelling of true/false, else ``string``. A column with no value is
    ``double``. Null markers count as NULL; surrounding blanks are characters. One aggregate
    pass over the positional fields computes all tests for every position of every file; only
    the per-file result is unpivoted and matched to header names by position.
    """
    int_re = r"^[+-]?[0-9]+\z"
    dbl_re = (r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
              r"|^[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\z")
    bools = ["True", "TRUE", "true", "False", "FALSE", "false"]
    aggs = []
    for i in range(scan.width):
        c = f"_c{i}"
        v = F.when(~F.col(c).isin(list(null_tokens)), F.col(c))
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.bool_and(F.when(v.isNotNull(), v.rlike(int_re) & v.try_cast("bigint").isNotNull())).alias(f"{c}__int"),
            F.bool_and(F.when(v.isNotNull(), v.rlike(dbl_re))).alias(f"{c}__dbl"),
            F.bool_and(F.when(v.isNotNull(), v.isin(bools))).alias(f"{c}__bool"),
        ]
    per_file = scan.positional.groupBy("file_path").agg(*aggs)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("pos"),
                    F.when(F.col(f"_c{i}__n") == 0, "double")
                    .when(F.col(f"_c{i}__int"), "bigint")
                    .when(F.col(f"_c{i}__dbl"), "double")
                    .when(F.col(f"_c{i}__bool"), "boolean")
                    .otherwise("string")
                    .alias("inferred_type"),
                )
                for i in range(scan.width)
            ]
        )
    ).alias("cell")
    typed = per_file.select("file_path", cells).select("file_path", "cell.*")
    return (
        scan.files.where(F.col("records") > 0)
        .select("file_path", "file_name", F.posexplode("header").alias("pos", "column_name"))
        .where("column_name <> ''")
        .join(typed, ["file_path", "pos"])
        .select("file_name", "column_name", "inferred_type")
    )
