"""End-to-end feed jobs: ingest, update, aggregate and load.

Each job reads a landing folder of headed CSV files, applies the files in order of arrival
(then file name) and writes tables:

* :func:`ingest` -- insert-only load; rows already stored never change; new keys are appended.
* :func:`update` -- upsert; stored keys take the incoming description, new keys are inserted;
  the table is rewritten and swapped in so a failure leaves the old one readable.
* :func:`aggregate` -- rebuild ``<table>_agg`` with row counts per grouping column(s).
* :func:`load` -- copy each file, whatever its columns, into its own new table named by its stem.

Files whose header lacks ``name``, ``sku`` or ``description`` are invalid: they change nothing,
are reported in the run counts and copied to a quarantine folder. Records repeating a key inside
a file are written, with a header, to ``<rejects>/run=<run id>/source=<stem>/``. Applied files
are logged beside the table (``<table>_applied``), and a rerun skips them.

Arrival order comes from ``arrivals`` (a manifest with ``file_name`` and ``arrived_at``) when
given, else from the files' modification times.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.operators.aggregates import count_by, resolve_columns
from feedloom.operators.dedup import DEFAULT_KEYS, split_first, split_marked
from feedloom.operators.feeds import (
    REQUIRED_COLUMNS,
    any_null,
    classify_files,
    fold_columns,
    fold_counts,
    ingest_counts,
    inserted_by_ingest,
    prepare_records,
    rejects_for_dump,
    mark_repeats,
    updates_and_counts,
)
from feedloom.functions.nulls import null_token_to_null
from feedloom.functions.text import file_stem
from feedloom.session import make_path, names_beside, path_exists, rename_path
from feedloom.sources.csv import FEED_COLUMNS, FeedScan, scan_feed
from feedloom.sources.parts import check_parts, read_parts, settle_parts, stage_parts, touched_parts
from feedloom.sources.tables import (
    CATALOG_SCHEMA,
    append_table,
    create_table,
    create_table_by,
    ensure_table,
    new_run_id,
    read_table,
    move_in,
    move_in_by,
    replace_table,
    settle_table,
    swap_in,
    write_csv,
)


@dataclass
class RunResult:
    """What a job did: its run id, per-file counts and where rejects went."""

    run_id: str
    counts: DataFrame
    rejects_path: str | None


def scan_landing(spark: SparkSession, landing: str | Sequence[str], arrivals: DataFrame | None = None,
                 applied_log: str | None = None, columns: Sequence[str] = FEED_COLUMNS,
                 required: Sequence[str] = REQUIRED_COLUMNS, **scan_options) -> tuple[FeedScan, DataFrame]:
    """Scan the landing folder; return the scan and its classified files with arrival times.

    Files listed in ``applied_log`` are left out of the file table, so their records are
    skipped by every later step. They are not parsed either.
    """
    if applied_log is not None and path_exists(spark, applied_log):
        landing = _not_applied(spark, landing, applied_log)
    scan = scan_feed(spark, landing, columns, **scan_options)
    files = scan.files
    if twice := files.groupBy("file_name").count().where("count > 1").first():
        raise ValueError(f"{twice['count']} files are named {twice['file_name']}; files are told apart by name")
    if arrivals is not None:
        files = files.join(arrivals.select("file_name", "arrived_at"), "file_name", "left")
    else:
        files = files.withColumn("arrived_at", F.lit(None).cast("timestamp"))
    if applied_log is not None and path_exists(spark, applied_log):
        done = spark.read.parquet(applied_log).select("file_name")
        files = files.join(done, "file_name", "left_anti")
    return scan, classify_files(files, required)


def _not_applied(spark: SparkSession, landing: str | Sequence[str], applied_log: str) -> str | Sequence[str]:
    """Paths of the landed files whose names ``applied_log`` lacks, or one file if it has them all.

    A name with a glob character can't be read as a path of its own; then the whole folder is.
    """
    folders = landing if isinstance(landing, str) else list(landing)
    paths = [unquote(path) for path in spark.read.text(folders).inputFiles()]
    named = spark.createDataFrame([(path, path.rsplit("/", 1)[-1]) for path in paths], "path string, file_name string")
    done = spark.read.parquet(applied_log).select("file_name")
    new = [r["path"] for r in named.join(done, "file_name", "left_anti").collect()] or paths[:1]
    return landing if any(c in path for path in new for c in "*?[]{}\\") else new


def _with_mtime(spark: SparkSession, landing, files: DataFrame) -> DataFrame:
    """Fill missing arrival times from file modification times."""
    meta = (
        spark.read.format("binaryFile").load(landing if isinstance(landing, str) else list(landing))
        .select(F.col("path").alias("file_path"), F.col("modificationTime").alias("_mtime"))
    )
    return files.join(meta, "file_path", "left").withColumn(
        "arrived_at", F.coalesce(F.col("arrived_at"), F.col("_mtime"))
    ).drop("_mtime")


def quarantine_invalid(spark: SparkSession, files: DataFrame, quarantine: str) -> DataFrame:
    """Copy invalid files into ``quarantine`` (the landing folder is left as it is).

    Returns the invalid files. Only their paths pass through the driver.
    """
    bad = files.where(F.col("status") == "invalid").select("file_path", "file_name")
    paths = [unquote(r.file_path) for r in bad.collect()]
    if paths:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        dst = jvm.org.apache.hadoop.fs.Path(quarantine)
        dst_fs = dst.getFileSystem(conf)
        dst_fs.mkdirs(dst)
        for p in paths:
            src = jvm.org.apache.hadoop.fs.Path(p)
            jvm.org.apache.hadoop.fs.FileUtil.copy(src.getFileSystem(conf), src, dst_fs, dst, False, conf)
    return bad


def _record_applied(files: DataFrame, log_path: str, run_id: str) -> None:
    """Log the valid files, in one file so that the entry is written whole or not at all.

    An invalid file stays unlogged, so its corrected version loads later.
    """
    applied = files.where("status <> 'invalid'")
    append_table(
        applied.select("file_name", F.lit(run_id).alias("run_id"), F.current_timestamp().alias("applied_at")).coalesce(1),
        log_path,
    )


def write_rejects(rejected: DataFrame, rejects_root: str, run_id: str, per_chunk: bool = False) -> str:
    """Write rejected records as headed CSV, one folder per run and source file (and chunk)."""
    path = f"{rejects_root}/run={run_id}"
    dump = rejects_for_dump(rejected.drop("arrived_at") if per_chunk else rejected.drop("arrived_at", "chunk"))
    dump = dump.hint("rebalance", "source")  # else every task writes a small file for every source
    write_csv(dump, path, partition_by=["source", "chunk"] if per_chunk else "source")
    return path


def _prepare(spark, landing, arrivals, applied_log, chunk_size, scan_options, columns, required, optional, keys, keep):
    """Scan, bind and mark repeated keys once; the file table and the marked records are persisted for
    the several outputs of a run (counts, rejects, table write) and the parse is released."""
    fields = tuple(dict.fromkeys([*FEED_COLUMNS, *columns]))
    scan, files = scan_landing(spark, landing, arrivals, applied_log, fields, required, **scan_options)
    if arrivals is None:
        files = _with_mtime(spark, landing, files)
    files = files.persist()
    files.count()  # its size is known then, and a small file table is joined without shuffling the records
    records = prepare_records(scan.records, files, "file_name", fields, chunk_size=chunk_size, optional=optional)
    records = mark_repeats(records, "file_name", keys, keep).persist()
    records.count()
    scan.release()
    return scan, files, records


def _split(records: DataFrame, keys: Sequence[str], columns: Sequence[str], optional: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) records; with ``optional`` columns, those with a NULL in their key are rejected too."""
    kept, rejected = split_marked(records)
    flags = [f"has_{c}" for c in optional]
    if optional:
        rejected = rejected.unionByName(kept.where(any_null(keys)))
        kept = kept.where(~any_null(keys))
    return kept.select("file_name", "arrived_at", "chunk", "row_no", *columns, *flags), rejected.drop(*flags)


def _optional(keys: Sequence[str], columns: Sequence[str], required: Sequence[str]) -> list[str]:
    """Columns besides the keys, if files may lack any of them."""
    return [c for c in columns if c not in keys] if set(columns) - set(required) else []


def _logged_runs(spark: SparkSession, log_path: str) -> set[str]:
    if not path_exists(spark, log_path):
        return set()
    return {row[0] for row in spark.read.parquet(log_path).select("run_id").distinct().collect()}


def _settle(spark: SparkSession, table: str, log_path: str, parts: int) -> set[str]:
    """Finish or undo what a stopped run left, and check how the table is split; returns the logged runs."""
    runs = _logged_runs(spark, log_path)
    check_parts(spark, table, parts)
    if parts:
        settle_parts(spark, table, runs)
    else:
        settle_table(spark, table, log_path)
    check_parts(spark, table, parts)
    return runs


def ingest(
    spark: SparkSession,
    landing: str | Sequence[str],
    table: str,
    rejects_root: str,
    *,
    arrivals: DataFrame | None = None,
    quarantine: str | None = None,
    keys: Sequence[str] = DEFAULT_KEYS,
    null_safe: bool = False,
    keep: str | None = "first",
    columns: Sequence[str] = tuple(CATALOG_SCHEMA.fieldNames()),
    required: Sequence[str] = REQUIRED_COLUMNS,
    parts: int = 0,
    **scan_options,
) -> RunResult:
    """Insert-only load of every file under ``landing`` into the table at ``table``.

    The table has ``columns``, all text, among them the ``keys``. A file is invalid without the
    ``required`` columns, NULL stands for others that it lacks. If files may lack a column of the table,
    records with a NULL in their key are rejected.

    With ``parts`` the table is split by key into so many parts, the same number in every run, and only
    parts that get rows are written. Read it with :func:`read_catalog`.

    Creates the table if absent, appends only new keys, writes rejects per file and run, and
    logs applied files. Of records repeating a key inside a file, ``keep`` (``first`` or ``last``)
    stays; with None such a file raises an error. Returns per-file counts (status, rows_read, rows_rejected,
    rows_inserted), materialised before the table changes.
    """
    run_id = new_run_id()
    log_path = f"{table}_applied"
    runs = _settle(spark, table, log_path, parts)
    schema = StructType([StructField(c, StringType()) for c in columns])
    if not parts:
        ensure_table(spark, table, schema)
    optional = _optional(keys, columns, required)
    _, files, records = _prepare(spark, landing, arrivals, log_path, None, scan_options, columns, required, optional, keys, keep)
    try:
        kept, rejected = _split(records, keys, columns, optional)
        catalog = read_parts(spark, table, schema, touched_parts(kept, keys, parts), runs) if parts else read_table(spark, table)
        inserted = inserted_by_ingest(catalog, kept, "file_name", keys, null_safe).persist()
        counts = _materialise(spark, ingest_counts(files, rejected, inserted), run_id, "ingest-counts")
        if quarantine:
            quarantine_invalid(spark, files, quarantine)
        rej_path = write_rejects(rejected, rejects_root, run_id)
        if parts:
            grown = read_parts(spark, table, schema, touched_parts(inserted, keys, parts), runs)
            stage_parts(grown.unionByName(inserted.select(*columns)), table, keys, run_id, parts)
        else:
            create_table(inserted.select(*columns), f"{table}.add-{run_id}")
        _record_applied(files, log_path, run_id)
        settle_parts(spark, table, [run_id]) if parts else move_in(spark, table, run_id)
        inserted.unpersist()
        return RunResult(run_id, counts, rej_path)
    finally:
        records.unpersist()
        files.unpersist()


def update(
    spark: SparkSession,
    landing: str | Sequence[str],
    table: str,
    rejects_root: str,
    *,
    arrivals: DataFrame | None = None,
    quarantine: str | None = None,
    keys: Sequence[str] = DEFAULT_KEYS,
    null_safe: bool = False,
    keep: str | None = "first",
    chunk_size: int | None = None,
    columns: Sequence[str] = tuple(CATALOG_SCHEMA.fieldNames()),
    required: Sequence[str] = REQUIRED_COLUMNS,
    parts: int = 0,
    **scan_options,
) -> RunResult:
    """Upsert every file under ``landing`` into the existing table at ``table``.

    ``columns`` and ``required`` are as in :func:`ingest`. If files may lack a column of the table, each
    column of a stored key takes the value of the last file that has it.

    With ``parts`` the table is split by key into so many parts, the same number in every run, and only
    parts with a key of these files are read and written. Read it with :func:`read_catalog`.

    Fails when the table does not exist. With ``chunk_size``, each file is applied as
    consecutive chunks of that many records, deduplicated per chunk by ``keep`` as in :func:`ingest`. The new table is written
    completely, then swapped in.
    """
    run_id = new_run_id()
    log_path = f"{table}_applied"
    runs = _settle(spark, table, log_path, parts)
    if not path_exists(spark, table):
        raise FileNotFoundError(f"target table {table} does not exist")
    optional = _optional(keys, columns, required)
    _, files, records = _prepare(spark, landing, arrivals, log_path, chunk_size, scan_options, columns, required, optional, keys, keep)
    shared = []
    try:
        kept, rejected = _split(records, keys, columns, optional)
        schema = StructType([StructField(c, StringType()) for c in columns])
        catalog = read_parts(spark, table, schema, touched_parts(kept, keys, parts), runs) if parts else read_table(spark, table)
        if optional:
            counts, updated = fold_counts(files, catalog, kept, rejected, keys, optional), fold_columns(catalog, kept, keys, optional)
        else:
            updated, counts, shared = updates_and_counts(files, catalog, kept, rejected, "file_name", keys, null_safe=null_safe)
        counts = _materialise(spark, counts, run_id, "update-counts")
        if quarantine:
            quarantine_invalid(spark, files, quarantine)
        rej_path = write_rejects(rejected, rejects_root, run_id, per_chunk=bool(chunk_size))
        if parts:
            stage_parts(updated, table, keys, run_id, parts)
        else:
            create_table(updated, f"{table}.next-{run_id}")
        _record_applied(files, log_path, run_id)
        settle_parts(spark, table, [run_id]) if parts else swap_in(spark, table, run_id)
        return RunResult(run_id, counts, rej_path)
    finally:
        for frame in shared:
            frame.unpersist()
        records.unpersist()
        files.unpersist()


def read_catalog(spark: SparkSession, table: str, columns: Sequence[str] = tuple(CATALOG_SCHEMA.fieldNames())) -> DataFrame:
    """A table that the jobs split into parts, as the last finished run left it."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return read_parts(spark, table, schema, runs=_logged_runs(spark, f"{table}_applied"))


def aggregate(spark: SparkSession, table: str, by: Sequence[str] | str = ("name",),
              alias: str = "no_of_products", target: str | None = None) -> str:
    """Rebuild ``<table>_agg`` (or ``target``) as row counts per ``by``; returns its path.

    The grouping columns are resolved before anything is replaced, so an unknown column fails
    while the old aggregate stays intact.
    """
    out = target or f"{table}_agg"
    for path in (table, out):
        settle_table(spark, path)
    df = read_table(spark, table)
    cols = resolve_columns(df, by)
    replace_table(spark, count_by(df, cols, alias), out)
    return out


def refresh(spark: SparkSession, ingests: str | Sequence[str], updates: str | Sequence[str], table: str, rejects_root: str,
            **options) -> DataFrame:
    """Run :func:`ingest`, then :func:`update`, and report what both did with each file.

    The report is written to ``<table>_refreshes``. It has ``file_name``, ``kind``, ``status``,
    ``rows_read``, ``rows_rejected``, ``rows_inserted``, ``rows_matched`` (the other kept ones) and
    ``rows_changed``, 0 for ingests. ``options`` go to both jobs.
    """
    first = ingest(spark, ingests, table, rejects_root, **options)
    matched = F.when(F.col("status") == "loaded", F.expr("rows_read - rows_rejected - rows_inserted")).otherwise(0)
    reports = [first.counts.withColumn("rows_matched", matched).withColumn("rows_changed", F.lit(0)).withColumn("kind", F.lit("ingest")),
               update(spark, updates, table, rejects_root, **options).counts.withColumn("kind", F.lit("update"))]
    counts = [F.col(f"rows_{c}").cast("long") for c in ("read", "rejected", "inserted", "matched", "changed")]
    report = reports[0].unionByName(reports[1]).select("file_name", "kind", "status", *counts)
    path = f"{table}_refreshes/run={first.run_id}"
    create_table(report, path)
    return spark.read.parquet(path)


def load(spark: SparkSession, landing: str | Sequence[str], tables_root: str, *,
         keys: Sequence[str] = DEFAULT_KEYS, **scan_options) -> DataFrame:
    """Copy each file with records into its own new table ``<tables_root>/<stem>``.

    Every header column is kept as text (one without a name of its own as ``_c<place>``), a record
    longer than its header raises an error, null markers become NULL, and when the file has all
    key columns, records repeating a key keep the lowest position only. A file whose table
    exists fails alone; the others load. Files with equal columns are written at once, aside, and
    each table then appears whole by one rename. Returns one row per file: ``table_name``, ``path``,
    ``status`` (``created`` or ``exists``) and ``rows``.
    """
    scan = scan_feed(spark, landing, FEED_COLUMNS, **scan_options)
    try:
        files = (
            scan.files.where(F.col("records") > 0)
            .select("file_path", file_stem(F.col("file_name")).alias("table_name"), "header", "widest")
            .collect()
        )
        taken = set(names_beside(spark, f"{tables_root}/x"))
        results, by_header = [], {}
        for f in files:
            if f.widest > len(f.header):
                raise ValueError(f"{f.file_path}: a record has {f.widest} fields, the header has {len(f.header)}")
            if f.table_name in taken:
                results.append((f.table_name, f"{tables_root}/{f.table_name}", "exists", None))
                continue
            taken.add(f.table_name)
            lowered = [h.lower() for h in f.header]
            # a column without a name of its own is called by its place
            header = tuple(h if h and lowered.index(h.lower()) == i else f"_c{i}" for i, h in enumerate(f.header))
            by_header.setdefault(header, []).append((f.file_path, f.table_name))

        # Positions of the keys; a file without them all keeps every record, as if its position were the key.
        places = [(path, name, number, [header.index(k) + 1 for k in keys] if all(k in header for k in keys) else None)
                  for number, (header, own) in enumerate(by_header.items()) for path, name in own]
        names = F.broadcast(spark.createDataFrame(places, "file_path string, _table string, _header int, _places array<int>"))
        fields = [null_token_to_null(F.col(f"_c{i}")).alias(f"_c{i}") for i in range(scan.width)]
        recs = scan.positional.join(names, "file_path").select("_table", "_header", "_places", "row_no", *fields)
        values = [F.col("_places")[i] for i in range(len(keys))]
        own_keys = {f"_key{i}": F.elt(place, *[F.col(f"_c{c}") for c in range(scan.width)]) for i, place in enumerate(values)}
        own_keys["_single"] = F.when(F.col("_places").isNull(), F.col("row_no"))
        recs, _ = split_first(recs.withColumns(own_keys), ["_table", *own_keys], ["row_no"], ["_table", "row_no"])
        # Sorted by header, so that writing the files of one header reads only their part of the cache.
        place = ["_header", "_table", "row_no"]
        recs = recs.drop("_places", *own_keys).repartitionByRange(*place).sortWithinPartitions(*place).persist()
        try:
            rows = {r["_table"]: r["count"] for r in recs.groupBy("_table").count().collect()}
            scan.release()

            staged = f"{tables_root}/.load-{new_run_id()}"
            make_path(spark, tables_root)
            for number, header in enumerate(by_header):
                own = recs.where(F.col("_header") == number)
                own = own.select("_table", "row_no", *[F.col(f"_c{i}").alias(h) for i, h in enumerate(header)])
                create_table_by(own, "_table", f"{staged}/{number}")
                for folder in names_beside(spark, f"{staged}/{number}/x"):
                    if folder.startswith("_table="):
                        name = unquote(folder.removeprefix("_table="))
                        rename_path(spark, f"{staged}/{number}/{folder}", f"{tables_root}/{name}")
                        results.append((name, f"{tables_root}/{name}", "created", rows[name]))
        finally:
            recs.unpersist()
        return spark.createDataFrame(results, "table_name string, path string, status string, rows long")
    finally:
        scan.release()


def load_ranges(spark: SparkSession, landing: str | Sequence[str], tables_root: str, headers: DataFrame, *,
                offset: int | None = None, limit: int | Column | None = None, **scan_options) -> DataFrame:
    """Append a range of each headerless file's records to its own table ``<tables_root>/<stem>``.

    ``headers`` has ``file_name`` and ``header``, the names of the file's columns; other files are left
    alone. The range skips ``offset`` records and holds ``limit``, or all others; a column of ``headers``
    gives each file a limit of its own, so one load takes files of any length. Without ``offset`` a
    file is resumed after the last record that its table holds, so a repeated run adds nothing.

    Tables keep ``row_no``, the position in the file, and ``load_no``, the number of the load that wrote
    the row. Nothing is deduplicated, and null markers become NULL. Files with equal columns are written
    at once. Rows are moved in by rising position, so a stopped load is resumed in the right place.
    Returns ``table_name`` and ``rows`` of the tables that grew.
    """
    widest = headers.agg(F.max(F.size("header"))).first()[0] or 1
    scan = scan_feed(spark, landing, (), headed=False, max_columns=widest + 1, **scan_options)
    try:
        stem = file_stem(F.col("file_name")).alias("table_name")
        names = headers.select("file_name", stem, F.col("header").alias("names"), F.lit(limit).cast("long").alias("most"))
        there = [f"{tables_root}/{name}" for name in names_beside(spark, f"{tables_root}/x") if ".load-" not in name]
        earlier = spark.createDataFrame([], "table_name string, last long, loads int")
        if there:
            table = F.url_decode(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)).alias("table_name")
            held = spark.read.schema("row_no long, load_no int").parquet(*there).select(table, "row_no", "load_no")
            earlier = held.groupBy("table_name").agg(F.max("row_no").alias("last"), F.max("load_no").alias("loads"))
        start = F.lit(offset) if offset is not None else F.coalesce("last", F.lit(0))
        rows = scan.positional.join(names.join(earlier, "table_name", "left"), "file_name").where(F.col("row_no") > start)
        if limit is not None:
            rows = rows.where(F.col("row_no") <= start + F.col("most"))
        rows = rows.withColumn("load_no", (F.coalesce("loads", F.lit(0)) + 1).cast("int"))

        staged, grown = f"{tables_root}/.load-{new_run_id()}", []
        for number, (header,) in enumerate(names.select("names").distinct().collect()):
            fields = [null_token_to_null(F.col(f"_c{i}")).alias(c) for i, c in enumerate(header)]
            own = rows.where(F.col("names") == F.array(*map(F.lit, header))).select(F.col("table_name").alias("_table"), "row_no", "load_no", *fields)
            own = own.repartitionByRange("_table", "row_no").sortWithinPartitions("_table", "row_no")
            create_table_by(own, "_table", f"{staged}/{number}")
            grown.append(f"{staged}/{number}")
        counts = None
        for folder in grown:
            written = spark.read.option("basePath", folder).schema("row_no long, _table string").parquet(folder)
            written = written.groupBy(F.col("_table").alias("table_name")).agg(F.count("*").alias("rows"))
            counts = written if counts is None else counts.unionByName(written)
        empty = spark.createDataFrame([], "table_name string, rows long")
        counts = _materialise(spark, empty if counts is None else counts, new_run_id(), "load-counts")
        for folder in grown:
            move_in_by(spark, folder, "_table", tables_root)
        return counts
    finally:
        scan.release()


def _materialise(spark: SparkSession, df: DataFrame, run_id: str, purpose: str) -> DataFrame:
    """Write a small result into the checkpoint folder and read it back (cuts lineage)."""
    from feedloom.session import checkpoint_root

    path = f"{checkpoint_root(spark)}/{purpose}-{run_id}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
