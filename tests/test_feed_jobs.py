"""Feed jobs on hand-written CSV files: header binding, dialect, dedup, ingest, update, aggregate."""

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from feedloom.operators.dedup import pick_per_key
from feedloom.operators.feeds import apply_updates, update_counts, updates_and_counts
from feedloom.plans import jobs
from feedloom.sources.csv import scan_feed
from feedloom.sources.tables import create_table

PRODUCTS = "name,sku,description\nAnvil,s1,first\nAnvil,s1,second\nAnvil,s2,heavy\nBolt,s1,shared sku\nCog,s3,\n,s4,no name\n,s4,no name again\n"
CHANGES = "name,sku,description\nAnvil,s1,revised\nAnvil,s1,revised twice\nAnvil,s2,\nCog,s3,now described\nDrill,s5,new\n,s4,still no name\n"
# Made-up feed text exercising quoted line breaks, doubled quotes, blanks, accents and null markers.
DIALECT = 'description,extra,sku,name\n"line one\nline two",x,007,Anvil\n"say ""hi"", twice",x,s2, Bolt\nN/A,x,s3,Cög\n"",x,s4,NA\n'


def _write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))
    return path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_dialect_binds_by_header_and_keeps_text(spark, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    _write(land, "dialect.csv", DIALECT, 1_000)
    recs = scan_feed(spark, land).records.orderBy("row_no").select("row_no", "sku", "name", "description")
    assert [tuple(r) for r in recs.collect()] == [
        (1, "007", "Anvil", "line one\nline two"),
        (2, "s2", " Bolt", 'say "hi", twice'),
        (3, "s3", "Cög", "N/A"),
        (4, "s4", "NA", None),
    ]


def test_header_only_file_gives_no_records(spark, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    _write(land, "empty.csv", "sku,name,description\n", 1_000)
    scan = scan_feed(spark, land)
    assert scan.records.count() == 0
    assert [r.records for r in scan.files.collect()] == [0]


def test_ingest_update_aggregate_golden(spark, scratch):
    land_i, land_u = os.path.join(scratch, "in"), os.path.join(scratch, "up")
    os.makedirs(land_i)
    os.makedirs(land_u)
    _write(land_i, "products.csv", PRODUCTS, 1_000)
    _write(land_u, "changes.csv", CHANGES, 2_000)
    table = os.path.join(scratch, "products")
    res = jobs.ingest(spark, land_i, table, os.path.join(scratch, "rejects"))
    assert _rows(spark.read.parquet(table)) == _rows(spark.createDataFrame([
        Row(sku="s1", name="Anvil", description="first"), Row(sku="s2", name="Anvil", description="heavy"),
        Row(sku="s1", name="Bolt", description="shared sku"), Row(sku="s3", name="Cog", description=None),
        Row(sku="s4", name=None, description="no name"),
    ], "sku string, name string, description string"))
    assert [tuple(r) for r in res.counts.collect()] == [("products.csv", "loaded", 7, 2, 5)]
    rejects = spark.read.option("header", "true").csv(res.rejects_path).select("description").collect()
    assert sorted(r.description for r in rejects) == ["no name again", "second"]

    jobs.update(spark, land_u, table, os.path.join(scratch, "rejects"))
    after = _rows(spark.read.parquet(table))
    assert after == _rows(spark.createDataFrame([
        Row(sku="s1", name="Anvil", description="revised"), Row(sku="s2", name="Anvil", description=None),
        Row(sku="s1", name="Bolt", description="shared sku"), Row(sku="s3", name="Cog", description="now described"),
        Row(sku="s4", name=None, description="no name"), Row(sku="s4", name=None, description="still no name"),
        Row(sku="s5", name="Drill", description="new"),
    ], "sku string, name string, description string"))
    agg = jobs.aggregate(spark, table, "name")
    assert _rows(spark.read.parquet(agg)) == sorted(
        [("Anvil", 2), ("Bolt", 1), ("Cog", 1), ("Drill", 1), (None, 2)],
        key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_rerun_skips_applied_files(spark, scratch):
    land = os.path.join(scratch, "in")
    os.makedirs(land)
    _write(land, "products.csv", PRODUCTS, 1_000)
    table = os.path.join(scratch, "products")
    jobs.ingest(spark, land, table, os.path.join(scratch, "rejects"))
    jobs.ingest(spark, land, table, os.path.join(scratch, "rejects"))
    assert spark.read.parquet(table).count() == 5


def test_update_requires_existing_table(spark, scratch):
    land = os.path.join(scratch, "up")
    os.makedirs(land)
    _write(land, "changes.csv", CHANGES, 1_000)
    with pytest.raises(FileNotFoundError):
        jobs.update(spark, land, os.path.join(scratch, "missing"), os.path.join(scratch, "rejects"))


def test_aggregate_unknown_column_keeps_old(spark, scratch):
    table = os.path.join(scratch, "t")
    create_table(spark.createDataFrame([("a", "n", "d")], "sku string, name string, description string"), table)
    out = jobs.aggregate(spark, table, "name")
    with pytest.raises(ValueError):
        jobs.aggregate(spark, table, "colour")
    assert spark.read.parquet(out).count() == 1


def test_invalid_file_changes_nothing(spark, scratch):
    land = os.path.join(scratch, "in")
    os.makedirs(land)
    _write(land, "bad.csv", "name,description\nX,y\n", 1_000)
    table = os.path.join(scratch, "products")
    res = jobs.ingest(spark, land, table, os.path.join(scratch, "rejects"), quarantine=os.path.join(scratch, "q"))
    assert spark.read.parquet(table).count() == 0
    assert [r.status for r in res.counts.collect()] == ["invalid"]
    assert "bad.csv" in os.listdir(os.path.join(scratch, "q"))


def test_wide_file_with_keys_last(spark, scratch):
    land = os.path.join(scratch, "in")
    os.makedirs(land)
    names = [f"c{i}" for i in range(197)] + ["name", "", "sku", "description"]
    _write(land, "wide.csv", ",".join(names) + "\n" + ",".join(map(str, range(201))) + "\n", 1_000)
    _write(land, "nothing.csv", "", 1_000)
    jobs.ingest(spark, land, os.path.join(scratch, "t"), os.path.join(scratch, "rejects"))
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "t")).collect()] == [("199", "197", "200")]
    assert {r.file_name: len(r.header) for r in scan_feed(spark, land).files.collect()} == {"wide.csv": 201, "nothing.csv": 0}
    jobs.load(spark, land, os.path.join(scratch, "tables"))
    row = spark.read.parquet(os.path.join(scratch, "tables", "wide")).first()
    assert (row["c0"], row["name"], row["_c198"], row["sku"], row["description"]) == ("0", "197", "198", "199", "200")


def test_load_makes_a_table_for_each_file(spark, scratch):
    land, root = os.path.join(scratch, "in"), os.path.join(scratch, "tables")
    os.makedirs(land)
    files = {"a=1 b": "name,sku\nx,1\nx,1\ny,NULL\n", "7": "name,sku\nx,1\n", "07": "sku,other\n1,2\n1,2\n"}
    for name, text in files.items():
        _write(land, f"{name}.csv", text, 1_000)
    spark.range(3).write.parquet(os.path.join(root, "7"))
    made = {r.table_name: (r.status, r.rows) for r in jobs.load(spark, land, root).collect()}
    assert made == {"a=1 b": ("created", 2), "7": ("exists", None), "07": ("created", 2)}
    kept = spark.read.parquet(os.path.join(root, "a=1 b"))
    assert sorted((r.row_no, r.name, r.sku) for r in kept.collect()) == [(1, "x", "1"), (3, "y", None)]
    assert spark.read.parquet(os.path.join(root, "7")).columns == ["id"]
    assert {r.status for r in jobs.load(spark, land, root).collect()} == {"exists"}


def test_load_drops_repeats_of_all_files_in_one_pass(spark, scratch, monkeypatch):
    land, root, passes = os.path.join(scratch, "in"), os.path.join(scratch, "tables"), []
    os.makedirs(land)
    headers = ["name,sku", "sku,name", "more,sku,name", "sku"]
    for i, header in enumerate(headers):
        _write(land, f"f{i}.csv", f"{header}\n" + f"{','.join('v' * (header.count(',') + 1))}\n" * 2, 1_000)
    split = jobs.split_first
    monkeypatch.setattr(jobs, "split_first", lambda *args: passes.append(1) or split(*args))
    made = {r.table_name: r.rows for r in jobs.load(spark, land, root).collect()}
    assert made == {"f0": 1, "f1": 1, "f2": 1, "f3": 2}
    assert [spark.read.parquet(os.path.join(root, f"f{i}")).columns for i in range(4)] == [["row_no", *h.split(",")] for h in headers]
    assert len(passes) == 1


def test_load_refuses_records_longer_than_their_header(spark, scratch):
    _write(scratch, "long.csv", "a,b\n1,2,3\n", 1_000)
    with pytest.raises(ValueError, match="3 fields"):
        jobs.load(spark, os.path.join(scratch, "long.csv"), os.path.join(scratch, "tables"))


@pytest.mark.parametrize("job", ["ingest", "update"])
@pytest.mark.parametrize("step", ["create_table", "_record_applied", "rename"])
def test_a_stopped_run_is_finished_or_repeated_once(spark, scratch, monkeypatch, job, step):
    land, table, rejects = (os.path.join(scratch, x) for x in ("in", "t", "rejects"))
    os.makedirs(land)
    _write(land, "changes.csv", CHANGES, 1_000)
    create_table(spark.createDataFrame([("s1", "Anvil", "old")], "sku string, name string, description string"), table)

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        if step == "rename":
            m.setattr("feedloom.sources.tables.rename_path", stopped)
        else:
            m.setattr(jobs, step, stopped)
        with pytest.raises(KeyboardInterrupt):
            getattr(jobs, job)(spark, land, table, rejects)
    getattr(jobs, job)(spark, land, table, rejects)
    got = spark.read.parquet(table)
    assert got.count() == 5 and got.where("name IS NULL").count() == 1
    assert got.where("sku = 's1'").first()["description"] == ("old" if job == "ingest" else "revised")


def test_a_table_moved_aside_comes_back(spark, scratch):
    table = os.path.join(scratch, "t")
    rows = spark.createDataFrame([("s1", "Anvil", "old")], "sku string, name string, description string")
    create_table(rows, table + ".prev-run1")
    os.makedirs(os.path.join(scratch, "in"))
    _write(os.path.join(scratch, "in"), "changes.csv", CHANGES, 1_000)
    jobs.ingest(spark, os.path.join(scratch, "in"), table, os.path.join(scratch, "rejects"))
    assert spark.read.parquet(table).where("description = 'old'").count() == 1


def test_corrected_file_loads(spark, scratch):
    land, table, rejects = (os.path.join(scratch, x) for x in ("in", "t", "rejects"))
    os.makedirs(land)
    _write(land, "a.csv", "name,description\nX,y\n", 1_000)
    jobs.ingest(spark, land, table, rejects)
    _write(land, "a.csv", "name,sku,description\nX,s,y\n", 2_000)
    jobs.ingest(spark, land, table, rejects)
    assert spark.read.parquet(table).count() == 1


def test_applied_files_are_not_parsed_again(spark, scratch):
    land, table, rejects = (os.path.join(scratch, x) for x in ("in", "t", "rejects"))
    os.makedirs(land)
    _write(land, "first file.csv", PRODUCTS, 1_000)
    jobs.ingest(spark, land, table, rejects)
    _write(land, "second file.csv", "name,sku,description\nSaw,s9,new\n", 2_000)
    scan, files = jobs.scan_landing(spark, land, applied_log=f"{table}_applied")
    assert [r.file_name for r in scan.files.collect()] == [r.file_name for r in files.collect()] == ["second file.csv"]
    scan.release()
    jobs.ingest(spark, land, table, rejects)
    assert spark.read.parquet(table).count() == 6


def test_choice_of_the_record_that_stays(spark, scratch):
    land, rejects = (os.path.join(scratch, x) for x in ("in", "rejects"))
    os.makedirs(land)
    _write(land, "products.csv", PRODUCTS, 1_000)
    jobs.ingest(spark, land, os.path.join(scratch, "t"), rejects, keep="last")
    kept = spark.read.parquet(os.path.join(scratch, "t"))
    assert {r.description for r in kept.where("sku IN ('s1', 's4')").collect()} == {"second", "shared sku", "no name again"}
    with pytest.raises(ValueError, match="2 times"):
        jobs.ingest(spark, land, os.path.join(scratch, "u"), rejects, keep=None)


def test_null_safe_update_counts_matches(spark, scratch):
    land, table = (os.path.join(scratch, x) for x in ("up", "t"))
    os.makedirs(land)
    _write(land, "changes.csv", "name,sku,description\n,s4,changed\n,s5,new\n", 1_000)
    create_table(spark.createDataFrame([("s4", None, "old")], "sku string, name string, description string"), table)
    res = jobs.update(spark, land, table, os.path.join(scratch, "rejects"), null_safe=True)
    row = res.counts.first()
    assert (row.rows_inserted, row.rows_matched, row.rows_changed) == (1, 1, 1)
    assert spark.read.parquet(table).count() == 2


def test_columns_that_files_may_lack(spark, scratch):
    for folder, name, text, mtime in [
        ("in", "a.csv", "sku,name,category\ns1,Anvil,iron\ns1,Anvil 2,iron\n,None,x\ns2,Bolt,\n", 1_000),
        ("in", "b.csv", "name,category\nCog,iron\n", 1_500),
        ("up", "c.csv", "sku,category\ns1,steel\ns3,brass\n", 2_000),
        ("up", "d.csv", "sku,name\ns1,\ns2,Bolt\ns3,Drill\n", 3_000),
    ]:
        os.makedirs(os.path.join(scratch, folder), exist_ok=True)
        _write(os.path.join(scratch, folder), name, text, mtime)
    table, rejects = os.path.join(scratch, "products"), os.path.join(scratch, "rejects")
    options = {"keys": ["sku"], "columns": ["sku", "name", "category"], "required": ["sku"], "keep": "last"}
    first = jobs.ingest(spark, os.path.join(scratch, "in"), table, rejects, **options)
    assert _rows(spark.read.parquet(table)) == [("s1", "Anvil 2", "iron"), ("s2", "Bolt", None)]
    assert _rows(first.counts.select("file_name", "status", "rows_read", "rows_rejected", "rows_inserted")) == [
        ("a.csv", "loaded", 4, 2, 2), ("b.csv", "invalid", 1, 0, 0)]
    second = jobs.update(spark, os.path.join(scratch, "up"), table, rejects, **options)
    assert _rows(spark.read.parquet(table)) == [("s1", None, "steel"), ("s2", "Bolt", None), ("s3", "Drill", "brass")]
    counts = ["file_name", "rows_inserted", "rows_matched", "rows_changed"]
    assert _rows(second.counts.select(*counts)) == [("c.csv", 1, 1, 1), ("d.csv", 0, 3, 2)]


def test_headerless_files_are_loaded_from_where_their_table_ends(spark, scratch):
    land, tables = os.path.join(scratch, "land"), os.path.join(scratch, "tables")
    os.makedirs(land)
    _write(land, "a.csv", 's1,007\ns1,007\ns2,"two\nlines"\ns3,NA\n', 1_000)
    _write(land, "b.csv", "x\n", 1_000)
    _write(land, "unnamed.csv", "y\n", 1_000)
    names = spark.createDataFrame([("a.csv", ["sku", "name"]), ("b.csv", ["name"])], "file_name string, header array<string>")
    counts = [_rows(jobs.load_ranges(spark, land, tables, names, limit=limit).select("table_name", "rows")) for limit in (3, None, None)]
    assert counts == [[("a", 3), ("b", 1)], [("a", 1)], []]
    loaded = spark.read.parquet(f"{tables}/a")
    assert _rows(loaded.select("row_no", "load_no", "sku", "name")) == [
        (1, 1, "s1", "007"), (2, 1, "s1", "007"), (3, 1, "s2", "two\nlines"), (4, 2, "s3", None)]
    assert spark.read.parquet(f"{tables}/b").columns == ["row_no", "load_no", "name"]


def test_a_range_load_takes_a_limit_for_each_file(spark, scratch):
    land, tables = os.path.join(scratch, "land"), os.path.join(scratch, "tables")
    os.makedirs(land)
    for name, records in (("a.csv", 5), ("b.csv", 3), ("c.csv", 1)):
        _write(land, name, "".join(f"s{i},n{i}\n" for i in range(records)), 1_000)
    headers = spark.createDataFrame([(f"{n}.csv", ["sku", "name"], most) for n, most in (("a", 4), ("b", 1), ("c", 0))],
                                    "file_name string, header array<string>, most int")
    first = jobs.load_ranges(spark, land, tables, headers, offset=0, limit=F.col("most"))
    assert _rows(first.select("table_name", "rows")) == [("a", 4), ("b", 1)]
    rest = jobs.load_ranges(spark, land, tables, headers)
    assert _rows(rest.select("table_name", "rows")) == [("a", 1), ("b", 2), ("c", 1)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _landing(scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    _write(land, "products.csv", PRODUCTS, 1_000)
    _write(land, "changes.csv", CHANGES, 2_000)
    return land


def test_headers_are_found_without_shuffling_the_records(spark, scratch, monkeypatch):
    plans, collect = [], DataFrame.toArrow
    monkeypatch.setattr(DataFrame, "toArrow", lambda df: plans.append(_plan(df)) or collect(df))
    scan = scan_feed(spark, _landing(scratch))
    scan.release()
    assert "LeftSemi" in plans[-1] and "SortMergeJoin" not in plans[-1].split("LeftSemi")[0].splitlines()[-1]


def test_records_meet_their_small_file_table_without_a_shuffle(spark, scratch, monkeypatch):
    plans, mark = [], jobs.mark_repeats
    monkeypatch.setattr(jobs, "mark_repeats", lambda records, *rest: plans.append(_plan(records)) or mark(records, *rest))
    jobs.ingest(spark, _landing(scratch), os.path.join(scratch, "products"), os.path.join(scratch, "rejects"))
    assert "SortMergeJoin" not in plans[0].split("InMemoryRelation")[0]


def test_a_carried_order_column_is_shuffled_once(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), (None, 3, "z")], "k string, at int, v string")
    first = pick_per_key(df, ["k"], ["at"], ["at", "v"])
    assert ", at, at#" not in first._jdf.queryExecution().optimizedPlan().toString()
    assert _rows(first) == [(None, 3, "z"), ("a", 1, "y")]


@pytest.mark.parametrize("null_safe", [False, True])
def test_one_join_gives_the_updated_catalog_and_its_counts(spark, null_safe):
    catalog = spark.createDataFrame([("s1", "a", "old"), ("s1", "a", "older"), ("s2", "b", None), (None, "c", "x"), ("s9", "z", "left")],
                                    "sku string, name string, description string")
    kept = spark.createDataFrame([("f1", 1, 0, 1, "s1", "a", "new"), ("f2", 2, 0, 1, "s1", "a", "newer"), ("f1", 1, 0, 2, "s2", "b", None),
                                  ("f1", 1, 0, 3, None, "c", "y"), ("f2", 2, 0, 2, "s3", "d", "first")],
                                 "file_name string, arrived_at int, chunk long, row_no long, sku string, name string, description string")
    files = spark.createDataFrame([("f1", "ok", 3), ("f2", "ok", 2)], "file_name string, status string, records int")
    updated, counts, shared = updates_and_counts(files, catalog, kept, kept.where("false"), null_safe=null_safe)
    assert _rows(updated) == _rows(apply_updates(catalog, kept, null_safe=null_safe))
    assert _rows(counts) == _rows(update_counts(files, catalog, kept, kept.where("false"), null_safe=null_safe))
    for frame in shared:
        frame.unpersist()
