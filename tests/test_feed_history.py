"""Queries over the history of feed files against applying the files one by one in plain Python."""

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom import session
from feedloom.functions.nulls import NULL_TOKENS
from feedloom.plans import feed_queries, product_ids


def feed_files(root, kinds_apart=False):
    """(file, records) in order; a record is a dict with ``row_no`` and the file's columns, null markers as None."""
    def read(name):
        return pd.read_parquet(f"{root}/{name}.parquet").astype(object)

    files, records = read("feed_files"), {"ingest": read("product_feed"), "update": read("product_updates")}
    order = ["arrived_at", "file_name", "file_id"]
    for file in files.sort_values(["kind", *order] if kinds_apart else order).itertuples():
        own = records[file.kind]
        own = own[own.file_id == file.file_id].drop_duplicates("row_no").sort_values("row_no")
        columns = file.header.split(",")
        rows = [{"row_no": r.row_no} | {c: None if getattr(r, c) in NULL_TOKENS else getattr(r, c) for c in columns} for r in own.itertuples()]
        yield file, rows


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    for parent in (data_dir, os.path.dirname(data_dir.rstrip("/"))):
        if os.path.isdir(os.path.join(parent, request.param)):
            return os.path.join(parent, request.param)
    pytest.skip(f"no {request.param} tables")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def keyed(records, key=("sku", "name")):
    """The first record of each complete key."""
    first = {}
    for r in records:
        if all(r[k] is not None for k in key):
            first.setdefault(tuple(r[k] for k in key), r)
    return first


def valid(file):
    return {"sku", "name", "description"} <= set(file.header.split(","))


def test_catalog_history(spark, root):
    history = {}
    for file, records in feed_files(root):
        for key, r in keyed(records).items() if valid(file) else ():
            versions = history.setdefault(key, [])
            if not versions or file.kind == "update" and versions[-1][0] != r["description"]:
                versions.append((r["description"], file.file_id, file.arrived_at.tz_localize(None)))
    want = []
    for (sku, name), versions in history.items():
        ends = [v[2] for v in versions[1:]] + [None]
        want += [(sku, name, i + 1, *v, end) for i, (v, end) in enumerate(zip(versions, ends))]
    found = feed_queries.catalog_history_rebuild(spark, root).toPandas().astype(object)
    found = [tuple(None if x is pd.NaT or x is None else x for x in r) for r in found.itertuples(index=False)]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_product_count_changes(spark, root):
    products, counts, want = {}, Counter(), []
    for file, records in feed_files(root, kinds_apart=True):
        if "sku" not in file.header.split(","):
            continue
        before = Counter(counts)
        for sku, r in {r["sku"]: r for r in records if r["sku"] is not None}.items():
            if sku not in products or file.kind == "update" and "name" in r:
                if sku in products:
                    counts[products[sku]] -= 1
                products[sku] = r.get("name")
                counts[products[sku]] += 1
        want += [(file.file_id, name, counts[name] - before[name], counts[name]) for name in counts if counts[name] != before[name]]
    assert rows(feed_queries.product_count_changes(spark, root), "file_id", "name", "change", "no_of_products") == sorted(want, key=str)


def files_below(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def catalog(files):
    stored = {}
    for file, records in files:
        for key, r in keyed(records).items() if valid(file) else ():
            if file.kind == "update" or key not in stored:
                stored[key] = r["description"]
    return stored


def test_rollback_of_a_file(spark, root):
    files = list(feed_files(root))
    bad = max((f for f in files if valid(f[0]) and f[0].kind == "update"), key=lambda f: (len(f[1]), -f[0].file_id))[0].file_id
    old, new = catalog(files), catalog(f for f in files if f[0].file_id != bad)
    want = [(*key, "restored" if key in new else "removed", old[key], new.get(key))
            for key in old if key not in new or old[key] != new[key]]
    assert rows(feed_queries.feed_file_rollback(spark, root), "*") == sorted(want, key=str)


def test_product_ids_follow_the_first_record(spark, root):
    base = pd.read_parquet(f"{root}/catalog_base.parquet").dropna(subset=["sku", "name"])
    want = {key: None for key in sorted(set(zip(base.sku, base.name)), key=lambda k: (k[0].encode(), k[1].encode()))}
    for file, rows in feed_files(root):
        for row in rows:
            if row.get("sku") is not None and row.get("name") is not None:
                want.setdefault((row["sku"], row["name"]), file.file_id)
    got = feed_queries.product_id_registry(spark, root).orderBy("product_id").collect()
    assert [(r.sku, r.name, r.product_id, r.first_file_id) for r in got] == [(*key, i, file) for i, (key, file) in enumerate(want.items(), 1)]


def test_later_files_change_no_product_id(spark, root):
    keys, path = ["sku", "name"], session.fresh_dir(spark, "product-ids")
    assert product_ids.read_product_ids(spark, path).count() == 0
    records = feed_queries.file_records(spark, root, keys, keys)
    middle = records.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    given = {}
    for part in (records.where(F.col("arrived_at") <= middle), records, records):
        feed_queries.register_files(spark, part, path)
        now = {(r.sku, r.name): r.product_id for r in product_ids.read_product_ids(spark, path).collect()}
        assert given.items() <= now.items()
        assert sorted(now.values()) == list(range(1, len(now) + 1))
        given = now
    assert given
