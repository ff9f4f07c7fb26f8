"""The set-based feed merges equal applying files one by one (a brute-force simulation)."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.operators.feeds import apply_updates, inserted_by_ingest, split_per_batch

SCHEMA = "file_name string, arrived_at timestamp, chunk long, row_no long, name string, sku string, description string"
CAT = "sku string, name string, description string"


def _eq(a, b, null_safe):
    if null_safe:
        return a == b
    return a is not None and b is not None and a == b


def _keep_first(records):
    seen, kept = set(), []
    for r in sorted(records, key=lambda r: r[3]):
        key = (r[5], r[4])
        if key not in seen:
            seen.add(key)
            kept.append(r)
    return kept


def simulate(catalog, files, mode, null_safe):
    cat = [list(r) for r in catalog]
    for _, recs in sorted(files.items(), key=lambda kv: (kv[1][0][1], kv[0])):
        for r in _keep_first(recs):
            sku, name, desc = r[5], r[4], r[6]
            hits = [c for c in cat if _eq(c[0], sku, null_safe) and _eq(c[1], name, null_safe)]
            if mode == "update":
                for c in hits:
                    c[2] = desc
            if not hits:
                cat.append([sku, name, desc])
    return sorted((tuple(c) for c in cat), key=str)


values = st.sampled_from(["a", "b", None])
record = st.tuples(values, values, st.sampled_from(["x", "y", None]))


@settings(max_examples=12, deadline=None)
@given(
    base=st.lists(st.tuples(values, values, st.sampled_from(["x", "y", None])), max_size=6),
    files=st.lists(st.lists(record, min_size=1, max_size=6), min_size=1, max_size=3),
    mode=st.sampled_from(["ingest", "update"]),
    null_safe=st.booleans(),
)
def test_set_based_equals_sequential(spark, base, files, mode, null_safe):
    import datetime as dt

    rows, by_file = [], {}
    for i, recs in enumerate(files):
        name = f"f{i}.csv"
        t = dt.datetime(2026, 11, 2) + dt.timedelta(hours=random.Random(i).randint(0, 3))
        for j, (n, s, d) in enumerate(recs, start=1):
            row = (name, t, 0, j, n, s, d)
            rows.append(row)
            by_file.setdefault(name, []).append(row)
    catalog = spark.createDataFrame(base, CAT)
    records = spark.createDataFrame(rows, SCHEMA)
    kept, _ = split_per_batch(records)
    if mode == "ingest":
        got_df = catalog.unionByName(inserted_by_ingest(catalog, kept, null_safe=null_safe).select("sku", "name", "description"))
    else:
        got_df = apply_updates(catalog, kept, null_safe=null_safe)
    got = sorted((tuple(r) for r in got_df.collect()), key=str)
    assert got == simulate(base, by_file, mode, null_safe)


def test_split_partitions_input(spark):
    rows = [("f", None, 0, i, random.Random(i).choice(["a", None]), "s", str(i)) for i in range(1, 30)]
    records = spark.createDataFrame(rows, SCHEMA)
    kept, rejected = split_per_batch(records)
    assert kept.count() + rejected.count() == records.count()
    assert kept.join(rejected, ["file_name", "row_no"]).count() == 0
    assert kept.count() == 2



