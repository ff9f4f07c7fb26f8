"""Key families equal a union-find over the same pairs."""

import random

from feedloom.operators import components
from feedloom.operators.components import key_families


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, n in pairs:
        a, b = find(("s", s)), find(("n", n))
        if a != b:
            parent[a] = b
    groups = {}
    for s, n in pairs:
        groups.setdefault(find(("s", s)), set()).add((s, n))
    out = {}
    for members in groups.values():
        label = min(s for s, _ in members)
        for p in members:
            out[p] = (label, len(members))
    return out


def test_families_match_union_find(spark):
    rng = random.Random(7)
    pairs = {(f"s{rng.randint(0, 30):02d}", f"n{rng.randint(0, 30):02d}") for _ in range(60)}
    rows = list(pairs) + [(None, "n01"), ("s01", None), next(iter(pairs))]
    df = spark.createDataFrame(rows, "sku string, name string")
    got = {(r.sku, r.name): (r.component, r.component_size) for r in key_families(df).collect()}
    assert got == union_find(pairs)


def test_long_chain_converges(spark):
    # A chain s00-n00-s01-n01-...: one family whose smallest sku is s000.
    rows = []
    for i in range(200):
        rows.append((f"s{i:03d}", f"n{i:03d}"))
        rows.append((f"s{i + 1:03d}", f"n{i:03d}"))
    df = spark.createDataFrame(rows, "sku string, name string")
    got = {(r.sku, r.name): (r.component, r.component_size) for r in key_families(df).collect()}
    assert got == union_find(set(rows))


def test_every_round_has_fewer_links(spark, monkeypatch):
    # 40 families of 5 skus; and 40 skus without a link, which take part in no round.
    rows = [(f"s{i}", f"n{i // 5}") for i in range(200)] + [(f"t{i}", f"m{i}") for i in range(40)]
    sizes, linking = [], components._linking

    def counted(links):
        found = linking(links)
        sizes.append(found.count())
        return found

    monkeypatch.setattr(components, "_linking", counted)
    df = spark.createDataFrame(rows, "sku string, name string")
    got = {(r.sku, r.name): (r.component, r.component_size) for r in key_families(df).collect()}
    assert got == union_find(rows)
    assert sizes == [200, 0]
