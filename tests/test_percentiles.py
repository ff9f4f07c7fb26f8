"""Exact percentiles equal a brute-force nearest-rank computation, also for a hot group."""

import math
import random

from feedloom.operators.task_events import exact_percentiles


def nearest_rank(values, q):
    s = sorted(values)
    return s[math.ceil(q * len(s) / 100) - 1]


def test_exact_percentiles_match_brute_force(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 400))) for _ in range(5000)]
    rows += [(f"t{i}", round(rng.random(), 3)) for i in range(30) for _ in range(rng.randint(1, 40))]
    rows += [("hot", None), ("one", 1.5)]
    df = spark.createDataFrame(rows, "name string, runtime_s double")
    got = {r.name: r for r in exact_percentiles(df, accuracy=50).collect()}
    groups = {}
    for name, v in rows:
        if v is not None:
            groups.setdefault(name, []).append(v)
    assert set(got) == set(groups)
    for name, vals in groups.items():
        r = got[name]
        assert r.n == len(vals)
        assert (r.p50, r.p95, r.p99) == tuple(nearest_rank(vals, q) for q in (50, 95, 99))
        assert (r.min_s, r.max_s) == (min(vals), max(vals))
