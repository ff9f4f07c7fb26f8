"""Scraped-counter rates equal a dense simulation of scrapes and the extrapolated rate rule."""

import datetime as dt
import math
import random

from feedloom.operators.task_events import scraped_counter_rate

EPOCH = dt.datetime(1970, 1, 1)


def brute_force(events, scrape=5, rng=300, step=60):
    series = {}
    for name, state, ts in events:
        series.setdefault((name, state), []).append(ts)
    last_ts = max(ts for _, _, ts in events)
    end_inst = math.ceil(last_ts / scrape)
    out = {}
    for (name, state), times in series.items():
        b0 = math.ceil(min(times) / scrape)
        for t in range(math.ceil(b0 * scrape / step), math.ceil(end_inst * scrape / step) + 1):
            T = t * step
            insts = [b for b in range(b0, T // scrape + 1) if b * scrape > T - rng]
            if len(insts) < 2:
                continue
            vals = [sum(1 for x in times if x <= b * scrape) for b in insts]
            first_t, last_t = insts[0] * scrape, insts[-1] * scrape
            sampled = last_t - first_t
            avg = sampled / (len(insts) - 1)
            inc = vals[-1] - vals[0]
            to_start, to_end = first_t - (T - rng), T - last_t
            if to_start >= avg * 1.1:
                to_start = avg / 2
            if inc > 0 and vals[0] >= 0:
                to_start = min(to_start, sampled * vals[0] / inc)
            if to_end >= avg * 1.1:
                to_end = avg / 2
            rate = inc * (sampled + to_start + to_end) / sampled / rng
            out[(T, state)] = out.get((T, state), 0.0) + rate
    return out


def test_matches_dense_simulation(spark):
    r = random.Random(11)
    events = [(r.choice(["a", "b"]), r.choice(["SUCCESS", "FAILURE"]), 1_000_000 + r.uniform(0, 1500)) for _ in range(120)]
    rows = [(n, s, EPOCH + dt.timedelta(seconds=t)) for n, s, t in events]
    df = spark.createDataFrame(rows, "name string, state string, ts timestamp")
    got = {((r.eval_time - EPOCH).total_seconds(), r.state): r.rate for r in scraped_counter_rate(df).collect()}
    want = brute_force(events)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9, k
