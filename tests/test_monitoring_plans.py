"""Monitoring queries read only the columns they need."""

import os

from feedloom.plans import monitoring_queries as mq


def test_total_rate_reads_three_columns(spark, data_dir):
    plan = mq.event_rate_total(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<event_id:bigint,ts:timestamp,received_at:timestamp>" in plan
