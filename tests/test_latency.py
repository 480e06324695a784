"""Approximate latency percentiles against exact nearest ranks computed in Python."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from headwise.plans.calls import latency_percentiles_job


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_within_one_percent_of_rank(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    calls = {}
    for r in spark.read.parquet(os.path.join(path, "replies.parquet")).collect():
        if r.latency_ms is not None:
            calls[r.call_id] = (r.model, r.error is not None, r.latency_ms)
    groups = defaultdict(list)
    for model, failed, latency in calls.values():
        groups[(model, failed)].append(latency)
    got = {(r.model, r.failed): r for r in latency_percentiles_job(spark, path).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.calls == n
        for q, value in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not a latency of {key}"
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9
