"""Pacing: a job-wide call budget, a pause after a raise, and spaced retries.

The per-task caller is driven with an injected clock, so no test sleeps for
real except the end-to-end run, which uses a fast budget.
"""

from __future__ import annotations

import os

import pyarrow as pa

from headwise.backends import digest_stub_factory
from headwise.operators.chat import CallPolicy, _Pacer, _partition_caller
from headwise.plans.labelling import label_articles
from headwise.task import NEWS_CLICKBAIT_ARTICLES


class FakeClock:
    def __init__(self, start: float = 1000.0):
        self.t = start

    def __call__(self) -> float:
        return self.t

    def sleep(self, seconds: float) -> None:
        assert seconds >= 0
        self.t += seconds


class ScriptedBackend:
    """Answers after 0.2 s of fake time; raises for messages starting with 'x'."""

    def __init__(self, clock: FakeClock):
        self.clock = clock
        self.log: list[tuple[float, str]] = []

    def complete(self, model, messages):
        text = messages[-1]["content"]
        self.log.append((self.clock(), text))
        self.clock.t += 0.2
        if text.startswith("x"):
            raise RuntimeError("made-up failure for the test")
        return ["原因：" + text]


def batch_of(texts):
    messages = [[{"role": "system", "content": ""}, {"role": "user", "content": t}] for t in texts]
    kind = pa.list_(pa.struct([("role", pa.string()), ("content", pa.string())]))
    return pa.RecordBatch.from_arrays([pa.array(messages, kind)], names=["messages"])


def run_task(texts, policy, slot_clock=None):
    clock = slot_clock or FakeClock()
    backend = ScriptedBackend(clock)
    caller = _partition_caller(lambda: backend, "m", "messages", policy, clock, clock.sleep)
    out = next(caller(iter([batch_of(texts)])))
    return backend.log, out.to_pydict()


def within_budget(starts, t0, rate, tasks):
    starts = sorted(starts)
    for i, s in enumerate(starts):
        allowed = rate * (s - t0) + tasks
        assert i + 1 <= allowed + 1e-9, f"{i + 1} calls by {s - t0:.2f}s exceeds {allowed:.2f}"


def test_budget_holds_across_tasks():
    rate, tasks, t0 = 2.0, 3, 1000.0
    starts = []
    for slot in range(tasks):
        policy = CallPolicy(rate_per_second=rate, slots=tasks, start_time=t0)
        clock = FakeClock(t0)
        backend = ScriptedBackend(clock)
        pacer = _Pacer(policy, slot, clock, clock.sleep)
        for _ in range(10):
            starts.append(pacer.wait_turn())
            backend.complete("m", [{"content": "a"}])
    within_budget(starts, t0, rate, tasks)
    assert len(starts) == 30


def test_pause_after_a_raising_call():
    policy = CallPolicy(error_pause=5.0)
    log, out = run_task(["a", "x1", "b", "c"], policy)
    times = [t for t, _ in log]
    texts = [m for _, m in log]
    assert texts == ["a", "x1", "b", "c"]
    assert times[2] - (times[1] + 0.2) >= 5.0 - 1e-9
    assert out["status"] == ["ok", "call_error", "ok", "ok"]
    assert out["attempts"] == [1, 1, 1, 1]


def test_retries_are_spaced_and_only_for_raising_calls():
    policy = CallPolicy(max_attempts=3, retry_delay=5.0)
    log, out = run_task(["x1", "a", "b"], policy)
    attempts_x = [t for t, m in log if m == "x1"]
    assert len(attempts_x) == 3
    assert all(b - a >= 5.0 for a, b in zip(attempts_x, attempts_x[1:]))
    assert [m for _, m in log].count("a") == 1
    assert out["attempts"] == [3, 1, 1]
    assert out["status"] == ["call_error", "ok", "ok"]


def test_a_task_waits_for_retries_only_after_its_last_batch():
    clock = FakeClock()
    backend = ScriptedBackend(clock)
    policy = CallPolicy(max_attempts=3, retry_delay=5.0)
    caller = _partition_caller(lambda: backend, "m", "messages", policy, clock, clock.sleep)
    batches = [batch_of([f"x{i}", f"a{i}", f"b{i}"]) for i in range(6)]
    rows = [row for out in caller(iter(batches)) for row in out.to_pylist()]
    found = {row["messages"][1]["content"]: (row["status"], row["attempts"]) for row in rows}
    assert len(rows) == 18
    assert found == {
        **{f"x{i}": ("call_error", 3) for i in range(6)}, **{f"{c}{i}": ("ok", 1) for c in "ab" for i in range(6)}
    }
    for i in range(6):
        times = [t for t, m in backend.log if m == f"x{i}"]
        assert len(times) == 3 and all(b - a >= 5.0 for a, b in zip(times, times[1:]))
    # 30 calls of 0.2 s and two waits of 5 s, not two for each batch.
    assert clock.t - 1000.0 < 20.0


def test_paced_run_end_to_end(spark, data_dir, scratch):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.001", "articles.parquet"))
    rate = 40.0
    out = label_articles(
        df, digest_stub_factory, NEWS_CLICKBAIT_ARTICLES,
        store_path=os.path.join(scratch, "store"), rate_per_second=rate, keep_call_log=True,
    )
    starts = [r.requested_at.timestamp() for r in out.select("requested_at").collect()]
    tasks = spark.sparkContext.defaultParallelism
    within_budget(starts, min(starts), rate, tasks)
    assert max(starts) - min(starts) >= (len(starts) - tasks) / rate - 0.05


def test_unpaced_policy_never_sleeps():
    slept = []
    clock = FakeClock()
    policy = CallPolicy()
    backend = ScriptedBackend(clock)
    caller = _partition_caller(lambda: backend, "m", "messages", policy, clock, slept.append)
    next(caller(iter([batch_of(["a", "b", "c"])])))
    assert slept == []


class InFlightBackend:
    """Real-time backend that records how many calls overlap; 'x' messages raise."""

    def __init__(self):
        import threading

        self.lock = threading.Lock()
        self.in_flight = 0
        self.peak = 0
        self.calls = 0

    def complete(self, model, messages):
        import time

        with self.lock:
            self.in_flight += 1
            self.calls += 1
            self.peak = max(self.peak, self.in_flight)
        time.sleep(0.02)
        with self.lock:
            self.in_flight -= 1
        text = messages[-1]["content"]
        if text.startswith("x"):
            raise RuntimeError("made-up failure for the test")
        return ["原因：" + text]


def test_threaded_calls_keep_row_order_and_retries():
    import time

    backend = InFlightBackend()
    policy = CallPolicy(concurrency=4, max_attempts=2, retry_delay=0.01)
    assert policy.threaded
    texts = [f"r{i}" for i in range(12)] + ["x1"]
    caller = _partition_caller(lambda: backend, "m", "messages", policy, time.time, time.sleep)
    out = next(caller(iter([batch_of(texts)]))).to_pydict()
    assert out["reply"][:12] == [f"原因：r{i}" for i in range(12)]
    assert out["status"] == ["ok"] * 12 + ["call_error"]
    assert out["attempts"] == [1] * 12 + [2]
    assert backend.calls == 14
    assert backend.peak > 1


def test_paced_or_pausing_runs_never_thread():
    assert not CallPolicy(concurrency=8, rate_per_second=1.0).threaded
    assert not CallPolicy(concurrency=8, error_pause=5.0).threaded


def test_concurrent_run_end_to_end(spark, data_dir, scratch):
    import tests.helpers as helpers

    df = spark.read.parquet(os.path.join(data_dir, "sf0.001", "articles.parquet"))
    out = label_articles(
        df, digest_stub_factory, NEWS_CLICKBAIT_ARTICLES,
        store_path=os.path.join(scratch, "store"), concurrency=4,
    )
    want = {
        r.row_id: helpers.stub_outcome(r.title, r.content)
        for r in df.collect() if not helpers.missing(r.title) and not helpers.missing(r.content)
    }
    assert {r.row_id: (r.coarse, r.fine, r.reason, r.multi, r.status) for r in out.collect()} == want
