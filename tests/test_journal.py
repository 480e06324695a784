"""Replies saved as they arrive: failed tasks and stopped runs repeat only calls in flight."""

from __future__ import annotations

import os

import pytest
from pyspark import cloudpickle

import tests.test_journal as here
from headwise.operators.chat import CallPolicy, _partition_caller
from headwise.plans.labelling import label_articles
from headwise.sources.journal import Journal, read_journal
from headwise.task import NEWS_CLICKBAIT_ARTICLES
from tests.helpers import missing, stub_outcome
from tests.test_labelling import CountingFactory
from tests.test_pacing import FakeClock, ScriptedBackend, batch_of

cloudpickle.register_pickle_by_value(here)


class StoppingFactory(CountingFactory):
    """Calls the stub and counts; while ``stop`` exists, the process dies at its fifth call."""

    def __init__(self, log: str, stop: str):
        super().__init__(log)
        self.stop = stop

    def __call__(self):
        backend, stop, made = super().__call__(), self.stop, []
        answer = backend.complete

        def complete(model, messages):
            made.append(1)
            if len(made) == 5 and os.path.exists(stop):
                os._exit(1)
            return answer(model, messages)

        backend.complete = complete
        return backend


def with_ids(texts):
    batch = batch_of(texts)
    import pyarrow as pa

    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts)], names=["messages", "_request_id"])


@pytest.mark.parametrize("policy", [CallPolicy(), CallPolicy(max_attempts=2), CallPolicy(concurrency=3)])
def test_second_attempt_of_a_task_makes_only_missing_calls(scratch, policy):
    journal = Journal(os.path.join(scratch, "journal"))

    def attempt(texts):
        clock = FakeClock()
        backend = ScriptedBackend(clock)
        caller = _partition_caller(lambda: backend, "m", "messages", policy, clock, clock.sleep, journal)
        out = [row for b in caller(iter([with_ids(texts)])) for row in b.to_pylist()]
        return sorted({text for _, text in backend.log}), [(r["reply"], r["status"], r["attempts"]) for r in out]

    first, before = attempt(["a", "x1", "b"])
    again, after = attempt(["a", "x1", "b", "c", "a"])
    assert first == ["a", "b", "x1"]
    # The first "a" takes the saved reply; the repeated row is a request of its own.
    assert again == ["a", "c"]
    assert after[:3] == before
    assert after[3:] == [("原因：c", "ok", 1), ("原因：a", "ok", 1)]


def test_a_line_cut_off_is_no_reply(scratch):
    folder = os.path.join(scratch, "journal")
    task = Journal(folder).task(0)
    task.save("one", ("r", "ok", 1, None, 1, 5, 7))
    with open(task.path, "ab") as file:
        file.write(b'{"id": "two", "reply": "ha')
    again = Journal(folder).task(0)
    assert again.answer("one") == ("r", "ok", 1, None, 1, 5, 7)
    assert again.answer("one") is None and again.answer("two") is None
    assert Journal(folder).task(1).answer("one") is None


def test_stopped_run_resumes_from_saved_replies(spark, data_dir, scratch):
    """Every task process dies in its first run; the next run pays only for calls in flight."""
    df = spark.read.parquet(os.path.join(data_dir, "sf0.001", "articles.parquet"))
    stop, log = os.path.join(scratch, "stop"), os.path.join(scratch, "calls.log")
    open(stop, "w").close()
    factory = StoppingFactory(log, stop)
    run = lambda: label_articles(
        df, factory, NEWS_CLICKBAIT_ARTICLES, store_path=os.path.join(scratch, "store"),
        partitions=2, resume=True, save_replies=True,
    )
    with pytest.raises(Exception):
        run()
    paid = len(factory.calls())
    saved = read_journal(spark, os.path.join(scratch, "store.replies")).count()
    assert 4 <= saved <= paid
    os.rename(stop, stop + "ped")
    run()
    want = {
        r.row_id: stub_outcome(r.title, r.content)
        for r in df.collect() if not missing(r.title) and not missing(r.content)
    }
    out = spark.read.parquet(os.path.join(scratch, "store"))
    assert out.count() == len(want)
    assert {r.row_id: (r.coarse, r.fine, r.reason, r.multi, r.status) for r in out.collect()} == want
    assert len(factory.calls()) == len(want) + paid - saved
