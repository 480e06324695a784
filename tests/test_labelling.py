"""The labelling job: schema checks, exactly one call per complete row, resume and recovery.

Calls happen in executor processes, so the counting backend appends one line
per call to a file, and the tests count the lines.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

import pytest
from pyspark import cloudpickle

import tests.helpers as helpers
from headwise.backends import DigestStubBackend
from headwise.operators.schema import MissingColumnError, ensure_label_columns, require_columns
from headwise.plans.labelling import label_articles, label_distinct_messages, resume_labelling
from headwise.task import NEWS_CLICKBAIT_ARTICLES
from tests.helpers import missing, stub_outcome

cloudpickle.register_pickle_by_value(helpers)
cloudpickle.register_pickle_by_value(__import__(__name__))

TASK = NEWS_CLICKBAIT_ARTICLES


class CountingBackend(DigestStubBackend):
    def __init__(self, log_path: str):
        self.log_path = log_path

    def complete(self, model, messages):
        digest = hashlib.md5(messages[-1]["content"].encode("utf-8")).hexdigest()
        with open(self.log_path, "a", encoding="utf-8") as log:
            log.write(digest + "\n")
        return super().complete(model, messages)


@dataclass
class CountingFactory:
    log_path: str

    def __call__(self):
        return CountingBackend(self.log_path)

    def calls(self) -> list[str]:
        if not os.path.exists(self.log_path):
            return []
        with open(self.log_path, encoding="utf-8") as log:
            return log.read().split()


def articles(spark, data_dir, folder="sf0.001"):
    return spark.read.parquet(os.path.join(data_dir, folder, "articles.parquet"))


def expected(df):
    return {
        r.row_id: stub_outcome(r.title, r.content)
        for r in df.select("row_id", "title", "content").collect()
        if not missing(r.title) and not missing(r.content)
    }


def test_require_columns_names_first_missing(spark):
    df = spark.createDataFrame([("t", "c")], "title string, content string")
    with pytest.raises(MissingColumnError, match="link"):
        require_columns(df)
    upper = spark.createDataFrame([("t", "l", "c")], "Title string, Link string, Content string")
    with pytest.raises(MissingColumnError, match="CSV文件中缺少必需的列: title"):
        require_columns(upper)


def test_ensure_label_columns_keeps_existing_place(spark):
    df = spark.createDataFrame([("t", "why", "c")], "title string, `原因` string, content string")
    out = ensure_label_columns(df, ["粗颗粒分类", "细颗粒分类", "原因", "多分类"])
    assert out.columns == ["title", "原因", "content", "粗颗粒分类", "细颗粒分类", "多分类"]
    assert tuple(out.first()) == ("t", "why", "c", "", "", "")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_call_per_complete_row(spark, data_dir, scratch, folder):
    df = articles(spark, data_dir, folder)
    factory = CountingFactory(os.path.join(scratch, "calls.log"))
    out = label_articles(df, factory, TASK, store_path=os.path.join(scratch, "store"))
    want = expected(df)
    got = {r.row_id: (r.coarse, r.fine, r.reason, r.multi, r.status) for r in out.collect()}
    assert got == want
    assert len(factory.calls()) == len(want)
    # The output keeps every input column in place, then the status and bookkeeping.
    assert out.columns[: len(df.columns)] == df.columns
    out.count()
    assert len(factory.calls()) == len(want), "reading the result again must not call again"


def test_recovery_after_a_crash_keeps_committed_chunks(spark, data_dir, scratch):
    df = articles(spark, data_dir)
    factory = CountingFactory(os.path.join(scratch, "calls.log"))
    store = os.path.join(scratch, "store")
    with pytest.raises(RuntimeError, match="stopped after 1"):
        label_articles(df, factory, TASK, store_path=store, chunks=4, fail_after=1)
    first = len(factory.calls())
    assert 0 < first < len(expected(df))
    label_articles(df, factory, TASK, store_path=store, chunks=4, resume=True)
    stored = spark.read.parquet(store)
    assert stored.count() == stored.select("row_id").distinct().count() == len(expected(df))
    assert len(factory.calls()) == len(expected(df)), "each row is paid for once across the restart"


def test_resume_calls_only_for_missing_work(spark, data_dir, scratch):
    df = articles(spark, data_dir)
    prior = spark.read.parquet(os.path.join(data_dir, "sf0.001", "label_log.parquet")).dropDuplicates(["row_id", "run_id"])
    factory = CountingFactory(os.path.join(scratch, "calls.log"))
    store = os.path.join(scratch, "store")
    out = resume_labelling(df, factory, TASK, store, prior=prior)
    rows = out.collect()
    new = [r for r in rows if r.origin == "new"]
    assert len(factory.calls()) == len(new) > 0
    assert len(rows) == len(expected(df))
    again = resume_labelling(df, factory, TASK, store, prior=prior)
    assert again.count() == len(rows)
    assert len(factory.calls()) == len(new), "a second resume after completion makes no calls"


def test_distinct_messages_pay_once(spark, scratch):
    rows = [(1, "t", "l", "c"), (2, "t", "other", "c"), (3, "t2", "l", "c"), (4, None, "l", "c")]
    df = spark.createDataFrame(rows, "row_id long, title string, link string, content string")
    factory = CountingFactory(os.path.join(scratch, "calls.log"))
    out = label_distinct_messages(df, factory, TASK, store_path=os.path.join(scratch, "store"))
    got = {r.row_id: (r.coarse, r.fine, r.reason, r.multi, r.status) for r in out.collect()}
    assert got == {1: stub_outcome("t", "c"), 2: stub_outcome("t", "c"), 3: stub_outcome("t2", "c")}
    assert len(factory.calls()) == 2


def test_header_only_input_makes_no_calls(spark, scratch):
    df = spark.createDataFrame([], "row_id long, title string, link string, content string")
    factory = CountingFactory(os.path.join(scratch, "calls.log"))
    out = label_articles(df, factory, TASK, store_path=os.path.join(scratch, "store"))
    assert out.count() == 0
    assert factory.calls() == []


def test_replay_resumes_against_its_own_run(spark, data_dir, scratch):
    df = articles(spark, data_dir)
    factory = CountingFactory(os.path.join(scratch, "calls.log"))
    store = os.path.join(scratch, "store")
    label_articles(df.where("row_id % 2 = 0"), factory, TASK, store_path=store, run_id="r0")
    with pytest.raises(RuntimeError):
        label_articles(df.where("row_id % 2 = 1"), factory, TASK, store_path=store, chunks=4,
                       fail_after=1, run_id="r1")
    label_articles(df.where("row_id % 2 = 1"), factory, TASK, store_path=store, chunks=4,
                   resume=True, resume_run="r1", run_id="r1")
    stored = spark.read.parquet(store)
    assert stored.count() == stored.select("row_id").distinct().count() == len(expected(df))
    assert len(factory.calls()) == len(expected(df))


def test_follow_up_run_calls_again_only_for_failures(spark, data_dir, scratch):
    df = articles(spark, data_dir)
    store = os.path.join(scratch, "store")
    first = CountingFactory(os.path.join(scratch, "first.log"))
    label_articles(df, first, TASK, store_path=store)
    failed = [s for s in (v[4] for v in expected(df).values()) if s != "ok"]
    follow_up = CountingFactory(os.path.join(scratch, "follow-up.log"))
    again = label_articles(df, follow_up, TASK, store_path=store, resume=True, redo_failed=True)
    assert len(follow_up.calls()) == len(failed) == again.count()
