"""Batch request and answer files; requests, answers and limits are made up for the test."""

from __future__ import annotations

import glob
import json
import os

import pytest

from headwise.sources.batch_files import label_from_answers, read_answers, write_requests
from headwise.task import NEWS_CLICKBAIT_ARTICLES as TASK

SCHEMA = "row_id long, title string, content string, coarse string, fine string, reason string, multi string"


def answer(row, *texts, error=None):
    body = {"choices": [{"message": {"content": t}} for t in texts]}
    return json.dumps({"custom_id": str(row), "error": error, "response": None if error else {"body": body}})


def test_answers_are_matched_by_id(spark, scratch):
    rows = spark.createDataFrame([(i, f"t{i}", "c", "old", None, None, None) for i in range(7)], SCHEMA)
    with open(os.path.join(scratch, "a.jsonl"), "w", encoding="utf-8") as file:
        file.write("\n".join([
            answer(5, "粗颗粒分类：five\n原因：r5", "粗颗粒分类：second choice"),
            answer(1, error={"message": "made up"}), answer(2), answer(3, None), answer(4, ""), answer(5, "粗颗粒分类：five\n原因：r5"),
            answer(99, "粗颗粒分类：nobody asked"), "{cut off",
        ]))
    out = label_from_answers(rows, read_answers(spark, scratch), TASK)
    assert out.columns == [*rows.columns, "status"]
    assert sorted((r.row_id, r.title, r.coarse, r.reason, r.status) for r in out.collect()) == [
        (0, "t0", "未知", "API 返回空", "empty_response"),
        (1, "t1", "未知", "API 调用异常", "call_error"),
        (2, "t2", "未知", "API 返回空", "empty_response"),
        (3, "t3", "未知", "解析出错", "parse_error"),
        (4, "t4", "未知", "未知", "ok"),
        (5, "t5", "five", "r5", "ok"),
        (6, "t6", "未知", "API 返回空", "empty_response"),
    ]


def test_request_files_keep_the_limits(spark, scratch):
    texts = [(i, f"标题 {i}", "x\n" * (i % 40), None, None, None, None) for i in range(2000)]
    path = os.path.join(scratch, "requests")
    write_requests(spark.createDataFrame(texts, SCHEMA), TASK, path, file_requests=20, file_bytes=4_000)
    found = []
    for name in glob.glob(f"{path}/*/*/*.txt"):
        with open(name, encoding="utf-8") as file:
            text = file.read()
        lines = text.splitlines()
        assert len(lines) <= 20 and len(text.encode()) <= 4_000
        found += [json.loads(line) for line in lines]
    assert sorted(int(r["custom_id"]) for r in found) == list(range(2000))
    one = next(r for r in found if r["custom_id"] == "3")
    assert [m["role"] for m in one["body"]["messages"]] == ["system", "user"]
    assert one["body"]["messages"][1]["content"] == "请分析以下新闻的标题党类型：\n标题：标题 3\n内容：" + "x\n" * 3
    with pytest.raises(Exception, match="too long"):
        write_requests(spark.createDataFrame(texts, SCHEMA), TASK, path + "2", file_bytes=200)
