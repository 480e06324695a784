"""Reply parsing: hand-derived cases and a property test against a plain-Python model.

The model below restates the parse rules directly: split at LF, strip Python
white space, keep lines with the full-width colon, split at the first one,
last key wins, exact keys, absent key gives the default, empty value stays.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from headwise.functions.replies import call_status, final_labels, last_entries, reply_entries
from headwise.task import NEWS_CLICKBAIT

FIELDS = ("粗颗粒分类", "细颗粒分类", "原因", "多分类")

CASES = [
    ("原因：a", "a"),
    ("原因：a：b", "a：b"),
    ("原因：a\n原因：b", "b"),
    ("原因:a", "未知"),
    ("**原因**：a", "未知"),
    ("1. 原因：a", "未知"),
    ("原因：", ""),
    ("原因：\na", ""),
    ("原因：a\nmore", "a"),
    ("　原因\t： a　\r\n", "a"),
    ("​原因：a", "未知"),
    ("原因：a\r多分类：b", "a\r多分类：b"),
    ("", "未知"),
]


def model_pairs(reply: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for line in reply.split("\n"):
        line = line.strip()
        if not line or "：" not in line:
            continue
        key, value = line.split("：", 1)
        out[key.strip()] = value.strip()
    return out


def parsed(spark, replies):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(replies)], "i int, reply string")
    labels = final_labels("status", "reply", NEWS_CLICKBAIT)
    return (
        df.withColumn("status", F.lit("ok"))
        .select("i", last_entries(reply_entries("reply")).alias("entries"), *[v.alias(k) for k, v in labels.items()])
        .orderBy("i")
        .collect()
    )


def test_reply_cases(spark):
    rows = parsed(spark, [r for r, _ in CASES])
    assert [row["原因"] for row in rows] == [expected for _, expected in CASES]


def test_failures_take_fixed_labels(spark):
    df = spark.createDataFrame(
        [("boom", None, None), (None, 0, None), (None, None, None), (None, 1, None), (None, 1, "原因：x")],
        "error string, n_choices int, content string",
    )
    labels = final_labels("status", "content", NEWS_CLICKBAIT)
    rows = df.select(call_status("error", "n_choices", "content").alias("status"), "content") \
        .select("status", *[v.alias(k) for k, v in labels.items()]).collect()
    assert [tuple(r) for r in rows] == [
        ("call_error", "未知", "未知", "API 调用异常", "未知"),
        ("empty_response", "未知", "未知", "API 返回空", "未知"),
        ("empty_response", "未知", "未知", "API 返回空", "未知"),
        ("parse_error", "未知", "未知", "解析出错", "未知"),
        ("ok", "未知", "未知", "x", "未知"),
    ]


# Replies built from keys, separators, padding and line ends that the rules treat specially.
pieces = st.sampled_from(
    ["原因", "多分类", "粗颗粒分类", "细颗粒分类", "**原因**", "其他", "：", ":", " ", "\t", "　",
     " ", "​", "\r", "\n", "a", "值", "1. ", "x：y"]
)
replies = st.lists(pieces, max_size=25).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(replies, min_size=1, max_size=8))
def test_parse_matches_model(spark, texts):
    rows = parsed(spark, texts)
    for text, row in zip(texts, rows):
        model = model_pairs(text)
        assert {e["key"]: e["value"] for e in row["entries"]} == model
        assert len(row["entries"]) == len(model)
        for field in FIELDS:
            assert row[field] == model.get(field, "未知")
