"""Task presets and prompt templates."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from headwise.functions.messages import render_template, user_message
from headwise.task import NEWS_CLICKBAIT, LabelTask, tasks_from_table


def test_presets_come_from_the_task_table(spark, data_dir):
    tasks = tasks_from_table(spark.read.parquet(os.path.join(data_dir, "sf0.001", "label_tasks.parquet")))
    news = tasks["news_clickbait"]
    assert news.user_template == NEWS_CLICKBAIT.user_template
    assert news.system_prompt == "\n\n"
    assert news.fields == ("粗颗粒分类", "细颗粒分类", "原因", "多分类")
    assert news.rate_per_second == 1.0 and news.error_pause_seconds == 5.0
    assert all(t.placeholders() == ("title", "content") for t in tasks.values())


def test_values_are_inserted_literally(spark):
    # Made-up values that look like placeholders, format specifiers and escapes.
    rows = [("{content} 100% {x}", "a\\nb {title} %s"), ("", " ")]
    df = spark.createDataFrame(rows, "title string, content string")
    got = [r.user for r in df.select(user_message(NEWS_CLICKBAIT).alias("user")).collect()]
    assert got == [
        "请分析以下新闻的标题党类型：\n标题：{content} 100% {x}\n内容：a\\nb {title} %s",
        "请分析以下新闻的标题党类型：\n标题：\n内容： ",
    ]


def test_unknown_braces_stay_literal(spark):
    task = LabelTask(user_template="{title}|{missing}|{{title}}|{content}")
    df = spark.createDataFrame([("T", "C")], "title string, content string")
    rendered = df.select(render_template(task.user_template, {"title": F.col("title"), "content": F.col("content")}))
    assert rendered.first()[0] == "T|{missing}|{T}|C"
