"""Labelling through a provider's offline batch service: request files out, answer files in.

A request file holds one JSON object a line, each with a ``custom_id``. The provider answers
hours later with files of JSON lines, in any order, some requests twice and some not at all.
Answers are matched to rows by ``custom_id`` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headwise.functions.messages import chat_messages, user_message
from headwise.functions.replies import call_status
from headwise.operators.labels import attach_labels
from headwise.task import LabelTask

#: What a provider accepts in one file.
FILE_REQUESTS = 50_000
FILE_BYTES = 100_000_000
_SPREAD = 64

ANSWER = (
    "custom_id string, error struct<message: string>, "
    "response struct<body: struct<choices: array<struct<message: struct<content: string>>>>>"
)


def write_requests(
    rows: DataFrame, task: LabelTask, path: str, key: str = "row_id",
    file_requests: int = FILE_REQUESTS, file_bytes: int = FILE_BYTES,
) -> None:
    """Write one request for each complete row, in files within the provider's limits.

    A file is closed once the next request would pass a limit: running totals deal the
    requests out, so neither rows nor bytes are ever gathered in one place. A single request of
    more than half of ``file_bytes`` is refused.
    """
    body = F.struct(
        F.lit(task.model).alias("model"), chat_messages(F.lit(task.system_prompt), user_message(task)).alias("messages")
    )
    request = F.struct(
        F.col(key).cast("string").alias("custom_id"), F.lit("POST").alias("method"),
        F.lit("/v1/chat/completions").alias("url"), body.alias("body"),
    )
    lines = rows.select(F.to_json(request).alias("value"), F.xxhash64(key).alias("order"))
    bytes_ = F.octet_length("value") + 1
    fits = F.assert_true(bytes_ <= file_bytes // 2, F.lit("a request is too long for a batch file"))
    lines = lines.withColumn("part", F.pmod("order", F.lit(_SPREAD)))
    so_far = Window.partitionBy("part").orderBy("order", "value").rowsBetween(Window.unboundedPreceding, -1)
    # Half a limit, so that the request that crosses a border still fits.
    by_size = F.floor(F.coalesce(F.sum(bytes_).over(so_far), F.lit(0)) / (file_bytes // 2))
    by_count = F.floor(F.count("*").over(so_far) / max(file_requests // 2, 1))
    lines = lines.withColumn("file", by_size + by_count).where(fits.isNull())
    lines.select("part", "file", "value").write.mode("errorifexists").partitionBy("part", "file").text(path)


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """The provider's answers, one for each ``custom_id``: its ``reply`` and call ``status``."""
    lines = spark.read.schema("value string").option("recursiveFileLookup", True).text(path)
    answers = lines.select(F.from_json("value", ANSWER).alias("a")).select("a.*").where("custom_id is not null")
    choices = F.col("response.body.choices")
    first = F.try_element_at(choices, F.lit(1))["message"]["content"]
    error = F.when(F.col("error").isNotNull(), F.coalesce("error.message", F.lit("error")))
    status = call_status(error, F.coalesce(F.size(choices), F.lit(0)), first)
    answers = answers.select("custom_id", first.alias("reply"), status.alias("status"))
    # Of several answers to one request a successful one counts.
    return answers.groupBy("custom_id").agg(F.max_by(F.struct("reply", "status"), F.struct(F.col("status") == "ok", "reply")).alias("a")).select("custom_id", "a.*")


def label_from_answers(rows: DataFrame, answers: DataFrame, task: LabelTask, key: str = "row_id") -> DataFrame:
    """Complete rows with the labels of their answers and a ``status``; unanswered ones count as empty."""
    found = rows.withColumn("custom_id", F.col(key).cast("string")).join(answers, "custom_id", "left").drop("custom_id")
    found = found.withColumn("status", F.coalesce("status", F.lit("empty_response")))
    return attach_labels(found, task, processed="status", reply_col="reply").drop("reply")
