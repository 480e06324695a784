"""Prompt rendering: the request each complete row sends to the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.functions.messages import chat_messages, user_message
from headwise.functions.text import hex_md5
from headwise.task import LabelTask


def build_messages(df: DataFrame, task: LabelTask) -> DataFrame:
    """Add ``system``, ``user``, ``messages`` and ``request_md5`` columns.

    ``request_md5`` is the hex MD5 of the user message. Stored with each result,
    it tells a later run whether a committed label was made for the article as
    it reads now.
    """
    user = user_message(task)
    return (
        df.withColumn("system", F.lit(task.system_prompt))
        .withColumn("user", user)
        .withColumn("messages", chat_messages(F.col("system"), F.col("user")))
        .withColumn("request_md5", hex_md5(F.col("user")))
    )
