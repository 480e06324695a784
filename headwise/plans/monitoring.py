"""Monitoring jobs over the call log: reply shapes, log lateness and traffic volume.

They answer questions a team running labelling jobs asks of its call log:
why labels come back as the default, how late the log may deliver rows to a
stream that reads it, and how much text each model receives and returns.
Like the other call-log jobs they never shuffle raw rows to remove logged
copies; they project first and count distinct call ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.functions.messages import user_message
from headwise.functions.replies import reply_entries
from headwise.functions.text import is_present, strip_unicode
from headwise.plans.calls import calls, calls_to_parse
from headwise.plans.common import clickbait_task
from headwise.sources.tables import load_table
from headwise.task import CLICKBAIT_FIELDS, KEY_SEPARATOR

ZERO_WIDTH_SPACE = "​"


def reply_shapes(content: Column, fields=CLICKBAIT_FIELDS) -> Column:
    """The shapes a reply text has, as an array of names; a reply can have several.

    - ``empty``: the text is empty.
    - ``leading_zero_width``: it starts with U+200B, which stripping keeps.
    - ``cr_line_ends``: it holds a CR, which does not end a line.
    - ``ascii_colons``: it has ASCII colons and no full-width one, so no key is read.
    - ``decorated_keys``: a key holds a field name with extra text (``**原因**``, ``1. 原因``).
    - ``preamble``: its first non-blank line has no full-width colon.
    - ``missing_fields``: some field is not among its keys.
    - ``well_formed``: none of the above.
    """
    keys = F.transform(reply_entries(content), lambda e: e["key"])
    lines = F.filter(F.transform(F.split(content, "\n", -1), strip_unicode), lambda s: s != "")
    first_line = F.try_element_at(lines, F.lit(1))
    decorated = F.exists(
        keys,
        lambda k: ~k.isin(*fields) & F.exists(
            F.array(*[F.lit(f) for f in fields]), lambda f: k.contains(f)
        ),
    )
    missing_field = F.exists(F.array(*[F.lit(f) for f in fields]), lambda f: ~F.array_contains(keys, f))
    flags = [
        ("empty", content == ""),
        ("leading_zero_width", content.startswith(ZERO_WIDTH_SPACE)),
        ("cr_line_ends", F.instr(content, "\r") > 0),
        ("ascii_colons", (F.instr(content, KEY_SEPARATOR) == 0) & (F.instr(content, ":") > 0)),
        ("decorated_keys", decorated),
        ("preamble", first_line.isNotNull() & (F.instr(first_line, KEY_SEPARATOR) == 0)),
        ("missing_fields", missing_field),
    ]
    found = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]), lambda x: x.isNotNull()
    )
    return F.when(F.size(found) == 0, F.array(F.lit("well_formed"))).otherwise(found)


def reply_shape_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and reply shape, how many calls with reply text had that shape."""
    return (
        calls_to_parse(spark, folder)
        .select("call_id", "model", F.explode(reply_shapes(F.col("content"))).alias("shape"))
        .groupBy("model", "shape")
        .agg(F.count_distinct("call_id").alias("calls"))
    )


def late_log_report_job(spark: SparkSession, folder: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per model: calls, calls whose log row arrived over an hour after the call began,
    and the longest such delay in seconds, to size the lateness a log stream must accept."""
    delay = F.unix_micros("logged_at") - F.unix_micros("requested_at")
    per_call = calls(spark, folder).select(
        "model", "call_id", (delay / F.lit(1_000_000.0)).alias("delay_s")
    ).distinct()
    return per_call.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("delay_s") > late_after_seconds, 1)).alias("late_calls"),
        F.max("delay_s").alias("max_delay_seconds"),
    )


def traffic_by_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: calls, articles asked about, characters sent and received.

    Sent characters are those of the article's current user message; articles
    no longer complete count no characters. The per-call rows meet the article
    table in one join on row_id, whose article side holds one row per article.
    """
    task = clickbait_task(spark, folder)
    articles = load_table(spark, folder, "articles")
    sent = articles.select(
        "row_id",
        F.when(is_present("title") & is_present("content"), F.length(user_message(task))).alias("sent"),
    )
    per_call = calls(spark, folder).select(
        "model", "call_id", "row_id", F.coalesce(F.length("content"), F.lit(0)).alias("received")
    ).distinct()
    return (
        per_call.join(sent, "row_id", "left")
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct("row_id").alias("articles"),
            F.coalesce(F.sum("sent"), F.lit(0)).cast("bigint").alias("sent_chars"),
            F.sum("received").cast("bigint").alias("received_chars"),
        )
    )
