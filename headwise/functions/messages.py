"""Column expressions that render chat messages from a task template."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from headwise.functions.text import hex_md5
from headwise.task import LabelTask

MESSAGE_TYPE = "array<struct<role:string,content:string>>"


def render_template(template: str, values: dict[str, Column]) -> Column:
    """Replace each literal ``{name}`` in the template by a column's value.

    Values are inserted unchanged: no escaping, trimming or truncation, and a
    brace or percent sign inside a value is never expanded. Braces that are not
    a known placeholder stay literal.
    """
    parts: list[Column] = []
    pattern = re.compile(r"\{(" + "|".join(re.escape(k) for k in values) + r")\}") if values else None
    pos = 0
    if pattern is not None:
        for m in pattern.finditer(template):
            if m.start() > pos:
                parts.append(F.lit(template[pos:m.start()]))
            parts.append(values[m.group(1)])
            pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    if not parts:
        return F.lit("")
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def user_message(task: LabelTask, source: dict[str, Column] | None = None) -> Column:
    """The task's user message for each row; placeholders read same-named columns."""
    names = task.placeholders()
    values = {n: (source or {}).get(n, F.col(n)) for n in names}
    return render_template(task.user_template, values)


def request_md5(task: LabelTask) -> Column:
    """Lower-case hex MD5 of the UTF-8 user message: the identity of a request."""
    return hex_md5(user_message(task))


def chat_messages(system: Column, user: Column) -> Column:
    """System message first, then the user message."""
    return F.array(
        F.struct(F.lit("system").alias("role"), system.alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")),
    )
