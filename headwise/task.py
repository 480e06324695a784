"""Labelling tasks: what to ask the model and which reply keys to keep.

A task is plain configuration. The news clickbait task is the default; other
tasks come from a table with the same columns (see ``tasks_from_table``).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

# Reply keys of the news clickbait task, in output order: coarse category, fine
# category, reason, multi-class label. The reply separates key and value with the
# full-width colon U+FF1A.
CLICKBAIT_FIELDS: tuple[str, ...] = ("粗颗粒分类", "细颗粒分类", "原因", "多分类")
KEY_SEPARATOR = "："
# Label written when a reply lacks a key ("unknown").
UNKNOWN = "未知"
# The user message of the clickbait task: "analyse the clickbait type of this news",
# then title and content lines. Placeholders are replaced literally.
CLICKBAIT_TEMPLATE = "请分析以下新闻的标题党类型：\n标题：{title}\n内容：{content}"
# The clickbait task's system prompt is blank: two line feeds.
CLICKBAIT_SYSTEM = "\n\n"

# Reason text for calls that failed: empty response, raised call, unreadable reply.
REASON_EMPTY_RESPONSE = "API 返回空"
REASON_CALL_ERROR = "API 调用异常"
REASON_PARSE_ERROR = "解析出错"
REASON_FIELD = "原因"

# Short English column names used for the clickbait labels in article tables.
CLICKBAIT_COLUMNS: dict[str, str] = {
    "粗颗粒分类": "coarse",
    "细颗粒分类": "fine",
    "原因": "reason",
    "多分类": "multi",
}

STATUSES = ("ok", "call_error", "empty_response", "parse_error")


@dataclass(frozen=True)
class LabelTask:
    """One labelling task.

    ``fields`` are the reply keys; ``columns`` maps each key to the output
    column that holds it (the key itself when absent from the mapping).
    """

    name: str = "news_clickbait"
    model: str = "chat-model"
    system_prompt: str = CLICKBAIT_SYSTEM
    user_template: str = CLICKBAIT_TEMPLATE
    required_columns: tuple[str, ...] = ("title", "link", "content")
    fields: tuple[str, ...] = CLICKBAIT_FIELDS
    default_value: str = UNKNOWN
    rate_per_second: float | None = None
    error_pause_seconds: float = 5.0
    columns: dict[str, str] = field(default_factory=dict)
    fallback_reasons: dict[str, str] = field(
        default_factory=lambda: {
            "call_error": REASON_CALL_ERROR,
            "empty_response": REASON_EMPTY_RESPONSE,
            "parse_error": REASON_PARSE_ERROR,
        }
    )
    reason_field: str = REASON_FIELD

    def column_for(self, key: str) -> str:
        return self.columns.get(key, key)

    @property
    def label_columns(self) -> tuple[str, ...]:
        return tuple(self.column_for(k) for k in self.fields)

    def with_columns(self, columns: dict[str, str]) -> "LabelTask":
        return replace(self, columns=dict(columns))

    def placeholders(self) -> tuple[str, ...]:
        """Columns named as ``{name}`` placeholders in the user template, in order.

        A name holds only letters, digits and underscores, so a JSON example in a prompt is plain text.
        """
        seen: list[str] = []
        for name in re.findall(r"\{(\w+)\}", self.user_template):
            if name not in seen:
                seen.append(name)
        return tuple(seen)


NEWS_CLICKBAIT = LabelTask()
# The clickbait task over article tables that hold the labels as coarse/fine/reason/multi.
NEWS_CLICKBAIT_ARTICLES = NEWS_CLICKBAIT.with_columns(CLICKBAIT_COLUMNS)


def task_from_row(row) -> LabelTask:
    d = row.asDict() if hasattr(row, "asDict") else dict(row)
    rate = d.get("rate_per_second")
    return LabelTask(
        name=d["task_name"],
        model=d["model"],
        system_prompt=d["system_prompt"],
        user_template=d["user_template"],
        required_columns=tuple(d["required_columns"]),
        fields=tuple(d["fields"]),
        default_value=d["default_value"],
        rate_per_second=None if rate is None else float(rate),
        error_pause_seconds=float(d["error_pause_seconds"]),
    )


def tasks_from_table(tasks: DataFrame) -> dict[str, LabelTask]:
    """Read task presets from a small configuration table (one row per task).

    The table is configuration, not data: it is bounded by the number of tasks
    a team defines, so it is read to the driver.
    """
    return {t.name: t for t in (task_from_row(r) for r in tasks.collect())}
