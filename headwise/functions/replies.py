"""Column expressions that read ``key：value`` fields out of model replies.

Rules, in order:

1. Split the reply at LF only (a lone CR stays inside its line).
2. Strip each line of Unicode white space; drop lines without the full-width colon.
3. Key is the text before the first colon, value the rest; both stripped.
4. When a key repeats, the last line wins. Keys match exactly.
5. An absent key gives the task's default; a present key with no value gives "".

All of it is built from Spark's higher-order array functions, so parsing runs
in the JVM next to the scan instead of in a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headwise.functions.text import col_of, strip_unicode
from headwise.task import KEY_SEPARATOR, LabelTask

ENTRY_TYPE = "array<struct<key:string,value:string>>"


def reply_entries(reply: str | Column) -> Column:
    """All ``key：value`` entries of a reply, in line order, repeats kept.

    A null reply gives null; an empty reply gives an empty array.
    """
    lines = F.transform(F.split(col_of(reply), "\n", -1), strip_unicode)
    keyed = F.filter(lines, lambda line: F.instr(line, KEY_SEPARATOR) > 0)
    return F.transform(
        keyed,
        lambda line: F.struct(
            strip_unicode(F.substring_index(line, KEY_SEPARATOR, 1)).alias("key"),
            strip_unicode(
                line.substr(F.instr(line, KEY_SEPARATOR) + 1, F.length(line))
            ).alias("value"),
        ),
    )


def last_entries(entries: Column) -> Column:
    """Keep only the last entry of each key, preserving the order of those entries."""
    keys = F.transform(entries, lambda e: e["key"])
    return F.filter(
        entries,
        lambda e, i: (i + 1) == (F.size(keys) - F.array_position(F.reverse(keys), e["key"]) + 1),
    )


def entry_value(entries: Column, key: str) -> Column:
    """Value of the last entry with this key, or null when the key is absent."""
    matching = F.filter(entries, lambda e: e["key"] == F.lit(key))
    return F.try_element_at(matching, F.lit(-1))["value"]


def label_value(entries: Column, key: str, default: str) -> Column:
    return F.coalesce(entry_value(entries, key), F.lit(default))


def entry_labels(entries: Column, task: LabelTask) -> dict[str, Column]:
    """One column per task field, read from parsed entries, keyed by output column name."""
    return {
        task.column_for(k): label_value(entries, k, task.default_value) for k in task.fields
    }


def reply_labels(reply: str | Column, task: LabelTask) -> dict[str, Column]:
    """One column per task field, parsed from the reply, keyed by output column name.

    The reply is parsed once per field here; DataFrame steps that produce
    several fields use ``with_parsed_entries`` to parse it once per row.
    """
    return entry_labels(reply_entries(reply), task)


def call_status(error: str | Column, n_choices: str | Column, content: str | Column) -> Column:
    """Outcome of one recorded call.

    A raised call is ``call_error``; no choices is ``empty_response``; a first
    choice without text is ``parse_error``; any text, even empty, is ``ok``.
    """
    error, n_choices, content = col_of(error), col_of(n_choices), col_of(content)
    return (
        F.when(error.isNotNull(), F.lit("call_error"))
        .when(n_choices.isNull() | (n_choices == 0), F.lit("empty_response"))
        .when(content.isNull(), F.lit("parse_error"))
        .otherwise(F.lit("ok"))
    )


def final_labels(
    status: str | Column, reply: str | Column, task: LabelTask, entries: Column | None = None
) -> dict[str, Column]:
    """Labels for every outcome: parsed for ``ok``, fixed fallbacks for failures.

    ``entries`` is the reply already parsed (see ``with_parsed_entries``);
    without it the reply is parsed inside each label expression.
    """
    status = col_of(status)
    parsed = entry_labels(entries if entries is not None else reply_entries(reply), task)
    out: dict[str, Column] = {}
    for key in task.fields:
        name = task.column_for(key)
        fallback: Column = F.lit(task.default_value)
        if key == task.reason_field:
            fallback = F.coalesce(
                F.create_map(
                    *[x for s, r in task.fallback_reasons.items() for x in (F.lit(s), F.lit(r))]
                )[status],
                F.lit(task.default_value),
            )
        out[name] = F.when(status == "ok", parsed[name]).otherwise(fallback)
    return out


ENTRIES_COL = "_reply_entries"


def with_parsed_entries(df, reply: str | Column):
    """The DataFrame with the reply's entries parsed once per row, repeats kept.

    Label columns derived from ``F.col(ENTRIES_COL)`` share the one parse (each
    takes the last entry of its key); Spark keeps a non-cheap expression that
    several columns reference in its own projection rather than copying it
    into each of them.
    """
    return df.withColumn(ENTRIES_COL, reply_entries(reply))
