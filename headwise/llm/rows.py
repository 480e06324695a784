"""Keys for the rows of a table whose own ids may be missing or repeated."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.llm.scratch import stored

KEY = "_row_key"


def with_row_keys(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add ``_row_key``, text that no two rows share and that stays the same each time it is read.

    It is the row's place in its Parquet file, after its id, so that smaller ids have smaller
    keys and missing ones the largest. Rows that aren't read from such a file are stored first.
    """
    place = F.concat_ws(":", "_metadata.file_name", "_metadata.row_index")
    number = F.coalesce(F.lpad(F.col(f"`{id_column}`").cast("string"), 20, "0"), F.lit("~"))
    try:
        return rows.withColumn(KEY, F.concat_ws(":", number, place))
    except AnalysisException:
        return stored(rows, "rows").withColumn(KEY, F.concat_ws(":", number, place))
