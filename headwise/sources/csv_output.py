"""CSV output data sets: header once, UTF-8 with a byte-order mark, exact round trip.

A data set is a folder:

- ``_header.csv``: the byte-order mark and the header line, written once;
- ``_schema.ddl``: the Spark schema, so the data set reads back typed;
- ``part-*.csv`` files (or ``<name>=<value>/part-*.csv`` subfolders): headerless
  records, written by Spark in parallel.

``cat _header.csv part-*.csv`` is the single-file CSV a spreadsheet expects,
while writers and readers stay parallel: no step funnels the data through one
task. Spark ignores the two files starting with ``_`` when it reads the folder.

Values round-trip exactly: an empty string is written ``""`` and a null as an
empty field; commas, quotes, CR, LF and
leading or trailing spaces survive; timestamps keep microseconds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from headwise.operators.schema import check_same_columns
from headwise.sources.store import path_exists

HEADER_FILE = "_header.csv"
SCHEMA_FILE = "_schema.ddl"
BOM = "﻿"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "false",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
    # A file with quoted line ends is read by one task, so no part may be large.
    "maxRecordsPerFile": "50000",
}

READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create one small file (a header or a schema) on the data set's file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def header_text(columns: list[str]) -> str:
    return BOM + ",".join(_quote(c) for c in columns) + "\n"


def dataset_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{HEADER_FILE}")


def dataset_schema(spark: SparkSession, path: str) -> T.StructType:
    return T._parse_datatype_string(read_small_file(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}"))


def write_csv_dataset(df: DataFrame, path: str, part: str | None = None, if_exists: str = "append") -> bool:
    """Write ``df`` into the CSV data set at ``path``; return whether anything was written.

    A new data set gets its rows first and its header last. Only the header makes it exist, so
    a write that failed is made good by the next one: rows that Spark had committed in full
    are kept, and otherwise they are written again. An existing data set takes the rows only
    if their column names and order match its header; ``if_exists="ignore"`` leaves it untouched
    instead. ``part`` names a subfolder such as ``copy=labelled`` for rows of one kind.
    """
    spark = df.sparkSession
    root = path.rstrip("/")
    target = f"{root}/{part}" if part else root
    if dataset_exists(spark, root):
        if if_exists == "ignore":
            return False
        check_same_columns(dataset_schema(spark, root).fieldNames(), df.columns)
        df.write.mode("append").options(**WRITE_OPTIONS).csv(target)
        return True
    if not path_exists(spark, f"{target}/_SUCCESS"):
        fs, jpath = _fs(spark, f"{target}/part-*")
        if fs.globStatus(jpath):
            raise FileExistsError(f"{target} holds a part of an earlier write; use another folder or clear it")
        df.write.mode("append").options(**WRITE_OPTIONS).csv(target)
    if not path_exists(spark, f"{root}/{SCHEMA_FILE}"):
        ddl = ",".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        write_small_file(spark, f"{root}/{SCHEMA_FILE}", ddl)
    check_same_columns(dataset_schema(spark, root).fieldNames(), df.columns)
    write_small_file(spark, f"{root}/{HEADER_FILE}", header_text(df.columns))
    return True


def read_csv_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV data set back with its own schema; subfolders become columns.

    The reader turns an unquoted empty field into its ``nullValue`` and then, like any value
    equal to it, into null. A new random one for each read equals no value of the data.
    """
    schema = dataset_schema(spark, path)
    return spark.read.options(**READ_OPTIONS, nullValue=f"null-{uuid.uuid4().hex}").schema(schema).csv(path)
