"""Replies saved as they arrive, so that a crash repeats only calls in flight.

A chunk of calls is committed when its whole job ends, which at one call a second can take
hours. Until then every call task writes each reply, as soon as the model has given it, as one
line of JSON to a file of its own in shared storage. A retried task reads the files of its
earlier attempts and calls only for rows without an answer. A resumed run reads the
files of all tasks with Spark.

Local and shared file systems and HDFS show a line as soon as it is flushed. Object stores
show only files that were closed, so a task that dies there repeats its calls.
"""

from __future__ import annotations

import json
import threading
import uuid
from dataclasses import dataclass
from urllib.parse import urlparse

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.sources.store import path_exists

SCHEMA = (
    "id string, reply string, status string, attempts int, error string, n_choices int, "
    "requested_at long, latency_ms int"
)
FIELDS = ("reply", "status", "attempts", "error", "n_choices", "requested_at", "latency_ms")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder as Spark names it."""
    url = urlparse(folder)
    if url.scheme in ("", "file"):
        return fs.LocalFileSystem(), url.path
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class Journal:
    """Where call tasks save their replies; ``id_column`` tells the rows of a chunk apart."""

    folder: str
    id_column: str = "_request_id"

    def task(self, partition: int) -> "TaskJournal":
        return TaskJournal(self.folder, partition)


class TaskJournal:
    """The saved replies of one task: those of earlier attempts, and a file for new ones."""

    def __init__(self, folder: str, partition: int):
        self.files, root = _open(folder)
        self.files.create_dir(root, recursive=True)
        prefix = f"task-{partition:06d}-"
        self.saved: dict[str, list[tuple]] = {}
        for info in self.files.get_file_info(fs.FileSelector(root)):
            if info.base_name.startswith(prefix):
                self._read(info.path)
        self.lock = threading.Lock()
        self.path, self.out = f"{root}/{prefix}{uuid.uuid4().hex}.jsonl", None

    def _read(self, path: str) -> None:
        with self.files.open_input_stream(path) as file:
            lines = file.read().split(b"\n")
        for line in lines[:-1]:  # what follows the last line end was cut off
            record = json.loads(line)
            self.saved.setdefault(record["id"], []).append(tuple(record[f] for f in FIELDS))

    def answer(self, row: str) -> tuple | None:
        """A reply saved for the row by an earlier attempt; each is used once."""
        with self.lock:
            found = self.saved.get(row)
            return found.pop() if found else None

    def save(self, row: str, outcome: tuple) -> None:
        line = json.dumps({"id": row, **dict(zip(FIELDS, outcome))}, ensure_ascii=False) + "\n"
        with self.lock:
            if self.out is None:
                self.out = self.files.open_output_stream(self.path)
            self.out.write(line.encode("utf-8", "surrogatepass"))
            self.out.flush()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


def read_journal(spark: SparkSession, folder: str) -> DataFrame | None:
    """The latest saved reply of every row under ``folder``, or None where nothing was saved."""
    if not path_exists(spark, folder):
        return None
    lines = spark.read.schema(SCHEMA).option("recursiveFileLookup", True).json(folder).where("id is not null")
    latest = lines.groupBy("id").agg(F.max_by(F.struct(*FIELDS), "requested_at").alias("r"))
    return latest.select("id", "r.*").withColumn("requested_at", F.timestamp_micros("requested_at"))
