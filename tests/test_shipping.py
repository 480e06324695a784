"""Executors run the package's Python steps without having it installed.

A fresh driver process starts from a scratch folder with the package on its
own ``sys.path`` only; the Python workers Spark starts do not see it. The
model call and the CSV split must still run, because the package is sent to
them by value.
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys, tempfile
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "2").getOrCreate())
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    from headwise.backends import digest_stub_factory
    from headwise.plans.labelling import label_articles
    from headwise.sources.landed import csv_records
    from headwise.task import NEWS_CLICKBAIT_ARTICLES
    df = spark.createDataFrame([(1, "t", "l", "c"), (2, "t2", None, "c2")],
                               "row_id long, title string, link string, content string")
    out = label_articles(df, digest_stub_factory, NEWS_CLICKBAIT_ARTICLES)
    files = spark.createDataFrame([(7, "title,link,content\\nT,L,C\\n")], "file_id long, body string")
    print("rows", out.count(), csv_records(files).count())
    """
)


def test_package_reaches_workers_by_value(scratch):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=REPO)],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600,
    )
    assert "rows 2 2" in done.stdout, done.stderr[-3000:]
