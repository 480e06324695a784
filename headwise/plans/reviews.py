"""Jobs that judge and explain labels: votes, samples, trends, scores and telltale wording.

All of them start from results committed for an article's current message. Articles are
reduced to ids, labels or phrases before anything is shuffled. Sums that need two levels, such as
votes and phrases, are aggregated level by level, so a label that a third of all articles
carry is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headwise.functions.replies import entry_value, reply_entries
from headwise.functions.text import WHITESPACE_CLASS, strip_unicode
from headwise.plans.calls import calls
from headwise.plans.commits import commits, current_requests
from headwise.plans.common import LABELS, with_share
from headwise.plans.labelling import latest_valid_commits
from headwise.sources.tables import load_table, spread
from headwise.task import CLICKBAIT_FIELDS, UNKNOWN

SAMPLE_SIZE = 100
PHRASES = 20


def current_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose latest result for their current message succeeded, with its labels."""
    latest = latest_valid_commits(commits(spark, folder), current_requests(spark, folder))
    return latest.where("status = 'ok'").select("row_id", *LABELS)


def consensus_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """The label that most runs gave each article; the latest vote breaks a tie.

    Each run has one vote for an article, however often its result was written.
    """
    valid = commits(spark, folder).join(current_requests(spark, folder), ["row_id", "request_md5"], "left_semi")
    order = F.struct("committed_at", "run_id")
    votes = valid.where("status = 'ok'").groupBy("row_id", "coarse").agg(
        F.count_distinct("run_id").alias("votes"),
        F.max(order).alias("latest"),
        F.max_by(F.struct("fine", "reason", "multi"), order).alias("labels"),
    )
    best = F.max_by(F.struct("coarse", "labels", "votes"), F.struct("votes", "latest"))
    return (
        votes.groupBy("row_id")
        .agg(best.alias("best"), F.sum("votes").alias("runs"))
        .select("row_id", "best.coarse", "best.labels.*", "best.votes", "runs", (F.col("best.votes") / F.col("runs")).alias("agreement"))
    )


def review_sample(labelled: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """The ``size`` rows per coarse label whose hashed ids are smallest, and how many there were.

    Reruns draw the same rows. Spark keeps each task's smallest rows only before it shuffles them.
    """
    order = Window.partitionBy("coarse").orderBy(F.md5(F.col("row_id").cast("string").cast("binary")), "row_id")
    drawn = labelled.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size).drop("_place")
    totals = labelled.groupBy("coarse").agg(F.count("*").alias("labelled"))
    return drawn.join(totals, "coarse")


def review_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable sample of 100 labelled articles per coarse label, for people to check."""
    drawn = review_sample(current_labels(spark, folder))
    articles = load_table(spark, folder, "articles").select("row_id", "title", "link", "content")
    return articles.join(drawn, "row_id").select("row_id", "title", "link", "content", *LABELS, "labelled")


def source_label_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each site's articles spread over the coarse labels, month by month."""
    month = F.trunc("published_at", "MM").alias("month")
    articles = load_table(spark, folder, "articles").select("row_id", "source", month)
    counts = articles.join(current_labels(spark, folder), "row_id").groupBy("source", "month", "coarse")
    return with_share(counts.agg(F.count("*").alias("articles")), "articles", "share", over=["source", "month"])


def score_against_file_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the model's coarse labels against those the article file carried."""
    carried = load_table(spark, folder, "articles").where((F.col("coarse") != "") & (F.col("coarse") != UNKNOWN))
    carried = carried.select("row_id", F.col("coarse").alias("carried"))
    both = carried.join(current_labels(spark, folder).select("row_id", F.col("coarse").alias("given")), "row_id")
    pairs = both.groupBy("carried", "given").agg(F.count("*").alias("n"))
    side = lambda name: F.struct(
        F.col(name).alias("coarse"),
        *[F.when(F.lit(name == other), F.col("n")).otherwise(0).alias(other) for other in ("carried", "given")],
        F.when((F.col("carried") == F.col("given")) & F.lit(name == "carried"), F.col("n")).otherwise(0).alias("agreed"),
    )
    sums = pairs.select(F.inline(F.array(side("carried"), side("given")))).groupBy("coarse")
    sums = sums.agg(*[F.sum(c).alias(c) for c in ("carried", "given", "agreed")])
    part = lambda of: F.when(F.col(of) > 0, F.col("agreed") / F.col(of))
    return sums.select(
        "*", part("given").alias("precision"), part("carried").alias("recall"),
        (2 * F.col("agreed") / (F.col("carried") + F.col("given"))).alias("f1"),
    )


def telltale_phrases(titles: DataFrame, count: int = PHRASES) -> DataFrame:
    """Per coarse label, the phrases of 2 to 4 characters that mark its titles most.

    A phrase scores by how often it comes with the label, times the logarithm of how much
    oftener that is than by chance. Equal titles with equal labels count once.
    """
    titles = titles.select("title", "coarse").distinct()
    cut = lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("title") - size + 1, F.lit(1))), lambda at: F.substring("title", at, F.lit(size))
    )
    phrases = F.array_distinct(F.filter(F.flatten(F.array(cut(2), cut(3), cut(4))), lambda p: F.length(p) >= 2))
    found = titles.select("coarse", F.explode(phrases).alias("phrase")).groupBy("coarse", "phrase").agg(F.count("*").alias("titles"))
    found = found.withColumn("everywhere", F.sum("titles").over(Window.partitionBy("phrase")))
    labels = titles.groupBy("coarse").agg(F.count("*").alias("_label"))
    total = labels.agg(F.coalesce(F.sum("_label"), F.lit(0))).first()[0]
    lift = F.col("titles") * F.lit(total) / (F.col("_label") * F.col("everywhere"))
    scored = found.join(labels, "coarse").withColumn("score", F.col("titles") * F.ln(lift)).where("score > 0")
    order = Window.partitionBy("coarse").orderBy(F.col("score").desc(), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("coarse", "rank", "phrase", "titles", (F.col("everywhere") - F.col("titles")).alias("others"), "score")


def telltale_title_phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The headline wording that marks each coarse label, to explain labels and warn editors."""
    articles = load_table(spark, folder, "articles").select("row_id", "title")
    return telltale_phrases(articles.join(current_labels(spark, folder).select("row_id", "coarse"), "row_id"))


# --- recorded replies ------------------------------------------------------------------


def last_replies(spark: SparkSession, folder: str) -> DataFrame:
    """The text of each article's last recorded call, where that call succeeded."""
    last = F.max_by(F.struct("status", "content"), F.struct("attempt", "call_id"))
    latest = calls(spark, folder).groupBy("row_id").agg(last.alias("r")).select("row_id", "r.*")
    return spread(latest.where("status = 'ok'").select("row_id", "content"))


def clickbait_type_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which clickbait types occur together in one article, and how much oftener than by chance."""
    types = F.transform(F.split(entry_value(reply_entries("content"), CLICKBAIT_FIELDS[3]), "[,，、]", -1), strip_unicode)
    types = F.array_sort(F.array_distinct(F.filter(types, lambda t: (t != "") & (t != UNKNOWN))))
    rows = last_replies(spark, folder).select(types.alias("types")).where(F.size("types") > 0)
    # Articles with equal types are counted before their types are paired.
    sets = rows.groupBy("types").agg(F.count("*").alias("n"))
    total = F.lit(sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    each = sets.select(F.explode("types").alias("type"), "n").groupBy("type").agg(F.sum("n").alias("with_type"))
    later = sets.select("types", "n", F.posexplode("types").alias("at", "first"))
    pairs = later.select("first", F.explode(F.expr("slice(types, at + 2, size(types))")).alias("second"), "n")
    pairs = pairs.groupBy("first", "second").agg(F.sum("n").alias("articles"))
    for side in ("first", "second"):
        pairs = pairs.join(each.select(F.col("type").alias(side), F.col("with_type").alias(f"_{side}")), side)
    lift = F.col("articles") * total / (F.col("_first") * F.col("_second"))
    return pairs.select("first", "second", "articles", lift.alias("lift"))


def _lenient_entries(reply: str) -> Column:
    """Key-value pairs as a reader would see them: other colons, line ends and decorations allowed."""
    blank = WHITESPACE_CLASS[:-1] + r"\x{200B}*"
    strip = lambda text, extra: F.regexp_replace(text, rf"^{blank}{extra}]+|{blank}{extra}]+\z", "")
    lines = F.filter(F.split(F.col(reply), "[\n\r]", -1), lambda line: line.rlike("[:：]"))
    pairs = F.transform(
        lines,
        lambda line: F.struct(
            strip(F.regexp_extract(line, r"(?s)^(.*?)[:：]", 1), r".#0-9\-").alias("key"),
            strip(F.regexp_replace(line, r"(?s)^.*?[:：](.*)\z", "$1"), "").alias("value"),
        ),
    )
    return F.filter(pairs, lambda e: e["value"] != "")


def recover_lost_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that recorded replies hold but the strict line rules miss, beside what these gave."""
    replies = last_replies(spark, folder).select(
        "row_id", reply_entries("content").alias("strict"), _lenient_entries("content").alias("lenient")
    )
    fields = F.array(*[
        F.struct(
            F.lit(field).alias("field"),
            F.coalesce(entry_value(F.col("strict"), field), F.lit(UNKNOWN)).alias("old_value"),
            entry_value(F.col("lenient"), field).alias("new_value"),
        )
        for field in CLICKBAIT_FIELDS
    ])
    return replies.select("row_id", F.inline(fields)).where("new_value is not null and new_value != old_value")
