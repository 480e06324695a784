"""Spelling variants: rare words one letter away from a much more frequent one.

Two tries hold all words, one read forwards and one backwards. A word is a pair of nodes at
every position: the node its letters lead to from the front, and the one they lead to from the
back. Leaving out one letter gives a pair as well, and this is what finds neighbours:

- words that share a pair with a letter left out of each differ in that letter;
- a word whose pair with a letter left out is the plain pair of another has one letter more.

So all neighbours come from grouping pairs of integers. Words are distinct, so a group holds
at most one word for each letter of the alphabet and one without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwise.llm.scratch import stored

#: Runs of Latin letters, with those of Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: str | Column) -> Column:
    """All runs of letters in a text, with A-Z lower-cased."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.translate(column.cast("string"), _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))


def word_counts(documents: DataFrame, min_length: int = 6, min_count: int = 5, text_column: str = "text") -> DataFrame:
    """Words of all whole texts and how often they occur, as ``(word, n)``."""
    words = documents.select(F.explode(letter_runs(text_column)).alias("word")).where(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _trie_pairs(words: DataFrame, seed: int) -> DataFrame:
    """The node pairs of every word, plain and with one letter left out.

    A node's number is a hash of the letters that lead to it, so all tasks number alike.
    ``last`` marks the last of equal letters in a row: leaving out any of them gives the same word.
    """
    rows = words.select("*", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    node = lambda side, letters, seed=seed: F.xxhash64(F.lit(seed), F.lit(side), F.expr(letters))
    pair = lambda ahead, last: F.struct(
        node(1, "left(word, at)").alias("front"),
        node(2, f"substring(word, at + {1 + ahead})").alias("back"),
        F.lit(bool(ahead)).alias("skips"),
        F.expr(last).alias("last"),
    )
    pairs = F.array(pair(0, "false"), pair(1, "substring(word, at + 1, 1) != substring(word, at + 2, 1)"))
    pairs = F.when(F.col("at") < F.length("word"), pairs).otherwise(F.slice(pairs, 1, 1))
    # A second hash of the letters tells nodes apart that got the same number.
    other = F.array(
        F.struct(node(1, "left(word, at)").alias("node"), node(1, "left(word, at)", ~seed).alias("letters")),
        F.struct(node(2, "substring(word, at + 1)").alias("node"), node(2, "substring(word, at + 1)", ~seed).alias("letters")),
    )
    return rows.select("id", "n", pairs.alias("pairs"), other.alias("nodes"))


def _numbered(words: DataFrame) -> DataFrame:
    """Trie pairs under a numbering that gives no two nodes the same number."""
    seed = 0
    while True:
        pairs = _trie_pairs(words, seed)
        nodes = pairs.select(F.inline("nodes")).groupBy("node").agg((F.min("letters") != F.max("letters")).alias("shared"))
        if nodes.where("shared").isEmpty():
            return pairs.select("id", "n", F.inline("pairs"))
        seed += 1


def neighbours(words: DataFrame) -> DataFrame:
    """For each word with one: the number of words one letter away, and the most frequent of them.

    ``words`` holds distinct words as ``(id, word, n)``. A letter may be inserted, left out or
    replaced. Returns ``id``, ``n_near`` and ``best``, a struct of ``less`` (minus its count) and
    ``id``; the smallest id wins ties.
    """
    group = Window.partitionBy("front", "back").orderBy(F.col("skips").desc(), "key")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pairs = _numbered(words).withColumn("key", F.struct((-F.col("n")).alias("less"), "id"))
    pick = lambda condition: F.min(F.when(condition, F.col("key"))).over(whole)
    shorter = F.col("skips") & F.col("last")
    rows = pairs.select(
        "id",
        "skips",
        "last",
        F.row_number().over(group).alias("place"),
        F.count_if("skips").over(whole).alias("replaced"),
        F.count_if(shorter).over(whole).alias("longer"),
        pick(F.col("skips")).alias("first"),
        F.when(F.lead("skips").over(group), F.lead("key").over(group)).alias("second"),
        pick(shorter).alias("inserted"),
        pick(~F.col("skips")).alias("left_out"),
    )
    left_out = F.when(F.col("last"), F.col("left_out"))
    other = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("first"))
    near = F.when(F.col("skips"), F.col("replaced") - 1 + left_out.isNotNull().cast("int")).otherwise(F.col("longer"))
    best = F.when(F.col("skips"), F.least(other, left_out)).otherwise(F.col("inserted"))
    rows = rows.select("id", near.alias("near"), best.alias("best")).where("near > 0")
    return rows.groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``(id, form)`` links to their ends, doubling the step each round."""
    now = stored(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("id").alias("root"), F.col("root").alias("further"))
        steps = now.join(ahead, "root", "left")
        steps = stored(steps.select("id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        now = steps.drop("moved")
        if steps.where("moved").isEmpty():
            return now


def variants(words: DataFrame, ratio: float = 5.0) -> DataFrame:
    """Group spelling variants under their most frequent form.

    ``words`` holds distinct words as ``(word, n)``. A word's ``form`` is the most frequent word one
    letter away, if that is at least ``ratio`` times (more than 1) as frequent, else null; the first
    word in code point order wins ties. Returns ``word``, ``form``, ``root`` (the end of the chain of forms,
    or the word itself), ``n``, ``n_near`` (words one letter away) and ``form_n``. Null words are left
    out; an empty table gives no rows.
    """
    words = words.select("word", "n").where("word is not null").orderBy("word")
    words = stored(words.withColumn("id", F.monotonically_increasing_id()), "words")
    found = words.select("id", "n").join(neighbours(words), "id")
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.id"))
    found = stored(found.select("id", "n_near", form.alias("form")), "near-words")
    roots = _roots(found.where("form is not null"))
    spelled = lambda name: words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))
    linked = found.join(roots, "id", "left").join(spelled("form"), "form", "left").join(spelled("root"), "root", "left")
    return words.join(linked, "id", "left").select(
        "word",
        F.col("form_word").alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n",
    )
