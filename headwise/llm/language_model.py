"""Language-model scores from a hashed maximum-entropy model with a class-factored softmax.

The probability of a word is a product of choices, each a softmax given the words before it:
first the word's class, then its group within the class. Classes are hashes of a word's last letters,
which tell languages, inflections and marks apart; groups split a class by the whole word. The
features of both choices are word n-grams and skips: the previous word, the one before it, and both
together, hashed into one table of weights. Words that share a group are told apart by how often each
occurs in the training texts, and unseen words share the mass that Good and Turing's estimate leaves them.

All statistics cover every training text. Words that are frequent enough to own a slot
of a fixed-size table are looked up where the text is; the rest meet their counts
in a join. The weights are trained by gradient steps over all tokens, whose sums Spark adds up block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.llm.scratch import stored
from headwise.llm.words import Texts, mix, spaced_words, text_groups, words_of

#: Outcomes of each choice; the last class holds only the end of a text.
CLASSES = 64
END_CLASS = CLASSES - 1
LEAVES = CLASSES * CLASSES
FEATURE_BITS = 16
#: Features that are active at each choice.
ACTIVE = 4
#: Imaginary occurrences of each feature that agree with the model, which hold back rare ones.
PRIOR = 30.0
BLOCK_ROWS = 1024
SLAB = 8192
#: Longer runs of equal places are summed by themselves.
LONG_RUN = 16
#: Every task of a step writes a whole table of sums, so tasks are merged until each has this many tokens.
TASK_TOKENS = 20_000_000
SLOT_BITS = 19
#: Key of the end of a text, which also stands before its first word.
END = np.uint64(0x1D8E4E27C47D127F)
#: Tells the features of each kind and node apart.
SALTS = mix(np.arange(1, 1 + ACTIVE * CLASSES, dtype=np.uint64)).reshape(ACTIVE, CLASSES)
ONES = np.ones(CLASSES, np.float32)
ONES_OF = np.ones(SLAB, np.float32)


class Choices(NamedTuple):
    """Log shares of each node's outcomes, and the weights of hashed features.

    Node 0 chooses a class; node ``1 + class`` chooses a group within it.
    """

    shares: np.ndarray
    weights: np.ndarray


class WordModel(NamedTuple):
    """The trained choices, counts per group of words, and the table of frequent words."""

    shares: np.ndarray
    weights: np.ndarray
    leaf_tokens: np.ndarray
    leaf_once: np.ndarray
    tokens: int
    distinct: int
    slot_word: np.ndarray
    slot_count: np.ndarray


class Tokens(NamedTuple):
    """Tokens of a group of texts in order, one end behind each text.

    The lowest six bits of a ``key`` are the word's class, the next six its group.
    """

    row: np.ndarray
    key: np.ndarray
    before: np.ndarray
    skipped: np.ndarray


def tokens_of(texts: Texts, alphabet) -> Tokens:
    words = words_of(texts, alphabet)
    n = len(texts.offsets) - 1
    letters = alphabet.value[texts.data[words.end - 1]] if len(words.end) else words.hash
    second = np.maximum(words.end - 2, words.start)
    letters = letters * np.uint64(3) + (alphabet.value[texts.data[second]] if len(second) else letters)
    count = np.bincount(words.row, minlength=n)
    ends = np.cumsum(count + 1) - 1
    key = np.full(len(words.row) + n, END)
    key[np.arange(len(words.row)) + words.row] = words.hash & ~np.uint64(63) | mix(letters) % np.uint64(END_CLASS)
    first = np.r_[0, ends[:-1] + 1]
    before = np.r_[END, key[:-1]]
    before[first] = END
    skipped = np.r_[END, before[:-1]]
    skipped[first] = END
    return Tokens(np.repeat(np.arange(n), count + 1), key, before, skipped)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, summed over each batch."""
    alphabet = spaced_words()
    for batch in batches:
        keys = [tokens_of(texts, alphabet).key for texts in text_groups(batch.column(0))]
        found, n = np.unique(np.concatenate(keys), return_counts=True) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for low in range(0, len(found), 100_000):
            part = slice(low, low + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(found[part].view(np.int64)), pa.array(n[part].astype(np.int64))], names=["key", "n"])


class Slab(NamedTuple):
    """Choices that stand in equal contexts side by side, and what each distinct context needs once.

    Choice ``i`` belongs to token ``token[i]``, has ``outcome[i]`` and stands in context ``context[i]``.
    A context has a ``node``, its ``rows`` of the feature table, and occurs ``times`` times.
    """

    token: np.ndarray
    outcome: np.ndarray
    context: np.ndarray
    node: np.ndarray
    times: np.ndarray
    rows: list[np.ndarray]


def _slabs(tokens: Tokens) -> Iterator[Slab]:
    """Every choice behind the tokens, in slabs of at most ``SLAB`` contexts.

    Chances depend on the context alone, so they are worked out once for all choices that share it.
    """
    low6, high26 = np.uint64(63), np.uint64(38)
    klass = (tokens.key & low6).astype(np.int64)
    group = (tokens.key >> np.uint64(6) & low6).astype(np.int64)
    words = np.flatnonzero(klass != END_CLASS)
    for chosen, nodes, outcomes in ((np.arange(len(klass)), np.zeros_like(klass), klass), (words, 1 + klass[words], group[words])):
        before, skipped = tokens.before[chosen], tokens.skipped[chosen]
        # Sorted by parts of what tells contexts apart; where two agree in all parts, one context may come up twice.
        parts = nodes.astype(np.uint64) << np.uint64(58) | (before & low6) << np.uint64(52)
        order = np.argsort(parts | before >> high26 << np.uint64(26) | skipped >> high26)
        chosen, nodes, outcomes, before, skipped = (each[order] for each in (chosen, nodes, outcomes, before, skipped))
        new = np.ones(len(order), bool)
        new[1:] = (nodes[1:] != nodes[:-1]) | (before[1:] != before[:-1]) | (skipped[1:] != skipped[:-1])
        first = np.flatnonzero(new)
        ends = np.r_[first, len(order)]
        for low in range(0, len(first), SLAB):
            at = first[low : low + SLAB]
            times = np.diff(ends[low : low + SLAB + 1])
            part = slice(at[0], at[0] + times.sum())
            a, b, node = before[at], skipped[at], nodes[at]
            kinds = (a & low6) * np.uint64(CLASSES) + (b & low6)
            rows = [
                (mix(context ^ SALTS[kind][node]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
                for kind, context in enumerate((a, b, mix(a) + b, kinds))
            ]
            yield Slab(chosen[part], outcomes[part], np.repeat(np.arange(len(at)), times), node, times.astype(np.float32), rows)


def _logits(choices: Choices, node: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    logits = choices.shares[node]
    for each in rows:
        logits += np.take(choices.weights, each, axis=0)
    return logits


def token_logs(choices: Choices, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probabilities given the words before: of each token's class, and of its group in the class."""
    logs = np.zeros((2, len(tokens.key)))
    for slab in _slabs(tokens):
        logits = _logits(choices, slab.node, slab.rows)
        chosen = logits[slab.context, slab.outcome]
        logs[min(slab.node[0], 1), slab.token] = chosen - np.log(np.exp(logits, out=logits) @ ONES)[slab.context]
    return tuple(logs / np.log(10))


def _add_rows(table: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """``table[places] += rows`` where places repeat: long runs are summed first, short ones added in turn."""
    order = np.argsort(places.astype(np.uint16), kind="stable")  # as many bits as places have; they sort fastest
    places = places[order]
    start = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    length = np.diff(np.r_[start, len(places)])
    for low, size in zip(start[length > LONG_RUN], length[length > LONG_RUN]):
        table[places[low]] += ONES_OF[:size] @ rows[order[low : low + size]]
    start, length = start[length <= LONG_RUN], length[length <= LONG_RUN]
    for turn in range(length.max(initial=0)):
        at = start[length > turn] + turn
        sums = np.take(table, places[at], axis=0)
        sums += np.take(rows, order[at], axis=0)
        table[places[at]] = sums


def add_sums(choices: Choices | None, tokens: Tokens, seen: np.ndarray | None, expected: np.ndarray) -> None:
    """Add how often each feature saw each outcome, and how often the model expects it to.

    Before the first step no weight is known and chances depend on the node alone. ``expected`` then
    counts how often each feature met each node, which is much faster and gives the same sums later.
    What was seen is the same at every step, so later ones leave it out.
    """
    for slab in _slabs(tokens):
        if choices:
            chance = _logits(choices, slab.node, slab.rows)
            np.exp(chance, out=chance)
            chance *= (slab.times / (chance @ ONES))[:, None]
        for each in slab.rows:
            if choices:
                _add_rows(expected, each, chance)
            else:
                np.add.at(seen.reshape(-1), each[slab.context] * CLASSES + slab.outcome, np.float32(1))
                np.add.at(expected.reshape(-1), each * CLASSES + slab.node, slab.times)


def _feature_sums(shared):
    """The sums of a partition's texts, as blocks of feature rows: seen and expected at the first step, then expected alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choices, alphabet = shared and Choices(*shared.value), spaced_words()
        sums = np.zeros((1 if choices else 2, 1 << FEATURE_BITS, CLASSES), np.float32)
        for batch in batches:
            for texts in text_groups(batch.column(0)):
                add_sums(choices, tokens_of(texts, alphabet), None if choices else sums[0], sums[-1])
        for low in range(0, 1 << FEATURE_BITS, BLOCK_ROWS):
            part = sums[:, low : low + BLOCK_ROWS]
            if part.any():
                yield _block(low // BLOCK_ROWS, part)

    return run


def _block(number: int, sums: np.ndarray) -> pa.RecordBatch:
    """Numbers are stored as all their first bytes, then all second ones and so on, which compress far better."""
    planes = np.ascontiguousarray(sums, np.float32).view(np.uint8).reshape(-1, 4).T
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([planes.tobytes()])], names=["block", "sums"])


def _sums_of(block) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(block, np.uint8).reshape(4, -1).T).view(np.float32).reshape(-1)


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum equal blocks; a task holds each of its blocks once."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = _sums_of(sums.as_buffer())
            total[number] = total[number] + part if number in total else part.astype(np.float64)
    for number, sums in total.items():
        yield _block(number, sums.astype(np.float32))


def stepped(weights: np.ndarray, seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """One step of iterative scaling: move each weight by its share of the log ratio of seen to expected."""
    prior = PRIOR * expected / np.maximum(expected.sum(1, keepdims=True), 1e-9) + 1e-9
    return (weights + np.log((seen + prior) / (expected + prior)) / ACTIVE).astype(np.float32)


def log_shares(leaf_tokens: np.ndarray) -> np.ndarray:
    """Smoothed log shares of the classes, then of the groups within each class."""
    groups = leaf_tokens.reshape(CLASSES, CLASSES).T
    counts = np.vstack([groups.sum(1), groups[:END_CLASS]]) + 0.5
    return np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def _train_weights(texts: DataFrame, shares: np.ndarray, tokens: int, steps: int) -> np.ndarray:
    """Fit the feature weights; each step sums over every token in Spark and reaches the driver as one table."""
    weights, seen = (np.zeros((1 << FEATURE_BITS, CLASSES), np.float32) for _ in range(2))
    context = texts.sparkSession.sparkContext
    texts = texts.coalesce(max(context.defaultParallelism, tokens // TASK_TOKENS))
    for step in range(steps):
        shared = context.broadcast((shares, weights)) if step else None
        blocks = texts.mapInArrow(_feature_sums(shared), "block int, sums binary")
        blocks = blocks.repartition("block").mapInArrow(_add_blocks, "block int, sums binary").toPandas()
        expected = np.zeros_like(weights)
        for number, sums in zip(blocks["block"], blocks["sums"]):
            part = slice(number * BLOCK_ROWS, (number + 1) * BLOCK_ROWS)
            *first, expected[part] = _sums_of(sums).reshape(-1, BLOCK_ROWS, CLASSES)
            if first:
                seen[part] = first[0]
        if step == 0:
            expected = expected @ np.exp(shares)
        else:
            shared.destroy()
        weights = stepped(weights, seen, expected)
    return weights


def train(documents: DataFrame, text_column: str = "text", steps: int = 2) -> tuple[WordModel, DataFrame]:
    """Count and fit over every text. Returns the model and the counts of all words (``key, n``).

    Null texts count as empty: they hold one token, the end. Without any text all classes and groups
    are equally likely and every word is unseen.
    """
    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    words = texts.mapInArrow(_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    words = stored(words, "token-counts")
    leaf = F.col("key").bitwiseAND(F.lit(LEAVES - 1))
    sums = words.groupBy(leaf.alias("leaf")).agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"), F.count("*").alias("distinct"))
    sums = sums.toPandas()
    of_leaf = lambda column: np.bincount(sums["leaf"].astype(np.int64), sums[column], LEAVES)
    # The most frequent word of every slot is looked up without a join.
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS)
    top = words.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "key")).alias("top")).where("top.n > 1")
    top = top.select("slot", "top.key", "top.n").toPandas()
    slot_word, slot_count = np.zeros(1 << SLOT_BITS, np.int64), np.zeros(1 << SLOT_BITS, np.int64)
    slot_word[top["slot"]], slot_count[top["slot"]] = top["key"], top["n"]

    shares, tokens = log_shares(of_leaf("n")), int(sums["n"].sum())
    weights = _train_weights(texts, shares, tokens, steps)
    model = WordModel(
        shares, weights, of_leaf("n"), of_leaf("once"), tokens, int(sums["distinct"].sum()), slot_word, slot_count
    )
    return model, words


def within_group(model: WordModel) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probabilities: of an unseen word by class, and of a seen one by group, per occurrence."""
    tokens, once = (counts.reshape(CLASSES, CLASSES).sum(0) for counts in (model.leaf_tokens, model.leaf_once))
    unseen = np.where(tokens > 0, (once + 0.5) / (tokens + 1), 1.0)
    if tokens[END_CLASS]:
        unseen[END_CLASS] = 0.0
    with np.errstate(divide="ignore"):
        return np.log10(unseen), np.tile(np.log10(1 - unseen), CLASSES) - np.log10(np.maximum(model.leaf_tokens, 1))


def _score(shared):
    """Per text: sums over the words found in the table, and the words left for the join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, alphabet = WordModel(*shared.value), spaced_words()
        choices, (_, seen) = Choices(model.shares, model.weights), within_group(model)
        shift = np.uint64(64 - SLOT_BITS)
        for batch in batches:
            for texts in text_groups(batch.column(0)):
                n = len(texts.offsets) - 1
                tokens = tokens_of(texts, alphabet)
                row, key = tokens.row, tokens.key
                leaf = (key & np.uint64(LEAVES - 1)).astype(np.int64)
                slot = (key >> shift).astype(np.int64)
                count = np.where(model.slot_word[slot] == key.view(np.int64), model.slot_count[slot], 0)
                known = count > 0
                of_class, of_group = token_logs(choices, tokens)
                logs = np.log10(np.maximum(count, 1))
                sums = lambda values: np.bincount(row, np.where(known, values, 0.0), minlength=n)
                place = np.flatnonzero(~known)
                order = place[np.lexsort((key[place], row[place]))]
                new = np.flatnonzero(np.r_[True, (key[order][1:] != key[order][:-1]) | (row[order][1:] != row[order][:-1])]) if len(order) else order
                times = np.diff(np.r_[new, len(order)]).astype(np.int32)
                places = pa.array(np.r_[0, np.cumsum(np.bincount(row[order][new], minlength=n))].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.bincount(row, minlength=n)),
                        pa.array(np.bincount(row, known, minlength=n).astype(np.int64)),
                        pa.array(sums(np.log10(count + 1.0))),
                        pa.array(np.bincount(row, of_class, minlength=n) + sums(np.where(known, of_group + logs + seen[leaf], 0.0))),
                        pa.ListArray.from_arrays(places, pa.array(key[order][new].view(np.int64))),
                        pa.ListArray.from_arrays(places, pa.array(times)),
                        pa.ListArray.from_arrays(places, pa.array(np.add.reduceat(of_group[order], new).astype(np.float32) if len(new) else np.zeros(0, np.float32))),
                        *(batch.column(i).slice(texts.first, n) for i in range(1, batch.num_columns)),
                    ],
                    names=["n_tokens", "n_known", "count_logs", "score", "keys", "times", "groups", *batch.schema.names[1:]],
                )

    return run


def score(
    documents: DataFrame, model: WordModel, words: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Score every whole text; null is empty and scores as an end alone.

    Returns the ``keep`` columns, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one word counts) and ``score`` (by
    the model). A word never seen in training is one unknown word to the base, and the unknown word
    of its class to the model.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    rows = documents.select(F.col(text_column).cast("string").alias("_text"), *keep)
    types = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    schema = "n_tokens long, n_known long, count_logs double, score double, keys array<long>, times array<int>, groups array<float>" + types
    rows = stored(rows.mapInArrow(_score(shared), schema).withColumn("_row", F.monotonically_increasing_id()), "text-scores")

    rare = rows.select("_row", F.explode(F.arrays_zip("keys", "times", "groups")).alias("w")).select("_row", "w.*")
    rare = rare.join(words, F.col("keys") == F.col("key"), "left")
    # One number per class or group, as a constant array that Spark reads once.
    unseen, seen = (
        F.split(F.lit(",".join(map(repr, np.maximum(values, -1e9).tolist()))), ",").cast("array<double>") for values in within_group(model)
    )
    of = lambda values, count: F.element_at(values, F.col("keys").bitwiseAND(F.lit(count - 1)).cast("int") + 1)
    known = F.col("groups") + F.col("times") * (F.log10("n") + of(seen, LEAVES))
    inner = F.when(F.col("n").isNull(), F.col("times") * of(unseen, CLASSES)).otherwise(known)
    rare = rare.groupBy("_row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("r_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("r_logs"),
        F.sum(inner).alias("r_score"),
    )
    rows = rows.drop("keys", "times", "groups").join(rare, "_row", "left")
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    each = float(np.log10(model.tokens + model.distinct + 1))
    return rows.select(
        *keep,
        "n_tokens",
        plus("n_known", "r_known").cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (plus("count_logs", "r_logs") - F.col("n_tokens") * F.lit(each)).alias("base_score"),
        plus("score", "r_score").alias("score"),
    )
