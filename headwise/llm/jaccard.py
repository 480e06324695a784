"""Exact Jaccard join of whole texts on word shingles, as a metric-space join.

Jaccard distance is a metric, so texts can be joined region by region around
pivots. Unrelated texts all lie at distance one from any pivot, so whole-text
pivots alone would copy every text into every region. Regions therefore start
from projections: shingle hashes are cut into more ranges than two linked
sets can differ in, so linked texts agree on at least one whole range. Texts that
agree on a range form a region, and its smallest id is the pivot.

1. Every text is compared with the nearest pivot of its regions. Most copies link here.
2. In large regions, members compare with a small sample first, then those still apart with a
   larger one. Most of a group of near copies is one component after that, without a pair for each link.
3. In regions whose members are not yet in one component, those outside the largest
   component are compared with all others. Texts that share many regions first meet in one of
   them, and don't meet again in the others. Large regions are first cut into rings of
   distance from a new pivot, and rings that stay large are cut again. By the triangle
   inequality a link spans neighbouring rings only, so members also visit the ring below their own.
4. Candidates are verified on the full shingle sets of their texts.

Distances in steps 1 to 3 are taken between parity sketches: each shingle flips
one of 1,024 bits (more for long texts), so sketches never differ in more bits than the
sets differ in shingles, and no link is lost. Work grows with the number of texts: exact copies
count once, and a group of near copies is joined to its pivot, not to itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwise.llm.components import components
from headwise.llm.scratch import stored
from headwise.llm.words import mix, spaced_words, text_groups, words_of

SKETCH_WORDS = 16
_SKETCH = [f"w{i}" for i in range(SKETCH_WORDS)]
_KNOWN_BITS = 1 << 24
#: Groups with more pairs than one task compares in about a second are cut into rings, as long as fewer than ``MOST_TRIES`` pivots in a row fail to halve them.
FEW_PAIRS = 8_000_000
MOST_TRIES = 2
MOST_LEVELS = 40
#: Regions with more members than this compare with samples first. Each next sample is ``SAMPLE_GROWTH`` times as large.
LARGE_REGION = 512
FIRST_SAMPLE = 64
SAMPLE_GROWTH = 16
#: Members on each side of a comparison within one task.
BLOCK_MEMBERS = 4_096


def shingle_sets(texts, size: int, alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a group of texts, sorted by row and hash: ``(row, hash)``.

    A text with fewer than ``size`` words has one shingle: all its words.
    """
    words = words_of(texts, alphabet)
    n = len(words.hash)
    if not n:
        return words.row, words.hash
    odd = np.random.default_rng(size).integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    full = max(n - size + 1, 0)
    same = words.row[:full] == words.row[size - 1 :][:full]
    joined = reduce(np.add, (words.hash[k : k + full] * odd[k] for k in range(size))) if full else words.hash[:0]
    rows, hashes = [words.row[:full][same]], [mix(joined[same])]
    first = np.flatnonzero(np.r_[True, words.row[1:] != words.row[:-1]])
    length = np.diff(np.r_[first, n])
    for k in range(1, size):
        at = first[length == k]
        if len(at):
            short = reduce(np.add, (words.hash[at + i] * odd[i] for i in range(k)))
            rows.append(words.row[at])
            hashes.append(mix(short + np.uint64(k)))
    row, value = np.concatenate(rows), np.concatenate(hashes)
    order = np.argsort(value)
    order = order[np.argsort(row[order], kind="stable")]
    row, value = row[order], value[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (value[1:] != value[:-1])]
    return row[new], value[new]


def size_classes(percent: int, largest: int = 1 << 31) -> tuple[np.ndarray, np.ndarray]:
    """Set sizes at which a new class starts, and in how many shingles its linked pairs can differ at most.

    A pair belongs to the class of its smaller set.
    """
    starts = [1]
    while starts[-1] < largest:
        low = starts[-1]
        starts.append(max(low + 1, low * 3 // 2, -(-low * 100 // percent)))
    top = np.array(starts[1:]) - 1
    return np.array(starts[:-1]), (100 - percent) * top // percent


def _ranges(row, value, sizes, percent) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, signature)`` of each text's ranges, for every class in which it can link, and how many a link shares at least.

    Ranges are half as many again as the shingles in which a linked pair can differ. A text
    with more filled ranges than that shares a filled one with every text it links with. Only
    the others need their empty ranges too, which unrelated texts share by chance.
    """
    starts, differ = size_classes(percent)
    ranges = differ * 3 // 2 + 1
    own = np.searchsorted(starts, sizes, "right") - 1
    below = np.searchsorted(starts, np.maximum(-(-sizes * percent // 100), 1), "right") - 1
    spread = (value >> np.uint64(32)).astype(np.int64)
    found, need = [], np.full(len(sizes), np.iinfo(np.int64).max)
    for level, wanted in ((own, np.ones(len(sizes), bool)), (below, below < own)):
        use = wanted[row]
        if not use.any():
            continue
        r, v, s = row[use], value[use], spread[use]
        count = ranges[level[r]]
        part = (s * count) >> 32
        texts = np.flatnonzero(wanted & (sizes > 0))
        counts = ranges[level[texts]]
        base = np.zeros(len(sizes), np.int64)
        base[texts] = np.cumsum(counts) - counts
        total = int(counts.sum())
        place = base[r] + part
        sums = np.zeros(total + 1, np.uint64)
        change = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        sums[place[change]] = np.add.reduceat(mix(v), change)
        owner = np.repeat(texts, counts)
        number = np.arange(total) - np.repeat(base[texts], counts)
        tag = (level[owner].astype(np.uint64) << np.uint64(32)) + number.astype(np.uint64)
        filled = np.zeros(total, bool)
        filled[place[change]] = True
        full = np.bincount(owner[filled], minlength=len(sizes))
        enough = full > differ[level]
        # A partner may give its filled ranges only, and is sure to share one of them.
        shared = np.where(enough, full - differ[level], 1)
        need[texts] = np.minimum(need, shared)[texts]
        kept = filled | ~enough[owner]
        found.append((owner[kept], mix(sums[:total] + mix(tag + np.uint64(1)))[kept]))
    owner = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.int64)
    signature = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.uint64)
    order = np.argsort(owner, kind="stable")
    return owner[order], signature[order], need


def _fine_sketches(row, value, sizes) -> pa.Array:
    """Parity sketches with a bit or more per shingle for sets that would fill the common one; null for others."""
    ends = np.cumsum(sizes)
    out = [None] * len(sizes)
    for i in np.flatnonzero(sizes > 32 * SKETCH_WORDS):
        bits = 1 << int(sizes[i]).bit_length()
        place = value[ends[i] - sizes[i] : ends[i]] % np.uint64(bits)
        flipped = (np.bincount(place.astype(np.int64), minlength=bits) & 1).astype(np.uint8)
        out[i] = np.packbits(flipped).view(np.int64)
    return pa.array(out, pa.list_(pa.int64()))


def _names(row, value, n) -> np.ndarray:
    """One number for each text's set; equal sets have equal names."""
    names = np.zeros(n, np.uint64)
    if len(row):
        at = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        names[row[at]] = mix(np.add.reduceat(mix(value), at))
    return names.view(np.int64)


def _summaries(size: int, percent: int):
    """Per text: set size, the set's 64-bit name, range signatures and the parity sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = spaced_words()
        bits = 64 * SKETCH_WORDS
        for batch in batches:
            for texts in text_groups(batch.column(1)):
                n = len(texts.offsets) - 1
                row, value = shingle_sets(texts, size, alphabet)
                sizes = np.bincount(row, minlength=n)
                names = _names(row, value, n)
                place = row * bits + (value % np.uint64(bits)).astype(np.int64)
                flipped = (np.bincount(place, minlength=n * bits) & 1).astype(np.uint8)
                sketch = np.packbits(flipped.reshape(n, bits), axis=1).view(np.int64)
                owner, signature, need = _ranges(row, value, sizes, percent)
                places = np.r_[0, np.cumsum(np.bincount(owner, minlength=n))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, n),
                        pa.array(sizes),
                        pa.array(names),
                        pa.ListArray.from_arrays(pa.array(places), pa.array(signature.view(np.int64))),
                        *(pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(SKETCH_WORDS)),
                        _fine_sketches(row, value, sizes),
                        pa.array(need),
                    ],
                    names=["id", "n_shingles", "name", "ranges", *_SKETCH, "fine", "need"],
                )

    return run


def _named_texts(size: int, known: np.ndarray):
    """Texts, with their set's name, whose id is marked in the fixed-size bit table ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = spaced_words()
        for batch in batches:
            bit = batch.column(1).to_numpy()
            batch = batch.filter(pa.array((known[bit >> 6] >> (bit & 63)) & 1 == 1))
            for texts in text_groups(batch.column(0)):
                n = len(texts.offsets) - 1
                names = _names(*shingle_sets(texts, size, alphabet), n)
                yield pa.RecordBatch.from_arrays([pa.array(names), batch.column(0).slice(texts.first, n)], names=["name", "text"])

    return run


def _linked(size: int, percent: int):
    """Keep the pairs of texts whose full shingle sets link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = spaced_words()
        for batch in batches:
            for a in text_groups(batch.column(2)):
                n = len(a.offsets) - 1
                sets = [shingle_sets(a, size, alphabet)]
                # Candidates are of like size, so the other texts fit in memory as well.
                for b in text_groups(batch.column(3).slice(a.first, n), limit=1 << 40):
                    sets.append(shingle_sets(b, size, alphabet))
                row, value = (np.concatenate(part) for part in zip(*sets))
                order = np.lexsort((value, row))
                row, value = row[order], value[order]
                both = (row[1:] == row[:-1]) & (value[1:] == value[:-1])
                shared = np.bincount(row[1:][both], minlength=n)
                link = pa.array(shared * 100 >= (np.bincount(row, minlength=n) - shared) * percent)
                pairs = [batch.column(i).slice(a.first, n).filter(link) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(pairs, names=["x", "y"])

    return run


def _bit(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_KNOWN_BITS))


def _marked(ids: DataFrame) -> np.ndarray:
    """A 2 MB bit table of hashed ids; its size does not depend on their number."""
    words = ids.select(_bit("id").alias("b")).groupBy(F.shiftright("b", 6).alias("at"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(b % 64 as int))")).alias("bits"))
    table = np.zeros(_KNOWN_BITS // 64, np.int64)
    found = words.toPandas()
    table[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table


def _side(sketches: DataFrame, side: str) -> DataFrame:
    return sketches.select(*(F.col(c).alias(f"{side}_{c}") for c in ("name", "n_shingles", *_SKETCH, "fine")))


def _apart(a: str, b: str) -> Column:
    """Bits in which two sketches differ."""
    return reduce(Column.__add__, (F.bit_count(F.col(a + w).bitwiseXOR(F.col(b + w))) for w in _SKETCH))


def _finely_apart() -> Column:
    """Differing bits of two fine sketches; the longer one is folded to the length of the other."""
    fold = lambda a, b: F.when(
        F.size(a) > F.size(b), F.zip_with(F.slice(a, 1, F.size(b)), F.slice(a, F.size(b) + 1, F.size(b)), lambda x, y: x.bitwiseXOR(y))
    ).otherwise(F.col(a))
    differ = F.zip_with(fold("x_fine", "y_fine"), fold("y_fine", "x_fine"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differ, F.lit(0), lambda total, x: total + x)


def _may_link(percent: int) -> Column:
    """True for every linked pair: sizes and sketches differ by no more than a link allows."""
    a, b = F.col("x_n_shingles"), F.col("y_n_shingles")
    alike = F.least(a, b) * 100 >= F.greatest(a, b) * percent
    near = lambda apart: apart * (100 + percent) <= (a + b) * (100 - percent)
    return alike & near(_apart("x_", "y_")) & F.coalesce(near(_finely_apart()), F.lit(True))


def _verified(pairs: DataFrame, summaries: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(x, y)`` of set names whose full sets link."""
    pairs = stored(pairs, "candidates")
    if pairs.isEmpty():
        return pairs
    names = pairs.select(F.explode(F.array("x", "y")).alias("name")).distinct()
    ids = summaries.select("name", "id").join(names, "name").groupBy("name").agg(F.min("id").alias("id"))
    known = _marked(ids)
    named = texts.select("text", _bit("id").alias("bit")).mapInArrow(_named_texts(size, known), "name long, text string")
    named = stored(named.join(names, "name", "left_semi").dropDuplicates(["name"]), "candidate-texts")
    both = pairs.join(named.select(F.col("name").alias("x"), F.col("text").alias("a")), "x")
    both = both.join(named.select(F.col("name").alias("y"), F.col("text").alias("b")), "y").select("x", "y", "a", "b")
    return stored(both.mapInArrow(_linked(size, percent), "x long, y long"), "links")


def _unsettled(members: DataFrame) -> DataFrame:
    """Members of groups that may still hold a link between two components.

    Members of one component need no link, and those with the same ``home`` have met before.
    A group is split by whichever of the two leaves fewer members outside its largest ``part``.
    Adds ``part``, the group's size ``n``, its largest part ``main`` and how many members are
    outside it (``rest``).
    """
    largest = []
    for by in ("component", "home"):
        parts = members.groupBy("group", by).agg(F.count("*").alias("k"), F.bit_and("guest").alias("guest"))
        groups = parts.groupBy("group").agg(
            F.sum("k").alias("n"), F.max(F.struct("k", F.col(by).alias("part"))).alias(by), F.bit_and("guest").alias("guest")
        )
        largest.append(groups.where((F.col("n") > F.col(f"{by}.k")) & (F.col("guest") == 0)).drop("guest"))
    groups = largest[0].join(largest[1].drop("n"), "group")
    by_home = F.col("home.k") > F.col("component.k")
    main = F.when(by_home, F.col("home")).otherwise(F.col("component"))
    groups = groups.select("group", "n", by_home.alias("by_home"), main.alias("most"))
    groups = groups.select("group", "n", "by_home", F.col("most.part").alias("main"), (F.col("n") - F.col("most.k")).alias("rest"))
    return members.join(groups, "group").withColumn("part", F.when(F.col("by_home"), F.col("home")).otherwise(F.col("component"))).drop("by_home")


def _opposed(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two sides to join on ``group, x_block, y_block``: who is outside the largest part, and everyone.

    Members of the largest part never meet each other. Both sides are dealt out in
    blocks, so no task compares more than a pair of blocks at once.
    """
    blocks = lambda count: F.ceil(F.col(count) / BLOCK_MEMBERS).cast("int")
    own = lambda count: F.pmod(F.xxhash64("name"), blocks(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), blocks(count) - 1))
    x = members.where("part != main").withColumn("x_block", own("rest")).withColumn("y_block", every("n"))
    y = members.withColumn("y_block", own("n")).withColumn("x_block", every("rest"))
    key = ["group", "x_block", "y_block"]
    x = x.select(*key, "component", "home", "guest", F.col("name").alias("x_name"))
    y = y.select(
        *key, F.col("component").alias("other"), F.col("home").alias("other_home"), F.col("guest").alias("other_guest"),
        F.col("name").alias("y_name"), (F.col("part") == F.col("main")).alias("inside"),
    )
    return x, y


def _opposed_pairs(members: DataFrame, sketches: DataFrame, percent: int, sample: int | None = None) -> DataFrame:
    """Pairs of different components in a group whose sketches allow a link.

    With ``sample``, members meet only about that many others of their group, the same for all.
    """
    x, y = _opposed(members)
    if sample:
        sampled = members.where(F.pmod(F.xxhash64("name", F.lit(sample)), "n") < sample)
        y = y.join(sampled.select("group", F.col("name").alias("y_name")), ["group", "y_name"], "left_semi")
    x, y = x.join(_side(sketches, "x"), "x_name"), y.join(_side(sketches, "y"), "y_name")
    once = F.col("inside") | (F.col("x_name") < F.col("y_name")) | F.lit(sample is not None)
    apart = (F.col("component") != F.col("other")) & (F.col("home") != F.col("other_home")) & (F.col("guest").bitwiseAND(F.col("other_guest")) == 0)
    pairs = x.join(y, ["group", "x_block", "y_block"]).where(apart & once & _may_link(percent))
    return pairs.select(F.least("x_name", "y_name").alias("x"), F.greatest("x_name", "y_name").alias("y"))


def _rings(members: DataFrame, sketches: DataFrame, percent: int, level: int) -> DataFrame:
    """Cut every group into rings around a new pivot from outside its largest part.

    No link of a group spans more than ``width``, so it joins the same or neighbouring rings.
    Each member is at home in its ring and a guest in the one below. Two that are guests of the
    same level meet at home as well, so bit ``level`` of ``guest`` tells which pairs to leave out.
    """
    pivots = members.groupBy("group").agg(
        F.min(F.when(F.col("part") != F.col("main"), F.struct(F.xxhash64("name", F.lit(level)), "name"))).alias("pivot"),
        (F.floor(F.max("n_shingles") * (100 - percent) / percent) + 1).alias("width"),
    )
    pivots = pivots.select("group", "width", F.col("pivot.name").alias("p_name")).join(_side(sketches, "p").drop("p_n_shingles", "p_fine"), "p_name")
    rows = members.join(_side(sketches, "x").drop("x_n_shingles", "x_fine"), F.col("name") == F.col("x_name")).join(pivots, "group")
    ring = F.floor(_apart("x_", "p_") / F.col("width"))
    rows = rows.select("group", "name", "n_shingles", "component", "home", "guest", "tries", F.col("n").alias("before"), ring.alias("ring"))
    guest = F.col("guest").bitwiseOR(F.lit(1 << level))
    places = F.array(F.struct(F.col("ring").alias("at"), F.col("guest").alias("as")), F.struct((F.col("ring") - 1).alias("at"), guest.alias("as")))
    rows = rows.withColumn("place", F.explode(places)).where("place.at >= 0")
    return rows.withColumns({"group": F.xxhash64("group", "place.at"), "guest": F.col("place.as")}).drop("place", "ring")


def _grouped(members: DataFrame, joined: DataFrame, sketches: DataFrame) -> DataFrame:
    """Members of regions as members of groups, each with its component so far.

    ``home`` is the region in which a text has met all others of the same home, or its own name.
    """
    if "home" not in members.columns:
        members = members.withColumn("home", F.col("name"))
    members = members.join(joined.withColumnRenamed("id", "name"), "name", "left").join(sketches.select("name", "n_shingles"), "name")
    return members.select(
        F.col("region").alias("group"),
        "name",
        "n_shingles",
        F.coalesce("component", "name").alias("component"),
        "home",
        F.lit(0).cast("long").alias("guest"),
        F.lit(0).alias("tries"),
        F.lit(None).cast("long").alias("before"),
    )


def _gathered(members: DataFrame, joined: DataFrame, sketches: DataFrame) -> DataFrame:
    """Each text of an unsettled region in one region only, together with most of its neighbours.

    Near copies share many regions. Here they meet once, so that a pair isn't found again in
    each of the others. Texts first choose their largest region. Then every region goes
    with the choice of most of its members, and takes those who chose it along.
    """
    members = stored(_unsettled(_grouped(members, joined, sketches)).select("group", "name", "n"), "unsettled-regions")
    chosen = members.groupBy("name").agg(F.max(F.struct("n", "group")).alias("at")).select("name", F.col("at.group").alias("group"))
    votes = members.select("name", F.col("group").alias("region")).join(chosen, "name").groupBy("region", "group").agg(F.count("*").alias("k"))
    leads = votes.groupBy("region").agg(F.max(F.struct("k", "group")).alias("to")).select(F.col("region").alias("group"), F.col("to.group").alias("region"))
    return stored(chosen.join(leads, "group").select("name", "region"), "gathered")


def _ring_pairs(members: DataFrame, joined: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs in regions whose members are still in several components.

    Groups with few pairs are compared at once. Larger ones are cut into rings around new
    pivots, again and again, until they are small or pivots no longer halve them.
    """
    members = _grouped(members, joined, sketches)
    pairs = []
    for level in range(MOST_LEVELS + 1):
        members = _unsettled(members)
        tries = F.when(F.col("n") * 2 > F.col("before"), F.col("tries") + 1).otherwise(0)
        members = stored(members.withColumn("tries", tries), "unsettled-groups")
        small = (F.col("n") * F.col("rest") <= FEW_PAIRS) | (F.col("tries") >= MOST_TRIES) | F.lit(level == MOST_LEVELS)
        pairs.append(_opposed_pairs(members.where(small), sketches, percent))
        members = members.where(~small)
        if members.isEmpty():
            break
        members = _rings(members, sketches, percent, level)
    return reduce(DataFrame.unionAll, pairs).distinct()


def _sample_pairs(members: DataFrame, joined: DataFrame, sketches: DataFrame, percent: int, sample: int) -> DataFrame | None:
    """Candidate pairs of unsettled members with a sample of their region, or None if no region is large enough."""
    large = F.col("n") > max(LARGE_REGION, 4 * sample)
    members = stored(_unsettled(_grouped(members, joined, sketches)).where(large), "large-regions")
    return None if members.isEmpty() else _opposed_pairs(members, sketches, percent, sample).distinct()


def near_copy_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Words end at white space, A-Z count as a-z, and shingles are ``size``
    neighbouring words; a shorter text is one shingle. Returns one row per row
    of ``documents``: the id, ``n_shingles`` (distinct) and ``component_id``, the
    smallest id reachable by links, itself included. Texts that are null, empty
    or white space have no shingles and link with nothing. Rows that repeat an
    id are compared by their own texts. Ids are numbers or text. Other columns are ignored.
    """
    kind = "string" if dict(documents.dtypes)[id_column] == "string" else "long"
    texts = documents.select(F.col(id_column).cast(kind).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {kind}, n_shingles long, name long, ranges array<long>, " + ", ".join(f"{w} long" for w in _SKETCH) + ", fine array<long>, need long"
    summaries = texts.select("id", "text").mapInArrow(_summaries(size, percent), schema)
    summaries = stored(summaries, "shingle-summaries")
    filled = summaries.where("n_shingles > 0")

    # Regions are ranges that different sets share; equal sets count as one from here on.
    ranges = filled.select("name", "need", F.explode("ranges").alias("region"))
    shared = ranges.groupBy("region").agg(F.min("name").alias("a"), F.max("name").alias("b")).where("a != b")
    members = stored(ranges.join(stored(shared.select("region"), "shared-ranges"), "region").distinct(), "memberships")
    # Who shares too few ranges with all others together links with none of them.
    able = members.groupBy("name").agg(F.count("*").alias("n"), F.max("need").alias("need")).where("n >= need")
    members = members.select("name", "region").join(able.select("name"), "name", "left_semi")
    regions = members.groupBy("region").agg(
        F.min("name").alias("pivot"), F.max("name").alias("last"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("name")).alias("who")
    )
    # Copies share many ranges; of regions with the same members one is enough.
    regions = regions.where("pivot != last").groupBy("pivot", "last", "n", "who").agg(F.min("region").alias("region"))
    members = stored(members.join(regions.select("region", "pivot"), "region"), "regions")

    sketches = filled.select("name", "n_shingles", *_SKETCH, "fine").join(members.select("name").distinct(), "name", "left_semi")
    sketches = stored(sketches.dropDuplicates(["name"]), "sketches")
    near = members.where("name != pivot").select("name", "pivot").distinct()
    near = near.join(_side(sketches, "x"), F.col("name") == F.col("x_name"))
    near = near.join(_side(sketches, "y"), F.col("pivot") == F.col("y_name")).where(_may_link(percent))
    nearest = F.min(F.struct(_apart("x_", "y_").alias("away"), F.col("pivot"))).alias("nearest")
    near = near.groupBy("name").agg(nearest).select(F.col("name").alias("x"), F.col("nearest.pivot").alias("y"))
    joined = components(_verified(near, summaries, texts, size, percent))

    def joined_by(pairs: DataFrame) -> DataFrame:
        rest = _verified(pairs, summaries, texts, size, percent)
        return joined if rest.isEmpty() else components(joined.unionAll(rest))

    gathered, sample = _gathered(members, joined, sketches), FIRST_SAMPLE
    while (pairs := _sample_pairs(gathered, joined, sketches, percent, sample)) is not None:
        joined, sample = joined_by(pairs), sample * SAMPLE_GROWTH
    joined = joined_by(_ring_pairs(gathered, joined, sketches, percent))
    homes = members.join(gathered.select("name", F.col("region").alias("home")), "name", "left")
    homes = homes.withColumn("home", F.coalesce("home", "name"))
    joined = joined_by(_ring_pairs(homes, joined, sketches, percent))

    rows = summaries.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("name")).alias("name"))
    rows = rows.join(joined.withColumnRenamed("id", "name"), "name", "left")
    rows = stored(rows.select("id", "n_shingles", F.coalesce("component", "name").alias("set")), "shingle-groups")
    smallest = rows.where("set is not null").groupBy("set").agg(F.min("id").alias("smallest"))
    rows = rows.join(smallest, "set", "left")
    return rows.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("smallest", "id").alias("component_id"))
