"""Web archives: writing WARC records and reading them back through verified boundaries.

Writing: every page becomes one record. Pages with equal payloads are stored once;
the others are ``revisit`` records that refer to it.

Reading: archives are split at arbitrary places, so a task can't know whether the
magic ``WARC/1.0`` that it sees starts a record or lies inside a page. Each task
emits its candidates with the offset at which each one's record would end. Runs of
candidates that follow each other directly are one link of a chain, and pointer
jumping from the start of each file keeps what the chain reaches. It doubles the
distance covered in every round. A magic inside a payload is never reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headwise.llm.scratch import stored
from headwise.sources.store import new_work_dir

MAGIC = "WARC/1.0\r\n"
_GAP = "\r\n\r\n"
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in base 32, as archives write it: 40 bits become eight letters at a time."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*parts)), _HEX32, _BASE32)


def write_archive(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    least_bytes: int = 0,
    date: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write one record per page to new archive files under ``path``.

    The payload is the page's html in UTF-8; null is empty. Of the pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest id is a
    ``response`` and the others revisit it. Rows that repeat that id and payload are
    responses too. A page without an id is a ``response`` unless a page with an id has its
    payload. A missing url is written as ``about:blank``. Other columns are ignored.
    """
    page = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.regexp_replace(F.col(url_column).cast("string"), r"[\r\n]", ""), F.lit("about:blank")).alias("url"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("payload"),
    )
    page = page.withColumns(
        {"bytes": F.octet_length("payload"), "digest": sha1_base32(F.col("payload").cast("binary"))}
    )
    # Only payloads that repeat need a partner, so the joined side stays small.
    shared = page.where(F.col("bytes") >= least_bytes).groupBy("digest")
    shared = shared.agg(F.max("id").alias("stored_as"), F.count("*").alias("n")).where("n > 1").drop("n")
    page = page.join(stored(shared, "repeated-payloads"), "digest", "left")
    revisit = (F.col("bytes") >= least_bytes) & ~F.col("stored_as").eqNullSafe(F.col("id")) & F.col("stored_as").isNotNull()
    page = page.withColumn("revisit", revisit)

    line = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(_GAP)
    )
    block = F.concat(http, F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", name("id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(
            F.col("revisit"),
            F.concat(
                line("WARC-Refers-To", name("stored_as")),
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ),
        ).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(_GAP),
    )
    # The text writer ends every row with the separator that ends a record.
    page.select(F.concat(head, block)).write.option("lineSep", _GAP).text(path)


def _field(name: str) -> Column:
    found = F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """What follows each magic, up to the next one, with its offset in the file.

    Spark's text source cuts files at a separator and keeps track of records that span two
    splits. Cut at the magic, the pieces of a file add up to the whole file, so running sums
    of their lengths give exact offsets.
    """
    rows = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.octet_length("value").cast("long").alias("length"),
        F.substring_index("value", _GAP, 1).alias("head"),
        F.col("value").cast("binary").alias("piece"),
    )
    head_bytes = F.octet_length("head")
    rows = rows.withColumns(
        {
            "block_start": (head_bytes + 4).cast("long"),
            "block_bytes": _field("Content-Length").try_cast("long"),
            "type": F.lower(_field("WARC-Type")),
            "record": _field("WARC-Record-ID"),
            "refers_to": _field("WARC-Refers-To"),
            "declared": F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", ""),
        }
    )
    block = F.substring("piece", F.col("block_start").cast("int") + 1, F.least("block_bytes", F.lit(2**31 - 1)).cast("int"))
    return rows.select(
        "file", "split", "at", "length", "block_start", "block_bytes", "type", "record", "refers_to", "declared", *_payload(block)
    )


def _payload(block: Column) -> tuple[Column, ...]:
    """Size and digest of the HTTP body in a record's block, and the size that its header states."""
    head = F.substring_index(block.cast("string"), _GAP, 1)
    body = F.substring(block, F.octet_length(head) + 5, 2**31 - 1)
    stated = F.regexp_extract(head, r"(?i)\r\ncontent-length:[ \t]*(\d+)", 1).try_cast("long")
    return F.octet_length(body).cast("long").alias("bytes"), sha1_base32(body).alias("digest"), stated.alias("stated")


def _reached(chain: DataFrame) -> DataFrame:
    """Chain links reached from the start of each file, with the offset at which each is entered.

    ``chain`` has ``file, link, first, next_link, next_offset``. Every round joins the
    reached links with jumps twice as long as before.
    """
    reached = stored(chain.where("first = 0").select("file", "link", F.lit(0).cast("long").alias("entry")), "reached")
    jumps = chain.where("next_link is not null").select("file", "link", F.col("next_link").alias("to"), F.col("next_offset").alias("entry"))
    jumps = stored(jumps, "jumps")
    count = reached.count()
    while True:
        further = reached.drop("entry").join(jumps, ["file", "link"]).select("file", F.col("to").alias("link"), "entry")
        reached = stored(reached.unionAll(further).distinct(), "reached")
        before, count = count, reached.count()
        if count == before:
            return reached
        second = jumps.select("file", F.col("link").alias("to"), F.col("to").alias("last"), F.col("entry").alias("end"))
        jumps = stored(jumps.join(second, ["file", "to"]).select("file", "link", F.col("last").alias("to"), F.col("end").alias("entry")), "jumps")


def _with_offsets(pieces: DataFrame) -> DataFrame:
    """Add the ``offset`` in the file of the magic before each piece (``file, split, at, length``)."""
    magic = F.lit(len(MAGIC))
    sizes = pieces.groupBy("file", "split").agg(F.sum(F.col("length") + magic).alias("size"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", "split", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("file", "split").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("length") + magic).over(within), F.lit(0))
    pieces = pieces.withColumn("within", before).join(starts, ["file", "split"])
    return pieces.withColumn("offset", F.col("start") + F.col("within") - magic).drop("start", "within")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read every record that the boundary chain of its file reaches.

    Returns one row per record: ``record`` and ``refers_to`` (record ids), ``type``, ``bytes`` and
    ``digest`` of its payload (for a revisit, of the payload that it stands for). Files
    hold uncompressed records with ``\\r\\n`` line ends. A chain ends where a record is cut off or
    malformed. A payload that holds the magic is put together again from its pieces.
    """
    found = stored(_candidates(spark, path), "warc-candidates")
    # The bytes before a file's first magic are no candidate.
    magic, found = F.lit(len(MAGIC)), _with_offsets(found).where("offset >= 0")
    ends = F.when(F.col("type").isNotNull(), F.col("offset") + magic + F.col("block_start") + F.col("block_bytes") + 4)
    found = found.withColumn("successor", ends)

    # Candidates that directly follow each other within a split are one link of the chain.
    by_offset = Window.partitionBy("file", "split").orderBy("offset")
    follows = F.coalesce(F.lag("successor").over(by_offset) == F.col("offset"), F.lit(False))
    found = found.withColumn("head", F.when(~follows, F.col("offset")))
    found = found.withColumn("link", F.last("head", ignorenulls=True).over(by_offset)).drop("head")
    found = stored(found.drop("at", "length"), "warc-chain")
    links = found.groupBy("file", "link").agg(F.min("offset").alias("first"), F.max(F.struct("offset", "successor")).alias("last"))
    targets = found.select("file", F.col("offset").alias("next_offset"), F.col("link").alias("next_link"))
    links = links.select("file", "link", "first", F.col("last.successor").alias("next_offset"))
    reached = _reached(stored(links.join(targets, ["file", "next_offset"], "left"), "chain-links"))

    records = found.join(reached, ["file", "link"]).where(F.col("offset") >= F.col("entry"))
    whole = (F.col("type") == "revisit") | F.col("bytes").eqNullSafe(F.col("stated"))
    records = stored(records.withColumn("whole", F.coalesce(whole, F.lit(False))), "warc-records")
    kept = ["record", "refers_to", "type", "bytes", "digest"]
    plain = records.where("whole").select(
        "record",
        "refers_to",
        "type",
        F.when(F.col("type") == "revisit", F.col("stated")).otherwise(F.col("bytes")).alias("bytes"),
        F.when(F.col("type") == "revisit", F.col("declared")).otherwise(F.col("digest")).alias("digest"),
    )
    return plain.unionByName(_from_pieces(spark, records.where("not whole")).select(kept))


def _from_pieces(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Payload size and digest of records that hold the magic themselves, joined from all their pieces."""
    files = [row[0] for row in records.select("file").distinct().collect()]
    if not files:
        return records
    pieces = spark.read.option("lineSep", MAGIC).text(files).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.octet_length("value").cast("long").alias("length"),
        F.col("value").alias("text"),
    )
    pieces = stored(pieces, "payload-pieces")
    # A piece belongs to the last of the records that starts before it, in its own split or an earlier one.
    starts = records.select("file", "offset", F.struct("offset", "successor").alias("start"))
    placed = _with_offsets(pieces.drop("text")).join(starts, ["file", "offset"], "left")
    so_far = Window.partitionBy("file", "split").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("file", "split").agg(F.max("start").alias("last"))
    carried = carried.select("file", "split", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    placed = placed.withColumn("own", F.last("start", ignorenulls=True).over(so_far)).join(carried, ["file", "split"])
    placed = placed.withColumn("owner", F.coalesce("own", "carried")).where(F.col("offset") < F.col("owner.successor"))
    placed = placed.select("file", "split", "at", F.col("offset").alias("place"), F.col("owner.offset").alias("offset"))
    texts = pieces.select("file", "split", "at", "text").join(placed, ["file", "split", "at"]).groupBy("file", "offset")
    texts = texts.agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("parts"))
    texts = texts.select("file", "offset", F.array_join("parts.text", MAGIC).cast("binary").alias("piece"))
    rows = records.drop("bytes", "digest", "stated").join(texts, ["file", "offset"], "left")
    block = F.substring("piece", F.col("block_start").cast("int") + 1, F.least("block_bytes", F.lit(2**31 - 1)).cast("int"))
    return rows.select("record", "refers_to", "type", *_payload(block))


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to a new archive in shared storage and return the records read back from it."""
    path = new_work_dir(pages.sparkSession, "archive")
    write_archive(pages, path, least_bytes=least_bytes)
    return read_archive(pages.sparkSession, path)


def page_of(record: str) -> Column:
    """The page id in a record id written by ``write_archive``."""
    return F.regexp_extract(F.col(record), r"^<urn:page:(-?\d*)>$", 1).try_cast("long")
