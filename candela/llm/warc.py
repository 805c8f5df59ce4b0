"""WARC archives: writing pages as records, and reading records by verified boundaries.

A record's length stands in its header, but a task that starts in the middle of an archive cannot know where a
header begins, and a payload may hold text that looks like one. So every place that looks like a record start
is a candidate that names its successor: the place where the record ends by its own header. Only candidates on
the chain from the start of the file are records; pointer jumping finds them in a logarithmic number of rounds.

What payloads are joined with is stored first. Its size is then known when the join is planned: Spark broadcasts it
if it is small, so that no payload is shuffled, and shuffles both sides if it is not.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.text import corpus_table, stored
from candela.sources.tables import materialize, output_path

MAGIC = "WARC/1."
#: What separates two records; Spark splits archives at it, in parallel within a file.
SEPARATOR = "\r\n\r\n" + MAGIC
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads from this size on are stored once.
REVISIT_BYTES = 100


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to uncompressed WARC files under ``path``.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least 100 bytes, the one with the
    smallest page_id is a response and the others are revisits of it; shorter ones are all responses.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    pages = pages.withColumn("bytes", F.octet_length("payload"))
    repeated = pages.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
    repeated = repeated.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = pages.join(stored(repeated, "repeated-payloads"), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    body = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), "payload"))
    record = F.concat(
        F.lit(f"{MAGIC}1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "first", F.lit(">")))),
        _field("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _field("X-Payload-Length", F.col("bytes")),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(body)),
        F.lit("\r\n"),
        body,
        F.lit("\r\n\r"),  # the writer ends every row with the missing line feed
    )
    marked.select(record.alias("value")).write.option("lineSep", "\n").text(path)


def _header(name: str) -> Column:
    found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """(file, offset, raw): every place in the archives that looks like a record, and the bytes up to the next one.

    Offsets count bytes of the uncompressed archive. ``raw`` lacks the leading magic.
    """
    step = len(SEPARATOR)
    rows = spark.read.option("lineSep", SEPARATOR).text(path)
    rows = rows.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("raw")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, at = None, 0
        for batch in batches:
            offsets = []
            sizes = pa.compute.binary_length(batch.column("raw")).to_pylist()
            for file, block, size in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist(), sizes):
                if (file, block) != here:
                    here, at = (file, block), 0
                offsets.append(at)
                at += size + step
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(offsets, pa.int64())], ["file", "block", "raw", "inside"])

    placed = rows.mapInArrow(place, "file string, block bigint, raw binary, inside bigint")
    blocks = rows.groupBy("file", "block").agg(F.sum(F.octet_length("raw") + step).alias("size"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.select("file", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("begin"))
    begins = stored(begins, "archive-blocks")
    position = F.col("begin") + F.col("inside")
    first = position == 0
    return placed.join(begins, ["file", "block"]).select(
        "file",
        F.when(first, F.lit(0)).otherwise(position - len(MAGIC)).alias("offset"),
        F.when(first, F.expr(f"substring(raw, {len(MAGIC) + 1})")).otherwise(F.col("raw")).alias("raw"),
    )


def with_successor(found: DataFrame) -> DataFrame:
    """Candidates with their header, its length, the length of the block behind it, and the successor's offset."""
    head = F.substring_index(F.col("raw").cast("string"), "\r\n\r\n", 1)
    found = found.withColumn("head", head).withColumn("head_bytes", F.octet_length("head") + 4)
    found = found.withColumn("length", _header("Content-Length").try_cast("bigint"))
    end = F.col("offset") + len(MAGIC) + F.col("head_bytes") + F.col("length") + 4
    return found.withColumn("successor", end)


def chained(links: DataFrame) -> DataFrame:
    """The rows of ``links`` (file, offset, successor) that are reached from offset 0 of their file.

    Neighbours that follow one another are one node, so the pointers that jump are as many as the false candidates.
    """
    in_file = Window.partitionBy("file").orderBy("offset")
    links = links.withColumn("regular", F.coalesce(F.lead("offset").over(in_file) == F.col("successor"), F.lit(False)))
    links = materialize(links)
    targets = links.where("NOT regular").select("file", F.col("successor").alias("offset"), F.lit(True).alias("target")).distinct()
    begins = F.coalesce(~F.lag("regular").over(in_file), F.lit(True)) | F.col("target").isNotNull()
    runs = links.join(targets, ["file", "offset"], "left").withColumn("begins", begins.cast("int"))
    runs = materialize(runs.withColumn("run", F.sum("begins").over(in_file)).drop("target", "begins"))
    nodes = runs.groupBy("file", "run").agg(F.min("offset").alias("node"), F.max_by("successor", "offset").alias("to"))
    hops = materialize(nodes.select("file", "node", "to").join(nodes.select("file", F.col("node").alias("to")), ["file", "to"]))
    reached = nodes.where("node = 0").select("file", "node")
    while not hops.isEmpty():
        onward = reached.join(hops, ["file", "node"]).select("file", F.col("to").alias("node"))
        reached = materialize(reached.union(onward).distinct())
        second = hops.select("file", F.col("node").alias("to"), F.col("to").alias("end"))
        hops = materialize(hops.join(second, ["file", "to"]).select("file", "node", F.col("end").alias("to")))
    heads = nodes.join(reached, ["file", "node"], "left_semi").select("file", "run")
    return runs.join(heads, ["file", "run"], "left_semi").select("file", "offset", "successor")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives at ``path``, gzipped or not: file, offset, head, and body as binary."""
    found = with_successor(candidates(spark, path))
    whole = F.octet_length("raw") >= F.col("head_bytes") + F.col("length")
    links = materialize(found.select("file", "offset", "successor", F.coalesce(whole, F.lit(False)).alias("whole")))
    real = chained(links.select("file", "offset", "successor")).withColumn("reached", F.lit(True)).drop("successor")
    in_file = Window.partitionBy("file").orderBy("offset")
    owned = links.join(real, ["file", "offset"], "left").withColumn(
        "owner", F.last(F.when(F.col("reached"), F.col("offset")), ignorenulls=True).over(in_file)
    )
    # False candidates, and records that one of them cut short: few, unless the archive is full of archives.
    pieces = stored(owned.where("reached IS NULL OR NOT whole").select("file", "offset", "owner"), "record-pieces")
    intact = found.join(pieces, ["file", "offset"], "left_anti").select("file", "offset", "raw")
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("raw").alias("raw"))))
    joined = found.join(pieces, ["file", "offset"]).groupBy("file", "owner").agg(parts.alias("parts"))
    mended = joined.where("owner IS NOT NULL").select(
        "file", F.col("owner").alias("offset"), F.unhex(F.array_join(F.col("parts.raw"), SEPARATOR.encode().hex())).alias("raw")
    )
    records = with_successor(intact.unionByName(mended)).where("length IS NOT NULL")
    return records.select("file", "offset", "head", F.expr("substring(raw, head_bytes + 1, length)").alias("body"))


def page_records(records: DataFrame) -> DataFrame:
    """Page, payload size and digest, record type and the page that a revisit refers to, per record."""
    number = lambda name: F.regexp_extract(_header(name), r"urn:page:(-?\d+)", 1).try_cast("bigint")
    revisit = _header("WARC-Type") == "revisit"
    text_head = F.octet_length(F.substring_index(F.col("body").cast("string"), "\r\n\r\n", 1)) + 4
    records = records.withColumn("text_head", text_head).withColumn("payload", F.expr("substring(body, text_head + 1)"))
    return records.select(
        number("WARC-Record-ID").alias("page_id"),
        F.when(revisit, _header("X-Payload-Length").cast("bigint")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index(_header("WARC-Payload-Digest"), ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        _header("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and return what the archives say about each."""
    path = f"{output_path(spark, data_dir, 'archives')}-{uuid.uuid4().hex[:12]}"
    write_archives(corpus_table(spark, data_dir, "pages"), path)
    return page_records(read_archives(spark, path))
