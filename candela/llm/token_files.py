"""Token files: the ids of all documents in document order, packed with Simple-8b.

A token file is a Parquet table in ``doc_id`` order. Each row holds one document: its ids as 64-bit words
(little-endian) in blocks of 256 ids, and the word at which each block begins, so a reader can decode any
block alone. Every shard knows the ids before each of its documents; the totals of the shards before it,
one number per shard, complete that to the position in the whole sequence.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm import simple8b
from candela.llm import tokenizer as tk
from candela.llm.text import corpus_table
from candela.sources.tables import output_path

END_ID = 0

def _pack(rows: list[np.ndarray]) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Ids per row, each row's packed words, and the word at which each of its blocks begins."""
    sizes = np.array([len(r) for r in rows])
    blocks = -(-sizes // simple8b.BLOCK)
    first = np.cumsum(blocks) - blocks
    block_sizes = np.full(int(blocks.sum()), simple8b.BLOCK)
    block_sizes[first + blocks - 1] = sizes - (blocks - 1) * simple8b.BLOCK
    words, per_block = simple8b.encode(np.concatenate(rows), block_sizes)
    before = np.cumsum(per_block) - per_block
    per_row = np.add.reduceat(per_block, first)
    ends = np.concatenate([[0], np.cumsum(per_row)])
    data = words.astype("<u8").tobytes()
    starts = pa.ListArray.from_arrays(
        pa.array(np.concatenate([first, [len(before)]]).astype(np.int32)),
        pa.array((before - np.repeat(ends[:-1], blocks)).astype(np.int32)),
    )
    packed = pa.array([data[8 * a : 8 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
    return sizes, packed, starts


def write_token_files(
    docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", tokenizer_path: str | None = None
) -> None:
    """Write the documents' ids to ``path`` in ascending order of ``key`` (null first, equal keys by text).

    Every document ends with id 0; a null or empty text has that id alone.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tk.tokenizer_json(tokenizer_path))

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tk.encoder(definition.value)
        start = 0
        for batch in batches:
            begin, held, rows = 0, 0, []
            for i, text in enumerate(batch.column("text")):
                rows.append(np.append(encode(text.as_py() or ""), np.int32(END_ID)))
                held += len(rows[-1])
                if held > 2_000_000 or i + 1 == batch.num_rows:  # keeps the working arrays small
                    sizes, words, block_starts = _pack(rows)
                    starts = pa.array(start + np.cumsum(sizes) - sizes)
                    keys = batch.slice(begin, len(rows)).select(["doc_id", "shard"]).columns
                    yield pa.RecordBatch.from_arrays(
                        [*keys, starts, pa.array(sizes), words, block_starts],
                        ["doc_id", "shard", "start", "n_tokens", "words", "block_starts"],
                    )
                    start += held
                    begin, held, rows = i + 1, 0, []

    chosen = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    ordered = chosen.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = chosen.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, shard int, start bigint, n_tokens bigint, words binary, block_starts array<int>"
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(pack_shard, schema).write.parquet(path)


def _unpack(words: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each row, decoded together for up to about 250,000 words at a time."""
    ends = np.cumsum([len(w.as_py()) // 8 for w in words], dtype=np.int64)
    begin = 0
    for end in [*np.flatnonzero(np.diff(ends // 250_000)) + 1, len(words)]:
        joined = np.frombuffer(b"".join(words[begin:end].to_pylist()), "<u8")
        counted = np.concatenate([[0], np.cumsum(simple8b.counts(joined))])
        before = ends[begin - 1] if begin else 0
        yield from np.split(simple8b.decode(joined), counted[ends[begin:end] - before])[:-1]
        begin = end


@F.arrow_udf(T.LongType())
def ids_crc32(words: pa.Array) -> pa.Array:
    """CRC-32 of the packed ids as little-endian unsigned 32-bit integers."""
    return pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for ids in _unpack(words)], pa.int64())


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def unpacked_ids(words: pa.Array) -> pa.Array:
    """The ids of a document, its end id included."""
    return pa.array([ids.astype(np.int32) for ids in _unpack(words)], pa.list_(pa.int32()))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start (ids of all documents before it), n_tokens, words, block_starts."""
    files = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))  # one row per written file
    before = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return files.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "words", "block_starts"
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and return position, length and checksum of each from them."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    path = f"{output_path(spark, data_dir, 'token_files')}-{uuid.uuid4().hex[:12]}"
    write_token_files(docs, path)
    read = read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", ids_crc32("words").alias("ids_crc32"))
