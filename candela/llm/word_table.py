"""BPE encoding and decoding through a table of distinct words.

Spark counts the words of all texts, and the tokenizer sees each of the commonest once. Their ids, a table of
bounded size, are in every task's memory. All other words are encoded where they stand, once per some hundred
texts: there are so many that sending them to a table and back costs more than encoding them. Decoding joins every
id to the bytes it stands for; that table has one row per vocabulary entry, so it is in every task's memory too.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm import tokenizer as tk
from candela.llm.text import corpus_table, in_slices, stored

#: Words that every task holds: at most so many, none longer than COMMON_CHARS.
COMMON_WORDS = 300_000
COMMON_CHARS = 64
#: Texts whose words are counted together.
COUNTED_TEXTS = 2_000


class IdPieces:
    """The bytes of every token id, laid end to end for lookups of whole id arrays."""

    def __init__(self, definition: str):
        alphabet = {c: b for b, c in tk.byte_alphabet().items()}
        spec = json.loads(definition)
        special = {t["id"]: t["content"].encode() for t in spec.get("added_tokens") or []}
        vocab = {i: t.encode() if i in special else bytes(map(alphabet.get, t)) for t, i in spec["model"]["vocab"].items()} | special
        pieces = [vocab.get(i, b"") for i in range(max(vocab) + 1)]
        self.size = np.array([len(p) for p in pieces])
        self._start = np.cumsum(self.size) - self.size
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        size = self.size[ids]
        take = np.repeat(self._start[ids] - (np.cumsum(size) - size), size)
        take += np.arange(len(take))
        return self._bytes[take].tobytes()


def _numbers(ids: pa.ListScalar) -> np.ndarray:
    return ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, np.int32)


_PIECES: dict[int, IdPieces] = {}


def _pieces(definition: str) -> IdPieces:
    """The bytes of a tokenizer's ids, laid out once per Python process."""
    key = hash(definition)
    if key not in _PIECES:
        _PIECES[key] = IdPieces(definition)
    return _PIECES[key]


def texts_of(rows: pa.Array, definition: str) -> pa.Array:
    """The text of every array of token ids, special tokens included; broken UTF-8 becomes U+FFFD."""
    pieces = _pieces(definition)
    return pa.array([pieces.join(_numbers(r)).decode("utf-8", "replace") for r in rows], pa.string())


def decoded(spark: SparkSession, ids: Column, tokenizer_path: str | None = None) -> Column:
    """The text of an array of token ids; see :func:`texts_of`."""
    definition = spark.sparkContext.broadcast(tk.tokenizer_json(tokenizer_path))

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return texts_of(rows, definition.value)

    return decode(ids)


#: Words that keep their ids when they follow each other without anything between them.
_FOLLOWS = re.compile(f"(?s)[{tk.WHITE_SPACE}].*[^{tk.WHITE_SPACE}]").fullmatch


def encode_words(words: Iterable[str], definition: str) -> dict[str, bytes]:
    """The ids of every word as 32-bit integers.

    The tokenizer gets most words as one text, in a fraction of the time of single ones; the bytes that ids stand for
    tell where each word ends.
    """
    ids_of, found = tk.encoder(definition), {}
    row = [w for w in words if _FOLLOWS(w)]
    if row:
        ids = ids_of("".join(row))
        ends, wanted = np.cumsum(_pieces(definition).size[ids]), np.cumsum([len(w.encode()) for w in row])
        if np.isin(wanted, ends).all():  # else the tokenizer rewrites texts
            cuts, data = (4 * np.searchsorted(ends, wanted) + 4).tolist(), ids.tobytes()
            found = {w: data[a:b] for w, a, b in zip(row, [0, *cuts], cuts)}
    return found | {w: ids_of(w).tobytes() for w in words if w not in found}


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for the words of ``docs`` that a table in memory is worth having for.

    Long words are left out, and those that COUNTED_TEXTS texts have once: most distinct words are rare.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(tk.PIECE).findall
        for texts in in_slices((batch["text"] for batch in batches), COUNTED_TEXTS):
            n = Counter(chain.from_iterable(find(t or "") for t in texts.to_pylist()))
            often = {w: k for w, k in n.items() if k > 1 and len(w) <= COMMON_CHARS}
            yield pa.record_batch({"word": pa.array(often.keys(), pa.string()), "n": pa.array(often.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")


def common_words(table: DataFrame, limit: int = COMMON_WORDS) -> DataFrame:
    """The words at least as frequent as the lowest frequency that keeps them within ``limit``."""
    step = F.floor(F.log2("n") * 4)
    held, lowest = 0, None
    for row in sorted(table.groupBy(step.alias("step")).count().collect(), reverse=True):  # 256 rows at most
        held += row["count"]
        if held > limit:
            break
        lowest = row["step"]
    return table.where(step >= lowest) if lowest is not None else table.limit(0)


def text_encoder(docs: DataFrame, definition: Broadcast, common_limit: int = COMMON_WORDS) -> Callable[[pa.Array], pa.ListArray]:
    """A function from some hundred texts to their ids, for use in tasks, with the commonest words of ``docs`` at hand."""

    @F.arrow_udf(T.BinaryType())
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in batches:
            ids = encode_words(words.to_pylist(), definition.value)
            yield pa.array([ids[w] for w in words.to_pylist()], pa.binary())

    found = common_words(word_counts(docs), common_limit).select("word", encode("word").alias("ids")).toArrow()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(found["word"].to_pylist(), found["ids"].to_pylist())))

    def assemble(texts: pa.Array) -> pa.ListArray:
        common = known.value
        split = [re.findall(tk.PIECE, t or "") for t in texts.to_pylist()]
        distinct = set().union(*split)
        ids = encode_words(distinct.difference(common), definition.value)
        ids.update((w, common[w]) for w in distinct if w in common)
        rows = [b"".join(map(ids.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return assemble


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, common_limit: int = COMMON_WORDS) -> DataFrame:
    """(doc_id, ids) of every row of ``docs``: the ids of its whole text, none for a null or empty one."""
    assemble = text_encoder(docs, docs.sparkSession.sparkContext.broadcast(tk.tokenizer_json(tokenizer_path)), common_limit)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(assemble, in_slices(batches))

    return docs.select("doc_id", encode("text").alias("ids"))


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None, common_limit: int = COMMON_WORDS) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``docs``: the ids as little-endian unsigned 32-bit integers, and the text they decode to.

    One Python worker per task does both, so the ids of a text are never held by two of them.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tk.tokenizer_json(tokenizer_path))
    assemble = text_encoder(docs, definition, common_limit)

    @F.arrow_udf("ids binary, decoded string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(assemble, in_slices(batches)):
            yield pa.StructArray.from_arrays([bytes_of(ids), texts_of(ids, definition.value)], ["ids", "decoded"])

    return docs.select("doc_id", there_and_back("text").alias("both")).select("doc_id", "both.*")


def bytes_of(ids: pa.Array) -> pa.Array:
    """Ids as little-endian unsigned 32-bit integers."""
    return pa.array([_numbers(r).astype("<u4").tobytes() for r in ids], pa.binary())


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and return checksums of both."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trips(docs)


def round_trips(docs: DataFrame) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids and of the text decoded from them, for every row of ``docs``."""
    return encode_and_decode(docs).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
