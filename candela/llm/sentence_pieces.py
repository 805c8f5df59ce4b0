"""SentencePiece encoding that keeps track of where in the original text every piece came from.

A SentencePiece model rewrites a text before it splits it: a compiled character map replaces the longest matching
prefix again and again, and white space is marked and sometimes dropped. Here every character of the rewritten text
remembers the place in the source that it came from, so that each piece can be projected back to a span of bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.text import corpus_table, in_slices
from candela.llm.tokenizer import PieceTable

MODEL_FILE = "piece_bpe_32k.model"
#: A space, and the sign that models mark one with; at the end of a text they count alike.
SPACES = " ▁"
#: A word with the spaces before it, or the spaces at the end of a text.
SPACED_WORD = rf"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+"
#: Distinct words that a worker remembers, some 50 MB.
KNOWN_WORDS = 300_000
#: Numbers of the model file's fields: the normaliser among the model's, and its own settings with their defaults.
NORMALIZER = 3
SETTINGS = {"map": (2, b""), "dummy_prefix": (3, 1), "drop_extra_spaces": (4, 1), "mark_spaces": (5, 1)}


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 127) << shift
        at, shift = at + 1, shift + 7
        if byte < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protocol buffer message: numbers as int, everything else as bytes."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        if tag & 7 == 0:
            value, at = _varint(data, at)
        else:
            size, at = _varint(data, at) if tag & 7 == 2 else ({1: 8, 5: 4}[tag & 7], at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


def normalizer_settings(model: bytes) -> dict[str, int | bytes]:
    """The character map and white-space rules of a serialised model or normaliser."""
    found = {}
    for field, value in _fields(model):
        if field == NORMALIZER:
            found |= dict(_fields(value))
    return {name: found.get(field, default) for name, (field, default) in SETTINGS.items()}


def replacements(compiled: bytes) -> dict[str, str]:
    """What a compiled character map replaces by what.

    The map is a double-array trie over UTF-8 bytes, behind its size in bytes, and a pool of strings that end in zero
    bytes. A unit of the trie holds the byte that leads to it (bits 0 to 7), whether a value follows (bit 8) and the
    distance to its children (from bit 10 on, 256 times as far if bit 9 is set); a value is a place in the pool.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, pool = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64), compiled[4 + size :]
    reach = lambda unit: (unit >> 10) << (8 if unit >> 9 & 1 else 0)
    labels, found = np.arange(1, 256), {}
    waiting = [(b"", reach(int(units[0])))]
    while waiting:
        key, base = waiting.pop()
        places = base ^ labels
        places = np.where(places < len(units), places, 0)
        for label in labels[units[places] & 0x800000FF == labels].tolist():
            at = base ^ label
            unit = int(units[at])
            below = at ^ reach(unit)
            if unit >> 8 & 1:
                begin = int(units[below]) & 0x7FFFFFFF
                found[(key + bytes([label])).decode()] = pool[begin : pool.index(0, begin)].decode()
            waiting.append((key + bytes([label]), below))
    return found


class Normalizer:
    """Rewrites texts as a model does and tells for every character where in the text it came from."""

    def __init__(self, settings: dict[str, int | bytes]):
        self._new = replacements(settings["map"])
        self._sizes: dict[str, list[int]] = {}
        for key in sorted(self._new, key=len, reverse=True):
            sizes = self._sizes.setdefault(key[0], [])
            if len(key) not in sizes:
                sizes.append(len(key))
        self._starts = re.compile(f"[{re.escape(''.join(self._sizes))}]" if self._new else r"(?!)").finditer
        self._settings = settings

    def _replaced(self, text: str) -> tuple[str, np.ndarray]:
        parts, sources, at = [], [], 0
        for start in self._starts(text):
            i = start.start()
            found = next((text[i : i + n] for n in self._sizes[text[i]] if text[i : i + n] in self._new), "") if i >= at else ""
            if found:
                new = self._new[found]
                parts += [text[at:i], new]
                sources += [np.arange(at, i), np.full(len(new), i)]
                at = i + len(found)
        return "".join([*parts, text[at:]]), np.concatenate([*sources, np.arange(at, len(text) + 1)])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The rewritten text, and per character and for the end of the text its place in ``text``."""
        new, source = self._replaced(text)
        if self._settings["drop_extra_spaces"] and (new[:1] == " " or new[-1:] in SPACES or "  " in new):
            words = list(re.finditer("[^ ]+ ?", new))
            kept = np.concatenate([np.zeros(0, np.int64), *(np.arange(*w.span()) for w in words)])
            new = "".join(w[0] for w in words)
            end = len(new.rstrip(SPACES))
            last = source[kept[end]] if end < len(kept) else source[-1]
            new, source = new[:end], np.append(source[kept[:end]], last)
        if new and self._settings["dummy_prefix"]:
            new, source = " " + new, np.concatenate([source[:1], source])
        return new, source


class PieceEncoder:
    """Ids and byte spans of whole texts under one model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        settings = normalizer_settings(model)
        self.normalize = Normalizer(settings)
        self.library = SentencePieceProcessor(model_proto=model)
        # The later of two equal fields wins: no map, no prefix, no dropped spaces, for text that is rewritten already.
        plain = bytes([2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])
        self._inner = inner = SentencePieceProcessor(model_proto=model + bytes([NORMALIZER << 3 | 2, len(plain)]) + plain)
        ids = range(inner.get_piece_size())
        pieces = [inner.id_to_piece(i) for i in ids]
        if not settings["mark_spaces"] or not any(map(inner.is_byte, ids)):
            raise ValueError("the model must mark spaces and spell unknown characters in bytes")
        #: Characters that a piece covers; bytes are set apart, since several make up a character.
        self._size = np.array([0 if inner.is_byte(i) else len(p) for i, p in zip(ids, pieces)])
        whole_words = not any("▁" in p.lstrip("▁") for p in pieces)  # no piece reaches from one word into the next
        self._known = PieceTable(self._ids_of, KNOWN_WORDS, SPACED_WORD if whole_words else r"(?s).+")
        self._byte = np.array([int(p[3:5], 16) if inner.is_byte(i) else -1 for i, p in zip(ids, pieces)])

    def _ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of rewritten words end to end, and how many each has."""
        found = self._inner.encode(words, num_threads=1)  # Spark already runs one task per core
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, begins, ends): the spans, in UTF-8 bytes, follow each other without gaps.

        Of the bytes that spell one character, the last has the character's span and the others an empty one.
        """
        return next(self.of_texts([text]))

    def of_texts(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The same for each of several texts, whose new words reach the library together."""
        rewritten = [self.normalize(text) for text in texts]
        found = self._known.lay_out(new for new, _ in rewritten)
        for text, (_, source), (ids, _, _) in zip(texts, rewritten, found, strict=True):
            yield self._with_spans(text, source, ids)

    def _with_spans(self, text: str, source: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not len(ids):
            return (np.zeros(0, np.int32),) * 3
        size, byte = self._size[ids], self._byte[ids]
        goes_on = np.append(byte[1:] & 0xC0 == 0x80, False) & (np.append(byte[1:], -1) >= 0)
        size[(byte >= 0) & ~goes_on] = 1
        if not text.isascii():
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            widths = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
            source = np.concatenate([[0], np.cumsum(widths)])[source]
        ends = source[np.cumsum(size)].astype(np.int32)
        return ids, np.concatenate([source[:1].astype(np.int32), ends[:-1]]), ends


_ENCODERS: dict[int, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """The model's encoder, built once per Python process."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encoded(spark: SparkSession, text: Column, model_path: str | None = None) -> Column:
    """``struct<ids, begins, ends>`` of arrays: the pieces of a text and the bytes of it that each stands for.

    A null or empty text has no pieces. ``model_path`` defaults to the byte-fallback model in ``TOKENIZER_DIR``; the model
    travels to the workers, a few hundred KB whatever the corpus.
    """
    model = spark.sparkContext.broadcast(_model(model_path))

    @F.arrow_udf("struct<ids: array<int>, begins: array<int>, ends: array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, nothing = encoder(model.value), (np.zeros(0, np.int32),) * 3
        for texts in in_slices(batches):
            found = list(pieces.of_texts([t or "" for t in texts.to_pylist()]))
            offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(part))) for part in zip(nothing, *found)]
            yield pa.StructArray.from_arrays(lists, ["ids", "begins", "ends"])

    return encode(text)


def decoded(spark: SparkSession, ids: Column, model_path: str | None = None) -> Column:
    """The text that the library decodes an array of ids to."""
    model = spark.sparkContext.broadcast(_model(model_path))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = encoder(model.value).library
        for rows in in_slices(batches):
            yield pa.array([library.decode(r.values.to_pylist()) if len(r) else "" for r in rows], pa.string())

    return decode(ids)


def piece_round_trips(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): number of pieces, checksums of the ids and of the decoded text, bytes covered."""
    spark = docs.sparkSession
    pieces = docs.select("doc_id", encoded(spark, F.col("text"), model_path).alias("pieces"))
    ids = F.col("pieces.ids")
    return pieces.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded(spark, ids, model_path), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("pieces.ends", F.lit(-1)), F.lit(0)).cast("long").alias("covered_bytes"),
    )


def document_piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into pieces, decode them again, and return checksums of both."""
    return piece_round_trips(corpus_table(spark, data_dir, "documents"))
