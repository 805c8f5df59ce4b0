"""Exact token counts at every prefix of a text.

A byte-pair encoding has an optimal-substructure property: the last token of a string is the only one
that both ends the string and can stand next to the last token of what comes before it. So one pass over a
word gives the token count at each of its prefixes. Laid end to end over a text, these counts tell how long
the text is in tokens, how long any prefix is, and where to cut for a budget, without encoding again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import tokenizer as tk
from candela.llm.prefix_steps import PrefixSteps, spread
from candela.llm.text import corpus_table

CONTEXT = 512
#: Plain words of up to so many characters are counted side by side.
WORD_CHARS = 60
#: Words share beginnings; the last token of each beginning of at most so many bytes is remembered.
HEAD = 16


class PrefixCounter:
    """Token counts at every character prefix of a piece, as the tokenizer would give them."""

    def __init__(self, definition: str):
        self._tokenizer = tk.load(definition)
        self._split, self._merge = self._tokenizer.pre_tokenizer.pre_tokenize_str, self._tokenizer.model.tokenize
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        self._vocab = set(vocab)
        names, alphabet = {i: t for t, i in vocab.items()}, {c: b for b, c in tk.byte_alphabet().items()}
        tokens = {bytes(map(alphabet.__getitem__, t)): i for t, i in vocab.items() if alphabet.keys() >= set(t)}
        self._steps = PrefixSteps(tokens, lambda left, right: self._adjacent(names[left], names[right]))
        self._longest = max(map(len, self._vocab))
        self._pairs: dict[tuple[str, str], bool] = {}
        self._heads: dict[str, int] = {}
        self._blank = re.compile(f"[{tk.WHITE_SPACE}]*")
        self._spaces = {c for c in map(chr, range(0x3001)) if self._blank.fullmatch(c)}
        special = tk.special_strings(definition)
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart when the tokenizer meets them side by side."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) > 1_000_000:
                self._pairs.clear()
            found = self._merge(left + right)
            known = self._pairs[left, right] = len(found) == 2 and found[0].value == left
        return known

    def _last_token(self, unit: str, end: int, sizes: list[int]) -> int:
        """Length of the last token of ``unit[:end]``, given that of every shorter prefix."""
        vocab, pairs = self._vocab, self._pairs
        for before in range(max(0, end - self._longest), end):
            token = unit[before:end]
            if token in vocab:
                if before == 0:
                    return end
                left = unit[before - sizes[before] : before]
                apart = pairs.get((left, token))
                if self._adjacent(left, token) if apart is None else apart:
                    return end - before
        raise ValueError(f"the vocabulary lacks a byte of {unit!r}")

    def _merge_unit(self, unit: str) -> list[int]:
        """Counts at every byte prefix of one stretch that the tokenizer merges within."""
        heads = self._heads
        counts, sizes = [0], [0]
        end, short = 1, min(len(unit), HEAD)
        while end <= short and (size := heads.get(unit[:end])):
            counts.append(counts[end - size] + 1)
            sizes.append(size)
            end += 1
        for end in range(end, len(unit) + 1):  # no longer beginning is known either
            size = self._last_token(unit, end, sizes)
            if end <= HEAD:
                heads[unit[:end]] = size
            counts.append(counts[end - size] + 1)
            sizes.append(size)
        if len(heads) > 1_000_000:
            heads.clear()
        del counts[0]
        return counts

    def _plain(self, text: str) -> list[int]:
        """Counts at every character prefix of a text without special strings."""
        by_byte: list[int] = []
        for unit, _ in self._split(text):
            counts = self._merge_unit(unit)
            if unit in ("'re", "'ve", "'ll"):
                counts[1] = 2  # cut after its first letter, a contraction is an apostrophe and a letter
            if by_byte:
                total = by_byte[-1]
                by_byte += [total + c for c in counts]
            else:
                by_byte = counts
        if text[1:2] in self._spaces:  # cut inside a white-space run, all of it up to the cut is one stretch
            blank = self._blank.match(text).end()
            run = self._split(text[:blank]) if blank > 1 else []
            if len(run) == 1:
                counts = self._merge_unit(run[0][0])
                by_byte[: len(counts)] = counts
        if text.isascii():
            return by_byte
        ends = accumulate(len(char.encode()) for char in text)
        return [by_byte[end - 1] for end in ends]

    def counts(self, piece: str) -> list[int]:
        if not self._special.search(piece):
            return self._plain(piece)
        out: list[int] = []
        begin, base = 0, 0
        for special in self._special.finditer(piece):
            until = self._plain(piece[begin : special.end() - 1])
            out.extend(base + c for c in until)
            plain = special.start() - begin
            base += (until[plain - 1] if plain else 0) + 1
            out.append(base)
            begin = special.end()
        if begin < len(piece):
            out.extend(base + c for c in self._plain(piece[begin:]))
        return out


    def _plain_words(self, words: list[str], endings: list[int]) -> np.ndarray:
        """Counts at every character prefix of words that end with so many punctuation marks, end to end."""
        text = np.frombuffer("".join(words).encode(), np.uint8)
        chars = np.flatnonzero(text & 0xC0 != 0x80)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begins = chars[np.cumsum(lengths) - lengths]
        marks = np.append(begins[1:], len(text)) - endings
        sizes = np.stack([marks - begins, endings], axis=1).ravel()
        counts = self._steps.counts(text, np.stack([begins, marks], axis=1).ravel(), sizes)
        before = np.stack([np.zeros_like(marks), counts[marks - 1]], axis=1).ravel()
        return (counts + np.repeat(before, sizes))[np.append(chars[1:], len(text)) - 1]

    def counts_of(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts at every character prefix of each piece, end to end, and the characters of each."""
        endings = [None if len(p) > WORD_CHARS or self._special.search(p) else tk.plain_ending(p) for p in pieces]
        plain = np.array([e is not None for e in endings], bool)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        begins = np.cumsum(sizes) - sizes
        out = np.zeros(int(sizes.sum()), np.int32)
        if plain.any():
            words = [p for p, e in zip(pieces, endings) if e is not None]
            out[spread(begins[plain], sizes[plain])] = self._plain_words(words, [e for e in endings if e is not None])
        for i in np.flatnonzero(~plain):
            out[begins[i] : begins[i] + sizes[i]] = self.counts(pieces[i])
        return out, sizes


_COUNTERS: dict[int, tk.PieceTable] = {}


def _table(definition: str) -> tk.PieceTable:
    key = hash(definition)
    if key not in _COUNTERS:
        _COUNTERS[key] = tk.PieceTable(PrefixCounter(definition).counts_of, 600_000)
    return _COUNTERS[key]


def text_prefix_counts(table: tk.PieceTable, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Per text, an array whose element ``i`` is the number of tokens in the first ``i`` characters."""
    for counts, begins, sizes in table.lay_out(text or "" for text in texts):
        totals = counts[begins + sizes - 1]
        counts += np.repeat((np.cumsum(totals) - totals).astype(np.int32), sizes)
        yield np.concatenate([np.zeros(1, np.int32), counts])


def prefix_token_counts(spark: SparkSession, text: Column, tokenizer_path: str | None = None) -> Column:
    """``array<int>`` whose 0-based element ``i`` is the exact token count of the first ``i`` characters.

    A null or empty text gives ``[0]``. Counts can fall as well as rise from one prefix to the next, since a
    longer prefix may end in a longer token.
    """
    definition = spark.sparkContext.broadcast(tk.tokenizer_json(tokenizer_path))

    @F.arrow_udf("array<int>")
    def prefix_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(definition.value)
        for texts in batches:
            rows = list(text_prefix_counts(table, (t.as_py() for t in texts)))
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            flat = np.concatenate(rows) if rows else np.zeros(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return prefix_counts(text)


def token_count(prefix_counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_counts, -1)


def tokens_before(prefix_counts: Column, n_chars: Column | int) -> Column:
    """Tokens of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    n = F.lit(n_chars) if isinstance(n_chars, int) else n_chars
    return F.element_at(prefix_counts, F.least(n + 1, F.size(prefix_counts)))


def longest_prefix(prefix_counts: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    fits = F.transform(prefix_counts, lambda count, i: F.when(count <= budget, i))
    return F.array_max(fits)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(prefix_token_counts(spark, F.col("text"))).cast("long").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
