"""Benchmark decontamination under edit distance.

One edit changes at most as many runs of ``n`` words as a run has words. So a passage within the allowed edits of
an item still holds a certain number of the item's runs, all shifted by nearly the same distance, wherever the
edits are. Every place that does is checked by the exact edit distance, in words, between the item and the passage.
Nothing within the allowed edits is missed.

The benchmark is a stated set of queries: it goes to the workers in blocks of bounded size, and the documents
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.near_duplicates import _mix
from candela.llm.text import corpus_table

#: An item has leaked if at most this percentage of its words must be edited to find it in a document.
EDIT_PERCENT = 20
#: Words per run, less for short items that could lose all runs of this size to the allowed edits.
RUN = 3
#: Zeros behind each text, so that no run reaches from one into the next.
PAD = RUN
#: Words of items that one block holds.
BLOCK_WORDS = 1_000_000
#: Common runs that are counted at a time, and cells of edit distances computed at a time.
HITS, CELLS = 2_000_000, 2_000_000

LEAKS = "array<struct<item_id:bigint,edits:int,item_words:int,at_word:int>>"


def normal_words(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits; empty for a null text."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(found, lambda w: F.xxhash64(w))


def _lay_out(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rows with ``PAD`` zeros behind each, and where each begins."""
    sizes = np.array([len(r) for r in rows], np.int64)
    begins = np.cumsum(sizes + PAD) - (sizes + PAD)
    flat = np.zeros(int((sizes + PAD).sum()), np.uint64)
    for row, begin in zip(rows, begins):
        flat[begin : begin + len(row)] = row.view(np.uint64) | np.uint64(1)  # a word is never the padding
    return flat, begins


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on, as far as there are so many."""
    n = max(len(words) - size + 1, 0)
    key = np.full(n, size, np.uint64)
    for i in range(size):
        key = _mix(key ^ words[i : i + n]) + np.uint64(i)
    return key


def edit_distances(
    items: list[np.ndarray], words: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Least edits that turn each item into a stretch of ``words[begin:end]``, and where the best stretch ends."""
    n, longest, room = len(items), max(map(len, items)), int((ends - begins).max())
    sizes = np.array([len(i) for i in items])
    item = np.zeros((n, longest), np.uint64)
    for row, i in zip(item, items):
        row[: len(i)] = i
    place = begins[:, None] + np.arange(room)
    passage = np.where(place < ends[:, None], words[np.minimum(place, len(words) - 1)], 0)
    columns = np.arange(room + 1, dtype=np.int32)
    last = np.zeros((n, room + 1), np.int32)  # the stretch may begin anywhere
    final = last.copy()
    for i in range(longest):
        here = np.empty_like(last)
        here[:, 0] = i + 1
        here[:, 1:] = np.minimum(last[:, 1:] + 1, last[:, :-1] + (passage != item[:, i : i + 1]))
        last = np.minimum.accumulate(here - columns, axis=1) + columns
        done = sizes == i + 1
        final[done] = last[done]
    stop = final.argmin(axis=1)
    return final[np.arange(n), stop], stop + begins


class ItemIndex:
    """The runs of words of a block of benchmark items."""

    def __init__(self, ids: list[int | None], items: list[np.ndarray], percent: int = EDIT_PERCENT):
        chosen = [i for i, item in enumerate(items) if len(item)]
        self.ids = [ids[i] for i in chosen]
        self.items = [items[i].view(np.uint64) | np.uint64(1) for i in chosen]
        self.sizes = np.array([len(i) for i in self.items], np.int64)
        self.allowed = self.sizes * percent // 100
        run, self.needed = np.ones(len(chosen), np.int64), np.maximum(self.sizes - self.allowed, 1)
        for size in range(2, RUN + 1):
            left = self.sizes - size + 1 - self.allowed * size
            run, self.needed = np.where(left > 0, size, run), np.where(left > 0, left, self.needed)
        self.tables = []
        for size in np.unique(run):
            members = np.flatnonzero(run == size)
            keys = [runs(self.items[i], size) for i in members]
            key, item = np.concatenate(keys), np.repeat(members, [len(k) for k in keys])
            offset = np.concatenate([np.arange(len(k)) for k in keys])
            order = np.argsort(key, kind="stable")
            shift = np.uint64(64 - max(10, int(len(key) * 16).bit_length()))
            seen = np.zeros(1 << (64 - int(shift)), bool)
            seen[key >> shift] = True
            self.tables.append((int(size), key[order], item[order], offset[order], seen, shift))

    def _candidates(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents, items and supposed starts of the items, where a document has enough of an item's runs.

        Starts are counted in steps of one more than the allowed edits; those of one passage fall into two
        neighbouring steps at most, of which the first is returned.
        """
        longest = int(self.sizes.max())
        span = len(words) + longest + 2
        cells, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, known, item, offset, seen, shift in self.tables:
            key = runs(words, size)
            places = np.flatnonzero(seen[key >> shift])
            low, high = np.searchsorted(known, key[places], "left"), np.searchsorted(known, key[places], "right")
            ends = np.cumsum(high - low)
            for first in range(0, int(ends[-1]) if len(ends) else 0, HITS):
                hit = np.arange(first, min(first + HITS, int(ends[-1])))
                of = np.searchsorted(ends, hit, "right")
                at = high[of] - (ends[of] - hit)
                doc = np.searchsorted(begins, places[of], "right") - 1
                step = (places[of] - offset[at] + longest) // (self.allowed[item[at]] + 1)
                cell, count = np.unique((doc * len(self.items) + item[at]) * span + step, return_counts=True)
                cells.append(cell)
                counts.append(count)
        cell, back = np.unique(np.concatenate(cells), return_inverse=True)
        count = np.bincount(back, np.concatenate(counts), len(cell)).astype(np.int64)
        both = count.copy()
        both[:-1] += np.where(cell[1:] == cell[:-1] + 1, count[1:], 0)
        pair, step = np.divmod(cell, span)
        doc, item = np.divmod(pair, len(self.items))
        enough = both >= self.needed[item]
        return doc[enough], item[enough], (step * (self.allowed[item] + 1) - longest)[enough]

    def leaks(self, docs: list[np.ndarray]) -> list[dict[int, tuple[int, int]]]:
        """Per document, the items found in it with their least edits and the word at which the passage ends."""
        found: list[dict[int, tuple[int, int]]] = [{} for _ in docs]
        if not self.items or not docs:
            return found
        words, begins = _lay_out(docs)
        sizes = np.array([len(d) for d in docs], np.int64)
        docs_of, items_of, starts = self._candidates(words, begins)
        order = np.argsort(self.sizes[items_of], kind="stable")  # alike sizes waste no room
        i = 0
        while i < len(order):
            rows = order[i : i + 2000]
            rows = rows[: max(1, CELLS // int(2 * self.sizes[items_of[rows[-1]]]))]
            i += len(rows)
            doc, item, start = docs_of[rows], items_of[rows], starts[rows]
            allowed = self.allowed[item]
            low = np.maximum(start - allowed, begins[doc])
            high = np.minimum(start + 2 * allowed + 1 + self.sizes[item] + allowed, begins[doc] + sizes[doc])
            edits, ends = edit_distances([self.items[k] for k in item], words, low, high)
            for k in np.flatnonzero(edits <= allowed):
                best = (int(edits[k]), int(ends[k] - begins[doc[k]]))
                found[doc[k]][item[k]] = min(best, found[doc[k]].get(item[k], best))
        return found


def leaked_items(docs: DataFrame, benchmark: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark items (item_id, text) that its text contains.

    Each has its edits, its size, and the word at which the passage ends. Items without words are never found; a
    null text contains nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words"), F.xxhash64("text").alias("h"))
    blocks = max(1, -(-(items.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS))
    columns = []
    for block in range(blocks):
        part = items.where(F.pmod("h", F.lit(blocks)) == block).select("item_id", "words").toArrow()
        index = ItemIndex(part["item_id"].to_pylist(), [np.array(w, np.int64) for w in part["words"].to_pylist()], percent)
        columns.append(_leaks_of(spark, index)(normal_words(F.col("text"))))
    return docs.withColumn("leaks", F.concat(*columns))


def _leaks_of(spark: SparkSession, index: ItemIndex):
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(LEAKS)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = shared.value
        for whole in batches:
            rows = []
            for i in range(0, len(whole), 200):
                docs = [r.values.to_numpy(zero_copy_only=False) for r in whole.slice(i, 200)]
                for found in items.leaks(docs):
                    rows.append(
                        [
                            {"item_id": items.ids[k], "edits": e, "item_words": int(items.sizes[k]), "at_word": at}
                            for k, (e, at) in sorted(found.items())
                        ]
                    )
            kind = pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("item_words", pa.int32()), ("at_word", pa.int32())])
            yield pa.array(rows, pa.list_(kind))

    return leaks


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that the document contains, exactly or with a few edits."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = leaked_items(docs, corpus_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
