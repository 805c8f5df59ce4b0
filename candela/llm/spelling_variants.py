"""Group spelling variants: words of a corpus that differ by one character, and the common form behind each.

All pairs come from a composition of finite-state machines: the minimised acceptor of the vocabulary, a transducer that
makes exactly one edit, and the acceptor again. Before the edit both sides are in the same state, after it they only
have to agree, so the composition is walked once per state however many words pass through it.

The composition is shared out by where it starts. With one edit between them, two words agree on the first half of the
shorter or on the last half. So a word starts from the state behind its first half and, read backwards, from the
state behind its last half, and everything that begins in one such state is enumerated in one place. The words there
are those that share half their characters and have the same length or one more, however large the vocabulary is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.text import stored
from candela.session import ship_package

#: Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z become lower case, anything else separates words.
LETTERS = bytes(c if c >= 0xC0 or (c < 0x80 and chr(c).isalpha()) else 0x20 for c in range(256)).lower()
#: Words that a task counts before it hands them on.
WORDS_AT_ONCE = 500_000


def letters_only(text: str | None) -> bytes:
    """A text in Latin-1, one byte per character, with everything outside words turned into spaces."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS)


def _count_words(min_length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = [(w.decode("latin-1"), n) for w, n in held.items() if len(w) >= min_length]
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                held.update(letters_only(text.as_py()).split())
                if len(held) > WORDS_AT_ONCE:
                    yield rows()
        yield rows()

    return count


def vocabulary(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) for every word of ``docs`` (text) with enough characters and occurrences."""
    ship_package(docs.sparkSession)
    counts = docs.select("text").mapInArrow(_count_words(min_length), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The smallest deterministic machine that accepts the given words, which must be sorted and distinct."""

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        known: dict[tuple, int] = {}
        open_states: list[tuple[str, list]] = [("", [False])]  # the character that leads there; [final, arc, arc, ...]

        def close(depth: int) -> None:
            """States below ``depth`` are complete: replace each by an equal one if there is one."""
            while len(open_states) > depth:
                char, (final, *arcs) = open_states.pop()
                state = known.setdefault((final, *arcs), len(known))
                if state == len(self.final):
                    self.final.append(final)
                    self.arcs.append(dict(arcs))
                if open_states:
                    open_states[-1][1].append((char, state))
                self.start = state

        before = ""
        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            close(same + 1)
            open_states.extend((char, [False]) for char in word[same:])
            open_states[-1][1][0] = True
            before = word
        close(0)

    def _shared(self, left: int, right: int, first_not: str = "") -> Iterator[str]:
        """What leads from both states to an accepted word, if it does not begin with ``first_not``."""
        waiting = [(left, right, "")]
        while waiting:
            a, b, read = waiting.pop()
            if self.final[a] and self.final[b]:
                yield read
            for char in self.arcs[a].keys() & self.arcs[b].keys():
                if read or char != first_not:
                    waiting.append((self.arcs[a][char], self.arcs[b][char], read + char))

    def _edits(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings from ``state`` whose first characters are the edit; the longer ending comes first."""
        found = []
        for (a, left), (b, right) in combinations(self.arcs[state].items(), 2):
            found += [(a + rest, b + rest) for rest in self._shared(left, right)]
        for char, after in self.arcs[state].items():
            # In a run of equal characters any could be the extra one; only the last counts.
            found += [(char + rest, rest) for rest in self._shared(after, state, char)]
        return found

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """Every two accepted words that are one edit apart, once."""
        edits = [self._edits(state) for state in range(len(self.final))]
        waiting = [(self.start, "")]
        while waiting:
            state, read = waiting.pop()
            for a, b in edits[state]:
                yield read + a, read + b
            waiting.extend((after, read + char) for char, after in self.arcs[state].items())


def _enumerate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each group: how many near words it has there, and the most frequent of them."""
    names = ["word", "n_near", "form_n", "form"]
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    out: dict[str, list] = {name: [] for name in names}

    def result() -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        made = pa.RecordBatch.from_arrays([pa.array(out[name], t) for name, t in zip(names, types)], names)
        for values in out.values():
            values.clear()
        return made

    for (_, length, backwards), group in groupby(rows, key=itemgetter(0, 1, 2)):
        counts = {spelled: n for *_, spelled, n in group}
        if len(counts) < 2:
            continue
        near: dict[str, list] = {}
        for pair in Acceptor(list(counts)).near_pairs():
            a, b = (w[::-1] for w in pair) if backwards else pair
            # Pairs of two longer words belong to the next length; those that share their first half to that group.
            if min(len(a), len(b)) == length and not (backwards and a[: length // 2] == b[: length // 2]):
                for (word, other), n in zip(((a, b), (b, a)), map(counts.get, reversed(pair))):
                    best = near.setdefault(word, [0, (0, "")])
                    best[0] += 1
                    best[1] = min(best[1], (-n, other))
        for word, (n_near, (n, form)) in near.items():
            for name, value in zip(names, (word, n_near, -n, form)):
                out[name].append(value)
        if len(out["word"]) >= 10_000:
            yield result()
    yield result()


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for every word of ``words`` (word, n) that has another one edit away.

    ``form`` is the near word with the largest ``n``, of equal ones the smallest.
    """
    ship_package(words.sparkSession)
    # Words of n characters meet those of n - 1 and of n + 1 characters, under the length of the shorter.
    length = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("length")
    spelled = F.explode(F.array(*(F.struct(F.lit(b).alias("backwards"), w.alias("spelled")) for b, w in ((False, F.col("word")), (True, F.reverse("word"))))))
    starts = words.select("word", "n", length).select("n", "length", spelled.alias("s")).select("s.*", "length", "n")
    half = F.expr("substr(spelled, 1, length div 2)").alias("half")
    keys = ["half", "length", "backwards"]
    grouped = starts.select(half, "length", "backwards", "spelled", "n").repartition(*keys).sortWithinPartitions(*keys, "spelled")
    found = grouped.mapInArrow(_enumerate, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of ``forms`` (word, form): the last word that following forms leads to.

    Each round doubles the number of steps taken. Forms get more frequent by a fixed factor at each step, so the
    longest chain grows with the logarithm of the largest count.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if not further.where("next IS NOT NULL").limit(1).count():
            return further.select("word", "root")
        steps = further.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """Every word of ``docs`` (text) with its near words: word, form, root, n, n_near, form_n.

    Words have at least ``min_length`` characters and ``min_count`` occurrences; two are near if one inserted, deleted
    or replaced character turns one into the other. ``form`` is the most frequent near word if it is at least ``factor``
    times (2 or more) as frequent, else null; ``root`` is where following forms ends, the word itself without a form.
    Null and empty texts have no words, repeated rows count each time, and other columns are ignored.
    """
    words = stored(vocabulary(docs, min_length, min_count), "vocabulary")
    found = words.join(near_words(words), "word", "left")
    common = F.col("form_n") >= factor * F.col("n")
    table = stored(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("form")).alias("form"),
            F.when(common, F.col("form_n")).alias("form_n"),
        ),
        "spelling-variants",
    )
    rooted = table.join(with_roots(table.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
