"""Byte-level BPE over whole texts, and a table that does the work for each distinct word once per worker.

A byte-level tokenizer never merges across the start of a white-space run, so a text's ids are
the ids of its *pieces* (leading white space and the word behind it) laid end to end.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

from candela.llm.prefix_steps import spread

#: Characters of the Unicode property White_Space, which is what the tokenizer's pattern calls a space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: The same pattern works in Python and in Java regular expressions.
PIECE = f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
TOKENIZER_FILE = "byte_bpe_50k.json"

_LOADED: dict[int, object] = {}
_ENCODERS: dict[int, Callable[[str], np.ndarray]] = {}


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition; ``path`` defaults to the byte-level one in ``TOKENIZER_DIR``.

    Jobs send this text (a few MB, whatever the corpus) to the workers, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def load(definition: str):
    """The tokenizer, parsed once per Python process, without truncation or padding."""
    key = hash(definition)
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _LOADED[key] = tokenizer
    return _LOADED[key]


def special_strings(definition: str) -> list[str]:
    return [t["content"] for t in json.loads(definition).get("added_tokens") or []]


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


#: Most pieces: Latin letters with at most one space before and plain punctuation behind.
_PLAIN = re.compile(r"( ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([.,:;!?|*$%&#()]*)").fullmatch


def plain_ending(piece: str) -> int | None:
    """Punctuation marks at the end of a plain piece, which the tokenizer splits before them only; None for others."""
    found = _PLAIN(piece)
    return found and len(piece) - found.start(2)


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Each token's bytes and id, if ids follow the order of merges and only white space and classes split texts."""
    splitter = {**(spec.get("pre_tokenizer") or {}), "trim_offsets": True}
    plain = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    added = spec.get("added_tokens") or []
    if splitter != plain or spec.get("normalizer") or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        return None
    vocab = spec["model"]["vocab"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
    if [vocab[m] for m in merged] != list(range(256, 256 + len(merged))):
        return None
    alphabet = {c: b for b, c in byte_alphabet().items()}
    special = {t["content"] for t in added}
    return {bytes(map(alphabet.get, t)): i for t, i in vocab.items() if t not in special}


def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, the same ids as those of :func:`load`.

    A byte-level vocabulary goes through ``tiktoken``, which needs about a quarter of the time.
    """
    key = hash(definition)
    if key in _ENCODERS:
        return _ENCODERS[key]

    def exact(text: str) -> np.ndarray:
        return np.array(load(definition).encode(text, add_special_tokens=False).ids, np.int32)

    spec = json.loads(definition)
    ranks = _byte_ranks(spec)
    if ranks is None:
        _ENCODERS[key] = exact
        return exact

    import tiktoken
    from tiktoken_ext.openai_public import r50k_pat_str

    special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
    fast = tiktoken.Encoding("corpus", pat_str=r50k_pat_str, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        except ValueError:  # a run of about a million spaces exceeds the stack of its regular expressions
            return exact(text)

    _ENCODERS[key] = encode
    return encode


class PieceTable:
    """An integer array per distinct piece, computed on first sight, and the arrays of texts from it.

    ``compute`` gets the new pieces of some hundred texts at once and returns their numbers end to end and how many
    each has. The table starts afresh when it holds ``limit`` pieces or ``8 * limit`` numbers, so a worker's memory
    stays bounded; results do not depend on it.
    """

    #: Characters of the texts that are split at a time; a longer text is split alone.
    PART = 1_000_000

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 600_000, pattern: str = PIECE):
        self._find = re.compile(pattern).findall
        self._compute = compute
        self._limit = limit
        self._clear()

    def _clear(self) -> None:
        self._index: dict[str, int] = {}
        self._start = np.zeros(1024, np.int64)
        self._size = np.zeros(1024, np.int64)
        self._values = np.zeros(8192, np.int32)
        self._used = 0

    def _learn(self, pieces: list[str]) -> None:
        values, sizes = self._compute(pieces)
        first, end = len(self._index), self._used + len(values)
        while first + len(pieces) > len(self._start):
            self._start = np.concatenate([self._start, np.zeros_like(self._start)])
            self._size = np.concatenate([self._size, np.zeros_like(self._size)])
        while end > len(self._values):
            self._values = np.concatenate([self._values, np.zeros_like(self._values)])
        self._start[first : first + len(pieces)] = self._used + np.cumsum(sizes) - sizes
        self._size[first : first + len(pieces)] = sizes
        self._values[self._used : end] = values
        self._index.update(zip(pieces, range(first, first + len(pieces))))
        self._used = end

    def lay_out(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text, all numbers of its pieces end to end, where each piece's begin, and how many each has."""
        part, size = [], 0
        for text in texts:
            if part and size + len(text) > self.PART:
                yield from self._lay_out(part)
                part, size = [], 0
            part.append(text)
            size += len(text)
        yield from self._lay_out(part)

    def _lay_out(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        if len(self._index) > self._limit or self._used > 8 * self._limit:
            self._clear()
        split = [self._find(text) for text in texts]
        if new := set().union(*split).difference(self._index):
            self._learn(list(new))
        for pieces in split:
            rows = np.fromiter(map(self._index.__getitem__, pieces), np.int64, len(pieces))
            sizes = self._size[rows]
            yield self._values[spread(self._start[rows], sizes)], np.cumsum(sizes) - sizes, sizes
