"""Language identification with a convolutional network over bytes.

The network embeds the bytes of a window, slides filters of several widths over them, keeps each filter's
strongest response and feeds those to a softmax over the languages. It is trained with numpy on a bounded
sample of labelled rows; a text's prediction averages those of all its windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.text import corpus_table

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: Training rows per language, drawn by a hash of the row; each gives up to SNIPPET characters from anywhere in its text.
ROWS_PER_LANGUAGE = 1000
SNIPPET = 512
UNDETERMINED = "und"

_WORD_SIGN = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any alphabet; fractions and raised digits are none."""
    return any(sign[0].isalpha() for sign in _WORD_SIGN.finditer(text))


def windows(text: str) -> np.ndarray:
    """The text's lower-cased UTF-8 bytes in rows of ``WINDOW``, the last one filled up with zeros."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    rows = np.zeros(-(-len(data) // WINDOW) * WINDOW, np.uint8)
    rows[: len(data)] = data
    return rows.reshape(-1, WINDOW)


class ByteConvNet:
    """Byte embedding, filters of several widths, max pooling over the window, softmax."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"embedding": rng.normal(0, 0.5, (256, EMBEDDING))}
        for width in WIDTHS:
            self.weights[f"filter{width}"] = rng.normal(0, (width * EMBEDDING) ** -0.5, (width * EMBEDDING, FILTERS))
            self.weights[f"bias{width}"] = np.zeros(FILTERS)
        self.weights["dense"] = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages)))
        self.weights["offset"] = np.zeros(len(languages))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _patches(self, embedded: np.ndarray, width: int) -> np.ndarray:
        view = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1)
        return view.transpose(0, 1, 3, 2).reshape(len(embedded), WINDOW - width + 1, width * EMBEDDING)

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        embedded = self.weights["embedding"][rows]
        pooled, trace = [], []
        for width in WIDTHS:
            patches = self._patches(embedded, width)
            response = patches @ self.weights[f"filter{width}"]
            trace.append((patches, response))
            pooled.append(np.maximum(response.max(axis=1) + self.weights[f"bias{width}"], 0))
        return np.concatenate(pooled, axis=1), trace

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights["dense"] + self.weights["offset"]
        raised = np.exp(logits - logits.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)

    def probabilities(self, rows: np.ndarray, batch: int = 256) -> np.ndarray:
        parts = [self._softmax(self._pooled(rows[i : i + batch])[0]) for i in range(0, len(rows), batch)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of ``labels``."""
        pooled, trace = self._pooled(rows)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        found = {"dense": pooled.T @ error, "offset": error.sum(axis=0)}
        back = (error @ self.weights["dense"].T) * (pooled > 0)
        embedding = np.zeros_like(self.weights["embedding"])
        each = np.arange(len(rows))[:, None]
        for n, width in enumerate(WIDTHS):
            patches, response = trace[n]
            part = back[:, n * FILTERS : (n + 1) * FILTERS]
            strongest = response.argmax(axis=1)
            chosen = patches[each, strongest]  # rows x filters x patch
            found[f"filter{width}"] = np.einsum("rfp,rf->pf", chosen, part)
            found[f"bias{width}"] = part.sum(axis=0)
            to_patch = part[:, :, None] * self.weights[f"filter{width}"].T[None]
            for k in range(width):
                np.add.at(embedding, rows[each, strongest + k], to_patch[:, :, k * EMBEDDING : (k + 1) * EMBEDDING])
        return found | {"embedding": embedding}

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.004) -> None:
        """Adam over shuffled batches; the same rows always give the same weights."""
        rng = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for i in range(0, len(rows), batch):
                step += 1
                pick = order[i : i + batch]
                for k, g in self.gradients(rows[pick], labels[pick]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7
                    self.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / scale).astype(np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (mean probability over the text's bytes) of each text."""
        usable = [bool(t) and has_letter(t) and bool(self.languages) for t in texts]
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        places = [i for i, u in enumerate(usable) if u]
        at = 0
        while at < len(places):  # some MB of text at a time
            group, held = [], 0
            while at < len(places) and held < 20_000:
                group.append(windows(texts[places[at]]))
                held += len(group[-1])
                at += 1
            rows = np.concatenate(group)
            weight = (rows != 0).sum(axis=1)[:, None]
            begins = np.cumsum([0, *map(len, group[:-1])])
            chance = np.add.reduceat(self.probabilities(rows) * weight, begins) / np.add.reduceat(weight, begins)
            for place, c in zip(places[at - len(group) : at], chance):
                names[place] = self.languages[int(c.argmax())]
                scores[place] = min(1.0, float(c.max()))
        return names, scores


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of the id's text, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> ByteConvNet:
    """A network for the values of ``lang``, from about ``rows_per_language`` hash-drawn rows of each."""
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    totals = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(totals)
    net = ByteConvNet(languages)
    if not languages:
        return net
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, int(1e6 * min(1, rows_per_language / totals[k])))])
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SNIPPET, F.lit(1))).cast("int") + 1
    drawn = usable.where(draw < share[F.col("lang")]).select("lang", F.substring("text", begin, F.lit(SNIPPET)).alias("t"))
    rows, labels = [], []
    for snippet in sorted(drawn.collect()):
        found = windows(snippet.t)
        rows.append(found)
        labels.extend([languages.index(snippet.lang)] * len(found))
    if rows:
        net.train(np.concatenate(rows), np.array(labels))
    return net


def language_of(spark: SparkSession, text: Column, net: ByteConvNet) -> Column:
    """``struct<lang_pred, score>`` of a text; ``und`` with score 0 if it is null or has no letter."""
    shared = spark.sparkContext.broadcast(net)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = shared.value.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predict(text)


def predict_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``language``, by a network trained on their own labelled rows."""
    net = train_on(docs.where(~held_out(F.col("doc_id"))))
    return docs.withColumn("language", language_of(docs.sparkSession, F.col("text"), net))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language and its score for every document."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return predict_languages(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")
