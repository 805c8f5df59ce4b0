"""Quality rules and a target-likeness score for documents, in native Spark expressions.

Two multinomials over hashed word n-grams describe the raw corpus and a trusted target. A document's score is
the log-likelihood ratio of its n-grams under the two, divided by their number, so long and short texts
compare. Documents below a fixed threshold go; the same document always gets the same verdict.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.text import SPACES, WORD, corpus_table, let, words

#: Hash buckets for single words and word pairs together.
BUCKETS = 10_000
#: Trusted documents used for the target, drawn by a hash of their id.
TRUSTED_DOCUMENTS = 20_000
#: Mean log-likelihood ratio per n-gram below which a document is unlike the target.
THRESHOLD = -0.1
MIN_WORDS = 50


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice in the text."""

    def rest(array, n):
        return F.slice(array, n, F.greatest(F.size(array), F.lit(1)))

    pairs = F.zip_with(tokens, rest(tokens, 2), lambda a, b: F.xxhash64(a, b))
    triples = F.slice(
        F.zip_with(pairs, rest(tokens, 3), lambda p, c: F.xxhash64(p, c)), 1, F.greatest(F.size(tokens) - 2, F.lit(0))
    )

    def covered(found):
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = let(
            placed,
            lambda p: F.zip_with(p, rest(p, 2), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
        )
        starts = F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull())))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    return let(
        triples, lambda t: F.when(F.size(F.array_distinct(t)) == F.size(t), F.lit(0)).otherwise(covered(t))
    )


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def base_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A null text counts as empty: all counts are 0 and it fails.
    """
    text = F.coalesce("text", F.lit(""))
    counts = let(
        words(text),
        lambda tokens: F.struct(
            F.size(tokens).cast("long").alias("n_words"), repeated_words(tokens).cast("long").alias("n_repeat_words")
        ),
    )
    counted = docs.withColumns(
        {
            "counts": counts,
            "word_chars": F.length(F.regexp_replace(text, f"[{SPACES}]+", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
            "n_dup_lines": repeated_lines(text).cast("long"),
        }
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select("*", "counts.*").drop("counts").withColumn("base_failed", failed)


def ngram_buckets(text: Column) -> Column:
    """The hash bucket (from 1) of every word and every pair of neighbours, the last word paired with the end."""

    def hashed(tokens):
        nexts = F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1)))
        pairs = F.zip_with(tokens, nexts, lambda a, b: F.pmod(F.xxhash64(a, b, F.lit(2)), F.lit(BUCKETS)).cast("int") + 1)
        return F.concat(F.transform(tokens, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int") + 1), pairs)

    return let(words(text), hashed)


def log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> list[float]:
    """Per bucket, the log of its share in trusted documents over its share in all documents."""
    flagged = docs.join(F.broadcast(trusted_ids.withColumn("trusted", F.lit(1))), "doc_id", "left")
    each = flagged.select("trusted", F.explode(ngram_buckets(F.col("text"))).alias("bucket"))
    counts = each.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
    found = {r.bucket: (r.raw, r.target) for r in counts.collect()}  # BUCKETS rows at most
    raw, target = (sum(c[i] for c in found.values()) for i in (0, 1))
    if not target:
        return [0.0] * BUCKETS  # nothing is trusted, so nothing can be unlike it
    pairs = (found.get(b, (0, 0)) for b in range(1, BUCKETS + 1))
    # One n-gram beside the expected and the found number keeps rare buckets near 0.
    return [round(math.log((t + 1) / (r * target / raw + 1)), 3) for r, t in pairs]


def trusted_documents(labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of about ``limit`` documents labelled good and not toxic, drawn by a hash of the id."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id").distinct()
    share = min(1.0, limit / max(1, good.count()))
    return good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def target_likeness(text: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the text's n-grams; 0 for a text without words."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    return let(
        ngram_buckets(text),
        lambda grams: F.aggregate(grams, F.lit(0.0), lambda total, b: total + F.element_at(table, b))
        / F.greatest(F.size(grams), F.lit(1)),
    )


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` (doc_id, text) with the base counts, ``likeness`` and ``kept``."""
    ratios = log_ratios(docs, trusted_documents(labels))
    scored = base_counts(docs).withColumn("likeness", target_likeness(F.col("text"), ratios))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, score and verdict for every document, against documents labelled good as the target."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs, corpus_table(spark, data_dir, "labels")).drop("text")
