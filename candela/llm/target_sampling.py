"""Draw the documents that read most like a target corpus, by importance resampling over hashed word features.

A text's features are its words and its pairs of neighbouring words, each hashed into one of a fixed number of
buckets. A bucket's gain says how much likelier it is in the target than in the corpus. A document weighs the mean gain
of its features; a random draw that favours heavy documents follows from adding Gumbel noise and keeping the top.

Corpora repeat themselves by the line. A newline always separates words, so it cuts a text into lines whose features
do not depend on each other. Each distinct line is counted once and stands for all its occurrences; only the pairs
that reach over a newline, one per line at most, are counted where they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.text import corpus_table, stored
from candela.session import ship_package

BUCKETS = 10_000
#: A line with more than this share of all line occurrences is looked up in memory; there are fewer than 10,000 such.
FREQUENT_SHARE = 1 / 10_000

#: Words are runs of ASCII letters, digits and anything outside ASCII; all other bytes become spaces, A-Z lower case.
_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def _buckets(words: list[bytes]) -> list[int]:
    """The bucket of every word and of every two neighbouring words."""
    single = list(map(crc32, words))
    pairs = map(crc32, map(b" ".__add__, words[1:]), single)  # goes on from the first word's checksum
    return [c % BUCKETS for c in [*single, *pairs]]


@F.arrow_udf(T.ArrayType(T.ShortType()))
def line_buckets(lines: pa.Array) -> pa.Array:
    """The buckets of all features within a line, given in UTF-8."""
    return pa.array([_buckets(line.translate(_WORDS).split()) for line in lines.to_pylist()], pa.list_(pa.int16()))


@F.arrow_udf(T.ArrayType(T.StructType().add("key", T.BinaryType()).add("joint", T.ShortType())))
def lines_of(texts: pa.Array) -> pa.Array:
    """Per line with a word: its MD5, and the bucket of the pair that joins it to the words before, if there are any."""
    keys, joints, ends = [], [], [0]
    for text in texts.to_pylist():
        last = None
        for line in (text or b"").split(b"\n"):
            plain = line.translate(_WORDS).strip()
            if plain:
                first = plain.split(None, 1)[0]
                joints.append(None if last is None else crc32(last + b" " + first) % BUCKETS)
                keys.append(hashlib.md5(line).digest())
                last = plain.rsplit(None, 1)[-1]
        ends.append(len(keys))
    rows = pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(joints, pa.int16())], ["key", "joint"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


class Corpus:
    """The lines of a table of texts: each distinct one with its features, and where they occur."""

    def __init__(self, docs: DataFrame, name: str):
        ship_package(docs.sparkSession)
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        line = F.explode(F.split("text", "\n")).alias("line")
        counted = texts.select(line).groupBy("line").agg(F.count("*").alias("n"))
        features = line_buckets(F.col("line").cast("binary")).alias("buckets")
        distinct = counted.select(F.unhex(F.md5("line")).alias("key"), "n", features)
        #: key, n (occurrences), buckets
        self.distinct = stored(distinct.where(F.size("buckets") > 0), f"{name}-distinct-lines")
        found = F.posexplode_outer(lines_of(F.col("text").cast("binary"))).alias("at", "line")
        placed = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), found)
        #: doc_id, text_hash, at, key, joint; a text without words has one row with nulls
        self.placed = stored(placed.select("doc_id", "text_hash", "at", "line.*"), f"{name}-lines")

    def feature_counts(self) -> DataFrame:
        """(bucket, n): features in each bucket over the whole corpus."""
        within = self.distinct.select(F.explode("buckets").alias("bucket"), "n").groupBy("bucket").agg(F.sum("n").alias("n"))
        across = self.placed.where("joint IS NOT NULL").groupBy(F.col("joint").alias("bucket")).agg(F.count("*").alias("n"))
        return within.union(across).groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much likelier the target makes it than the corpus, rounded down."""
    s, t = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for counts, of in ((corpus, s), (target, t)):
        rows = counts.toArrow()  # BUCKETS rows at most
        of[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def feature_totals(corpus: Corpus, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_features, gain) of every document: how many features it has, and the sum of their gains."""
    spark = corpus.placed.sparkSession
    shared = spark.sparkContext.broadcast(gains)

    @F.arrow_udf("bigint")
    def gain_of(buckets: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in buckets:
            sums = np.concatenate([[0], np.cumsum(shared.value[rows.flatten().to_numpy()])])
            ends = np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy())])
            yield pa.array(sums[ends[1:]] - sums[ends[:-1]], pa.int64())

    scored = corpus.distinct.select("key", "n", F.struct(F.size("buckets").alias("features"), gain_of("buckets").alias("gain")).alias("line"))
    scored = stored(scored, "line-gains")
    frequent = F.col("n") > F.lit((scored.agg(F.sum("n")).first()[0] or 0) * FREQUENT_SHARE)
    often = scored.where(frequent).select("key", F.col("line").alias("often"))
    rare = scored.where(~frequent).select(F.col("key").alias("wanted"), F.col("line").alias("rare"))
    joints = spark.createDataFrame(list(enumerate(gains.tolist())), "joint smallint, joint_gain long")
    # A frequent line needs no second look-up: it gets a key of its own, so such rows spread over all tasks.
    own = F.encode(F.concat_ws(":", "text_hash", "at"), "utf-8")
    found = (
        corpus.placed.join(F.broadcast(joints), "joint", "left")
        .join(F.broadcast(often), "key", "left")
        .withColumn("wanted", F.when(F.col("often").isNull() & F.col("key").isNotNull(), F.col("key")).otherwise(own))
        .join(rare, "wanted", "left")
    )
    line = F.coalesce("often", "rare")
    sums = found.groupBy("doc_id", "text_hash").agg(
        F.sum(F.coalesce(line["features"], F.lit(0)) + F.col("joint").isNotNull().cast("int")).alias("n_features"),
        F.sum(F.coalesce(line["gain"], F.lit(0)) + F.coalesce("joint_gain", F.lit(0))).alias("gain"),
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("copies"),
    )
    # Repeated rows were summed up together.
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return each.select("doc_id", F.expr("n_features div copies").alias("n_features"), F.expr("gain div copies").alias("gain"))


def drawn(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Add ``rank`` to the ``percent`` of documents with the highest scores among those of at least ``min_words`` words.

    Scores are whole numbers within a few ten thousand of zero, so a table of how many documents have each is small
    at any corpus size. It gives the rank at which each score begins, and no task has to sort all documents.
    """
    scored = scored.withColumn("eligible", F.col("n_features") >= 2 * min_words - 1)
    by_score = scored.where("eligible").groupBy("eligible", "score").agg(F.count("*").alias("n"))
    higher = Window.partitionBy("eligible").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(Window.partitionBy("eligible"))
    begins = by_score.select(
        "eligible", "score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("higher"),
        F.floor(total * percent / 100).alias("wanted"),
    )
    within = F.row_number().over(Window.partitionBy("eligible", "score").orderBy("doc_id"))
    ranked = scored.withColumn("within", within).join(F.broadcast(begins), ["eligible", "score"], "left")
    place = F.col("higher") + F.col("within")
    return ranked.withColumn("rank", F.when(place <= F.col("wanted"), place))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_features, weight, score, and rank if it was drawn.

    ``target`` (text) is what the drawn documents should read like. ``weight`` is the mean gain of a document's features,
    rounded down, and 0 without features; ``score`` adds noise that depends on ``seed`` and doc_id only. Equal scores
    rank by doc_id. A null text has no words, a null doc_id counts as an empty one, and other columns are ignored.
    """
    corpus = Corpus(docs, "corpus")
    aim = Corpus(target.select(F.lit(0).alias("doc_id"), "text"), "target")
    totals = feature_totals(corpus, bucket_gains(corpus.feature_counts(), aim.feature_counts()))
    weight = F.when(F.col("n_features") > 0, F.expr("(gain - pmod(gain, n_features)) div n_features")).otherwise(0)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = totals.withColumn("weight", weight.cast("long")).withColumn("score", (F.col("weight") + noise).cast("long"))
    ranked = drawn(stored(scored, "resampling-scores"), percent, min_words)
    return ranked.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the quarter of all documents that reads most like the benchmark texts."""
    return resample(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
