"""Tables and text rules that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import ship_package
from candela.sources.tables import checkpoint_dir, table_path

#: Words are runs of anything but the six ASCII white-space characters.
SPACES = r"\x20\x09-\x0D"
WORD = rf"[^{SPACES}]+"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table, with the session made ready for checkpoints and Python workers."""
    ship_package(spark)
    checkpoint_dir(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a Parquet table in the session's shared checkpoint folder, which cuts its lineage.

    Compressed and columnar, it takes a fraction of a checkpoint's space.
    """
    path = f"{checkpoint_dir(frame.sparkSession).rstrip('/')}/candela-llm/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), rf"^[{SPACES}]+|[{SPACES}]+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, rf"[{SPACES}]+"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def in_slices(batches: Iterator, rows: int = 500) -> Iterator:
    """Arrow batches in slices of some hundred documents, so that a worker holds the results of one slice only."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for i in range(0, max(len(columns[0]), 1), rows):
            part = tuple(column.slice(i, rows) for column in columns)
            yield part if isinstance(batch, tuple) else part[0]
