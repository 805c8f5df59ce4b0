"""Training dialogues from every participant's point of view, in native Spark expressions.

A dialogue of several parties gives one training text per party: that party's turns are the assistant's, which
the model learns to write, and all others are turns of named users. System turns instruct every perspective.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.text import corpus_table

#: Turns per rendered part. Long dialogues give several parts, so no task ever holds a whole one.
PART_TURNS = 200
#: What begins and ends a turn. Within a text these lose their bars, so that nobody can end a turn or speak for others.
MARKS = r"<\|(im_start|im_end)\|>"


def _with_standing_instructions(turns: DataFrame) -> DataFrame:
    """``turns`` with all earlier system turns repeated in each later part of their dialogue."""
    parts = turns.where("part > 0").select(F.col("conv_id").alias("of"), F.col("part").alias("later")).distinct()
    instructions = turns.where("role = 'system'")
    here = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("later") > F.col("part"))
    repeated = instructions.join(parts, here).select("conv_id", "turn", "role", "text", F.col("later").alias("part"), F.lit(True).alias("repeated"))
    return turns.withColumn("repeated", F.lit(False)).unionByName(repeated)


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """(conv_id, speaker, part, text, learned, n_turns) for each participant of each dialogue.

    ``turns`` has conv_id, turn, role (the speaker) and text. ``text`` is the rendered part; ``learned`` lists the
    [begin, end) character spans of what the speaker says with its end mark, everything else is masked. A null
    text is an empty turn, equal rows are one turn, and turns at one place follow in order of role and text. Turns
    without a speaker belong to nobody and read as an unnamed user's. A dialogue of system turns alone has no
    participant and gives no rows. Every later part begins with the system turns before it, which ``n_turns`` leaves out.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), MARKS, "<$1>")
    turns = turns.select("conv_id", "turn", "role", text.alias("text")).distinct()
    turns = turns.withColumn("part", F.floor(F.coalesce("turn", F.lit(0)) / part_turns))
    speakers = turns.where("role IS NOT NULL AND role <> 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    turns = _with_standing_instructions(turns)
    seen = turns.join(speakers.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    own = F.coalesce(F.col("role") == F.col("speaker"), F.lit(False))
    named = F.concat(F.lit("user name="), "role")
    title = F.when(own, "assistant").when(F.col("role") == "system", "system").otherwise(F.coalesce(named, F.lit("user")))
    said = F.struct(
        "turn",
        "role",
        F.concat(F.lit("<|im_start|>"), title, F.lit("\n")).alias("head"),
        F.concat("text", F.lit("<|im_end|>\n")).alias("body"),
        own.alias("own"),
        "repeated",
    )
    grouped = seen.groupBy("conv_id", "speaker", "part").agg(F.array_sort(F.collect_list(said)).alias("said"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))

    def advance(state, turn):
        begin = state["at"] + F.length(turn["head"])
        end = begin + F.length(turn["body"])
        span = F.array(F.struct(begin.alias("begin"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(turn["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    rendered = F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"])), "")
    return grouped.select(
        "conv_id",
        "speaker",
        "part",
        rendered.alias("text"),
        F.aggregate("said", start, advance)["spans"].alias("learned"),
        F.size(F.filter("said", lambda t: ~t["repeated"])).alias("n_turns"),
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers."""
    return perspectives(corpus_table(spark, data_dir, "conversations"))
