"""Dialogues rendered for training from each speaker's point of view.

For every participant a dialogue is written out once with that speaker as the assistant and
all others as named users, along with the stretches that the model should learn to say.  A
dialogue with three speakers thus yields three examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlake.llm.tables import text_table

START, END = "<|start|>", "<|end|>\n"
SYSTEM = "system"
TURNS = 64


def plain(text: Column) -> Column:
    """Text in which nothing reads as a marker."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def head(speaker: Column, own: Column) -> Column:
    """What opens a turn of ``speaker``, who is the assistant in their own view."""
    name = F.when(own, "assistant").when(speaker == SYSTEM, SYSTEM).otherwise(
        F.concat(F.lit("user name="), F.regexp_replace(plain(speaker), r"\s+", "_")))
    return F.concat(F.lit(START), name, F.lit("\n"))


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
                 turns_a_part: int = TURNS) -> DataFrame:
    """The whole dialogue for every participant, in parts: the rendered text and its ``masks`` as start and end characters.

    A part covers ``turns_a_part`` turn numbers, so a dialogue of any length is spread over
    tasks.  Every participant gets all parts, also those in which they are silent; joined in
    order they are the dialogue.  ``start`` is the place of a part's first character in it, and
    masks count from the start of the dialogue too.  System turns keep their role and are
    nobody's.  Equal rows count once, turns without a number come last in the dialogue, a null
    speaker is named ``unknown``, and a null text is empty.  The learned stretches include the
    end marker, so that the model learns to stop.
    """
    said = turns.select(
        # In a struct, as joins pass over keys that are null.
        F.struct(F.col(conversation).alias("id")).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"), plain(F.col(text)).alias("text"))
    last = said.groupBy("conversation").agg(F.max("turn").alias("place"))
    placed = said.where("turn IS NOT NULL").withColumn("place", F.col("turn")).unionByName(
        said.where("turn IS NULL").join(last, "conversation"))
    lines = placed.select(
        "conversation", F.coalesce(F.floor(F.col("place") / turns_a_part), F.lit(0)).alias("part"),
        F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "speaker", "text").alias("line")).distinct()
    parts = lines.groupBy("conversation", "part").agg(F.array_sort(F.collect_list("line")).alias("lines"))

    # Where each part starts is found from lengths alone, so that the texts of a long dialogue never meet in one task.
    people = said.where(F.col("speaker") != SYSTEM).select("conversation", "speaker").distinct()
    sizes = parts.select("conversation", "part", F.transform("lines", lambda x: F.struct(
        x["speaker"].alias("speaker"), F.length(x["text"]).alias("length"))).alias("sizes"))
    length = F.aggregate("sizes", F.lit(0).cast("long"), lambda n, x: n + x["length"] + len(END) + F.length(
        head(x["speaker"], x["speaker"] == F.col("speaker"))))
    before = Window.partitionBy("conversation", "speaker").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(people, "conversation").select("conversation", "part", "speaker", length.alias("length")).select(
        "conversation", "part", "speaker", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("start"))

    def written(line: Column) -> Column:
        own = line["speaker"] == F.col("speaker")
        return F.struct(own.alias("own"), head(line["speaker"], own).alias("head"), F.concat(line["text"], F.lit(END)).alias("body"))

    def add(seen: Column, line: Column) -> Column:
        start = seen["length"] + F.length(line["head"])
        end = start + F.length(line["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("length"), F.when(line["own"], F.concat(seen["masks"], span)).otherwise(seen["masks"]).alias("masks"))

    empty = F.struct(F.col("start").alias("length"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("masks"))
    rendered = parts.join(starts, ["conversation", "part"]).withColumn("written", F.transform("lines", written))
    return rendered.select(
        F.col("conversation.id").alias(conversation), "part", "speaker", F.size("lines").alias("n_turns"), "start",
        F.array_join(F.transform("written", lambda x: F.concat(x["head"], x["body"])), "").alias("text"),
        F.aggregate("written", empty, add)["masks"].alias("masks"))


def perspectives_job(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the view of each participant."""
    return perspectives(text_table(spark, root, "conversations"))
