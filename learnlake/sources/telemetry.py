"""Raw telemetry lines: parse with a fixed schema, quarantine, de-duplicate by message id.

A line is valid when it is one JSON object with non-empty text ``eid`` and ``mid`` and a
numeric ``ets`` (epoch milliseconds).  Only three fields are parsed before the
de-duplication shuffle; the full event schema is parsed once per surviving message.
Repeated copies of one message id collapse inside each map task first (partial
aggregation), so even a message repeated across a third of all lines never lands whole
in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Variant fields keep the JSON type, which tells the number 5 from the text "5".
HEAD_SCHEMA = "array<struct<eid: variant, mid: variant, ets: variant>>"
NUMBER = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
# Event times beyond this many milliseconds don't fit a timestamp.
LAST_TIME = 9e15

EVENT_SCHEMA = (
    "eid string, ets double, mid string, uid string, "
    "actor struct<id: string, type: string>, "
    "context struct<channel: string, cdata: array<struct<id: string, type: string>>>, "
    "object struct<id: string, type: string, rollup: struct<l1: string>>, "
    "dimensions struct<channel: string, type: string, mode: string, pdata: struct<id: string>>, "
    "edata struct<item: struct<id: string>, score: double, duration: double, time_spent: double>"
)

LATE_AFTER = "INTERVAL 1 DAY"


def event_time(ets: Column) -> Column:
    """Epoch milliseconds as a timestamp; null if no timestamp can hold them."""
    return F.when(F.abs(ets) < LAST_TIME, F.timestamp_millis(ets.cast("long")))


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines with their head fields, quarantined lines with received_at).

    A line is parsed as the only element of a list, so that text after the object makes it malformed.
    """
    def text(field: str) -> Column:
        value = F.col(f"_head.{field}")
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))

    ets = F.when(F.schema_of_variant("_head.ets").rlike(NUMBER), F.try_variant_get("_head.ets", "$", "double"))
    parsed = lines.select("line", "received_at", F.from_json(F.concat(F.lit("["), "line", F.lit("]")), HEAD_SCHEMA).alias("_all"))
    head = parsed.select("line", "received_at", F.when(F.size("_all") == 1, F.get("_all", 0)).alias("_head"))
    tagged = head.select("line", "received_at", F.struct(text("eid").alias("eid"), text("mid").alias("mid"), ets.alias("ets")).alias("h"))
    ok = (F.coalesce("h.eid", F.lit("")) != "") & (F.coalesce("h.mid", F.lit("")) != "") & F.col("h.ets").isNotNull()
    return tagged.where(ok), tagged.where(~ok).select("line", "received_at")


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that fail to parse, with their arrival time."""
    return split_lines(lines)[1]


def events(lines: DataFrame) -> DataFrame:
    """One parsed event per message id, the earliest-arriving copy (column ``e`` holds the event)."""
    valid, _ = split_lines(lines)
    first = valid.groupBy(F.col("h.mid").alias("mid")).agg(
        F.min(F.struct("received_at", "line")).alias("first")
    )
    return first.select(
        "mid",
        F.col("first.received_at").alias("received_at"),
        F.col("first.line").alias("line"),
        F.from_json("first.line", EVENT_SCHEMA).alias("e"),
    ).withColumn("event_time", event_time(F.col("e.ets")))


def parse_telemetry(lines: DataFrame) -> DataFrame:
    """The de-duplicated events as flat columns, flagged late when they arrived over a day after."""
    ev = events(lines)
    return ev.select(
        "mid",
        F.col("e.eid").alias("eid"),
        "event_time",
        "received_at",
        F.col("e.actor.id").alias("actor_id"),
        F.col("e.actor.type").alias("actor_type"),
        F.coalesce(F.col("e.uid"), F.col("e.actor.id")).alias("user_id"),
        F.col("e.object.id").alias("object_id"),
        F.nullif(F.col("e.object.rollup.l1"), F.lit("")).alias("course_id"),
        F.coalesce(F.col("e.context.channel"), F.col("e.dimensions.channel")).alias("channel"),
        (F.col("received_at") > F.col("event_time") + F.expr(LATE_AFTER)).alias("late"),
        "line",
    )


def first_cdata_id(cdata: Column, match) -> Column:
    """Id of the first context entry whose type satisfies ``match``."""
    return F.get(F.filter(cdata, lambda e: match(e["type"])), 0)["id"]
