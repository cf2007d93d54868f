"""Spans of text as arrays of (kind, start, end), with Spark functions only.

Positions count characters from 0; the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"


def matches(text: Column, pattern: str | Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a pattern, in order.

    The texts between matches and the matches themselves are cut out in turn;
    their lengths add up to the positions.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    turns = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(a: Column, turn: Column) -> Column:
        low = a["at"] + F.length(turn["gap"])
        high = low + F.length(turn["match"])
        span = F.struct(low.alias("start"), high.alias("end"), F.lit(kind).alias("kind"), turn["match"].alias("value"))
        return F.when(turn["match"].isNull(), a).otherwise(F.struct(high.alias("at"), F.concat(a["found"], F.array(span)).alias("found")))

    return F.aggregate(turns, start, step, lambda a: a["found"])


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Spans sorted by start, then by their kind's place in ``kinds``."""
    ranked = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(F.lit(kinds), s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(ranked), lambda r: r["span"])


def replaced(text: Column, spans: Column, by) -> Column:
    """The text with every span replaced by ``by(span)``; a span that overlaps an earlier one extends it."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(a: Column, s: Column) -> Column:
        apart = F.struct(F.concat(a["text"], text.substr(a["at"] + 1, s["start"] - a["at"]), by(s)).alias("text"), s["end"].alias("at"))
        return F.when(s["start"] >= a["at"], apart).otherwise(F.struct(a["text"], F.greatest(a["at"], s["end"]).alias("at")))

    return F.aggregate(spans, start, step, lambda a: F.concat(a["text"], text.substr(a["at"] + 1, F.length(text))))
