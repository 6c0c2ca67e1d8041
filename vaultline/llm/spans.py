"""Places of regular-expression matches in text columns, in Spark expressions alone.

Spark's functions return what matched but not where. The places follow from the
pieces between the matches: a match starts after all earlier pieces and matches.
Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A span as the scanners return it.
SPAN = "struct<start: int, end: int, match: string>"
_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def _place(found: Column, gaps: Column) -> Column:
    """Spans of the matches ``found`` between pieces of the lengths ``gaps``.

    Sums over blocks keep the work far below the square of the number of matches.
    """
    steps = F.zip_with(gaps, found, lambda gap, m: gap + F.coalesce(F.length(m), F.lit(0)))
    return let(steps, lambda step: let(
        F.transform(F.sequence(F.lit(0), F.size(step) - 1, F.lit(_BLOCK)),
                    lambda at: _total(F.slice(step, at + 1, _BLOCK))),
        lambda sums: F.transform(found, lambda m, i: let(
            _total(F.slice(sums, F.lit(1), (i / _BLOCK).cast("int")))
            + _total(F.slice(step, (i / _BLOCK).cast("int") * _BLOCK + 1, i % _BLOCK))
            + F.element_at(gaps, i + 1),
            lambda start: F.struct(start.alias("start"), (start + F.length(m)).alias("end"), m.alias("match"))))))


def matches(text: Column, pattern: str, needs: str | None = None) -> Column:
    """All leftmost, non-overlapping matches of ``pattern``; none in a null text.

    ``needs`` is a plain string that each match holds; texts without it are skipped.
    """
    worth = text.rlike(pattern) if needs is None else text.contains(needs) & text.rlike(pattern)
    placed = let(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                          F.transform(F.split(text, pattern), F.length).alias("gaps")),
                 lambda x: _place(x["found"], x["gaps"]))
    return F.when(worth, placed).otherwise(F.array().cast(f"array<{SPAN}>"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
