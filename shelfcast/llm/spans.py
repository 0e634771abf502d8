"""Positions of regular-expression matches, in built-in functions only.

All work stays inside the row, so a scan needs no shuffle, and a text with m matches costs
m log m steps beyond reading it.
"""

import json
import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE_SIZE = 2048


def literal_struct_array(rows: Sequence[Mapping], fields: str) -> Column:
    """Rules as one constant array of structs, so that the plan does not grow with their number."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing ``value`` once however often, or in whatever loop, it is used."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, in steps that double their reach.

    ``combine(earlier, later)`` must be associative.
    """

    def extend(so_far: Column, reach: Column) -> Column:
        return F.transform(
            so_far,
            lambda value, i: F.when(
                i >= reach, combine(so_far[i - reach], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        reaches = F.transform(
            F.sequence(F.lit(0), last_step), lambda n: F.pow(2, n).cast("int")
        )
        return F.aggregate(reaches, array, extend)

    return let(values, scan)


def find_matches(
    text: Column, pattern: Column, measure: Callable[[Column], Column] = F.length
) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches the empty string.

    Each is a struct of ``start`` (from 0), ``end`` (exclusive) and ``value``. Positions are sums
    of ``measure`` over the matches and the gaps between them: code points by default.
    """

    def locate(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        steps = F.zip_with(
            gaps, found, lambda gap, value: measure(gap) + measure(value)
        )
        located = F.zip_with(
            found,
            prefix_scan(steps, operator.add),
            lambda value, end: F.struct(
                (end - measure(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(found) > 0, located).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate)


def cumulative_max_ends(spans: Column) -> Column:
    """For each of the ``spans``, the greatest ``end`` among it and those before it."""
    return prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """``text`` with ``marker`` for each stretch that ``spans``, sorted by start, cover."""

    # A substring costs as much as its position, so it is taken from the pages that hold it.
    def between(pages: Column, start: Column, end: Column) -> Column:
        first = (start / _PAGE_SIZE).cast("int")
        last = (end / _PAGE_SIZE).cast("int")
        held = F.array_join(F.slice(pages, first + 1, last - first + 1), "")
        return F.substr(held, start - first * _PAGE_SIZE + 1, end - start)

    def rewrite(pages: Column, covered: Column) -> Column:
        def up_to(span: Column, i: Column) -> Column:
            resume = F.coalesce(F.get(covered, i - 1), F.lit(0))
            opens = (i == 0) | (span["start"] > resume)
            return F.when(
                opens, F.concat(between(pages, resume, span["start"]), F.lit(marker))
            )

        rest = F.substr(text, F.element_at(covered, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, up_to), ""), rest)

    paged = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
    rewritten = let(
        paged,
        lambda pages: let(cumulative_max_ends(spans), lambda c: rewrite(pages, c)),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
