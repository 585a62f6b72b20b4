"""Detect, merge and redact text spans using built-in Spark functions.

A span is a struct of ``start``, ``end`` (exclusive) and ``kind``. Offsets are zero-based and measured in code points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from barforge.functions.rows import alias_columns

REDACTED = "[REDACTED]"

_CONTEXT_CHARS = 80


@dataclass(frozen=True)
class Detector:
    """Finds leftmost, non-overlapping matches of a Java regex ``pattern`` whose values pass the ``accepts`` predicate.

    ``marks`` is an optional substring prefilter. Every match must contain one, as texts without any are skipped.
    """

    kind: str
    pattern: str
    marks: Sequence[str] = ("",)
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)

    def may_match(self, text: Column) -> Column:
        return self._is_marked(text) & text.rlike(self.pattern)

    def matches(self, text: Column) -> Column:
        """Return each match's ``start``, ``end`` and ``value``, with the context ``before`` and ``after`` it."""

        def build_matches(values: Column, gaps: Column) -> Column:
            def build_match(end: Column, index: Column) -> Column:
                return F.struct(
                    (end - F.length(values[index])).alias("start"),
                    end.alias("end"),
                    values[index].alias("value"),
                    F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                )

            end_deltas = F.transform(
                values, lambda value, index: F.length(gaps[index]) + F.length(value)
            )
            return F.filter(
                F.transform(prefix_scan(end_deltas, add), build_match),
                lambda match: self.accepts(match["value"]),
            )

        def locate_matches(values: Column) -> Column:
            return F.when(
                F.size(values) > 0,
                evaluate_once(
                    F.split(text, self.pattern),
                    lambda gaps: build_matches(values, gaps),
                ),
            )

        matches = evaluate_once(
            F.regexp_extract_all(text, F.lit(self.pattern), 0), locate_matches
        )
        return F.coalesce(F.when(self._is_marked(text), matches), F.array())

    def spans(self, text: Column) -> Column:
        return F.transform(
            self.matches(text),
            lambda match: span(match["start"], match["end"], F.lit(self.kind)),
        )

    def _is_marked(self, text: Column) -> Column:
        return reduce(or_, [text.contains(marker) for marker in self.marks])


def span(start: Column, end: Column, kind: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"))


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the sorted spans from all detectors. Null text yields an empty array."""
    return F.sort_array(F.concat(*[detector.spans(text) for detector in detectors]))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once. Spark would otherwise recompute it for each reference."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers in O(log n) passes over the array."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            totals,
            lambda total, index: combine(total, _get_or_zero(totals, index - stride)),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return evaluate_once(numbers, scan)


def add_spans(base: Column, added: Column) -> Column:
    """Return all ``base`` spans plus the ``added`` spans not contained in another span, sorted. ``added`` may be null."""

    def with_sort_keys(spans: Column, is_added: bool) -> Column:
        def with_sort_key(item: Column) -> Column:
            return F.struct(
                *alias_columns(
                    {
                        "start": item["start"],
                        "back": -item["end"],
                        "is_added": is_added,
                        "span": item,
                    }
                )
            )

        return F.transform(spans, with_sort_key)

    def drop_contained(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, index: ~item["is_added"]
            | (-item["back"] > _get_or_zero(max_ends, index - 1)),
        )

    outermost_first = F.sort_array(
        F.concat(with_sort_keys(base, False), with_sort_keys(added, True))
    )
    merged = evaluate_once(
        outermost_first,
        lambda ordered: evaluate_once(
            _running_max_end(ordered["span"]),
            lambda max_ends: drop_contained(ordered, max_ends),
        ),
    )
    return F.when(added.isNull(), base).otherwise(F.sort_array(merged["span"]))


def count_uncovered_before(spans: Column) -> Column:
    """For each of the sorted spans, count the preceding characters that no span covers."""

    def compute_gap_lengths(max_ends: Column) -> Column:
        return F.transform(
            spans,
            lambda item, index: F.greatest(
                item["start"] - _get_or_zero(max_ends, index - 1), F.lit(0)
            ),
        )

    return prefix_scan(evaluate_once(_running_max_end(spans), compute_gap_lengths), add)


def redact(text: Column, spans: Column, placeholder: str = REDACTED) -> Column:
    """Replace each of the sorted spans with ``placeholder``. Overlapping spans share a single placeholder."""

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            positions = F.sequence(start, end - 1, F.lit(1))
            substring = F.array_join(
                F.transform(positions, lambda position: characters[position]), ""
            )
            return F.when(end > start, substring).otherwise("")

        def build_segment(item: Column, index: Column) -> Column:
            prev_end = _get_or_zero(max_ends, index - 1)
            return F.when(
                item["start"] >= prev_end,
                F.concat(slice_text(prev_end, item["start"]), F.lit(placeholder)),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.array_max(max_ends), F.size(characters)),
        )

    redacted = evaluate_once(
        F.split(text, ""),
        lambda characters: evaluate_once(
            _running_max_end(spans),
            lambda max_ends: replace_spans(characters, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the spans' end offsets."""
    return prefix_scan(spans["end"], F.greatest)


def _get_or_zero(numbers: Column, index: Column) -> Column:
    return F.coalesce(F.get(numbers, index), F.lit(0))
