"""Row-level array expressions. All run in subquadratic time, so they are safe for very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling the stride at each step (Hillis and Steele, 1986)."""

    def apply_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(
                F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
            ),
            array,
            apply_step,
        )

    # Spark requires the same accumulator type at every step, so make the array's elements nullable first.
    return let(F.slice(F.array_prepend(values, F.lit(None)), 2, 2**31 - 3), scan)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent. Each has a ``start`` and an exclusive ``end``."""

    def build_merged_spans(sorted_spans: Column, max_ends: Column) -> Column:
        starts = F.filter(
            sorted_spans["start"],
            lambda start, i: F.coalesce(start > F.get(max_ends, i - 1), F.lit(True)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(
                F.get(sorted_spans, i + 1)["start"] > end, F.lit(True)
            ),
        )
        return F.arrays_zip(starts, ends).cast(SPANS_SCHEMA)

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: build_merged_spans(sorted_spans, max_ends),
        )

    bounds = F.transform(
        spans,
        lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    return let(F.sort_array(bounds), merge_sorted)


def slice_between_spans(data: Column, spans: Column, unit: int = 1) -> Column:
    """Return the bytes before, between and after sorted, disjoint spans. Offsets are in units of ``unit`` bytes."""

    def slice_gap(buffer: Column, i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"] * unit, F.lit(0))
        end = F.coalesce(F.get(spans, i)["start"] * unit, F.length(buffer))
        return F.substring(buffer, start + 1, end - start)

    return let(
        data,
        lambda buffer: F.transform(
            F.sequence(F.lit(0), F.size(spans)), lambda i: slice_gap(buffer, i)
        ),
    )
