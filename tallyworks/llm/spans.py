"""Column expressions over arrays of spans, designed to scale to long texts with many spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

_SUM_BLOCK = 256
_PAGE_CHARACTERS = 1024


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for every array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def running_sums(values: Column) -> Column:
    """Return the inclusive cumulative sums of a non-empty int array.

    Appending to an array copies it, so the sums are computed in small blocks and each block is then offset.
    """

    def compute_block_sums(numbers: Column) -> Column:
        block_starts = sequence(lit(1), size(numbers), lit(_SUM_BLOCK))
        return transform(
            block_starts,
            lambda start: _prefix_sums(F.slice(numbers, start, _SUM_BLOCK)),
        )

    def add_offsets(blocks: Column, offsets: Column) -> Column:
        return transform(
            blocks,
            lambda sums, i: transform(
                F.slice(sums, 2, _SUM_BLOCK), lambda s: s + offsets[i]
            ),
        )

    def merge_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda sums: element_at(sums, -1))
        return flatten(
            bind(_prefix_sums(totals), lambda offsets: add_offsets(blocks, offsets))
        )

    return bind(bind(values, compute_block_sums), merge_blocks)


def covered_length(starts: Column, ends: Column) -> Column:
    """Count the positions covered by at least one span. Spans may overlap."""

    def get_added_lengths(prev_ends: Column) -> Column:
        return transform(
            sort_array(starts),
            lambda start, i: prev_ends[i + 1] - greatest(start, prev_ends[i]),
        )

    return aggregate(
        bind(_sorted_ends_with_zero(ends), get_added_lengths),
        lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with `replacement(span)`. Overlapping spans merge and use the first replacement.

    A span is a struct whose first fields are `start` and `end`: zero-based code point offsets, end exclusive.
    """

    def rewrite_text(inputs: Column) -> Column:
        pages = inputs["pages"]
        prev_ends = inputs["reach"]

        def build_segment(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= prev_ends[i],
                concat(
                    _paged_substring(pages, prev_ends[i], span["start"]),
                    replacement(span),
                ),
            )

        suffix = _paged_substring(pages, element_at(prev_ends, -1), length(text))
        return concat_ws("", transform(sort_array(spans), build_segment), suffix)

    # Seeking to a character offset requires a linear scan, so take substrings from short pages.
    pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}"), 0)
    inputs = struct(
        pages.alias("pages"), _sorted_ends_with_zero(spans["end"]).alias("reach")
    )
    return when(size(spans) > 0, bind(inputs, rewrite_text)).otherwise(text)


def _sorted_ends_with_zero(ends: Column) -> Column:
    """Sort the ends and prepend 0. The i-th span by start overlaps an earlier one if it starts before element i."""
    return array_prepend(sort_array(ends), 0)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    first_page, last_page = (
        (position / _PAGE_CHARACTERS).cast("int") for position in (start, end)
    )
    page_text = concat_ws(
        "", F.slice(pages, first_page + 1, last_page - first_page + 1)
    )
    return page_text.substr(start % _PAGE_CHARACTERS + 1, end - start)


def _prefix_sums(values: Column) -> Column:
    zero = array(lit(0)).cast("array<int>")
    return aggregate(
        values, zero, lambda acc, x: concat(acc, array(element_at(acc, -1) + x))
    )
