"""Per-field or per-section token counts that sum to the document's total token count.

Encoding sections separately produces different boundary tokens than a model will see. Each document
is therefore encoded once, and its token spans are interval-joined to its section spans.
"""

from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, concat_ws, length, lit, struct

from tapewatch.llm.encoding import Encoder
from tapewatch.llm.ragged import (
    Ragged,
    to_list_array,
    list_lengths,
    concat_ranges,
    start_offsets,
)
from tapewatch.llm.steps import map_texts, sanitize_text

CrossingRule = Literal["largest_overlap", "first", "last"]

_COUNTS = """doc_id bigint, section int, name string, start bigint, end bigint,
    n_tokens bigint, n_crossing bigint, doc_tokens bigint"""


def attribute_tokens(
    docs: DataFrame,
    encoder: Encoder,
    sections: Column | None = None,
    rule: CrossingRule = "largest_overlap",
) -> DataFrame:
    """Count the tokens in each section of each document.

    `sections` is an array of (name, start, end) with zero-based character offsets. By default, each
    line, including its newline, is a section named ``paragraph``. A token that crosses a section
    boundary is assigned to exactly one of the sections it overlaps, according to `rule`: the `first`,
    the `last`, or the one with the `largest_overlap` (ties go to the first).

    Returns one row per section: `doc_id`, `section` (the array index), `name`, `start`, `end`,
    `n_tokens`, `n_crossing` (how many of those cross a boundary) and `doc_tokens` (the document total).
    Tokens outside all sections are counted in a row with a null section, which is also emitted for
    documents without sections, so `n_tokens` always sums to `doc_tokens`.

    Null text is treated as empty, and long texts are not truncated. A null start or end defaults to
    that of the text, spans are clipped to the text, and overlapping characters belong to the section
    that starts first. Rows are processed independently, even with a null or duplicate doc_id, and
    other columns are ignored. Empty input returns no rows. No shuffle is required.
    """
    if rule not in get_args(CrossingRule):
        raise ValueError(f"unknown rule for crossing tokens: {rule!r}")
    columns = ["doc_id", "text"]
    if sections is not None:
        typed_sections = sections.cast(
            "array<struct<name: string, start: bigint, end: bigint>>"
        )
        columns.append(array_compact(typed_sections).alias("sections"))
    return map_texts(
        docs.select(*columns), lambda chunk: _count(chunk, encoder, rule), _COUNTS
    )


def concat_text_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate text columns into documents (`doc_id`, `text`, `sections`), treating null fields as empty."""
    texts = [sanitize_text(field) for field in fields]
    spans, start = [], lit(0)
    for field, text in zip(fields, texts):
        end = start + length(text)
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return df.select(
        "doc_id",
        concat_ws(separator, *texts).alias("text"),
        array(*spans).alias("sections"),
    )


def _count(chunk: pa.RecordBatch, encoder: Encoder, rule: CrossingRule) -> list:
    """Count tokens per section in one chunk, returning columns that match the `_COUNTS` schema."""
    tokens = encoder.spans(chunk["text"])
    sections = (
        chunk["sections"]
        if "sections" in chunk.schema.names
        else _split_paragraphs(chunk["text"])
    )
    names, starts, ends = sections.flatten().flatten()
    sections_per_doc = list_lengths(sections)
    doc_indices = np.repeat(np.arange(len(chunk)), sections_per_doc)

    # Convert section spans to offsets into the chunk's concatenated text, to match the token spans.
    lengths = pc.utf8_length(chunk["text"]).to_numpy()
    doc_offsets = start_offsets(lengths)[doc_indices]
    starts = starts.fill_null(0).to_numpy().clip(0, lengths[doc_indices]) + doc_offsets
    ends = np.maximum(
        ends.fill_null(2**62).to_numpy().clip(0, lengths[doc_indices]) + doc_offsets,
        starts,
    )
    sort_order = np.argsort(starts, kind="stable")
    running_max_end = np.maximum.accumulate(ends[sort_order])
    starts[sort_order[1:]] = np.clip(
        running_max_end[:-1], starts[sort_order[1:]], ends[sort_order[1:]]
    )

    nonempty = sort_order[starts[sort_order] < ends[sort_order]]
    n_contained, n_crossing = np.zeros((2, len(starts)), np.int64)
    n_contained[nonempty], n_crossing[nonempty] = _interval_join(
        tokens.values, starts[nonempty], ends[nonempty], rule
    )
    n_unassigned = (
        tokens.counts - Ragged(n_contained + n_crossing, sections_per_doc).sums()
    )
    null_section_docs = np.flatnonzero((n_unassigned > 0) | (sections_per_doc == 0))

    def pad_with_nulls(values: np.ndarray | pa.Array) -> pa.Array:
        values = pa.array(values)
        return pa.concat_arrays([values, pa.nulls(len(null_section_docs), values.type)])

    output_doc_indices = np.append(doc_indices, null_section_docs)
    section_indices = (
        np.arange(len(doc_indices)) - start_offsets(sections_per_doc)[doc_indices]
    )
    return [
        chunk["doc_id"].take(output_doc_indices),
        *map(
            pad_with_nulls,
            (section_indices, names, starts - doc_offsets, ends - doc_offsets),
        ),
        np.append(n_contained + n_crossing, n_unassigned[null_section_docs]),
        np.pad(n_crossing, (0, len(null_section_docs))),
        tokens.counts[output_doc_indices],
    ]


def _interval_join(
    token_spans: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: CrossingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Count fully contained and assigned crossing tokens per section. Sections must be sorted and disjoint."""
    token_starts, token_ends = np.ascontiguousarray(token_spans.T)
    first_overlap = np.searchsorted(token_ends, starts, "right")
    end_overlap = np.searchsorted(token_starts, ends)
    first_contained = np.searchsorted(token_starts, starts)
    end_contained = np.maximum(
        np.searchsorted(token_ends, ends, "right"), first_contained
    )

    boundary_counts = np.append(
        first_contained - first_overlap, end_overlap - end_contained
    )
    token = concat_ranges(np.append(first_overlap, end_contained), boundary_counts)
    section = np.repeat(np.tile(np.arange(len(starts)), 2), boundary_counts)
    overlap_chars = np.minimum(token_ends[token], ends[section]) - np.maximum(
        token_starts[token], starts[section]
    )
    sort_key = {"largest_overlap": -overlap_chars, "first": section, "last": -section}[
        rule
    ]
    ranked = np.lexsort((section, sort_key, token))
    best_matches = ranked[np.diff(token[ranked], prepend=-1) > 0]
    return end_contained - first_contained, np.bincount(
        section[best_matches], minlength=len(starts)
    )


def _split_paragraphs(texts: pa.Array) -> pa.Array:
    """Split each text into one section per line, including the trailing newline."""
    lines = pc.split_pattern(texts, "\n")
    line_lengths = Ragged(
        pc.utf8_length(lines.flatten()).to_numpy() + 1, list_lengths(lines)
    )
    starts = start_offsets(line_lengths.values) - np.repeat(
        start_offsets(line_lengths.sums()), line_lengths.counts
    )
    fields = [pa.repeat("paragraph", len(starts)), starts, starts + line_lengths.values]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["name", "start", "end"]),
        line_lengths.counts,
    )
