"""Format conversations of typed content parts for training, and audit the output."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, lit, struct

from tapewatch.llm.chat_template import ChatStyle, Transcript, read_turns, unescape
from tapewatch.llm.encoding import Encoder
from tapewatch.llm.ragged import Ragged, list_lengths
from tapewatch.llm.steps import CHUNK_BYTES, arrow_schema, sanitize_text
from tapewatch.plans.joins import join_summary

# A conversation is split across tasks at turn numbers that are multiples of STRETCH_TURNS. A segment
# ends after the turn that brings its length to at least SEGMENT_CHARS characters.
STRETCH_TURNS = 1024
SEGMENT_CHARS = 2**20

_SEGMENTS_SCHEMA = """conv_id bigint, stretch bigint, segment int, is_whole boolean, n_turns bigint, formatted string,
    loss_spans array<struct<start: int, end: int>>,
    attachments array<struct<type: string, uri: string, start: int, end: int, n_tokens: bigint>>, n_tokens bigint"""
_DIGESTS_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_attachments bigint, n_tokens bigint"""
_MAX_CHUNK_ROWS = 512


def text_parts(text: Column | str = "text") -> Column:
    """Build the `parts` array for a plain-text turn."""
    return array(struct(lit("text").alias("type"), sanitize_text(text).alias("text")))


def format_chats(
    turns: DataFrame, encoder: Encoder, style: ChatStyle = ChatStyle()
) -> DataFrame:
    """Render `turns` (conv_id, turn, role, parts) with the template in `tapewatch.llm.chat_template`.

    A part is a struct with a `type` and whichever fields apply: `text`, `uri` for attachments,
    `width` and `height` for images, `seconds` for audio, and `pages` for documents.

    Returns `conv_id`, `n_turns`, the `formatted` text, `loss_spans` as character offsets, `attachments`
    in placeholder order, and `n_tokens` including attachment tokens. Most conversations produce a single
    row with `is_whole` set. Longer ones are split at turn boundaries into segments ordered by `stretch`
    and `segment`, so that no task has to hold the entire conversation in memory.

    Turns are ordered by number, nulls last, with ties broken by role and parts. Duplicate rows are kept
    as separate turns. A null role, text or parts array is treated as empty, null parts are skipped, and
    long texts are not truncated. Rows with a null conv_id form one conversation. Other columns are
    ignored. Empty input produces empty output.
    """
    turn_bucket = expr(f"coalesce(turn div {STRETCH_TURNS}, {2**63 - 1}) AS stretch")
    parts = array_compact("parts").alias("parts")
    bucketed_turns = turns.select(
        col("conv_id").cast("bigint"),
        turn_bucket,
        "turn",
        sanitize_text("role").alias("role"),
        parts,
    )
    split_conversations = (
        bucketed_turns.groupBy("conv_id")
        .agg(expr("min(stretch) < max(stretch) AS is_split"))
        .where("is_split")
    )
    sorted_turns = (
        join_summary(bucketed_turns, split_conversations, ["conv_id"])
        .repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", "stretch", "turn", "role", "parts")
    )
    schema = arrow_schema(_SEGMENTS_SCHEMA)

    def render_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _chunk_rows(_iter_segments(_iter_row_dicts(batches), style)):
            text_runs = pa.array(
                [segment["runs"] for segment in segments], pa.list_(pa.string())
            )
            token_counts = Ragged(
                encoder.ids(text_runs.flatten()).counts, list_lengths(text_runs)
            ).sums()
            for segment, count in zip(segments, token_counts.tolist()):
                segment["n_tokens"] = count + sum(
                    attachment["n_tokens"] for attachment in segment["attachments"]
                )
            yield pa.RecordBatch.from_pylist(segments, schema)

    return sorted_turns.mapInArrow(render_segments, _SEGMENTS_SCHEMA)


def audit_chats(segments: DataFrame) -> DataFrame:
    """Summarize the output of `format_chats` as one row per conversation, for reconciliation with the source.

    Returns `conv_id`, `n_turns`, `turns_sha256` over each newline-terminated role and content,
    `loss_chars` and `loss_sha256` of the unescaped text covered by the loss mask, `formatted_chars`,
    `n_attachments` and `n_tokens`.

    Single-segment conversations are hashed before the shuffle. Partial digests cannot be merged, so the
    segments of a split conversation are shuffled to one partition and hashed incrementally.
    """
    shuffle_ddl = f"conv_id bigint, digest struct<{_DIGESTS_SCHEMA}>, piece struct<{_SEGMENTS_SCHEMA}>"
    shuffle_schema = arrow_schema(shuffle_ddl)
    output_schema = arrow_schema(_DIGESTS_SCHEMA)

    def hash_unsplit_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_rows(_iter_row_dicts(batches)):
            rows = [
                {"conv_id": segment["conv_id"]}
                | (
                    {"digest": _digest([segment])}
                    if segment["is_whole"]
                    else {"piece": segment}
                )
                for segment in chunk
            ]
            yield pa.RecordBatch.from_pylist(rows, shuffle_schema)

    def hash_split_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = (
            digest or _digest(row["piece"] for row in rows)
            for (_, digest), rows in groupby(
                _iter_row_dicts(batches), itemgetter("conv_id", "digest")
            )
        )
        for chunk in _chunk_rows(digests):
            yield pa.RecordBatch.from_pylist(chunk, output_schema)

    repartitioned = segments.mapInArrow(
        hash_unsplit_conversations, shuffle_ddl
    ).repartition("conv_id")
    return repartitioned.sortWithinPartitions(
        "conv_id", "piece.stretch", "piece.segment"
    ).mapInArrow(hash_split_conversations, _DIGESTS_SCHEMA)


def _iter_segments(turns: Iterable[dict], style: ChatStyle) -> Iterator[dict]:
    for (conv_id, turn_bucket, is_split), group in groupby(
        turns, itemgetter("conv_id", "stretch", "is_split")
    ):
        for segment_index, (transcript, is_last) in enumerate(
            _iter_transcripts(group, style)
        ):
            yield {
                "conv_id": conv_id,
                "stretch": turn_bucket,
                "segment": segment_index,
                "is_whole": is_last and segment_index == 0 and not is_split,
                "n_turns": transcript.n_turns,
                "formatted": transcript.text,
                "loss_spans": transcript.loss_spans,
                "attachments": transcript.attachments,
                "runs": transcript.runs,
            }


def _iter_transcripts(
    turns: Iterable[dict], style: ChatStyle
) -> Iterator[tuple[Transcript, bool]]:
    """Yield (transcript, is_last) pairs, with about `SEGMENT_CHARS` characters per transcript."""
    transcript = Transcript(style)
    for turn in turns:
        if transcript.length >= SEGMENT_CHARS:
            yield transcript, False
            transcript = Transcript(style)
        transcript.add_turn(turn["role"], turn["parts"] or [])
    yield transcript, True


def _digest(segments: Iterable[dict]) -> dict:
    """Compute a `_DIGESTS_SCHEMA` row from the ordered segments of one conversation."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_attachments", "n_tokens"), 0
    )
    for segment in segments:
        formatted = segment["formatted"]
        for role, content in read_turns(formatted):
            turns_hash.update(f"{role}\n{content}\n".encode())
            row["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            row["loss_chars"] += len(loss_text)
        row["conv_id"] = segment["conv_id"]
        row["formatted_chars"] += len(formatted)
        row["n_attachments"] += len(segment["attachments"])
        row["n_tokens"] += segment["n_tokens"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _iter_row_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _MAX_CHUNK_ROWS):
            yield from batch.slice(offset, _MAX_CHUNK_ROWS).to_pylist()


def _chunk_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group rows into chunks, flushing at `_MAX_CHUNK_ROWS` rows or about `CHUNK_BYTES` of formatted text."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row.get("formatted", ""))
        if len(chunk) >= _MAX_CHUNK_ROWS or size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
