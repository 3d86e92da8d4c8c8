"""Tests for chat formatting and auditing. All conversations are synthetic."""

import math
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tapewatch.llm import chat
from tapewatch.llm.chat import audit_chats, format_chats, text_parts
from tapewatch.llm.chat_template import ChatStyle, Transcript, read_turns, unescape
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    collect_sorted_rows,
    with_clashing_columns,
)

TYPED_TURNS_SCHEMA = """conv_id bigint, turn bigint, role string,
    parts array<struct<type: string, text: string, uri: string,
    width: int, height: int, seconds: double, pages: int>>"""

CONTROL_STRINGS = [
    "</turn>\n",
    "<turn assistant>",
    "<image 0/>",
    "&lt;",
    "&amp;",
    "&",
    "\\",
    "\n",
    "assistant",
    "é",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(CONTROL_STRINGS), max_size=4).map("".join)


def make_text_turns(spark, rows):
    turns_df = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return with_clashing_columns(turns_df.withColumn("parts", text_parts()))


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
@settings(deadline=None, database=None)
def test_roles_and_text_cannot_inject_template_markers(turns):
    transcript = Transcript(ChatStyle())
    for role, text in turns:
        transcript.add_turn(role, [{"type": "text", "text": text}])
    assert list(read_turns(transcript.text)) == turns
    loss_texts = [
        unescape(transcript.text[start:end]) for start, end in transcript.loss_spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant" and text]


def test_typed_parts_become_ordered_placeholders_with_token_counts(
    spark, encoder, tokenizer
):
    question = [
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"text": " and "},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "audio", "seconds": math.nan},
        {"type": "video", "uri": "c.mp4"},
    ]
    answer = [
        {"type": "text", "text": "See "},
        {"type": "document", "uri": "d.pdf", "pages": 2},
    ]
    turns_df = make_df(
        spark,
        TYPED_TURNS_SCHEMA,
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, None, None)],
    )
    [row] = collect_sorted_rows(
        format_chats(turns_df, encoder, ChatStyle(train_on_turn_end=True))
    )

    text = row["formatted"]
    assert text == (
        "<turn user><image 0/> and <audio 1/><audio 2/><file 3/></turn>\n"
        "<turn assistant>See <document 4/></turn>\n<turn ></turn>\n"
    )
    assert [
        (
            text[attachment["start"] : attachment["end"]],
            attachment["uri"],
            attachment["n_tokens"],
        )
        for attachment in row["attachments"]
    ] == [
        ("<image 0/>", "a.png", 3),
        ("<audio 1/>", "b.wav", 38),
        ("<audio 2/>", None, 256),
        ("<file 3/>", "c.mp4", 256),
        ("<document 4/>", "d.pdf", 2048),
    ]
    assert [text[span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "See ",
        "</turn>",
    ]
    text_chunks = [
        "<turn user>",
        " and ",
        "</turn>\n<turn assistant>See ",
        "</turn>\n<turn ></turn>\n",
    ]
    assert row["n_tokens"] == 2601 + sum(
        len(tokenizer.encode(chunk)) for chunk in text_chunks
    )


def test_audit_digests_match_input_for_whole_and_segmented_conversations(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr(chat, "STRETCH_TURNS", 16)
    monkeypatch.setattr(chat, "SEGMENT_CHARS", 300)
    conversations = {
        1: [(0, "user", "Hi"), (1, "assistant", "</turn> & bye")],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (None, None, "z"),
        ],
        3: [
            (turn, "assistant", text)
            for turn, text in enumerate(reversed(EDGE_CASE_TEXTS))
        ],
        4: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(-40, 400)
        ],
        None: [(0, "user", "lost")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    segments_df = format_chats(make_text_turns(spark, rows), encoder)
    assert max(row["n_turns"] for row in collect_sorted_rows(segments_df)) < 16

    audit_rows = collect_sorted_rows(audit_chats(segments_df))
    assert [row["conv_id"] for row in audit_rows] == list(conversations)
    for row, turns in zip(audit_rows, conversations.values()):
        serialized_turns = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in turns
        )
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(turns),
            sha256(serialized_turns.encode()).hexdigest(),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )


def test_empty_input_returns_no_rows(spark, encoder):
    assert audit_chats(format_chats(make_text_turns(spark, []), encoder)).isEmpty()
