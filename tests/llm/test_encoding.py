import os
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapewatch.llm.encoding import Encoder
from tests.llm.corpus import generate_text

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x7f\x85\u00a0\u2003\u2028\u3000"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZ7.,!@['×éà漢\U0001f600",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6
)


@given(TEXTS)
@settings(max_examples=400, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    chunk = pa.array(["sliced off", *texts], pa.string())[1:]
    assert encoder.by_word
    assert [ids.tolist() for ids in encoder.ids(chunk).rows()] == [
        encoding.ids for encoding in expected
    ]
    offset = 0
    for text, spans, encoding in zip(texts, encoder.spans(chunk).rows(), expected):
        assert [tuple(span) for span in (spans - offset).tolist()] == encoding.offsets
        offset += len(text)


def test_cache_eviction_does_not_change_tokens(spark, tokenizer, monkeypatch):
    monkeypatch.setattr("tapewatch.llm.encoding.MEMORY_BYTES", 5000)
    encoder = Encoder.load(spark)
    for seed in [*range(20), 0]:
        text = generate_text(Random(seed), 100)
        assert (
            encoder.ids(pa.array([text])).values.tolist() == tokenizer.encode(text).ids
        )
    [cache] = encoder.shared.value[1].values()
    assert len(cache) < 400


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Encoder.load(spark, path)
    texts = ["Two  Words\nand more", ""]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert not encoder.by_word
    assert [ids.tolist() for ids in encoder.ids(pa.array(texts)).rows()] == [
        encoding.ids for encoding in expected
    ]


def test_special_tokens_can_be_encoded_as_plain_text(spark, encoder):
    text = pa.array(["<|endoftext|>"])
    assert encoder.ids(text).values.tolist() == [50256]
    assert (
        50256 not in Encoder.load(spark, special_strings_as_text=True).ids(text).values
    )
