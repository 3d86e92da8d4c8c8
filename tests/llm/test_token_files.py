import struct
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tapewatch.llm import steps
from tapewatch.llm.pfor import BLOCK_IDS, pack, unpack
from tapewatch.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    collect_sorted_rows,
)


@given(
    st.integers(0, 2**32),
    st.integers(1, 700),
    st.integers(0, 32),
    st.sampled_from([1, 50, 90, 100]),
    st.data(),
)
@settings(max_examples=300, deadline=None, database=None)
def test_pack_unpack_round_trips_any_range(seed, count, bits, percentile, data):
    rng = np.random.default_rng(seed)
    ids = np.where(
        rng.random(count) < 0.08,
        rng.integers(0, 2**32, count),
        rng.integers(0, 2**bits, count),
    )
    blocks, offsets = pack(ids, percentile)
    start = data.draw(st.integers(0, count - 1))
    length = data.draw(st.integers(0, count - start))
    assert unpack(blocks, offsets, 0, count).tolist() == ids.tolist()
    assert (
        unpack(blocks, offsets, start, length).tolist()
        == ids[start : start + length].tolist()
    )


def test_block_matches_documented_byte_layout():
    ids = np.array([1000, 1001, 1002, 1003] * (BLOCK_IDS // 4))
    ids[4] += 0x1234 << 2
    blocks, offsets = pack(np.append(ids, 7))
    outlier_block = (
        struct.pack("<IBBB", 1000, 2, 1, 2)
        + bytes([0b11100100] * 32)
        + struct.pack("<BH", 4, 0x1234)
    )
    assert blocks == outlier_block + struct.pack("<IBBB", 7, 0, 0, 0)
    assert offsets.tolist() == [0, len(outlier_block)]


def test_token_stream_contains_all_documents_in_order(
    spark, encoder, tokenizer, tmp_path, monkeypatch, request
):
    monkeypatch.setattr(steps, "CHUNK_BYTES", 2000)
    request.getfixturevalue("settings")(
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rng = Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *[generate_text(rng, rng.randint(1, 90)) for _ in range(80)],
    ]
    docs_with_ids = list(zip(range(-5, 1000, 7), texts))
    ordered_docs = [(None, "no id"), *docs_with_ids, docs_with_ids[-1]]
    write_token_files(
        make_documents(spark, [], rng.sample(ordered_docs, len(ordered_docs))),
        str(tmp_path),
        encoder,
        end_id=2,
    )

    encoded_docs = [[*tokenizer.encode(text or "").ids, 2] for _, text in ordered_docs]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    assert [
        tuple(row.values())
        for row in collect_sorted_rows(read_token_files(spark, str(tmp_path)), "start")
    ] == [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for (doc_id, _), offset, ids in zip(ordered_docs, offsets, encoded_docs)
    ]
    assert spark.read.parquet(str(tmp_path / "shards")).count() > 1


def test_empty_token_stream_round_trips_and_is_not_overwritten(
    spark, encoder, tmp_path
):
    write_token_files(make_documents(spark, []), str(tmp_path), encoder, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents(spark, ["late"]), str(tmp_path), encoder, end_id=2
        )
