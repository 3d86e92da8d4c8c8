"""Tokenize batches of complete texts using a tokenizer file from the `tokenizers` library."""

import json
import os
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from tapewatch.llm.ragged import Ragged, start_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Approximate size limit of a worker's token cache, which holds words of up to `_MAX_CACHED_WORD_LENGTH` bytes.
MEMORY_BYTES = 2**25
_MAX_CACHED_WORD_LENGTH = 48
_MAX_CACHE_CHUNKS = 128
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "packed": pa.binary()})
# Split off the end of a word so that each word-punctuation combination does not need its own cache entry.
_PUNCTUATION = ".,;:!?)#$%&*"


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer for Spark tasks. Output matches ``encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it. For these
    tokenizers, texts are split at those boundaries and each worker encodes each distinct word once, which
    is many times faster and produces the same tokens. Other tokenizers receive the texts unsplit.
    """

    # The tokenizer and its word caches. Workers reuse broadcast values, so the caches persist across tasks.
    shared: Broadcast
    by_word: bool
    special_strings_as_text: bool

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str | None = None,
        special_strings_as_text: bool = False,
    ) -> "Encoder":
        """Load and broadcast a tokenizer. `path` defaults to `DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``.

        Special-token strings in a text are encoded as special tokens unless `special_strings_as_text` is set.
        """
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        by_word = _is_plain_byte_level(json.loads(tokenizer.to_str()))
        return cls(
            spark.sparkContext.broadcast((tokenizer, {})),
            by_word,
            special_strings_as_text,
        )

    def ids(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        pretokens, pretokens_per_text = self._pieces(texts)
        ids = self._encode(pretokens, _ids)
        return Ragged(ids.values, Ragged(ids.counts, pretokens_per_text).sums())

    def spans(self, texts: pa.Array) -> Ragged:
        """Return the (start, end) character offsets of each text's tokens, relative to the concatenated texts."""
        pretokens, pretokens_per_text = self._pieces(texts)
        token_offsets = self._encode(pretokens, _bounds)
        token_counts = token_offsets.counts // 2
        base_offsets = np.repeat(
            start_offsets(pc.utf8_length(pretokens).to_numpy()), token_offsets.counts
        )
        return Ragged(
            (token_offsets.values + base_offsets).reshape(-1, 2),
            Ragged(token_counts, pretokens_per_text).sums(),
        )

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable pre-tokens and return them with the count per text."""
        if not self.by_word:
            return texts, np.ones(len(texts), np.int64)
        text_bytes = Ragged.of_bytes(texts)
        data = text_bytes.values
        # Mark the last byte of characters known not to be whitespace: visible ASCII, or U+00C0 to U+07FF.
        is_nonspace_end = (data > 0x20) & (data < 0x7F)
        is_nonspace_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = ((data == ord(" ")) | (data == ord("\n"))) & np.roll(
            is_nonspace_end, 1
        )
        punct_positions = np.flatnonzero(
            np.isin(np.arange(256), list(_PUNCTUATION.encode()))[data]
        )
        previous_lower = data[punct_positions - 1] | 0x20
        is_boundary[punct_positions] = (previous_lower >= ord("a")) & (
            previous_lower <= ord("z")
        )
        is_boundary[text_bytes.starts[text_bytes.counts > 0]] = True
        starts = np.flatnonzero(is_boundary)
        offsets = np.append(starts, len(data)).astype(np.int32)
        pretokens = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return pretokens, text_bytes.count_per_row(starts)

    def _encode(
        self, pretokens: pa.Array, extract_fn: Callable[[Encoding], Iterable[int]]
    ) -> Ragged:
        """Apply `extract_fn` to the encoding of each pre-token, reusing cached results where available."""
        tokenizer, caches = self.shared.value
        tokenizer.encode_special_tokens = self.special_strings_as_text
        cache = caches.get(extract_fn.__name__, _CACHE_SCHEMA.empty_table())
        dict_encoded = pretokens.cast(pa.string()).dictionary_encode()
        cache_hits = cache.filter(pc.is_in(cache["word"], dict_encoded.dictionary))
        cache_misses = dict_encoded.dictionary.filter(
            pc.invert(pc.is_in(dict_encoded.dictionary, cache_hits["word"]))
        )
        uncached_words = cache_misses.to_numpy(zero_copy_only=False)
        encodings = (
            tokenizer.encode(word, add_special_tokens=False) for word in uncached_words
        )
        new_entries = pa.table(
            [
                cache_misses,
                [array("I", extract_fn(encoding)).tobytes() for encoding in encodings],
            ],
            schema=_CACHE_SCHEMA,
        )
        caches[extract_fn.__name__] = _update_cache(cache, new_entries)

        lookup = pa.concat_tables([cache_hits, new_entries])
        distinct_packed = (
            lookup["packed"]
            .take(pc.index_in(dict_encoded.dictionary, lookup["word"]))
            .combine_chunks()
        )
        packed = Ragged.of_bytes(distinct_packed.take(dict_encoded.indices))
        return Ragged(packed.values.view(np.uint32), packed.counts // 4)


def _update_cache(cache: pa.Table, new_entries: pa.Table) -> pa.Table:
    """Cache the short words in `new_entries`. When full, evict the newer half, since common words appear early."""
    if cache.get_total_buffer_size() > MEMORY_BYTES:
        cache = cache.take(np.arange(len(cache) // 2))
    if cache["word"].num_chunks > _MAX_CACHE_CHUNKS:
        cache = cache.combine_chunks()
    is_cacheable = pc.less_equal(
        pc.binary_length(new_entries["word"]), _MAX_CACHED_WORD_LENGTH
    )
    return pa.concat_tables([cache, new_entries.filter(is_cacheable)])


def _ids(encoding: Encoding) -> Iterable[int]:
    return encoding.ids


def _bounds(encoding: Encoding) -> Iterable[int]:
    """Return flattened (start, end) offsets. Zero-width tokens are extended to cover the preceding character."""
    return chain.from_iterable(
        (start, end) if start < end else (max(end - 1, 0), max(end, 1))
        for start, end in encoding.offsets
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether a tokenizer uses plain byte-level pre-tokenization, with no settings that cross word boundaries."""
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    return (
        expected.items() <= (config["pre_tokenizer"] or {}).items()
        and not (
            config["normalizer"]
            or config["post_processor"]
            or config["model"].get("dropout")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(f" \n{_PUNCTUATION}")
            for token in config["added_tokens"]
        )
    )
