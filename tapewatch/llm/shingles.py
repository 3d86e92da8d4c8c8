"""Tokenise batches of text into words and word shingles, represented as 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tapewatch.llm.ragged import Ragged, list_lengths, concat_ranges

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A sized shingle encodes its byte length, capped at `_MAX_SHINGLE_LENGTH`, above the low `_HASH_BITS` hash bits.
_HASH_BITS = 58
_MAX_SHINGLE_LENGTH = 63


@dataclass(frozen=True)
class Words:
    """Tokenised texts: the hash and byte length of each word, and the word count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def exact(cls, texts: pa.Array) -> "Words":
        """Lowercase A-Z and split on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.flatten().dictionary_encode()
        return cls._from_vocabulary(
            encoded.dictionary, Ragged(encoded.indices.to_numpy(), list_lengths(tokens))
        )

    @classmethod
    def loose(cls, texts: pa.Array) -> "Words":
        """Split on Unicode whitespace, fold case, strip accents, and keep only letters and digits."""
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        casefolded = pc.replace_substring(
            pc.utf8_lower(pc.utf8_normalize(encoded.dictionary, "NFKD")), "ß", "ss"
        )
        vocabulary = pc.replace_substring_regex(casefolded, r"[^\pL\pN]+", "")
        return cls._from_vocabulary(
            vocabulary, Ragged(encoded.indices.to_numpy(), list_lengths(tokens))
        )

    @classmethod
    def _from_vocabulary(cls, vocabulary: pa.Array, codes: Ragged) -> "Words":
        word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        lengths = pc.binary_length(vocabulary).to_numpy()
        words = codes.where((lengths > 0)[codes.values])
        return cls(hashes[words.values], lengths[words.values], words.counts)

    def shingles(self, size: int) -> Ragged:
        """Hash every `size`-word shingle, in order. A shorter text yields one shingle; an empty text yields none."""
        return self._fold(self.hashes, size, HASH_MULTIPLIER)

    def sized_shingles(self, size: int) -> Ragged:
        """Return shingle hashes that encode their length (see `shingle_lengths`) and sort longest first.

        Long words tend to be rare, so length is a proxy for rarity when frequencies are unavailable.
        """
        shingles = self.shingles(size)
        inverted_lengths = _MAX_SHINGLE_LENGTH - np.minimum(
            self._fold(self.lengths, size, 1).values, _MAX_SHINGLE_LENGTH
        )
        hashes = shingles.values >> (64 - _HASH_BITS)
        return Ragged(
            inverted_lengths.astype(np.uint64) << _HASH_BITS | hashes, shingles.counts
        )

    def _fold(self, values: np.ndarray, size: int, base: int) -> Ragged:
        """Evaluate each sliding window of `size` values as a polynomial in `base`, zero-padding shorter texts."""
        pad_counts = np.where(self.counts > 0, np.maximum(size - self.counts, 0), 0)
        padded = Ragged(
            np.insert(values, np.repeat(np.cumsum(self.counts), pad_counts), 0),
            self.counts + pad_counts,
        )
        acc = np.zeros(max(len(padded.values) - size + 1, 0), values.dtype)
        for offset in range(size):
            acc *= base
            acc += padded.values[offset : offset + len(acc)]
        counts = np.maximum(padded.counts - size + 1, 0)
        return Ragged(acc[concat_ranges(padded.starts, counts)], counts)


def shingle_lengths(sized_shingles: np.ndarray) -> np.ndarray:
    """Decode the total byte length of the words in each sized shingle, capped at 63."""
    return _MAX_SHINGLE_LENGTH - (sized_shingles >> _HASH_BITS).astype(np.int64)
