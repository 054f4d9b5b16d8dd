"""Word tokenization for a batch of texts, stored as flat arrays."""

import numpy as np
import pyarrow as pa
import xxhash

from fleetlens.llm.arrays import (
    lengths_to_bounds,
    from_bytes,
    parent_indices,
    concat_ranges,
    to_bytes,
)

# Lookup tables that mark which byte values can be part of a word.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ASCII_ALPHANUMERIC = bytes(bytes([value]).isalnum() for value in range(256))


class Words:
    """Word offsets for a batch of texts.

    Word ``w`` is ``data[starts[w]:ends[w]]`` and belongs to text ``owners[w]``. Text ``t`` has the
    words ``bounds[t]:bounds[t + 1]`` and the bytes ``byte_bounds[t]:byte_bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> None:
        self.data, self.byte_bounds = to_bytes(texts)
        self.inside = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        padded = np.concatenate([[False], self.inside, [False]])
        is_boundary = padded[1:] != padded[:-1]
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(is_boundary & padded[1:])
        self.ends = np.flatnonzero(is_boundary & padded[:-1])
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = parent_indices(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        words = from_bytes(
            self.data[self.inside], lengths_to_bounds(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        indices, dictionary = self.encode()
        unique_words = dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            indices
        ]

    def windows(self, width: int) -> np.ndarray:
        """Return the starting word index of every n-gram of ``width`` words within a text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
