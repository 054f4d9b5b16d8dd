"""SentencePiece encoding via suffix-array matching, plus decoding.

The distinct words in a batch are concatenated and indexed with a suffix array. A binary search per
piece finds all its occurrences, which form the lattice edges. Edges are sorted by position and
relaxed in that order, vectorized across all words. The token ids match those of the
``sentencepiece`` library, which is used only to load the model file and check compatibility.
"""

import os
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.batches import with_kernel_columns, split_batch
from fleetlens.llm.corpus import text_of
from fleetlens.llm.suffixes import SuffixArray
from fleetlens.llm.vocabulary import SPACE_MARKER, PairCache, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = ord(" ")
_WORD_END = 0x110000
_BATCH_BYTES = 8 * 2**20
_INDEX_BYTES = 2**18
_PROBE_TEXT = "  Internationalization\tof ﬁve cafés,   2024 \U0001f9ea\nthe thereafter "


def _find_piece_edges(
    vocabulary: Vocabulary, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and piece id of every piece occurrence."""
    index = SuffixArray(code_points, vocabulary.points.shape[1])
    pieces = vocabulary.usable
    low, high = index.find(vocabulary.points[pieces], vocabulary.lengths[pieces])
    return index.order[arrays.concat_ranges(low, high - low)], np.repeat(
        pieces, high - low
    )


def _relax_edges(
    vocabulary: Vocabulary, pair_cache: PairCache, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last piece of the encoding ending at each position, and the segment bounds.

    The lattice is split at positions that no edge crosses, and all segments are relaxed in
    lockstep. An edge is accepted if BPE keeps it separate from the preceding piece. Positions with
    no incoming edge, such as after an out-of-vocabulary character, hold the unknown piece.
    """
    starts, pieces = _find_piece_edges(vocabulary, code_points)
    ends = starts + vocabulary.lengths[pieces]
    segment_bounds = np.flatnonzero(
        ~arrays.coverage_mask(starts + 1, ends, len(code_points) + 1)
    )
    depth = (
        np.arange(len(code_points))
        - segment_bounds[arrays.parent_indices(segment_bounds)]
    )
    depth = depth.astype(np.min_scalar_type(depth.max(initial=0)))[starts]
    order = np.argsort(depth, kind="stable")
    starts = starts[order]
    ends = ends[order]
    pieces = pieces[order]
    last_piece = np.full(len(code_points), vocabulary.unknown, np.int32)
    for first, end in pairwise(arrays.lengths_to_bounds(np.bincount(depth)).tolist()):
        step = slice(first, end)
        accepted = pair_cache.stay_apart(last_piece[starts[step]], pieces[step])
        last_piece[ends[step][accepted]] = pieces[step][accepted]
    return last_piece, segment_bounds


def _encode_words(
    vocabulary: Vocabulary, pair_cache: PairCache, words: pa.Array
) -> pa.Array:
    code_points, bounds = arrays.to_code_points(words, _WORD_END)
    last_piece, segment_bounds = _relax_edges(vocabulary, pair_cache, code_points)
    in_word = code_points[segment_bounds[:-1]] != _WORD_END
    on_path = np.zeros(len(code_points), bool)
    cursor = segment_bounds[1:][in_word]
    starts = segment_bounds[:-1][in_word]
    while len(cursor):
        on_path[cursor] = True
        cursor = cursor - vocabulary.lengths[last_piece[cursor]]
        cursor, starts = cursor[cursor > starts], starts[cursor > starts]
    ends = np.flatnonzero(on_path)
    is_unknown = last_piece[ends] == vocabulary.unknown
    token_counts = np.ones(len(ends), np.int64)
    fallback_bytes, token_counts[is_unknown] = arrays.encode_utf8(
        code_points[ends[is_unknown] - 1]
    )
    ids = np.repeat(last_piece[ends], token_counts)
    ids[ids == vocabulary.unknown] = vocabulary.byte_ids[fallback_bytes]
    return arrays.to_list_array(
        ids, arrays.lengths_to_bounds(token_counts)[np.searchsorted(ends, bounds)]
    )


def encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode each text as piece ids. A word is a run of non-spaces plus its leading spaces."""
    data, bounds = arrays.to_bytes(pc.replace_substring(texts, SPACE_MARKER, " "))
    is_nonempty = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][is_nonempty], _SPACE)
    bounds = bounds + arrays.lengths_to_bounds(is_nonempty)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    words = arrays.from_bytes(data, word_bounds).dictionary_encode()
    distinct = words.dictionary
    pair_cache = PairCache(vocabulary)
    chunks = split_batch(distinct, _INDEX_BYTES, row_cost=1)
    encoded = pa.concat_arrays(
        [_encode_words(vocabulary, pair_cache, distinct[chunk]) for chunk in chunks]
    )
    word_tokens = encoded.take(words.indices)
    return arrays.to_list_array(
        word_tokens.values,
        word_tokens.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)],
    )


def decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode each id list to UTF-8 bytes, stripping the leading space added by encoding."""
    ids = id_lists.flatten().fill_null(vocabulary.unknown).to_numpy()
    valid_ids = np.where((ids >= 0) & (ids < vocabulary.size), ids, vocabulary.unknown)
    data, piece_bounds = arrays.to_bytes(vocabulary.spellings.take(valid_ids))
    bounds = piece_bounds[
        arrays.lengths_to_bounds(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    decoded = arrays.from_bytes(data, bounds).cast(pa.large_binary())
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, ""),
        decoded,
    )


@cache
def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a BPE model with byte fallback and no text normalisation; reject any other model.

    The file is needed only on the driver. Defaults to the 32,000-piece model in the
    ``TOKENIZER_DIR`` directory.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = Vocabulary(model)
    if encode(vocabulary, pa.array([_PROBE_TEXT])).to_pylist() != [
        model.encode(_PROBE_TEXT)
    ]:
        raise ValueError(f"{path} is no BPE model, or it normalises text")
    return vocabulary


def _encode_and_verify(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.Array]:
    ids = encode(vocabulary, texts)
    decoded = pa.concat_arrays(
        [decode(vocabulary, ids[chunk]) for chunk in split_batch(ids, 2**19)]
    )
    return [
        ids,
        pc.list_value_length(ids),
        pc.equal(decoded, texts.cast(pa.large_binary())),
    ]


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the input).

    The round trip fails only for text containing U+2581, which decodes as a space. Null or empty
    text yields no tokens. Rows are encoded independently, without a shuffle.
    """
    kernel = partial(_encode_and_verify, load_vocabulary(model_file))
    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_kernel_columns(
        docs, kernel, schema, text_of(), slice_bytes=_BATCH_BYTES
    )


def decode_documents(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    A null list decodes to an empty string. Control, null and unknown ids are skipped, and invalid
    UTF-8 bytes become replacement characters.
    """
    vocabulary = load_vocabulary(model_file)
    decoded = with_kernel_columns(
        df, lambda ids: [decode(vocabulary, ids)], "text binary", F.col("token_ids")
    )
    return decoded.withColumn("text", text_of())
