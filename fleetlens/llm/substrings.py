"""Substring deduplication using relative Lempel-Ziv parsing against the whole corpus.

Parsing every document against every block of the corpus would be quadratic. Instead, the corpus is
partitioned into blocks by content, so each segment of a document can have long factors in only one
block:

1. A window's *anchor* is the minimum hash of its word n-grams (a minimizer), so identical windows
   have the same anchor. Consecutive windows that share an anchor form a *phrase*.
2. Phrases with a unique anchor have no long factor in any block and are filtered out. Identical
   phrases are deduplicated to one representative with an occurrence count.
3. A reference block holds all phrases for a set of anchors. It is indexed with a suffix array, and
   each of its phrases is greedily factorized against the rest of the block.
4. The parser reports the windows that no factor covers. These occur only once, so they need no join
   back to duplicates. All other windows of the parsed phrases form the duplicate spans.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.batches import with_kernel_columns, flat_map_kernel
from fleetlens.llm.corpus import (
    ROW_KEY,
    pack_rows,
    row_key,
    text_of,
    unpack_rows,
    split_words,
)
from fleetlens.llm.lempel_ziv import unmatched_windows
from fleetlens.llm.words import Words
from fleetlens.operators.fences import optimization_barrier, with_computed_once
from fleetlens.session import materialize

_ANCHOR_WORDS = 8
_LOCATION_COLUMNS = [*ROW_KEY, "start", "windows"]
_LOCATION_SCHEMA = "id long, digest long, start int, windows int"
_RESULT_SCHEMA = """
    kept string, n_words long, n_removed long, spans array<struct<first_word: long, n_words: long>>
"""


def _extract_phrases(
    width: int, texts: pa.Array, ids: pa.Array, digests: pa.Array
) -> list:
    words = Words(texts)
    hashes = words.hashes()
    windows = words.windows(width)
    anchor_words = min(_ANCHOR_WORDS, (width + 1) // 2)
    ngram_hashes = arrays.rolling_hashes(hashes, anchor_words)
    # Pack the position into the low 32 bits so the minimum also gives the argmin (leftmost on ties).
    packed = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    anchor_positions = (
        arrays.sliding_reduce(packed, width - anchor_words + 1, np.minimum)[windows]
        & 0xFFFFFFFF
    )
    bounds = arrays.run_bounds(anchor_positions)
    phrase_hashes = np.add.reduceat(
        arrays.rolling_hashes(hashes, width)[windows], bounds[:-1]
    )
    phrase_starts = windows[bounds[:-1]]
    text_indices = words.owners[phrase_starts]
    return [
        ids.take(text_indices),
        digests.take(text_indices),
        phrase_starts - words.bounds[text_indices],
        np.diff(bounds),
        ngram_hashes[anchor_positions[bounds[:-1]]].view(np.int64),
        phrase_hashes.view(np.int64),
    ]


def _parse_block(width: int, texts: pa.Array, phrase_lists: pa.Array) -> list:
    _, phrases = arrays.flatten_struct_lists(phrase_lists)
    lengths = phrases["windows"].astype(np.int64) + width - 1
    bounds = arrays.lengths_to_bounds(lengths)
    word_to_phrase = arrays.parent_indices(bounds)
    unmatched = unmatched_windows(
        Words(texts).encode()[0], lengths, phrases["copies"] > 1, width
    )
    run_starts, run_lengths = arrays.consecutive_runs(unmatched, word_to_phrase)
    phrase_indices = word_to_phrase[run_starts]
    starts = phrases["start"][phrase_indices] + run_starts - bounds[phrase_indices]
    return [
        phrases["id"][phrase_indices],
        phrases["digest"][phrase_indices],
        starts,
        run_lengths,
    ]


def _remove_spans(width: int, texts: pa.Array, mark_lists: pa.Array) -> list:
    words = Words(texts)
    text_indices, marks = arrays.flatten_struct_lists(mark_lists)
    starts = words.bounds[text_indices] + marks["start"]
    parsed, unmatched = (
        arrays.coverage_mask(
            starts[mask], (starts + marks["windows"])[mask], len(words)
        )
        for mask in (~marks["unmatched"], marks["unmatched"])
    )
    repeated = np.flatnonzero(parsed & ~unmatched)
    remove_mask = arrays.coverage_mask(repeated, repeated + width, len(words))
    span_starts, span_lengths = arrays.consecutive_runs(
        np.flatnonzero(remove_mask), words.owners
    )
    text_indices = words.owners[span_starts]
    next_word_starts = np.append(words.starts, len(words.data))[
        span_starts + span_lengths
    ]
    byte_ends = np.minimum(next_word_starts, words.byte_bounds[text_indices + 1])
    cut_offsets = np.column_stack([words.starts[span_starts], byte_ends]).ravel()
    keep_mask = np.repeat(
        np.arange(len(cut_offsets) + 1) % 2 == 0,
        np.diff([0, *cut_offsets, len(words.data)]),
    )
    span_bounds = np.searchsorted(span_starts, words.bounds)
    bytes_removed_before = arrays.lengths_to_bounds(
        byte_ends - words.starts[span_starts]
    )[span_bounds]
    spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[text_indices], span_lengths],
        ["first_word", "n_words"],
    )
    return [
        arrays.from_bytes(
            words.data[keep_mask], words.byte_bounds - bytes_removed_before
        ),
        words.counts,
        arrays.segment_sums(span_lengths, span_bounds),
        arrays.to_list_array(spans, span_bounds),
    ]


def _find_shared_phrases(docs: DataFrame, width: int) -> DataFrame:
    """Return the location, ``anchor`` and ``wording`` hash of phrases with a non-unique anchor."""
    schema = f"{_LOCATION_SCHEMA}, anchor long, wording long"
    phrases = materialize(
        flat_map_kernel(
            docs, partial(_extract_phrases, width), schema, text_of(), *row_key()
        )
    )
    shared_anchors = phrases.groupBy("anchor").count().where(F.col("count") > 1)
    return materialize(
        phrases.join(
            materialize(shared_anchors.select("anchor")), "anchor", "left_semi"
        )
    )


def _with_text(phrases: DataFrame, packed_docs: DataFrame, width: int) -> DataFrame:
    """Add a ``text`` column with each phrase's words joined by spaces."""

    def add_text_field(phrase: Column) -> Column:
        words = F.slice("words", phrase["start"] + 1, phrase["windows"] + width - 1)
        return phrase.withField("text", F.array_join(words, " "))

    phrase_list = F.collect_list(
        F.struct("start", "windows", "anchor", "copies")
    ).alias("wanted")
    joined = packed_docs.join(phrases.groupBy(*ROW_KEY).agg(phrase_list), ROW_KEY)
    tokenized = with_computed_once(joined, words=split_words(text_of("row.text")))
    return tokenized.select(*ROW_KEY, F.inline(F.transform("wanted", add_text_field)))


def _deduplicate_phrases(phrases: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate phrases on ``key_cols``, keeping the first location and summing ``copies``."""
    first_location = F.min(F.struct(*_LOCATION_COLUMNS)).alias("first")
    deduplicated = phrases.groupBy(*key_cols).agg(
        first_location, F.sum("copies").alias("copies")
    )
    return deduplicated.select(*key_cols, "first.*", "copies")


def _explode_windows(phrases: DataFrame, width: int) -> DataFrame:
    """Explode phrases into one row per distinct window, using its full text hash as the anchor."""
    tokenized = with_computed_once(phrases, words=F.split("text", " "))
    texts = F.transform(
        F.sequence(F.lit(1), "windows"),
        lambda pos: F.array_join(F.slice("words", pos, width), " "),
    )
    windows = tokenized.select(
        *ROW_KEY, "start", "copies", F.posexplode(texts).alias("shift", "text")
    )
    window_phrases = windows.withColumns(
        {"start": F.col("start") + F.col("shift"), "windows": F.lit(1)}
    )
    return _deduplicate_phrases(window_phrases, "text").withColumn(
        "anchor", F.xxhash64("text")
    )


def _locate_unmatched_windows(
    shared_phrases: DataFrame, packed_docs: DataFrame, width: int, max_wordings: int
) -> DataFrame:
    """Return the locations of windows in ``shared_phrases`` that no Lempel-Ziv factor covers."""
    distinct_phrases = materialize(
        _deduplicate_phrases(
            shared_phrases.withColumn("copies", F.lit(1)), "anchor", "wording"
        )
    )
    skewed_anchors = (
        distinct_phrases.groupBy("anchor").count().where(F.col("count") > max_wordings)
    )
    skewed_anchors = materialize(skewed_anchors.select("anchor"))
    regular_phrases = _with_text(
        distinct_phrases.join(skewed_anchors, "anchor", "left_anti"), packed_docs, width
    )
    skewed_phrases = _with_text(
        distinct_phrases.join(skewed_anchors, "anchor", "left_semi"), packed_docs, width
    )
    anchor_groups = (
        regular_phrases.unionByName(_explode_windows(skewed_phrases, width))
        .groupBy("anchor")
        .agg(
            F.collect_list(F.struct(*_LOCATION_COLUMNS, "copies", "text")).alias(
                "phrases"
            )
        )
    )
    texts = F.array_join("phrases.text", " ")
    locations = F.transform("phrases", lambda phrase: phrase.dropFields("text"))
    return flat_map_kernel(
        anchor_groups, partial(_parse_block, width), _LOCATION_SCHEMA, texts, locations
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, max_wordings: int = 256
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that is repeated in the corpus.

    Duplicates are detected on the original input and all occurrences are removed, including those
    within one document or in duplicate rows. Adds ``n_words``, ``n_removed`` and the removed
    ``spans`` (zero-based word offsets). Each span's trailing whitespace is removed with it. Text
    with no spans, including null, is unchanged.

    To limit skew, an anchor with more than ``max_wordings`` distinct phrases (e.g. boilerplate) is
    split into single windows distributed across all blocks. This does not affect the result.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word")
    shared_phrases = _find_shared_phrases(docs, min_words)
    packed_docs = optimization_barrier(pack_rows(docs, *row_key()))
    unmatched = _locate_unmatched_windows(
        shared_phrases, packed_docs, min_words, max_wordings
    )
    marks = (
        shared_phrases.select(*_LOCATION_COLUMNS, F.lit(False).alias("unmatched"))
        .unionByName(unmatched.withColumn("unmatched", F.lit(True)))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "windows", "unmatched")).alias("marks"))
    )
    marked = packed_docs.join(marks, ROW_KEY, "left")
    kernel = partial(_remove_spans, min_words)
    deduplicated = with_kernel_columns(
        marked, kernel, _RESULT_SCHEMA, text_of("row.text"), F.col("marks")
    )
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    result_cols = {name: F.col(name) for name in ("n_words", "n_removed", "spans")}
    return unpack_rows(deduplicated, text=text, **result_cols)
