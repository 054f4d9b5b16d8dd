"""Quality filters that flag text whose compression ratio is too low or too high for prose."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    coverage_mask,
    run_bounds,
    rolling_hashes,
    mix64,
    segment_sums,
)
from fleetlens.llm.batches import with_kernel_columns
from fleetlens.llm.corpus import text_of
from fleetlens.llm.words import Words

SYMBOLS = b"#*$%&|<>"
_REPEAT_WIDTH = 3
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    ratio double, min_ratio double, max_ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long
"""


@dataclass(frozen=True)
class CompressionBands:
    """Accepted ranges for the ratio of compressed to uncompressed size.

    ``limits`` holds (length in bytes, min ratio, max ratio), interpolated over log length. Limits
    vary with length because short texts barely compress, while long ones have more back-references.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (64, 0.60, 1.30),
        (256, 0.42, 0.95),
        (1024, 0.32, 0.76),
        (4096, 0.25, 0.70),
        (16384, 0.20, 0.66),
        (262144, 0.15, 0.62),
    )
    chunk_bytes: int = 2048
    max_chunk_share: float = 0.3
    level: int = 3

    def at(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted ratios for the given byte lengths."""
        breakpoints, min_ratios, max_ratios = np.array(self.limits).T
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(breakpoints), min_ratios), np.interp(
            log_lengths, np.log(breakpoints), max_ratios
        )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    starts = words.windows(_REPEAT_WIDTH)
    doc_word_hashes = mix64(
        (words.owners << 32 | words.encode()[0]).view(np.uint64) + 1
    )
    ngram_hashes = rolling_hashes(doc_word_hashes, _REPEAT_WIDTH)[starts]
    order = np.argsort(ngram_hashes)
    counts = np.diff(run_bounds(ngram_hashes[order]))
    repeat_starts = starts[order[np.repeat(counts > 1, counts)]]
    return segment_sums(
        coverage_mask(repeat_starts, repeat_starts + _REPEAT_WIDTH, len(words)),
        words.bounds,
    )


def _base_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _split_chunks(text: bytes, size: int) -> list[bytes]:
    """Split text into chunks of exactly ``size`` bytes; the last two may overlap."""
    last_start = len(text) - size
    return [
        text[start : start + size]
        for start in (*range(0, last_start, size), last_start)
        if last_start > 0
    ]


def _compute_metrics(bands: CompressionBands, texts: pa.Array) -> list:
    compress = zstandard.ZstdCompressor(level=bands.level).compress
    min_size, max_size = (
        float(limit) * bands.chunk_bytes for limit in bands.at(bands.chunk_bytes)
    )

    def count_chunks(text: bytes) -> tuple[int, int, int]:
        sizes = [
            len(compress(chunk)) for chunk in _split_chunks(text, bands.chunk_bytes)
        ]
        return (
            len(sizes),
            sum(size < min_size for size in sizes),
            sum(size > max_size for size in sizes),
        )

    words = Words(texts)
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return [
        words.counts,
        *zip(*map(_base_counts, raw_texts)),
        _count_repeated_words(words),
        [len(compress(text)) / len(text) if text else None for text in raw_texts],
        *bands.at(np.diff(words.byte_bounds)),
        *zip(*map(count_chunks, raw_texts)),
    ]


def judge_compression(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add word statistics, zstandard ratios, ``base_failed``, ``reason`` and ``kept``.

    A text fails the base rules if it has too few words or too many words in repeated trigrams.
    Otherwise, it is rejected if its overall compression ratio, or that of too large a fraction of
    its chunks, is outside the band for that length. ``reason`` is null for accepted texts.

    Rows are evaluated independently with no shuffle, so duplicate rows get the same result. Null
    or empty text has zero counts and a null ratio, and fails the base rules. Ratio limits are
    inclusive, and chunk checks are skipped for texts that fit in a single chunk.
    """
    metrics_df = with_kernel_columns(
        docs, partial(_compute_metrics, bands), _METRICS_SCHEMA, text_of()
    )
    too_short = F.col("n_words") < min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    max_failed_chunks = bands.max_chunk_share * F.col("n_chunks")
    reason = (
        F.when(too_short, "too few words")
        .when(too_many_repeats, "repeated words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(F.col("n_repetitive_chunks") > max_failed_chunks, "repetitive chunks")
        .when(
            F.col("n_incompressible_chunks") > max_failed_chunks,
            "incompressible chunks",
        )
    )
    result_cols = {
        "base_failed": too_short | too_many_repeats,
        "reason": reason,
        "kept": reason.isNull(),
    }
    return metrics_df.withColumns(result_cols)
