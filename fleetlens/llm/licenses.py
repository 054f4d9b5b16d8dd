"""Licence notice detection at any position in a text.

Texts are scanned in sliding windows of two-word shingles with 50% overlap. Each template size has
its own window size, so every notice is fully contained in at least one window. MinHash LSH
retrieves candidate templates for a window, and each candidate is verified by exact containment:
the fraction of the template's shingles present in the window.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetlens.llm import arrays
from fleetlens.llm.batches import with_kernel_columns
from fleetlens.llm.corpus import text_of
from fleetlens.llm.license_templates import CATEGORIES, LICENSES, License
from fleetlens.llm.words import ASCII_ALPHANUMERIC, Words

MAX_TEMPLATE_BYTES = 32 * 2**20

_SHINGLE_WORDS = 2
_BAND_ROWS = 2
_MAX_LENGTH_RATIO = 1.25
_RESULT_SCHEMA = """
    licenses array<string>, category string,
    matches array<struct<license: string, containment: double, start_byte: long, end_byte: long>>
"""


@dataclass(frozen=True)
class Template:
    """The distinct shingles of a licence notice. A match requires at least ``needed`` of them."""

    license: License
    shingles: frozenset[int]
    needed: int


@dataclass(frozen=True)
class Match:
    """A matched template, with the number of shingles ``found`` and the positions they span."""

    template: Template
    found: int
    span: range

    def rank(self) -> tuple:
        """Return a best-first sort key: fewest missing shingles, then most matched shingles."""
        missing = len(self.template.shingles) - self.found
        return (
            missing,
            -self.found,
            self.template.license.name,
            len(self.span),
            self.span.start,
        )


def min_bands_required(similarity: float, miss_rate: float) -> int:
    """Return the fewest LSH bands that keep the false negative rate within ``miss_rate``."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**_BAND_ROWS)))


class WindowIndex:
    """LSH index of templates that fit in ``stride`` shingles, queried with windows twice as long.

    The number of bands is chosen for the worst-case matching window: one that contains only the
    minimum required template shingles and is otherwise filled with unrelated ones.
    """

    def __init__(
        self, stride: int, templates: Sequence[Template], miss_rate: float
    ) -> None:
        min_similarity = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        hash_count = _BAND_ROWS * min_bands_required(min_similarity, miss_rate)
        self.stride = stride
        self.needed = min(template.needed for template in templates)
        self.shingles = np.fromiter(
            set().union(*[t.shingles for t in templates]), np.uint64
        )
        self._salts = arrays.GOLDEN_GAMMA * np.arange(
            1, hash_count + 1, dtype=np.uint64
        )
        self._buckets = defaultdict(list)
        for template in templates:
            for key in self._band_keys(np.fromiter(template.shingles, np.uint64)):
                self._buckets[key].append(template)

    def retrieve(self, window: np.ndarray) -> set[Template]:
        """Return the candidate templates that share at least one band with the window."""
        keys = self._buckets.keys() & self._band_keys(window)
        return {template for key in keys for template in self._buckets[key]}

    def _band_keys(self, shingles: np.ndarray) -> list[int]:
        chunks = np.array_split(shingles, len(shingles) // 512 + 1)
        minhashes = [
            arrays.mix64(chunk[:, None] + self._salts).min(axis=0) for chunk in chunks
        ]
        return (
            arrays.mix64(np.min(minhashes, axis=0))
            .reshape(-1, _BAND_ROWS)
            .sum(axis=1)
            .tolist()
        )


def _shingle_texts(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words(pc.ascii_lower(texts), ASCII_ALPHANUMERIC)
    return words, arrays.rolling_hashes(words.hashes(), _SHINGLE_WORDS)


def index_licenses(
    licenses: Sequence[License], containment: float, miss_rate: float
) -> list[WindowIndex]:
    """Build one index per template size. A notice may be up to 25% longer than its template."""
    if (
        sum(len(notice) for entry in licenses for notice in entry.notices)
        > MAX_TEMPLATE_BYTES
    ):
        raise ValueError(
            f"The templates are broadcast, so they may take {MAX_TEMPLATE_BYTES} bytes"
        )
    by_stride = defaultdict(list)
    for entry in licenses:
        for notice in entry.notices:
            shingles = _shingle_texts(pa.array([notice]))[1].tolist()
            if not shingles:
                raise ValueError(f"A notice of {entry.name} has fewer than two words")
            min_shingles = math.ceil(round(containment * len(set(shingles)), 9))
            stride = 2 ** math.ceil(math.log2(_MAX_LENGTH_RATIO * len(shingles)))
            by_stride[stride].append(Template(entry, frozenset(shingles), min_shingles))
    return [
        WindowIndex(stride, templates, miss_rate)
        for stride, templates in by_stride.items()
    ]


def _candidate_windows(
    index: WindowIndex, words: Words, hit_positions: np.ndarray
) -> Iterator[range]:
    """Yield windows with enough template shingles to contain a match; only these need a MinHash."""
    text_starts = words.bounds[words.owners[hit_positions]]
    stride_starts = hit_positions - (hit_positions - text_starts) % index.stride
    starts, counts = np.unique(
        [*stride_starts, *(stride_starts - index.stride)[stride_starts > text_starts]],
        return_counts=True,
    )
    for start in starts[counts >= index.needed].tolist():
        text_end = words.bounds[words.owners[start] + 1] - _SHINGLE_WORDS + 1
        yield range(start, min(start + 2 * index.stride, text_end))


def _verify_match(
    template: Template, window: range, shingles: list[int]
) -> Iterator[Match]:
    """Yield a match if the window contains enough of the template's shingles.

    The span is the shortest range covering every distinct matched shingle, extended to include
    adjacent shingles that also belong to the template.
    """
    hits = {
        pos: shingle
        for pos, shingle in zip(window, shingles)
        if shingle in template.shingles
    }
    num_matched = len(set(hits.values()))
    if num_matched < template.needed:
        return
    last_seen, spans = {}, []
    for pos, shingle in hits.items():
        last_seen.pop(shingle, None)
        last_seen[shingle] = pos
        if len(last_seen) == num_matched:
            spans.append((next(iter(last_seen.values())), pos + 1))
    start, stop = min(spans, key=lambda span: span[1] - span[0])
    while start - 1 in hits:
        start -= 1
    while stop in hits:
        stop += 1
    yield Match(template, num_matched, range(start, stop))


def _resolve_overlapping_matches(matches: list[Match]) -> list[Match]:
    """Keep the best of any overlapping matches (e.g. two licence versions), sorted by position."""
    selected, covered_positions = [], set()
    for match in sorted(matches, key=Match.rank):
        if covered_positions.isdisjoint(match.span):
            selected.append(match)
            covered_positions.update(match.span)
    return sorted(selected, key=lambda match: match.span.start)


def _build_report(matches: list[Match], words: Words, text_index: int) -> tuple:
    licenses = [match.template.license for match in matches]
    match_records = [
        (
            match.template.license.name,
            match.found / len(match.template.shingles),
            words.starts[match.span[0]] - words.byte_bounds[text_index],
            words.ends[match.span[-1] + _SHINGLE_WORDS - 1]
            - words.byte_bounds[text_index],
        )
        for match in matches
    ]
    category = max(
        (entry.category for entry in licenses), key=CATEGORIES.index, default=None
    )
    return sorted({entry.name for entry in licenses}), category, match_records


def _scan_texts(indexes: Sequence[WindowIndex], texts: pa.Array) -> list:
    words, shingles = _shingle_texts(texts)
    positions = words.windows(_SHINGLE_WORDS)
    template_shingles = pa.array(
        [shingle for index in indexes for shingle in index.shingles], pa.uint64()
    )
    hit_positions = positions[
        pc.is_in(shingles[positions], template_shingles).to_numpy(zero_copy_only=False)
    ]
    matches = [[] for _ in range(len(texts))]
    for index in indexes:
        for window in _candidate_windows(
            index,
            words,
            hit_positions[np.isin(shingles[hit_positions], index.shingles)],
        ):
            window_shingles = shingles[window.start : window.stop]
            for template in index.retrieve(window_shingles):
                matches[words.owners[window.start]] += _verify_match(
                    template, window, window_shingles.tolist()
                )
    reports = [
        _build_report(_resolve_overlapping_matches(text_matches), words, i)
        for i, text_matches in enumerate(matches)
    ]
    return list(zip(*reports))


def scan_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    containment: float = 0.85,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Add the detected ``licenses``, their most restrictive ``category``, and the ``matches``.

    ``containment`` is the minimum fraction of a notice's shingles required for a match. Case,
    punctuation and non-ASCII characters are ignored. The false negative probability is below
    ``miss_rate``. No shuffle is needed, and duplicate rows get the same result. Texts with no
    notice, including null and empty texts, get empty arrays and a null category. Ties between
    overlapping matches are broken by licence name.
    """
    indexes = index_licenses(licenses, containment, miss_rate)
    return with_kernel_columns(
        docs, partial(_scan_texts, indexes), _RESULT_SCHEMA, text_of()
    )
