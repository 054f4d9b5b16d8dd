"""Text deobfuscation using a noisy channel model.

The channel substitutes look-alike characters ("1d10t"), inserts separators ("i d i o t") and
repeats letters ("idiooot"). The candidates for each character of a word form a lattice, and Viterbi
decoding finds the most likely path under a character 4-gram model combined with the channel model.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.batches import with_kernel_columns, flat_map_kernel
from fleetlens.llm.corpus import text_of
from fleetlens.llm.words import Words

# Candidate letters for each leetspeak character.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}
PUNCTUATION = ".,;:?\"')[]{}"

# Channel edit costs, as negative log probabilities (natural log).
_LOOK_ALIKE_COST = 1.0
_LOOK_ALIKE_AT_END_COST = 8.0
_DIGIT_AS_BREAK_COST = 12.0
_INNER_BREAK_COST = 4.0
_SEPARATOR_COST = 1.5
_DOUBLED_COST = 6.0
_STRETCHED_COST = 0.2

# Model alphabet: the word break, a to z, and five buckets for all other letters.
_BREAK, _SYMBOLS, _ORDER = 0, 32, 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
# Candidate indices: keep the character, skip it, or substitute one of its look-alike letters.
_LITERAL, _SKIP, _FIRST_LETTER = 0, 1, 2
_MAX_CANDIDATES = _FIRST_LETTER + max(map(len, LOOK_ALIKES.values()))
_END = ord("\n")
_MAX_LATTICE_LENGTH = 256
_MIN_SPACED_CHARS = 3


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    all_code_points = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32)
    symbol_ids = np.where(
        all_code_points < 128, all_code_points % 32, 27 + all_code_points % 5
    )
    return (symbol_ids * np.strings.isalpha(all_code_points.view("U1"))).astype(
        np.uint8
    )[code_points]


def _count_ngrams(texts: pa.Array) -> list[np.ndarray]:
    word_ids, vocab = Words(texts).encode()
    normalized = pc.utf8_trim(pc.utf8_lower(vocab), PUNCTUATION + "(!")
    is_alpha = pc.utf8_is_alpha(normalized).to_numpy(zero_copy_only=False)
    code_points, bounds = arrays.to_code_points(normalized.filter(is_alpha), _END)
    symbols = _to_symbols(code_points).astype(np.int64)
    segment_ids = arrays.parent_indices(bounds)
    pos_in_word = np.arange(len(code_points)) - bounds[segment_ids]
    ngrams = sum(
        np.roll(symbols, lag) * (pos_in_word >= lag) * _SYMBOLS**lag
        for lag in range(_ORDER)
    )
    counts = np.bincount(ngrams, np.bincount(word_ids)[is_alpha][segment_ids])
    return [np.flatnonzero(counts), counts[counts > 0].astype(np.int64)]


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on the unobfuscated words of all documents.

    Uses Witten-Bell interpolation. Returns the negative log probability of each symbol given the
    previous three, as a table of 32**4 entries regardless of corpus size.
    """
    ngrams_df = flat_map_kernel(docs, _count_ngrams, "gram int, count long", text_of())
    ngram_totals = (
        ngrams_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[ngram_totals["gram"].to_numpy()] = ngram_totals["count"].to_numpy()
    probs = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    for context_length in range(_ORDER):
        order_counts = counts.reshape(-1, _SYMBOLS**context_length, _SYMBOLS).sum(
            axis=0
        )
        num_successors = np.maximum((order_counts > 0).sum(axis=1, keepdims=True), 1)
        backoff_probs = np.tile(probs, (len(order_counts) // len(probs), 1))
        probs = (order_counts + num_successors * backoff_probs) / (
            order_counts.sum(axis=1, keepdims=True) + num_successors
        )
    return -np.log(probs).astype(np.float32)


def _build_lattice(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidate code points and channel costs (infinite if invalid)."""
    lookup = np.zeros((129, _MAX_CANDIDATES), np.uint32)
    for char, letters in LOOK_ALIKES.items():
        lookup[ord(char), _FIRST_LETTER:][: len(letters)] = list(map(ord, letters))
    candidates = lookup[np.minimum(code_points, 128)]
    is_letter = _to_symbols(code_points) != _BREAK
    is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
    is_special = ~is_letter & ~is_digit & (code_points != _END)
    special_bounds = arrays.run_bounds(is_special)
    is_leading, is_trailing = (
        np.repeat(
            code_points[neighbours % len(code_points)] == _END, np.diff(special_bounds)
        )
        & is_special
        for neighbours in (special_bounds[:-1] - 1, special_bounds[1:])
    )
    is_inner = is_special & ~is_leading & ~is_trailing
    run_lengths = np.diff(arrays.run_bounds(code_points))
    repeat_cost = np.repeat(
        np.where(run_lengths > 2, _STRETCHED_COST, _DOUBLED_COST), run_lengths
    )
    is_repeat = (code_points == np.roll(code_points, 1)) & (code_points != _END)

    substitution_cost = np.where(
        is_trailing, _LOOK_ALIKE_AT_END_COST, _LOOK_ALIKE_COST
    ).astype(np.float32)
    costs = np.where(candidates > 0, substitution_cost[:, None], np.float32(np.inf))
    is_look_alike = is_digit | (is_inner & (candidates[:, _FIRST_LETTER] > 0))
    costs[:, _LITERAL] = np.select(
        [is_look_alike, is_inner], [_DIGIT_AS_BREAK_COST, _INNER_BREAK_COST]
    )
    costs[:, _SKIP] = np.select(
        [is_repeat, is_inner & is_look_alike, is_inner],
        [repeat_cost, _DOUBLED_COST, _SEPARATOR_COST],
        np.inf,
    )
    candidates[:, _LITERAL] = code_points
    return candidates, costs


def viterbi(
    symbols: np.ndarray, costs: np.ndarray, is_end: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return each character's candidate index on the minimum-cost path, for a batch of lattices.

    A state is a lattice position plus the last three symbols. Every lattice must end with a word
    break, which resets that context and leaves a single best path.
    """
    pos = np.flatnonzero(np.roll(is_end, 1))
    context = np.zeros(len(pos), np.int64)
    path_cost = np.zeros(len(pos))
    backpointers = []
    active = np.arange(len(pos))
    while len(active):
        state_idx, candidate_idx = np.nonzero(np.isfinite(costs[pos]))
        parent, pos = active[state_idx], pos[state_idx]
        prev_context = context[parent]
        symbol = symbols[pos, candidate_idx]
        is_epsilon = (candidate_idx == _SKIP) | (
            (symbol == _BREAK) & (prev_context == 0)
        )
        total_cost = (
            path_cost[parent]
            + costs[pos, candidate_idx]
            + np.where(is_epsilon, 0, model[prev_context, symbol])
        )
        shifted_context = (
            (prev_context * _SYMBOLS + symbol) % _NUM_CONTEXTS * (symbol != _BREAK)
        )
        next_context = np.where(is_epsilon, prev_context, shifted_context)
        state = pos * _NUM_CONTEXTS + next_context
        order = np.lexsort((total_cost, state))
        best = order[arrays.run_bounds(state[order])[:-1]]
        pos = pos[best]
        context = next_context[best]
        path_cost = total_cost[best]
        backpointers.append((parent[best], pos, candidate_idx[best]))
        active = np.flatnonzero(~is_end[pos])
        pos = pos[active] + 1
    best_path = np.zeros(len(is_end), np.int64)
    cursor = active
    for parent, pos, candidate_idx in reversed(backpointers):
        cursor = np.concatenate([cursor, np.flatnonzero(is_end[pos])])
        best_path[pos[cursor]] = candidate_idx[cursor]
        cursor = parent[cursor]
    return best_path


def _decode(code_points: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Decode whole words to one code point per position (0 if skipped), chunking long words."""
    bounds = np.append(0, np.flatnonzero(code_points == _END) + 1)
    pos_in_word = np.arange(len(code_points)) - bounds[arrays.parent_indices(bounds)]
    split_indices = np.flatnonzero(
        (pos_in_word > 0) & (pos_in_word % _MAX_LATTICE_LENGTH == 0)
    )
    chunked = np.insert(code_points, split_indices, _END)
    ends = np.flatnonzero(chunked == _END) + 1
    decoded = []
    for batch in np.split(chunked, ends[:-1][np.diff(ends // 2**15) > 0]):
        candidates, costs = _build_lattice(batch)
        best_path = viterbi(_to_symbols(candidates), costs, batch == _END, model)
        decoded.append(candidates[np.arange(len(batch)), best_path])
    return np.delete(
        np.concatenate(decoded), split_indices + np.arange(len(split_indices))
    )


def _deobfuscate_words(words: pa.Array, model: np.ndarray) -> pa.Array:
    """Deobfuscate each word into runs of lowercase letters, each followed by a space."""
    code_points, bounds = arrays.to_code_points(
        pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION), _END
    )
    is_letter = _to_symbols(code_points) != _BREAK
    is_ambiguous = (~is_letter | (code_points == np.roll(code_points, 1))) & (
        code_points != _END
    )
    needs_decoding = (arrays.segment_sums(is_ambiguous, bounds) > 0) & (
        arrays.segment_sums(is_letter, bounds) > 0
    )
    decode_mask = np.repeat(needs_decoding, np.diff(bounds))
    if decode_mask.any():
        code_points[decode_mask] = _decode(code_points[decode_mask], model)
    emitted_indices = np.flatnonzero(code_points)
    is_letter = _to_symbols(code_points[emitted_indices]) != _BREAK
    output_mask = is_letter | np.roll(is_letter, 1)
    data, sizes = arrays.encode_utf8(
        np.where(is_letter, code_points[emitted_indices], ord(" "))[output_mask]
    )
    return arrays.from_bytes(
        data,
        arrays.lengths_to_bounds(sizes)[
            np.searchsorted(emitted_indices[output_mask], bounds)
        ],
    )


def deobfuscate(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Return the most likely deobfuscated form of each text as space-separated lowercase words.

    Three or more consecutive single-character words are decoded as one lattice. Each distinct word
    is decoded only once.
    """
    words = Words(texts)
    word_ids, vocab = words.encode()
    is_single_char = pc.utf8_length(pc.utf8_trim(vocab, PUNCTUATION)).to_numpy() <= 1
    starts, lengths = arrays.consecutive_runs(
        np.flatnonzero(is_single_char[word_ids]), words.owners
    )
    starts = starts[lengths >= _MIN_SPACED_CHARS]
    lengths = lengths[lengths >= _MIN_SPACED_CHARS]
    run_indices = arrays.concat_ranges(starts, lengths)
    space, empty = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    runs = pc.binary_join(
        arrays.to_list_array(
            vocab.take(word_ids[run_indices]), arrays.lengths_to_bounds(lengths)
        ),
        space,
    )
    word_ids[run_indices] = len(vocab) + len(runs)
    word_ids[starts] = len(vocab) + np.arange(len(runs))
    restored = _deobfuscate_words(
        pa.concat_arrays([vocab, runs, pa.array([empty])]), model
    )
    joined = pc.binary_join(
        arrays.to_list_array(restored.take(word_ids), words.bounds), empty
    )
    return pc.ascii_rtrim(joined, " ")


def deobfuscate_documents(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add the deobfuscated text as ``restored``; empty if the input is null or has no letters."""
    return with_kernel_columns(
        docs, lambda texts: [deobfuscate(texts, model)], "restored string", text_of()
    )
