"""Toxicity scoring for deobfuscated text.

Cues are words and stems that occur mostly in toxic examples, each with a weight of evidence. A stem
is counted once per distinct word that has it, so variants of an insult are learned from a few
examples. The score comes from a logistic regression on a text's total evidence and evidence
density. The regression is fitted on leave-one-out counts, so it learns how well cues generalize. A
term found in many toxic examples and no clean ones is treated as always toxic: it sets a minimum
score regardless of text length. Exact and near duplicates are merged into one example, so
duplicating a toxic text does not turn its ordinary words into cues.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.batches import with_kernel_columns
from fleetlens.llm.corpus import text_of
from fleetlens.llm.deobfuscation import (
    fit_character_model,
    deobfuscate,
    deobfuscate_documents,
)
from fleetlens.llm.near_duplicates import near_duplicate_classes
from fleetlens.llm.words import Words
from fleetlens.session import materialize

_STEM_LETTERS = 5
# Priors: the odds that a term is a cue, and the fraction of texts containing a cue that are toxic.
_CUE_ODDS = 1e-3
_CUE_PRECISION = 0.9
# Cap the term count used for density so padding with benign words cannot hide an insult.
_MAX_DILUTING_TERMS = 1000
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, per-cue weights and score floors, and logistic regression coefficients."""

    characters: np.ndarray
    cues: dict[str, float]
    floors: np.ndarray
    curve: np.ndarray


def _extract_terms(restored: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's distinct words and stems of longer words as (bounds, codes, dictionary)."""
    words = Words(restored)
    codes, distinct = words.encode()
    stems = pc.utf8_replace_slice(distinct, _STEM_LETTERS, 2**31 - 1, "*")
    pairs = np.sort(words.owners << 32 | codes)
    pairs = pairs[arrays.run_bounds(pairs)[:-1]]
    has_stem = pc.utf8_length(distinct).to_numpy()[pairs & 0xFFFFFFFF] >= _STEM_LETTERS
    keep_mask = np.column_stack([np.ones_like(has_stem), has_stem])
    pairs = np.column_stack([pairs, pairs + len(distinct)])[keep_mask]
    bounds = np.searchsorted(pairs >> 32, np.arange(len(restored) + 1))
    return bounds, pairs & 0xFFFFFFFF, pa.concat_arrays([distinct, stems])


def _list_terms(restored: pa.Array) -> list[pa.Array]:
    bounds, codes, terms = _extract_terms(restored)
    return [arrays.to_list_array(terms.take(codes), bounds)]


def _build_features(evidence: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
    density = evidence / (1 + np.minimum(n_terms, _MAX_DILUTING_TERMS) / 100)
    return np.column_stack(
        [np.ones(len(evidence)), np.sqrt(evidence), np.sqrt(density)]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _score_texts(model: ToxicityModel, texts: pa.Array) -> list:
    bounds, codes, terms = _extract_terms(deobfuscate(texts, model.characters))
    cue_indices = pc.index_in(terms, pa.array(list(model.cues), terms.type)).fill_null(
        len(model.cues)
    )
    cue_indices = cue_indices.to_numpy()[codes]
    text_indices = arrays.parent_indices(bounds)
    is_cue = cue_indices < len(model.cues)
    cue_indices = cue_indices[is_cue]
    text_indices = text_indices[is_cue]
    evidence = np.bincount(
        text_indices, np.fromiter(model.cues.values(), float)[cue_indices], len(texts)
    )
    scores = _logistic(_build_features(evidence, np.diff(bounds)) @ model.curve)
    np.maximum.at(scores, text_indices, model.floors[cue_indices])
    return [np.round(scores, 12)]


def _merge_duplicates(duplicates: DataFrame) -> DataFrame:
    """Merge texts by duplicate class and label, keeping the min id and each term's max count."""
    group_cols = ["class_id", "toxic"]
    min_id = F.min("doc_id").alias("doc_id")
    terms = duplicates.select(
        *group_cols, "doc_id", F.explode_outer("terms").alias("term")
    )
    counts = terms.groupBy(*terms.columns).count()
    max_counts = counts.groupBy(*group_cols, "term").agg(
        min_id, F.max("count").cast("int").alias("count")
    )
    merged_terms = F.array_compact(
        F.flatten(F.collect_list(F.array_repeat("term", F.col("count"))))
    )
    return (
        max_counts.groupBy(*group_cols)
        .agg(min_id, merged_terms.alias("terms"))
        .drop("class_id")
    )


def _build_training_examples(
    labelled: DataFrame, character_model: np.ndarray
) -> DataFrame:
    """Return ``doc_id``, ``toxic`` and ``terms``, merging near duplicates that share a label.

    Texts are compared after deobfuscation, so an obfuscated copy is not counted as a new example.
    """
    restored = deobfuscate_documents(labelled, character_model)
    texts = materialize(
        restored.groupBy("doc_id", "toxic").agg(F.max("restored").alias("text"))
    )
    clustered = texts.join(
        F.broadcast(materialize(near_duplicate_classes(texts))), "doc_id"
    )
    singletons, duplicates = (
        with_kernel_columns(
            clustered.where(condition),
            _list_terms,
            "terms array<string>",
            F.col("text"),
        )
        for condition in (F.col("class_size") == 1, F.col("class_size") > 1)
    )
    return materialize(
        singletons.select("doc_id", "toxic", "terms").unionByName(
            _merge_duplicates(duplicates)
        )
    )


def _candidate_cues(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return counts for terms that occur in two or more toxic examples and skew toxic."""
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_id = F.when(toxic == 1, F.col("doc_id"))
    counts = (
        examples.select("doc_id", "toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            (F.min(toxic_id) < F.max(toxic_id)).alias("recurs"),
            F.sum(toxic).alias("toxic"),
            F.sum(1 - toxic).alias("clean"),
        )
    )
    skews_toxic = toxic * (1 - base_rate) > clean * (1 + base_rate)
    return materialize(counts.where(F.col("recurs") & skews_toxic))


def _weighted_log_odds(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each term's toxicity log odds (clipped at 0) times the posterior that it is a cue."""
    cue_log_odds = (
        np.log(_CUE_ODDS)
        + n_toxic * np.log(_CUE_PRECISION / base_rate)
        + n_clean * np.log((1 - _CUE_PRECISION) / (1 - base_rate))
    )
    return _logistic(cue_log_odds) * np.maximum(
        np.log((n_toxic + 1) / (n_clean + 1)), 0
    )


def _score_floor(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
    """Return the posterior probability that a term is always toxic rather than an ordinary cue."""
    return _logistic(np.log(_CUE_ODDS) - n_toxic * np.log(_CUE_PRECISION)) * (
        n_clean == 0
    )


def _leave_one_out_features(
    examples: DataFrame, cues: DataFrame, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels, excluding each example's own counts from its cue weights."""
    terms = examples.select("doc_id", F.explode("terms").alias("term"))
    grouped_matches = terms.join(F.broadcast(cues), "term").groupBy(
        "doc_id", "term", "toxic", "clean"
    )
    matches = (
        grouped_matches.count()
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("term", "ascending")])
    )
    table = examples.select(
        "doc_id", "toxic", F.size("terms").alias("n_terms")
    ).toArrow()
    table = table.sort_by("doc_id")
    labels = table["toxic"].to_numpy()
    term_counts = matches["count"].to_numpy()
    example_indices = pc.index_in(matches["doc_id"], table["doc_id"]).to_numpy()
    n_toxic = matches["toxic"].to_numpy() - term_counts * labels[example_indices]
    n_clean = matches["clean"].to_numpy() - term_counts * (1 - labels[example_indices])
    evidence = np.bincount(
        example_indices,
        term_counts * _weighted_log_odds(n_toxic, n_clean, base_rate),
        len(table),
    )
    return _build_features(evidence, table["n_terms"].to_numpy()), labels


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit ridge logistic regression with Newton's method, shrinking towards the base rate."""
    coefs = prior_coefs = np.array([np.log(base_rate / (1 - base_rate)), 0, 0])
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (labels - probs) - _RIDGE_PENALTY * (
            coefs - prior_coefs
        )
        neg_hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(prior_coefs))
        step = np.linalg.solve(neg_hessian, gradient)
        coefs = coefs + step / max(1, np.abs(step).max())
    return coefs


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit the character model on all of ``docs`` and the cues on a sample of labelled documents.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. Rows with a null in either are dropped,
    and ids with conflicting labels count as toxic. The sample is the ``max_examples`` ids with the
    lowest hashes, one text per id, which bounds the data broadcast and collected. If there are no
    toxic examples, the model has no cues.
    """
    character_model = fit_character_model(docs)
    sample = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = _build_training_examples(labelled, character_model)
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (n_toxic + 1) / (n_examples + 10)
    candidates = _candidate_cues(examples, base_rate)
    cues = candidates.toArrow().sort_by("term")
    counts = cues["toxic"].to_numpy(), cues["clean"].to_numpy()
    cue_weights = dict(
        zip(cues["term"].to_pylist(), _weighted_log_odds(*counts, base_rate).tolist())
    )
    coefs = _fit_logistic_regression(
        *_leave_one_out_features(examples, candidates, base_rate), base_rate
    )
    return ToxicityModel(character_model, cue_weights, _score_floor(*counts), coefs)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Each text is scored in full and independently, without a shuffle, so duplicate rows get the same
    score. All texts without cues, including null and empty ones, get the same low baseline score.
    """
    scored = with_kernel_columns(
        docs, partial(_score_texts, model), "score double", text_of()
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
