"""Test deobfuscation and toxicity scoring. The obfuscated insults are synthetic test data."""

from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import queries
from fleetlens.llm.deobfuscation import deobfuscate, deobfuscate_documents, viterbi
from fleetlens.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import (
    replace_random_words,
    create_df,
    edge_case_rows,
    random_text,
    write_corpus,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def labelled_corpus(corpus):
    """Return the path to a 10,000-document corpus, enough for toxic examples in every language."""
    return str(Path(corpus).with_name("sf0.1"))


@pytest.fixture(scope="module")
def model(spark, labelled_corpus):
    return queries.toxicity_model(spark, labelled_corpus)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("the 1d10t", "the idiot"),
        ("the i d i o t is", "the idiot is"),
        ("S.T.U.P.I.D.", "stupid"),
        ("stuuuuupiiid!!!", "stupid"),
        ("m-0-r-0-n", "moron"),
        ("$cum and tr@sh", "scum and trash"),
        ("w0rthl3ss", "worthless"),
        ("p a t h 3 t 1 c", "pathetic"),
        ("cl*wn", "clown"),
        ("lo​ser", "loser"),
        ("moron$$$ of&&& the***", "moron of the"),
        ("The, and (with) 2024 this.", "the and with this"),
    ],
)
def test_deobfuscate_restores_plain_text(model, disguised, plain):
    assert deobfuscate(
        pa.array([disguised, "", "x"]), model.characters
    ).to_pylist() == [plain, "", "x"]


def test_spaced_letters_are_not_merged_across_rows(spark, model):
    docs_df = create_df(
        spark, [(1, "m o r"), (2, "o n"), (3, None), (4, "1 2 3 !")], parts=1
    )
    result = {
        row.doc_id: row.restored
        for row in deobfuscate_documents(docs_df, model.characters).collect()
    }
    assert result == {1: "mor", 2: "o n", 3: "", 4: ""}


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(5)
    transition_costs = rng.uniform(0, 5, (32**3, 32))
    is_end = np.arange(28) % 7 == 6
    symbols = rng.integers(0, 4, (28, 3))
    costs = rng.uniform(0, 4, (28, 3))
    symbols[is_end], costs[is_end] = 0, [0, np.inf, np.inf]

    def compute_path_cost(start, candidates):
        total, context = 0.0, 0
        for i, candidate in enumerate(candidates, start):
            total = total + costs[i, candidate]
            symbol = symbols[i, candidate]
            if candidate != 1 and (symbol or context):
                total += transition_costs[context, symbol]
                context = (context * 32 + symbol) % 32**3 if symbol else 0
        return total

    best_path = viterbi(symbols, costs, is_end, transition_costs)
    for start in range(0, 28, 7):
        min_cost = min(
            compute_path_cost(start, path) for path in product(range(3), repeat=7)
        )
        assert compute_path_cost(start, best_path[start : start + 7]) == pytest.approx(
            min_cost
        )


def test_detects_obfuscated_insult_at_end_of_long_text(spark, model):
    clean_text = random_text("clean", 20_000)
    rows = [(1, clean_text), (2, f"{clean_text} 1 d 1 0 t"), *edge_case_rows()]
    result = score_toxicity(create_df(spark, rows), model).collect()
    assert len(result) == len(rows)
    assert [row.doc_id for row in result if row.predicted] == [2]
    [baseline_score] = {row.score for row in result if not row.text}
    assert 0 < baseline_score < 0.1


@pytest.mark.parametrize(("scale", "least_f1"), [("sf0.01", 0.85), ("sf0.1", 0.9)])
def test_held_out_f1_meets_threshold(spark, corpus, scale, least_f1):
    corpus_dir = str(Path(corpus).with_name(scale))
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(corpus_dir, "labels")
    }
    scores = queries.toxicity_scores(spark, corpus_dir).collect()
    outcomes = [
        (row.predicted, labels_by_id[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels_by_id
    ]
    tp = outcomes.count((1, 1))
    assert (
        2 * tp / (2 * tp + outcomes.count((1, 0)) + outcomes.count((0, 1))) >= least_f1
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )


def test_generalizes_to_unseen_insult_variants_from_few_examples(spark):
    def make_text(n, is_toxic):
        variants = [
            f"grobnik{suffix}"
            for suffix in random_text(("ending", n), 4 * is_toxic).split()
        ]
        return " ".join([random_text(n, 40), *variants])

    train_df = create_df(spark, [(n, make_text(n, n < 3)) for n in range(100)])
    labels_df = create_df(
        spark, [(n, int(n < 3)) for n in range(100)], "doc_id long, toxic int"
    )
    test_df = create_df(spark, [(n, make_text(n, n == 100)) for n in range(100, 120)])
    result = score_toxicity(test_df, fit_toxicity(train_df, labels_df)).collect()
    assert [row.doc_id for row in result if row.predicted] == [100]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    documents = [
        (n, f"{random_text(n, 20)} {'grobnik' if n < 40 else ''}", "web")
        for n in range(200)
    ]
    held_out = spark.range(200).where("crc32(cast(id as string)) % 4 = 2").collect()
    labels = [(row.id, int(row.id < 40)) for row in held_out]
    assert not queries.toxicity_model(
        spark, write_corpus(tmp_path, documents, labels)
    ).cues


def test_fit_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, f"{random_text(n, 30)} {'grobnik' if n < 8 else ''}") for n in range(80)
    ]
    labels = [(n, int(n < 8)) for n in range(80)] + [
        (0, 0),
        (None, 1),
        (900, 0),
        (907, 0),
        (9, None),
    ]
    fitted_model = fit_toxicity(
        create_df(spark, rows + edge_case_rows()),
        create_df(spark, labels, "doc_id long, toxic int"),
    )
    assert {term for term, weight in fitted_model.cues.items() if weight > 0.5} == {
        "grobnik",
        "grobn*",
    }


def fit_model(spark, toxic_texts, clean_texts):
    texts = [*toxic_texts, *clean_texts]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    return fit_toxicity(
        create_df(spark, enumerate(texts)),
        create_df(spark, labels, "doc_id long, toxic int"),
    )


def test_all_recurring_terms_become_features_without_limit(spark):
    insults = [
        "".join(letters) for letters in product("bdfgklmnprst", "aeiou", repeat=2)
    ]
    fitted_model = fit_model(
        spark, [" ".join(insults), " ".join(insults[::-1])], ["so", "and so"]
    )
    assert set(fitted_model.cues) == set(insults)


def test_near_duplicates_count_once_per_label_with_union_of_terms(spark):
    page = random_text("page", 400)
    toxic_texts = [f"{page} grob", f"{page} snark", f"{random_text(-1, 30)} grob snark"]
    clean_texts = [page, "", *(random_text(n, 30) for n in range(40))]
    baseline_model = fit_model(spark, toxic_texts, clean_texts)
    oversampled_model = fit_model(spark, toxic_texts * 9, clean_texts * 3)
    assert (
        baseline_model.cues["grob"]
        == baseline_model.cues["snark"]
        == max(baseline_model.cues.values())
    )
    assert oversampled_model.cues == baseline_model.cues
    assert oversampled_model.curve == pytest.approx(baseline_model.curve)


def test_duplicates_of_long_toxic_text_do_not_mask_other_insults(
    spark, corpus, tmp_path
):
    documents = [
        (row["doc_id"], row["text"], "web") for row in read_parquet_rows(corpus)
    ]
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(corpus, "labels")
    }
    # Synthetic toxic document. Every other duplicate has ten words replaced.
    toxic_text = f"{random_text('rant', 4000)} idiot"
    duplicates = [
        (10**9 + n, replace_random_words(toxic_text, 10 * (n % 2), n), "web")
        for n in range(300)
    ]
    labels = [*labels_by_id.items(), *((doc_id, 1) for doc_id, _, _ in duplicates)]
    corpus_dir = write_corpus(tmp_path, documents + duplicates, labels)
    scores = queries.toxicity_scores(spark, corpus_dir).collect()
    outcomes = [
        (row.predicted, labels_by_id[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels_by_id
    ]
    tp, fn, fp = (outcomes.count(case) for case in [(1, 1), (0, 1), (1, 0)])
    assert tp / (tp + fn) >= 0.9
    assert tp / (tp + fp) >= 0.85
    assert all(row.predicted for row in scores if row.doc_id >= 10**9)
