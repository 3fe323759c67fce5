"""Tests for the language and quality classifiers on synthetic languages and low-quality text."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from shelfpulse.llm.language import fit_language_model
from shelfpulse.llm.quality import FourierFeatures, fit_quality, isotonic
from shelfpulse.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    collect_sorted_tuples,
)

EXAMPLES_SCHEMA = "lang string, text string"
LABELS_SCHEMA = "doc_id long, quality int"


def evaluate_column(spark, column, texts: list[str | None]) -> dict:
    return dict(
        collect_sorted_tuples(
            documents(spark, [(None, text) for text in texts]).select("text", column)
        )
    )


def test_language_model_backs_off_from_words_to_shorter_ngrams(small):
    examples = [
        ("aa", "kalo kalo kalo mine"),
        ("bb", "Mine, MINE! kalos kalos"),
        ("bb", "123"),
    ]
    examples += [(None, "kalo"), ("cc", None)]
    model = fit_language_model(documents(small, examples, EXAMPLES_SCHEMA))
    texts = [
        "kalo",
        "mine",
        "(mine-mine) 1 mine,mine",
        "xkalos",
        "s",
        "щ",
        "kalo " * 10**5,
    ]
    predictions = evaluate_column(
        small, model.identify(), [*texts, *EDGE_CASE_TEXTS, "\u0301", "mi" * 10**5]
    )
    assert [predictions["kalo"], predictions[texts[-1]]] == [
        {"lang": "aa", "score": approx(1)}
    ] * 2
    assert predictions["mine"] == {"lang": "bb", "score": approx(2 / 3)}
    assert predictions[texts[2]] == {"lang": "bb", "score": approx(4 / 5)}
    assert predictions["xkalos"]["lang"] == predictions["s"]["lang"] == "bb"
    assert predictions["щ"] == {"lang": "aa", "score": 0.5}
    for text, prediction in predictions.items():
        assert (prediction == {"lang": "und", "score": 0}) != any(
            map(str.isalpha, text or "")
        )


def test_language_model_with_limited_features_classifies_unseen_texts(small):
    generators = {
        "aa": TextGenerator(1),
        "bb": TextGenerator(2, "ka lo mu ri an tas vo é"),
        "cc": TextGenerator(3, "да не ка"),
    }
    examples = [
        (lang, generator.text(300))
        for lang, generator in generators.items()
        for _ in range(3)
    ]
    model = fit_language_model(
        documents(small, examples, EXAMPLES_SCHEMA), max_features=300
    )
    held_out = {
        generator.text(12): lang
        for lang, generator in generators.items()
        for _ in range(20)
    }
    predictions = evaluate_column(small, model.identify()["lang"], list(held_out))
    assert sum(map(len, model.known)) <= 300 and predictions == held_out


def test_language_is_undetermined_without_training_examples(small):
    model = fit_language_model(documents(small, [], EXAMPLES_SCHEMA))
    assert evaluate_column(small, model.identify()["lang"], ["word"]) == {"word": "und"}


def test_quality_model_rejects_over_spaced_and_unspaced_text(small):
    def make_labelled_texts(
        generator: TextGenerator, count: int
    ) -> list[tuple[str, int]]:
        texts = [
            generator.text(generator.random.randint(30, 300)) for _ in range(count)
        ]
        over_spaced = [" ".join(text.replace(" ", "")) for text in texts]
        unspaced = [text.replace(" k", "@").replace(" ", "") for text in texts]
        return [(text, 1) for text in texts] + [
            (text, 0) for text in over_spaced + unspaced
        ]

    texts, labels = zip(*make_labelled_texts(TextGenerator(5), 60))
    docs_df = documents(
        small, [*enumerate(texts), (0, texts[0]), (None, "x"), (900, None)]
    )
    label_rows = [*enumerate(labels), (0, 1), (1, None), (None, 0), (900, 0), (901, 1)]
    model = fit_quality(docs_df, documents(small, label_rows, LABELS_SCHEMA))
    held_out = dict(make_labelled_texts(TextGenerator(6), 20))
    scores = evaluate_column(
        small, model.score(), [*held_out, *EDGE_CASE_TEXTS, "long " * 10**6]
    )
    assert {text: int(scores[text] >= 0.5) for text in held_out} == held_out
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""] == scores[" \n\t "] == 0


def test_quality_model_without_labels_accepts_non_blank_text(small):
    model = fit_quality(
        documents(small, [(1, "word")]), documents(small, [], LABELS_SCHEMA)
    )
    assert evaluate_column(small, model.score(), ["word", ""]) == {"word": 0.5, "": 0}


def test_computes_statistics_for_short_text():
    _, row = text_statistics(pa.array(["", "Né né né 42!"]))
    expected = {
        "capitals": 1 / 12,
        "digits": 2 / 12,
        "distinct_words": 0.5,
        "stuttered_words": 0.5,
    }
    assert {name: row[STATISTICS.index(name)] for name in expected} == approx(expected)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=0)(
        points
    )
    squared_distances = np.square(points[:, None] - points).sum(axis=2)
    assert features @ features.T == approx(np.exp(-squared_distances / 8), abs=0.03)


@pytest.mark.parametrize(
    "values, weights, expected",
    [
        ([0, 1, 0, 1], [1, 1, 3, 1], [0, 0.25, 0.25, 1]),
        ([2, 3, 0], [1, 1, 3], [1, 1, 1]),
    ],
)
def test_isotonic_regression_pools_adjacent_violators(values, weights, expected):
    assert isotonic(np.array(values), np.array(weights)) == approx(expected)
