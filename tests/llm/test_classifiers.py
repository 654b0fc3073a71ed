"""Tests for language identification and the quality classifier, using synthetic languages."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm.language import fit_language_model
from tabwright.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    sample_labelled_examples,
    compute_log_count_ratios,
)
from tabwright.llm.sampling import balanced_sample
from tabwright.sources.workspace import create_local_dataframe
from tests.llm.corpora import documents, make_random_text, collect_results
from tests.support import get_physical_plan, collect_tuples

ALPHABETS = {"north": "aaeeiklmnstt", "south": "aaeooilmnrsñ", "east": "аеиклмнорст"}
# Synthetic corruptions used to generate low-quality examples.
WORD_CORRUPTIONS = (
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} " * 6,
    lambda word: f"{word} |",
)


def make_examples_df(spark, rows, label_type="string"):
    return create_local_dataframe(spark, rows, f"label {label_type}, text string")


def make_language_examples(rng, n):
    return [
        (language, make_random_text(rng, rng.randint(8, 80), ALPHABETS[language]))
        for language in [*ALPHABETS] * n
    ]


def make_quality_examples(rng, n):
    texts = [make_random_text(rng, rng.randint(10, 150)) for _ in range(n)]
    return [
        (1, t) if i % 4 else (0, " ".join(map(rng.choice(WORD_CORRUPTIONS), t.split())))
        for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = make_language_examples(Random(0), 40) + [
        (None, "no label"),
        ("north", None),
        ("digits", "123"),
    ]
    return fit_language_model(
        make_examples_df(spark, rows * 2), "label", steps_per_language=60
    )


def test_predicts_language_of_held_out_texts(identifier):
    labels, texts = zip(*make_language_examples(Random(1), 100))
    predictions, scores, rejected = identifier.predict(
        pa.array(texts), min_confidence=0.5
    )
    assert identifier.languages == ("east", "north", "south")
    assert (
        np.mean(predictions == labels) > 0.99
        and scores.mean() > 0.9
        and not rejected.any()
    )


def test_confidence_on_single_words_matches_accuracy(identifier):
    labels, texts = zip(*make_language_examples(Random(2), 400))
    predictions, scores, _ = identifier.predict(
        pa.array([text.split()[0] for text in texts]), min_confidence=0.5
    )
    assert scores.mean() == pytest.approx(np.mean(predictions == labels), abs=0.08)


def test_rejects_non_alphabetic_and_unknown_script_texts_and_scores_long_texts_in_full(
    spark, identifier
):
    rng = Random(3)
    long_text = (
        make_random_text(rng, 9000, ALPHABETS["north"])
        + " "
        + make_random_text(rng, 30_000, ALPHABETS["south"])
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "12 + 3!"),
        (4, make_random_text(rng, 30, "αβγδεζ")),
        (5, long_text),
        (5, long_text),
    ]
    docs_df = documents(spark, rows, "lang_pred")
    results = collect_results(
        identifier.transform(docs_df), "lang_pred", "lang_score", "lang_rejected"
    )
    by_id = {doc_id: tuple(result) for doc_id, _, *result in results}
    assert results.total() == 6 and by_id[1] == by_id[2] == by_id[None] == (
        "und",
        0.0,
        True,
    )
    assert by_id[4][0] in ALPHABETS and by_id[4][2]
    assert by_id[5][::2] == ("south", False)
    assert identifier.transform(docs_df.limit(0)).collect() == []


def test_models_return_defaults_without_valid_training_examples(spark):
    docs_df = documents(spark, [(1, "words")])
    docs_df = fit_language_model(make_examples_df(spark, []), "label").transform(
        docs_df
    )
    docs_df = fit_quality_model(
        make_examples_df(spark, [(None, "a"), (7, "b")], "int"), "label"
    ).transform(docs_df)
    assert collect_results(
        docs_df, "lang_pred", "lang_rejected", "quality_score"
    ) == Counter([(1, "words", "und", True, 0.5)])


def test_predicts_quality_of_held_out_texts(spark):
    model = fit_quality_model(
        make_examples_df(
            spark,
            [*make_quality_examples(Random(4), 120), (1, None), (None, "x")],
            "int",
        ),
        "label",
    )
    labels, texts = zip(*make_quality_examples(Random(5), 300))
    assert np.mean((model.scores(pa.array(texts)) >= 0.5) == labels) > 0.97

    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, texts[1] * 2000),
        (5, texts[0]),
        (5, texts[0]),
    ]
    docs_df = documents(spark, rows, "quality_score")
    scores = {
        doc_id: score
        for doc_id, _, score in collect_results(
            model.transform(docs_df), "quality_score"
        )
    }
    assert (
        0 < scores[1] == scores[2] == scores[3] < 1 and scores[5] < 0.5 < scores[None]
    )
    assert model.transform(docs_df.limit(0)).collect() == []


def test_model_trained_on_single_class_always_predicts_that_class(spark):
    model = fit_quality_model(
        make_examples_df(spark, [(0, "a b"), (0, "c")], "int"), "label"
    )
    assert (model.scores(pa.array(["a b", "z", ""])) < 0.5).all()


def test_log_count_ratios_match_hand_computed_values():
    ratios = compute_log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1])],
        np.array([True, True, False]),
        1.0,
    )
    assert ratios[:3] == pytest.approx([np.log(3 / 5 * 3), np.log(2 / 5 * 3 / 2), 0])


def test_coordinate_descent_maximizes_margin():
    points = [(np.array([0]), np.array([x])) for x in (-3.0, -0.5, 0.5, 2.0)]
    weights, bias = dual_coordinate_descent(
        points, np.array([-1.0, -1, 1, 1]), 1, cost=3.0, seed=0
    )
    assert (weights[0], bias) == pytest.approx((2, 0), abs=0.05)


def test_balanced_sample_respects_limits_and_is_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "IF(id < 9, 'rare', 'common') AS label", "lpad(STRING(id), 10, 'x') AS text"
    )
    sample = balanced_sample(df, "label", "text", max_rows=200, max_bytes=1000)
    assert Counter(sample["label"].to_pylist()) == {"common": 50, "rare": 9}
    assert sample.equals(
        balanced_sample(
            df.repartition(7), "label", "text", max_rows=200, max_bytes=1000
        )
    )


def test_labels_are_sampled_before_joining_to_texts(spark):
    docs_df = spark.range(500).selectExpr(
        "id AS doc_id", "STRING(id) AS text", "-1 AS quality"
    )
    sampled_df = sample_labelled_examples(
        docs_df,
        docs_df.selectExpr("doc_id", "INT(doc_id >= 4) AS quality"),
        max_rows=20,
    )
    assert collect_tuples(sampled_df.groupBy("quality").count(), "quality") == [
        (0, 4),
        (1, 10),
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(sampled_df)
