import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm.byte_gru import (
    Weights,
    init_weights,
    predict_probabilities,
    compute_gradients,
)
from shoptrail.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    add_language_spans,
)
from shoptrail.llm.queries import language_predictions
from tests.builders import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import collect_sorted_by_id, make_documents

# Two synthetic languages that share an alphabet and differ only in letter order.
RISING, FALLING = "abcd", "dcba"
FAST_TRAINING = TrainingConfig(steps=80)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(RISING * repeats, "rising") for repeats in range(5, 40)]
    rows += [(FALLING * repeats, "falling") for repeats in range(5, 12)]
    rows += [(None, "null"), ("12 34", "digits"), (RISING, None)]
    return make_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_TRAINING)


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    weights = Weights(*(param.astype(float) for param in init_weights(3, 4, 2, rng)))
    codes = rng.integers(0, 5, (6, 4))
    labels = np.array([0, 1, 2, 1])
    mask = (np.arange(6)[:, None] < [6, 3, 1, 5]).astype(float)

    def compute_loss():
        probabilities = predict_probabilities(weights, codes, mask)[
            :, labels, np.arange(4)
        ]
        return -np.log(probabilities[mask > 0]).mean()

    for param, gradient in zip(
        weights, compute_gradients(weights, codes, mask, labels)
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            param[index] -= 1e-7


def test_prediction_uses_byte_sequence_and_full_text(spark, model):
    texts = [RISING * 9, FALLING * 9, RISING * 20_000 + FALLING * 60_000]
    rows = collect_sorted_by_id(identify_languages(make_documents(spark, texts), model))
    assert model.languages == ("falling", "rising")
    assert [row.lang_pred for row in rows] == ["rising", "falling", "falling"]
    assert [row.score for row in rows] == pytest.approx([1, 1, 0.75], abs=0.05)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = make_documents(spark, [None, "", "12 + 3 🙂", RISING * 3])
    rows = collect_sorted_by_id(identify_languages(docs, model))
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert_rows_equal(filter_by_language_score(docs, model), [(3, RISING * 3)])


def test_high_min_score_filters_out_mixed_language_text(spark, model):
    docs = make_documents(spark, [RISING * 50, RISING * 50 + FALLING * 50])
    assert_rows_equal(
        filter_by_language_score(docs, model, min_score=0.8).select("doc_id"), [(0,)]
    )


def test_language_spans_cover_full_text(spark, model):
    docs = make_documents(spark, [None, RISING * 100 + FALLING * 50, FALLING * 9])
    null_text_spans, mixed_spans, monolingual_spans = (
        row.spans for row in collect_sorted_by_id(add_language_spans(docs, model))
    )
    assert (null_text_spans, [tuple(span) for span in monolingual_spans]) == (
        [],
        [(0, 36, "falling")],
    )
    assert [span.lang for span in mixed_spans] == ["rising", "falling"]
    assert [span.end for span in mixed_spans] == [pytest.approx(400, abs=12), 600]


def test_fit_is_independent_of_partitioning_and_row_order(labelled, model):
    refit_model = fit_language_model(
        labelled.orderBy(F.desc("text")).repartition(3), FAST_TRAINING
    )
    assert all(map(np.array_equal, model.weights, refit_model.weights))


def test_fit_without_labels_returns_untrained_model(spark, labelled):
    model = fit_language_model(labelled.filter(F.col("lang").isNull()))
    docs = make_documents(spark, ["word", "1"])
    assert model == LanguageModel()
    assert_rows_equal(
        identify_languages(docs, model).drop("text"), [(0, "und", 0), (1, "und", 0)]
    )
    assert_rows_equal(filter_by_language_score(docs, model), [(0, "word")])


def test_held_out_accuracy_exceeds_threshold(spark, sample_data, sample_documents):
    rows = collect_sorted_by_id(language_predictions(spark, sample_data))
    held_out = [
        zlib.crc32(str(doc.doc_id).encode()) % 4 == 2 for doc in sample_documents
    ]
    is_correct = [
        row.lang_pred == doc.lang
        for row, doc in zip(rows, sample_documents)
        if row.held_out
    ]
    assert [row.held_out for row in rows] == held_out
    assert np.mean(is_correct) > 0.97
    assert all(0 <= row.score <= 1 for row in rows)
