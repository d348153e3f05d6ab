import zlib

import numpy as np
import pytest

from pixelyard.llm import queries
from pixelyard.llm.language_id import (
    LanguageModel,
    TrainingSettings,
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, read_rows

SCHEMA = "doc_id bigint, text string, lang string"
# Three synthetic languages; the last is a minority class.
ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "абвгде"}
LANGUAGES = ["aa", "bb"] * 100 + ["cc"] * 3
LABELLED = [
    (doc_id, generate_text(1 + doc_id % 40, doc_id, ALPHABETS[lang]), lang)
    for doc_id, lang in enumerate(LANGUAGES)
]
ROWS = [
    *LABELLED,
    *((*row, None) for row in EDGE_CASE_ROWS),
    (500, None, "zz"),
    (501, "1 + 2", "zz"),
]
TRAINING = TrainingSettings(max_examples=90)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, ROWS, SCHEMA), TRAINING)


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    mixed_language_text = (
        generate_text(2000, 1, ALPHABETS["aa"])[:300]
        + " "
        + generate_text(100_000, 2, ALPHABETS["bb"])
    )
    texts = [
        generate_text(30, 999, ALPHABETS["aa"]).upper(),
        mixed_language_text,
        generate_text(30, 999, ALPHABETS["cc"]),
        None,
        "",
        "12 😀!",
    ]
    predictions = identify_languages(
        documents(spark, [(None, text) for text in texts]), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "aa",
        "bb",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert all(0.5 < row.score <= 1 for row in predictions[:3]) and all(
        row.score == 0 for row in predictions[3:]
    )
    assert model.languages == ("aa", "bb", "cc")


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = train_language_model(
        documents(spark, ROWS[::-1], SCHEMA).repartition(3), TRAINING
    )
    assert (
        np.array_equal(retrained_model.weights, model.weights)
        and retrained_model.temperature == model.temperature
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    docs_df = documents(spark, ROWS, SCHEMA)
    path = f"{tmp_path}/languages.npz"
    model.save(spark, path)
    assert_rows(
        identify_languages(docs_df, LanguageModel.load(spark, path)),
        identify_languages(docs_df, model).collect(),
    )


def test_stronger_l1_penalty_increases_sparsity(spark, model):
    sparse_model = train_language_model(
        documents(spark, ROWS, SCHEMA), TrainingSettings(max_examples=90, l1=0.5)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )


def test_filter_selects_requested_languages_and_preserves_columns(spark, model):
    docs_df = documents(
        spark, [*LABELLED[-5:], (500, None, "cc"), LABELLED[-1]], SCHEMA
    )
    assert_rows(
        filter_known_languages(docs_df, model, languages=["cc"]),
        docs_df.filter("doc_id between 200 and 202").collect(),
    )


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs_df = documents(spark, [(1, "words", None), (2, "123", None)], SCHEMA)
    empty_model = train_language_model(docs_df)
    assert_rows(
        identify_languages(docs_df, empty_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert [
        row.doc_id for row in filter_known_languages(docs_df, empty_model).collect()
    ] == [1]


def test_held_out_predictions_are_accurate_and_calibrated(spark, tables):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(tables, "documents")}
    predictions = queries.predicted_languages(spark, tables).collect()
    assert_rows(
        [row[:2] for row in predictions],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in true_labels],
    )
    accuracy = np.mean(
        [
            row.lang_pred == true_labels[row.doc_id]
            for row in predictions
            if row.held_out
        ]
    )
    assert accuracy > 0.97
    assert np.mean([row.score for row in predictions if row.held_out]) == pytest.approx(
        accuracy, abs=0.03
    )
