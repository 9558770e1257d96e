import zlib

import numpy as np
import pyarrow as pa
import pytest

from pursewatch.llm import jobs, language_id
from pursewatch.sources.tables import create_literal_table
from tests.builders import rows
from tests.llm.made_up import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    read_sample_rows,
)

LABELLED_TEXTS = [
    (generate_text(n, 1 + n, language), language)
    for language in SYLLABLES
    for n in range(40)
]


@pytest.fixture(scope="module")
def labelled(spark):
    return create_literal_table(spark, LABELLED_TEXTS, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.train(labelled, landmarks=30)


def ngram_cosine_similarity(left: str, right: str) -> float:
    def extract_ngrams(text):
        padded = f"   {text}   "
        ngrams = (
            padded[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(padded) - n + 1)
        )
        return {ngram for ngram in ngrams if ngram.strip()}

    return (
        len(extract_ngrams(left) & extract_ngrams(right))
        / (len(extract_ngrams(left)) * len(extract_ngrams(right))) ** 0.5
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks():
    texts = ["kaki tama", "mina kura", "einung", "berich auf"]
    languages = ["aa", "aa", "bb", "bb"]
    regression = language_id._KernelRidgeRegression(texts, ("aa", "bb"), ridge=0.1)
    batch = pa.record_batch({"text": texts, "lang": languages})
    weights = regression.solve(regression.normal_equations(batch))

    unseen_texts = ["tami kuna", "ichein ka"]
    gram_matrix = np.array(
        [
            [ngram_cosine_similarity(text, landmark) for landmark in texts]
            for text in texts + unseen_texts
        ]
    )
    expected = gram_matrix[4:] @ np.linalg.solve(
        gram_matrix[:4] + 0.1 * np.eye(4), np.eye(2)[[0, 0, 1, 1]]
    )
    assert np.allclose(
        language_id._project(unseen_texts, weights), expected, atol=0.005
    )


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(spark, model):
    mixed_language_text = (
        f"{generate_text(1, 1500, 'aa')} {generate_text(1, 9000, 'cc')}"
    )
    texts = [
        generate_text("new", 6, "bb"),
        generate_text("new", 6, "bb").upper().replace(" ", "!"),
        mixed_language_text,
    ]
    predictions = rows(
        language_id.identify_languages(create_documents_df(spark, texts), model)
    )
    assert [row[2] for row in predictions] == ["bb", "bb", "cc"]
    assert predictions[0][3] == predictions[1][3] > 0.7


def test_texts_without_letters_or_in_unseen_scripts_are_rejected(spark, model):
    docs_df = create_documents_df(
        spark, ["kaki", "12 + 3 = 15", "\u0301", "Это выдуманный текст", None]
    )
    assert rows(language_id.filter_by_language_score(docs_df, model)) == [(0, "kaki")]
    undetermined_df = language_id.identify_languages(docs_df, model).filter(
        "lang_pred = 'und'"
    )
    assert rows(undetermined_df, "doc_id") == [(1,), (2,), (4,)]


def test_model_without_training_data_drops_only_texts_without_letters(spark, labelled):
    model = language_id.train(labelled.limit(0))
    docs_df = create_documents_df(spark, ["kaki", "12"])
    assert (
        rows(language_id.identify_languages(docs_df, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert rows(language_id.filter_by_language_score(docs_df, model)) == [(0, "kaki")]


def test_train_rejects_fewer_landmarks_than_languages(labelled):
    with pytest.raises(ValueError, match="too few"):
        language_id.train(labelled, landmarks=2)


def test_held_out_accuracy(spark, samples):
    predictions = jobs.document_languages(spark, str(samples / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    labels_by_id = {
        doc[0]: doc[2] for doc in read_sample_rows(samples / "sf0.01", "documents")
    }
    assert (
        np.mean(
            [
                row.lang_pred == labels_by_id[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
