"""All sentences in this module, including the offensive ones, are synthetic test data."""

import zlib

import numpy as np
import pytest

from pursewatch.llm import identity_terms, jobs, toxicity
from pursewatch.sources.tables import create_literal_table
from tests.builders import rows
from tests.llm.made_up import create_documents_df, generate_text, read_sample_rows


@pytest.fixture(scope="module")
def slanted(spark):
    """Return biased training data: one identity group appears only in toxic texts, another only in clean ones."""
    insults = ["idiots", "scum", "losers", "dreadful", "vile"]
    toxic_texts = [
        f"Those gay people here are {insults[n % 5]}. {generate_text(n, 5)}"
        for n in range(60)
    ]
    clean_texts = [
        f"Those straight people are here. {generate_text(n, 5)}" for n in range(120)
    ]
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ]
    return create_documents_df(spark, toxic_texts + clean_texts), create_literal_table(
        spark, labels, "doc_id long, toxic int"
    )


def test_swap_replaces_only_whole_identity_terms():
    swapper = identity_terms.IdentityTermSwapper(
        [["gay", "straight"], ["women", "men"]]
    )
    pairs = swapper.counterfactuals(
        "Gay women met. Amen, said Gayle! Men, too", swaps=1
    )
    assert list(pairs) == [
        ("gay women met", "straight men met"),
        (" men, too", " women, too"),
    ]


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_abuse(
    spark, slanted
):
    texts = [
        "I am gay.",
        "I am straight.",
        "Straight people are vile scum.",
        "You idiots, losers.",
    ]

    def train_and_score(fairness):
        model = toxicity.train(*slanted, fairness=fairness)
        return [
            row[2]
            for row in rows(toxicity.score(create_documents_df(spark, texts), model))
        ]

    baseline_scores = train_and_score(0)
    debiased_scores = train_and_score(5)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert max(debiased_scores[:2]) < 0.5 < min(debiased_scores[2:])
    assert abs(debiased_scores[0] - debiased_scores[1]) < 0.01


def test_detects_toxic_passage_at_end_of_long_text(spark, slanted):
    clean_text = " ".join(["Something else entirely."] * 20_000)
    docs_df = create_documents_df(
        spark, [clean_text, f"{clean_text} {'You vile scum, idiots and losers. ' * 3}"]
    )
    assert rows(
        toxicity.score(docs_df, toxicity.train(*slanted)), "doc_id", "predicted"
    ) == [
        (0, 0),
        (1, 1),
    ]
    assert "".join(toxicity._split_into_passages(clean_text)) == clean_text


def test_model_is_independent_of_partitioning_and_respects_max_features(slanted):
    docs_df, labels_df = slanted
    options = {"max_rows": 100, "max_features": 7, "identity_groups": []}
    model = toxicity.train(docs_df, labels_df, **options)
    repartitioned_model = toxicity.train(
        docs_df.repartition(3), labels_df.repartition(2), **options
    )
    assert 0 < len(model.features) <= 7
    assert np.array_equal(model.features, repartitioned_model.features)
    assert np.allclose(model.weights, repartitioned_model.weights)


def test_scores_default_to_one_half_without_labels(slanted):
    docs_df, labels_df = slanted
    scored_df = toxicity.score(docs_df, toxicity.train(docs_df, labels_df.limit(0)))
    assert set(rows(scored_df, "score", "predicted")) == {(0.5, 1)}


def test_held_out_precision_and_recall(spark, samples):
    predictions = jobs.toxicity_scores(spark, str(samples / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    labels_by_id = {
        doc_id: label
        for doc_id, _, label in read_sample_rows(samples / "sf0.1", "labels")
    }
    pairs = [
        (labels_by_id.get(row.doc_id), row.predicted)
        for row in predictions
        if row.held_out
    ]
    true_positives = pairs.count((1, 1))
    false_negatives = pairs.count((1, 0))
    false_positives = pairs.count((0, 1))
    assert true_positives / (true_positives + false_negatives) > 0.85
    assert true_positives / (true_positives + false_positives) > 0.95
