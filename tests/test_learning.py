"""Tests for the ML jobs: accuracy on held-out data and absence of data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from pursewatch.learning import category_model, ceilings, forecast, segments, themes
from pursewatch.plans import modelling
from pursewatch.plans.catalogue import load_sql_definitions
from pursewatch.primitives import joins
from pursewatch.primitives.storage import materialise
from tests import awkward
from tests.builders import (
    assert_same_rows,
    create_data_dir,
    create_ledger_df,
    assign_payment_ids,
    payment,
    rows,
    run_sql,
)

ML_JOBS = [
    modelling.learned_category_fallback,
    modelling.category_model_cross_validation,
    modelling.learned_payment_ceilings,
    modelling.monthly_spend_forecast,
    modelling.supplier_segments,
    modelling.discover_spend_themes,
    modelling.language_model_category_tier,
    modelling.propagate_categories,
]


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


@pytest.mark.parametrize("job", ML_JOBS)
def test_empty_ledger_returns_no_rows(spark, tmp_path, job):
    assert job(spark, create_data_dir(tmp_path)).collect() == []


def test_jobs_handle_single_payment_ledger(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, payments=assign_payment_ids([payment()]))
    assert rows(modelling.learned_category_fallback(spark, data_dir)) == [
        (1, "Uncategorised", 0, None)
    ]
    assert rows(modelling.learned_payment_ceilings(spark, data_dir)) == [
        (1, 100, None, False)
    ]
    assert rows(modelling.supplier_segments(spark, data_dir)) == [
        ("ALPHA", 1, 100, 1, 1, 0)
    ]
    assert rows(modelling.discover_spend_themes(spark, data_dir), "typical_words") == [
        ("sundry",)
    ]
    forecasts = rows(
        modelling.monthly_spend_forecast(spark, data_dir), "kind", "forecast"
    )
    assert forecasts == 6 * [("backtest", 0)] + 6 * [("future", 100)]


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    tables = awkward.tables(seed=9)
    altered_reviews = [
        (
            review_id,
            payment_id,
            "Changed" if payment_id % 5 == 0 else category,
            reviewed_at,
        )
        for review_id, payment_id, category, reviewed_at in tables["category_reviews"]
    ]
    original_dir = create_data_dir(tmp_path / "one", **tables)
    altered_dir = create_data_dir(
        tmp_path / "other", **{**tables, "category_reviews": altered_reviews}
    )
    original_predictions, altered_predictions = (
        rows(
            modelling.learned_category_fallback(spark, data_dir).drop("held_out_label")
        )
        for data_dir in (original_dir, altered_dir)
    )
    assert original_predictions == altered_predictions != []


def test_model_outperforms_rules_on_unseen_suppliers(spark, sample):
    result = modelling.category_model_cross_validation(spark, sample).collect()
    supplier_by_payment_id = dict(
        run_sql(sample, "SELECT payment_id, ifnull(supplier, '') FROM payments")[1]
    )
    supplier_folds = {
        (supplier_by_payment_id[row.payment_id], row.fold) for row in result
    }
    assert len(supplier_folds) == len(dict(supplier_folds))
    assert {fold for _, fold in supplier_folds} == set(range(5))
    accuracy = np.mean([row.predicted == row.label for row in result])
    assert accuracy >= 0.8
    assert accuracy > np.mean([row.rule_category == row.label for row in result])


def test_fold_model_is_pruned_to_features_used_in_scoring(spark, monkeypatch):
    def spy_predict(payments, model, per, original=category_model.predict):
        models.append(model)
        return original(payments, model, per)

    models = []
    monkeypatch.setattr(category_model, "predict", spy_predict)
    texts = {"A": "kerb", "B": "kerb", "C": "cloud"}
    payments = [
        payment(supplier=name, description=text) for name, text in texts.items()
    ]
    labelled = create_ledger_df(spark, payments).selectExpr("*", "description AS label")
    result = rows(category_model.cross_validate(labelled), "supplier", "predicted")
    assert result == [("A", "kerb"), ("B", "kerb"), ("C", "kerb")]
    assert {feature for (feature,) in rows(*models, "feature")} == {
        "*",
        "kerb",
        "sundry",
    }


def test_large_model_shuffles_only_rare_features_with_same_predictions(
    spark, configure, monkeypatch
):
    def spy_join_salted(features, *args, original=joins._join_salted):
        shuffled_features.update(feature for (feature,) in rows(features, "feature"))
        return original(features, *args)

    payments = [
        payment(supplier=f"FIRM {i}", description=("kerb", "cloud")[i % 2])
        for i in range(2000)
    ]
    labelled = create_ledger_df(spark, payments).selectExpr("*", "description AS label")
    model = materialise(category_model.train(labelled))
    expected = rows(category_model.predict(labelled, model))
    shuffled_features = set()
    configure({joins.BROADCAST_SETTING: "20000"})
    monkeypatch.setattr(joins, "_join_salted", spy_join_salted)
    assert rows(category_model.predict(labelled, model)) == expected
    assert {feature.partition("=")[0] for feature in shuffled_features} == {"supplier"}


def test_cross_validation_does_not_leak_labels(spark):
    payments = create_ledger_df(spark, [payment(supplier=name) for name in "AAABBCDE"])
    labelled = payments.selectExpr("*", "supplier AS label")
    result = rows(category_model.cross_validate(labelled), "label", "predicted")
    assert len(result) == 8
    assert all(predicted in set("ABCDE") - {label} for label, predicted in result)
    single_supplier_result = category_model.cross_validate(
        labelled.filter("supplier = 'B'")
    )
    assert rows(single_supplier_result, "predicted") == 2 * [("Uncategorised",)]


def test_label_propagation_matches_numpy_reference(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, **awkward.tables(seed=10))
    from_clause = "FROM payments WHERE supplier <> '' AND expense_type <> ''"
    edges = run_sql(
        data_dir, f"SELECT department, expense_type, supplier {from_clause}"
    )[1]
    type_keys = sorted({edge[:2] for edge in edges})
    suppliers = sorted({edge[2] for edge in edges})
    edge_counts = Counter(edges)
    weights = np.array(
        [[edge_counts[(*key, name)] for name in suppliers] for key in type_keys]
    )
    rules = {rule[:2]: rule[2] for rule in awkward.LOOKUP}
    has_rule = np.array([key in rules for key in type_keys])
    expected = []
    for category in set(rules.values()):
        scores = np.array([float(rules.get(key) == category) for key in type_keys])
        for _ in range(10):
            supplier_scores = scores @ weights / weights.sum(axis=0)
            scores = np.where(
                has_rule, scores, weights @ supplier_scores / weights.sum(axis=1)
            )
        expected += [
            (*key, category, float(score))
            for key, score in zip(type_keys, scores, strict=True)
            if score > 0 and key not in rules
        ]
    assert_same_rows(
        modelling.propagate_categories(spark, data_dir).collect(), expected
    )


def test_ceilings_flag_about_five_percent_and_outperform_department_baseline(
    spark, sample
):
    def pinball_loss(amounts_and_ceilings):
        residuals = np.log(
            [amount / ceiling for amount, ceiling in amounts_and_ceilings]
        )
        return np.maximum(0.95 * residuals, -0.05 * residuals).mean()

    _, department_baseline = run_sql(
        sample,
        """SELECT amount::DOUBLE,
               quantile_disc(amount::DOUBLE, 0.95) FILTER (age >= 6) OVER (PARTITION BY department)
           FROM (SELECT *, date_diff('month', date, max(date) OVER ()) AS age FROM payments)
           WHERE amount > 0 QUALIFY age < 6""",
    )
    result = modelling.learned_payment_ceilings(spark, sample).collect()
    assert len(result) == len(department_baseline)
    assert 0.03 <= np.mean([row.flagged for row in result]) <= 0.08
    assert pinball_loss((row.amount, row.ceiling) for row in result) < pinball_loss(
        department_baseline
    )


def test_ceilings_ignore_scored_amounts_and_cover_unseen_suppliers(spark):
    history = [payment(100 + 7 * n, n, supplier="AB"[n % 2]) for n in range(40)]

    def compute_ceilings(amount):
        recent = [
            payment(amount, 400, supplier=name) for name in ("A", "A", "NEW", None)
        ]
        classified = create_ledger_df(spark, history + recent).selectExpr(
            "*", "'IT' AS category"
        )
        return [
            row[1]
            for row in rows(
                ceilings.flag_recent_payments(classified), "payment_id", "ceiling"
            )
        ]

    result = compute_ceilings(1)
    assert result == compute_ceilings(10**9)
    assert result[0] == result[1]
    assert all(300 < ceiling < 450 for ceiling in result)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, samples, scale):
    result = modelling.monthly_spend_forecast(spark, str(samples / scale)).collect()
    totals_sql = (
        "SELECT department, strftime(date, '%Y-%m'), sum(amount)::DOUBLE FROM payments"
    )
    spend = {
        row[:2]: row[2]
        for row in run_sql(samples / scale, f"{totals_sql} GROUP BY ALL")[1]
    }
    assert len(result) == 12 * len({department for department, _ in spend})
    for row in result:
        prior_year_month = f"{int(row.month[:4]) - 1}{row.month[4:]}"
        assert row.year_before == spend.get((row.department, prior_year_month), 0)
        assert row.actual == (spend.get(row[:2], 0) if row.kind == "backtest" else None)
    backtest = [row for row in result if row.kind == "backtest"]
    error = sum(abs(row.forecast - row.actual) for row in backtest)
    assert error <= 0.9 * sum(abs(row.year_before - row.actual) for row in backtest)


def test_backtest_excludes_forecast_months_from_training(spark):
    history = [payment(100 + day, day) for day in range(0, 720, 10)]
    outliers = [payment(10**6, 700), payment(-5, 700, department="Newcomer")]

    def run_backtest(payments):
        result = forecast.forecast_spend(create_ledger_df(spark, payments)).filter(
            "kind = 'backtest'"
        )
        return rows(result, "department", "month", "forecast")

    baseline = run_backtest(history)
    with_outliers = run_backtest(history + outliers)
    assert_same_rows(with_outliers[:6], baseline)
    assert [row[2] for row in with_outliers[6:]] == [0] * 6


def test_segments_converge_to_compact_clusters(spark, sample):
    result = modelling.supplier_segments(spark, sample).collect()
    _, profiles = run_sql(
        sample,
        """SELECT supplier, count(*), avg(amount), count(DISTINCT date_trunc('month', date)),
               count(DISTINCT department)
           FROM payments WHERE amount > 0 AND supplier <> '' GROUP BY supplier""",
    )
    assert_same_rows([row[:5] for row in result], profiles)
    points = np.log(
        [[row[feature] for feature in segments.FEATURE_COLUMNS] for row in result]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assignments = np.array([row.segment for row in result])
    assert set(assignments) == set(range(6))
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(6)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == assignments).mean() >= 0.95
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_themes_recover_synthetic_topics_and_cover_all_payments(spark):
    topics = {"kennel feed": 30, "tug moorings": 20, "opinion polling": 10}
    payments = [
        payment(
            expense_type=topic.upper(),
            description=f"{topic} {topic[0] * (3 + n % 3)} ref {n}",
        )
        for topic, count in topics.items()
        for n in range(count)
    ]
    payments.append(payment(expense_type=None, description="#12"))
    result = rows(
        themes.discover_themes(
            create_ledger_df(spark, payments), themes=3, typical_words=2
        )
    )
    words = defaultdict(set)
    for theme, typical_words, _, _, transactions, _ in result:
        words[theme, transactions] = set(typical_words.split(", "))
    assert words == {
        (0, 1): {""},
        (1, 30): {"kennel", "feed"},
        (2, 20): {"tug", "moorings"},
        (3, 10): {"opinion", "polling"},
    }
