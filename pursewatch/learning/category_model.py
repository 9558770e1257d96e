"""Naive Bayes payment classifier trained on analyst-reviewed labels.

The model is a DataFrame of ``feature``, ``label`` and ``weight``. Training is a count aggregation
and scoring is a join, so neither the vocabulary nor the supplier list has to fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import (
    get_broadcast_threshold,
    join_null_safe,
    join_lookup,
    measure_lookup,
)
from pursewatch.primitives.ranking import rank_all
from pursewatch.primitives.sizing import repartition_by_keys
from pursewatch.primitives.storage import materialise, read_table
from pursewatch.schemas import UNCATEGORISED

# Pseudo-count added to each feature, distributed across labels according to their priors.
SMOOTHING = 4

# Weights are fixed-point integers (millionths), so sums do not depend on summation order.
_WEIGHT_SCALE = 1_000_000
_BIAS_FEATURE = "*"

# Broadcast size budget for one feature, including the weights for all its labels.
_FEATURE_BYTES = 1024


def train(labelled: DataFrame) -> DataFrame:
    """Train on payments with a ``label``, using their description, expense type and supplier."""
    counts = aggregate(
        _extract_features(labelled, "label"), ["feature", "label"], seen="count(*)"
    )
    return _compute_weights(counts, [])


def load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a saved model table to score new data without retraining."""
    return read_table(spark, folder, "feature string, label string, weight bigint")


def predict(
    payments: DataFrame, model: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Predict the most likely ``category`` for each payment, with its ``confidence``.

    An empty model predicts 'Uncategorised' with confidence 0. If the table holds several models,
    ``per`` lists the join keys that select the model for each payment.
    """
    features = _extract_features(
        repartition_by_keys(payments, "payment_id"), "payment_id", *per
    )
    label_scores = aggregate(
        _join_weights(features, model, [*per, "feature"]),
        ["payment_id", "label"],
        score=f"sum(weight) / {_WEIGHT_SCALE}",
        features="count(weight)",
    )
    # A payment's words are highly correlated, so use temperature scaling to avoid overconfidence.
    softmax_denominator = "aggregate(scores, 0D, (total, score) -> total + exp((score - best) / temperature))"
    return aggregate(
        label_scores,
        ["payment_id"],
        category="min(IF(label IS NULL, NULL, struct(-score, label))).label",
        best="max(score)",
        scores="sort_array(collect_list(score))",
        temperature="sqrt(max(features))",
    ).selectExpr(
        "payment_id",
        f"coalesce(category, '{UNCATEGORISED}') AS category",
        f"IF(category IS NULL, 0D, 1 / {softmax_denominator}) AS confidence",
    )


def cross_validate(labelled: DataFrame, num_folds: int = 5) -> DataFrame:
    """Add each payment's ``fold`` and its out-of-fold prediction, ``predicted``.

    Suppliers are assigned to folds round-robin, largest first, so every prediction is for an unseen
    supplier. Counts for all folds are computed in one pass, and each model excludes its own fold.
    Each model omits features that do not occur in its fold, such as the other folds' suppliers.
    """
    labelled = materialise(labelled.fillna("", ["supplier"]))
    suppliers = aggregate(labelled, ["supplier"], payments="count(*)")
    ranked = rank_all(
        suppliers, [F.desc("payments"), F.xxhash64("supplier"), "supplier"]
    )
    supplier_folds = ranked.selectExpr(
        "supplier", f"int((rank - 1) % {num_folds}) AS fold"
    )
    with_folds = materialise(join_lookup(labelled, supplier_folds, ["supplier"]))
    fold_aggs = {f"in_{fold}": f"count_if(fold = {fold})" for fold in range(num_folds)}
    out_of_fold_counts = ", ".join(
        f"IF(max({column}) OVER (PARTITION BY feature) > 0, in_all - {column}, 0)"
        for column in fold_aggs
    )
    features = _extract_features(with_folds, "label", "fold")
    counts = (
        aggregate(features, ["feature", "label"], in_all="count(*)", **fold_aggs)
        .selectExpr("feature", "label", f"array({out_of_fold_counts}) AS counts")
        .selectExpr("feature", "label", "posexplode(counts) AS (fold, seen)")
        .filter("seen > 0")
    )
    predictions = predict(with_folds, _compute_weights(counts, ["fold"]), per=["fold"])
    return with_folds.join(
        predictions.selectExpr("payment_id", "category AS predicted"), "payment_id"
    )


def _extract_features(payments: DataFrame, *kept: str) -> DataFrame:
    """Return one row per payment and distinct feature, excluding numbers (mostly invoice codes)."""

    def casefold_sql(*columns: str) -> str:
        return f"lower(upper(concat_ws(' ', {', '.join(columns)})))"

    def tokenize_sql(text: str) -> str:
        return rf"array_distinct(regexp_extract_all({text}, r'\p{{L}}{{2,}}+', 0))"

    features = f"""concat(
        array('{_BIAS_FEATURE}', 'supplier=' || {casefold_sql("supplier")}),
        {tokenize_sql(casefold_sql("description", "expense_type"))},
        transform({tokenize_sql(casefold_sql("supplier"))}, word -> 'supplier:' || word))"""
    return payments.selectExpr(*kept, f"explode({features}) AS feature")


def _join_weights(features: DataFrame, model: DataFrame, key: list[str]) -> DataFrame:
    """Left join each feature to its ``label`` and ``weight`` rows in the model.

    Common features produce most of the output, so they are broadcast even when the full model is
    too large, and only rare features are shuffled. In that case, each rare feature keeps the null
    row from the left join in addition to its weights.
    """
    model, can_broadcast = measure_lookup(model)
    if can_broadcast:
        return join_null_safe(features, F.broadcast(model), key, "left")
    ranked_features = aggregate(model, key, weight="sum(weight)").orderBy(
        F.col("feature") != _BIAS_FEATURE, F.desc("weight"), *key
    )
    max_broadcast_features = get_broadcast_threshold(model) // _FEATURE_BYTES
    common_keys = materialise(ranked_features.limit(max_broadcast_features).select(key))

    def join_common(df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(df, F.broadcast(common_keys), key, how)

    rare = join_lookup(
        materialise(join_common(features, "left_anti")),
        join_common(model, "left_anti"),
        key,
    )
    return join_lookup(
        features, join_common(model, "left_semi"), key, "left"
    ).unionByName(rare)


def _compute_weights(counts: DataFrame, per: list[str]) -> DataFrame:
    """Convert counts to log-odds weights, scaled so that unseen feature-label pairs need no row."""
    counts = materialise(counts)
    feature_window = f"OVER (PARTITION BY {', '.join([*per, 'feature'])})"
    priors = counts.filter(f"feature = '{_BIAS_FEATURE}'").selectExpr(
        *per, "label", f"seen / sum(seen) {feature_window} AS prior"
    )
    log_odds = (
        f"IF(feature = '{_BIAS_FEATURE}', ln(prior), log1p(seen / prior / {SMOOTHING}))"
    )
    return join_lookup(counts, priors, [*per, "label"]).selectExpr(
        *per, "feature", "label", f"bigint({log_odds} * {_WEIGHT_SCALE}) AS weight"
    )
