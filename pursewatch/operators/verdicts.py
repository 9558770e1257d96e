"""Use analyst review labels to evaluate, override and extend the classification rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.text import fold_case
from pursewatch.operators.categories import (
    Tier,
    filter_uncategorised,
    with_lookup_category,
)
from pursewatch.primitives.grouping import aggregate, compute_totals
from pursewatch.primitives.joins import join_sparse, measure_lookup

MIN_LABELS_FOR_RULE = 3
MIN_LABELS_FOR_KEYWORD = 5

# Keywords match as substrings, so shorter ones would produce too many false positives.
MIN_KEYWORD_LENGTH = 4


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each payment's latest review category as ``label``, ignoring null categories."""
    return aggregate(
        reviews.filter("category IS NOT NULL"),
        ["payment_id"],
        label="max_by(category, struct(reviewed_at, review_id))",
    )


def with_labels(
    payments: DataFrame, reviews: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join payments to their latest review ``label``.

    The join key is unique on both sides, so the join cannot skew. Most payments are never
    reviewed, and those are not shuffled.
    """
    labels, _ = measure_lookup(
        get_latest_labels(reviews).filter("payment_id IS NOT NULL")
    )
    labelled = join_sparse(payments, labels, ["payment_id"], how)
    return labelled.selectExpr("payment_id", "* EXCEPT (payment_id)")


def compute_classification_metrics(labelled: DataFrame) -> DataFrame:
    """Compute per-category precision, recall and F1 of ``category`` against ``label``."""
    counts = aggregate(labelled, ["label", "category"], payments="count(*)").selectExpr(
        """stack(2, label, payments, 0L, IF(label = category, payments, 0L),
                    category, 0L, payments, 0L) AS (category, labelled, predicted, correct)"""
    )
    return aggregate(
        counts,
        ["category"],
        labelled="sum(labelled)",
        predicted="sum(predicted)",
        correct="sum(correct)",
    ).selectExpr(
        "*",
        "try_divide(correct, predicted) AS precision",
        "try_divide(correct, labelled) AS recall",
        "2 * correct / (labelled + predicted) AS f1",
    )


def apply_review_overrides(classified: DataFrame, reviews: DataFrame) -> DataFrame:
    """Override ``category`` with any review label, keeping the original as ``rule_category``."""
    return with_labels(classified, reviews, "left").selectExpr(
        "* EXCEPT (category, label)",
        "coalesce(label, category) AS category",
        "category AS rule_category",
        f"""CASE WHEN label IS NOT NULL THEN 'review' WHEN tier = {Tier.NONE} THEN 'none'
                 ELSE 'rule' END AS decided_by""",
        "(label != category) IS TRUE AS overturned",
    )


def suggest_lookup_rules(
    payments: DataFrame, lookup: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Suggest new or corrected lookup rules with at least three labels and over 2/3 agreement.

    ``transactions`` and ``spend`` cover all payments that the rule would match.
    """
    keys = ["department", "expense_type"]
    with_expense_type = payments.filter("expense_type != ''")
    candidates = _get_most_common_label(
        with_labels(with_expense_type, reviews), keys
    ).filter(f"labelled >= {MIN_LABELS_FOR_RULE} AND 3 * agreeing > 2 * labelled")
    return (
        with_lookup_category(candidates, lookup, "current_category")
        .filter("category IS DISTINCT FROM current_category")
        .select(*keys, "category", "current_category", "labelled", "agreeing")
        .join(compute_totals(with_expense_type, *keys), keys)
    )


def suggest_keywords(classified: DataFrame, reviews: DataFrame) -> DataFrame:
    """Suggest keywords from the text of uncategorised payments.

    A word needs at least five labels with at least 80% agreement, counted across all payments that
    contain it. ``transactions`` and ``spend`` cover only the uncategorised payments, which the
    keyword would newly classify.
    """
    text = fold_case(F.concat_ws(" ", "description", "expense_type"))
    words = F.regexp_extract_all(text, F.lit(rf"\p{{L}}{{{MIN_KEYWORD_LENGTH},}}+"), 0)
    keyword = F.explode(F.array_distinct(words)).alias("keyword")
    labelled = with_labels(classified, reviews).select("label", keyword)
    candidates = _get_most_common_label(labelled, ["keyword"]).filter(
        f"labelled >= {MIN_LABELS_FOR_KEYWORD} AND 5 * agreeing >= 4 * labelled"
    )
    uncategorised_totals = compute_totals(
        filter_uncategorised(classified).select("amount", keyword), "keyword"
    )
    return candidates.join(uncategorised_totals, "keyword")


def _get_most_common_label(labelled: DataFrame, keys: list[str]) -> DataFrame:
    label_counts = aggregate(labelled, [*keys, "label"], votes="count(*)")
    return aggregate(
        label_counts,
        keys,
        category="max_by(label, votes)",
        labelled="sum(votes)",
        agreeing="max(votes)",
    )
