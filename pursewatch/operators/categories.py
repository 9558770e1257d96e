"""Assign a spending category to each payment using tiered rules."""

from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.operators.keywords import with_first_match
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.storage import materialise
from pursewatch.schemas import UNCATEGORISED


class Tier(IntEnum):
    """The rule tier that assigned a payment's category."""

    LOOKUP = 0
    DESCRIPTION = 1
    EXPENSE_TYPE = 2
    NONE = 3


_SEARCHED_BY_TIER = ("description", "expense_type")


def with_lookup_category(
    df: DataFrame, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Add the ``lookup`` category for an exact department and expense type match, or null."""
    rules = lookup.selectExpr("department", "expense_type", f"category AS {output_col}")
    return join_lookup(df, rules, ["department", "expense_type"], "left")


def classify(
    payments: DataFrame,
    lookup: DataFrame | None,
    keywords: DataFrame,
    whole_words: bool = False,
) -> DataFrame:
    """Set ``category`` and ``tier`` from the first matching tier, preserving all rows.

    The tiers are the exact ``lookup`` (pass None to skip it), keywords in the description, and
    keywords in the expense type. Unmatched payments are 'Uncategorised'. Payments are not
    shuffled, and a text column is searched only if no earlier tier matched.
    """
    payments = payments.drop("category", "tier")
    if lookup is None:
        with_lookup = payments.selectExpr("*", "string(NULL) AS _by_lookup")
    else:
        with_lookup = with_lookup_category(payments, lookup, "_by_lookup")
    texts = [
        F.expr(f"IF(_by_lookup IS NULL, {name}, NULL)") for name in _SEARCHED_BY_TIER
    ]
    return with_first_match(with_lookup, keywords, texts, whole_words).selectExpr(
        "* EXCEPT (_by_lookup, keyword_place, keyword_category)",
        f"coalesce(_by_lookup, keyword_category, '{UNCATEGORISED}') AS category",
        f"IF(_by_lookup IS NULL, coalesce(keyword_place, {Tier.NONE}), {Tier.LOOKUP}) AS tier",
    )


def filter_uncategorised(classified: DataFrame) -> DataFrame:
    """Return the payments that matched no rule."""
    return classified.filter(f"tier = {Tier.NONE}")


def classify_by_supplier_history(classified: DataFrame) -> DataFrame:
    """Assign each uncategorised payment its supplier's most frequent category.

    ``support`` counts the supplier's payments in that category and ``share`` is their fraction of
    its categorised payments. Ties are broken by category name. Blank suppliers stay uncategorised.
    """
    # A single aggregation counts supplier history and keeps one row per uncategorised payment.
    payment_counts = materialise(
        aggregate(
            classified.selectExpr(
                "*", f"IF(tier = {Tier.NONE}, payment_id, NULL) AS open_id"
            ),
            ["supplier", "category", "open_id"],
            payments="count(*)",
        )
    )
    top_categories = aggregate(
        payment_counts.filter("open_id IS NULL AND supplier != ''"),
        ["supplier"],
        category="min(struct(-payments, category)).category",
        support="max(payments)",
        share="max(payments) / sum(payments)",
    )
    uncategorised = payment_counts.filter("open_id IS NOT NULL").select(
        "open_id", "supplier"
    )
    return join_lookup(uncategorised, top_categories, ["supplier"], "left").selectExpr(
        "open_id AS payment_id",
        f"coalesce(category, '{UNCATEGORISED}') AS category",
        "coalesce(support, 0) AS support",
        "share",
    )
