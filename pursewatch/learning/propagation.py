"""Suggest categories for expense types using label propagation through shared suppliers."""

from pyspark.sql import DataFrame

from pursewatch.operators.categories import with_lookup_category
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.sizing import repartition_by_keys
from pursewatch.primitives.storage import materialise

_EXPENSE_TYPE_KEY = ["department", "expense_type"]

# Categories propagate independently, so each row holds a batch of them, one per score column.
_SCORE_COLUMNS = [f"score_{lane}" for lane in range(8)]


def propagate_categories(
    payments: DataFrame, lookup: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return a ``score`` per category for each expense type without a rule, if it is positive.

    Expense types and suppliers form a bipartite graph weighted by payment count. A labelled type
    (one with a rule) always scores 1 for its category. Each iteration sets a supplier's scores to
    the weighted mean over its types, then an unlabelled type's to that over its suppliers.

    The contribution of labelled types is constant, so it is computed once. Iterations then use
    only the edges of unlabelled types, which stay partitioned by supplier throughout.
    """
    valid_payments = payments.filter("supplier != '' AND expense_type != ''")
    edges = materialise(
        with_lookup_category(
            aggregate(
                valid_payments, [*_EXPENSE_TYPE_KEY, "supplier"], weight="count(*)"
            ),
            lookup,
            "category",
        )
    )
    category_index = (
        lookup.select("category")
        .distinct()
        .selectExpr("category", "row_number() OVER (ORDER BY category) - 1 AS number")
        .selectExpr(
            "*",
            f"number div {len(_SCORE_COLUMNS)} AS bundle",
            f"number % {len(_SCORE_COLUMNS)} AS lane",
        )
    )
    labelled_edges = join_lookup(edges, category_index, ["category"]).selectExpr(
        "*",
        *(
            f"double(lane = {lane}) AS {name}"
            for lane, name in enumerate(_SCORE_COLUMNS)
        ),
    )
    unlabelled_edges = repartition_by_keys(
        _get_unlabelled_edges(edges), "supplier"
    ).sortWithinPartitions("supplier")
    unlabelled_edges.persist()
    try:
        scores = seed_scores = _sum_scores(
            _propagate_via_suppliers(labelled_edges, unlabelled_edges)
        )
        for _ in range(iterations - 1):
            contributions = _propagate_via_suppliers(
                join_lookup(unlabelled_edges, scores, _EXPENSE_TYPE_KEY),
                unlabelled_edges,
            )
            scores = _sum_scores(contributions.union(seed_scores))
    finally:
        unlabelled_edges.unpersist()
    exploded_scores = scores.selectExpr(
        "*", f"posexplode(array({', '.join(_SCORE_COLUMNS)})) AS (lane, score)"
    )
    category_scores = join_lookup(
        exploded_scores.filter("score > 0"), category_index, ["bundle", "lane"]
    )
    return category_scores.select(*_EXPENSE_TYPE_KEY, "category", "score")


def _get_unlabelled_edges(edges: DataFrame) -> DataFrame:
    """Return the edges of unlabelled types, with ``uptake`` to normalise supplier sums to means."""
    supplier_weights = aggregate(edges, ["supplier"], supplier_weight="sum(weight)")
    unlabelled_edges = edges.filter("category IS NULL").drop("category")
    type_weights = aggregate(
        unlabelled_edges, _EXPENSE_TYPE_KEY, type_weight="sum(weight)"
    )
    edges_with_totals = join_lookup(
        join_lookup(unlabelled_edges, type_weights, _EXPENSE_TYPE_KEY),
        supplier_weights,
        ["supplier"],
    )
    normalised_weight = "weight / type_weight / supplier_weight AS uptake"
    return materialise(
        edges_with_totals.selectExpr(*unlabelled_edges.columns, normalised_weight)
    )


def _propagate_via_suppliers(
    scored_edges: DataFrame, unlabelled_edges: DataFrame
) -> DataFrame:
    sum_exprs = {name: f"sum(weight * {name})" for name in _SCORE_COLUMNS}
    supplier_scores = aggregate(scored_edges, ["supplier", "bundle"], **sum_exprs)
    return unlabelled_edges.join(supplier_scores.hint("merge"), "supplier").selectExpr(
        *_EXPENSE_TYPE_KEY,
        "bundle",
        *(f"uptake * {name} AS {name}" for name in _SCORE_COLUMNS),
    )


def _sum_scores(contributions: DataFrame) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in _SCORE_COLUMNS}
    return materialise(
        aggregate(contributions, [*_EXPENSE_TYPE_KEY, "bundle"], **sum_exprs)
    )
