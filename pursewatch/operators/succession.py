"""Match payments to records in republished files and propagate their review labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pursewatch.operators.republication import (
    FILE_KEY,
    TRANSACTION_KEY,
    load_republished_deliveries,
)
from pursewatch.operators.verdicts import with_labels
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.ranking import rank_within
from pursewatch.primitives.storage import materialise

_PAIR_COLUMNS = ("payment_id", "old_amount", "record_no", "new_amount")
_IS_PAIRED = "(payment_id IS NOT NULL AND record_no IS NOT NULL)"


def propagate_labels(
    ledger: DataFrame, reviews: DataFrame, inbox: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Map each labelled payment in a republished file to the new record that inherits its label.

    Only files containing a labelled payment are parsed, and only transactions containing one are
    matched. Their unlabelled records are included in matching, so no new record inherits two
    labels. Null strings are treated as ''.
    """
    existing = ledger.select(*TRANSACTION_KEY, "payment_id", "amount").fillna("")
    labelled = materialise(with_labels(existing.drop("amount"), reviews))
    deliveries = load_republished_deliveries(inbox, layouts, labelled)
    selected_files = deliveries.files.select(*FILE_KEY, "path")
    affected_payments = join_lookup(labelled, selected_files, FILE_KEY)
    affected_keys = materialise(affected_payments.select(*TRANSACTION_KEY).distinct())
    matches = match_successors(
        join_lookup(existing, affected_keys, TRANSACTION_KEY, "left_semi"),
        join_lookup(deliveries.payments, affected_keys, TRANSACTION_KEY, "left_semi"),
    )
    return affected_payments.join(matches, "payment_id").select(
        "payment_id",
        "label",
        "outcome",
        "path",
        "record_no",
        "old_amount",
        "new_amount",
    )


def match_successors(old: DataFrame, new: DataFrame) -> DataFrame:
    """Match ``old`` payments to ``new`` records within each transaction and add an ``outcome``.

    Records with equal amounts are paired first ('carried'), ordering old records by payment ID and
    new records by record number. The rest are paired in the same order regardless of amount
    ('restated'). Old records that remain unmatched are 'orphaned'.
    """
    records = old.selectExpr(
        *TRANSACTION_KEY, "payment_id", "amount AS old_amount"
    ).unionByName(
        new.selectExpr(*TRANSACTION_KEY, "record_no", "amount AS new_amount"),
        allowMissingColumns=True,
    )
    with_amount = records.selectExpr("*", "coalesce(old_amount, new_amount) AS amount")
    by_amount = materialise(
        _pair_by_position(with_amount, [*TRANSACTION_KEY, "amount"])
    )
    by_position = _pair_by_position(
        by_amount.filter(f"NOT {_IS_PAIRED}"), TRANSACTION_KEY
    )
    exact_matches = by_amount.filter(_IS_PAIRED).selectExpr(
        *_PAIR_COLUMNS, "'carried' AS outcome"
    )
    remaining = by_position.selectExpr(
        *_PAIR_COLUMNS, f"IF({_IS_PAIRED}, 'restated', 'orphaned')"
    )
    return exact_matches.union(remaining.filter("payment_id IS NOT NULL"))


def _pair_by_position(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the n-th old and the n-th new record of each group into one row."""
    tagged = records.selectExpr(
        *keys,
        *_PAIR_COLUMNS,
        "payment_id IS NULL AS is_new",
        "coalesce(payment_id, record_no) AS place",
    )
    ranked = rank_within(tagged, [*keys, "is_new"], ["place"])
    agg_exprs = {name: f"max({name})" for name in _PAIR_COLUMNS}
    return aggregate(ranked, [*keys, "rank"], **agg_exprs).drop("rank")
