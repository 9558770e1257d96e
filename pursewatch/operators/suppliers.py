"""Supplier entity resolution and firm-level anomaly detection.

The ``core`` column holds the normalised name: upper-case letters and digits, without legal suffixes
or 'AND'. Two names match if their normalised forms are equal, or if they share a postcode and their
normalised forms are within an edit distance of two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.text import words
from pursewatch.operators import anomalies
from pursewatch.operators.anomalies import DEFAULT_LIMITS, SERIES_KEY, AnomalyLimits
from pursewatch.primitives.components import connected_components
from pursewatch.primitives.edit_distance import find_similar_pairs
from pursewatch.primitives.grouping import aggregate, roll_up, compute_totals
from pursewatch.primitives.joins import join_null_safe, join_lookup
from pursewatch.primitives.storage import materialise
from pursewatch.schemas import ANOMALY_COLUMNS

# Ignored when matching because they appear inconsistently across variants of a firm's name.
NAME_STOP_WORDS = ("LTD", "LIMITED", "PLC", "LLP", "AND")


def normalise_supplier_name(name: Column | str) -> Column:
    """Normalise a name: 'A. & B. Smith Ltd' and 'A and B Smith Limited' both become 'ABSMITH'."""
    return F.array_join(
        F.filter(words(F.upper(name)), lambda word: ~word.isin(*NAME_STOP_WORDS)), ""
    )


def find_name_matches(payments: DataFrame) -> DataFrame:
    """Return distinct matching name pairs with edit distance (``edits``) and ``shares_postcode``.

    Normalised names are compared first, and only matches are expanded into pairs of raw names.
    """
    addresses = _aggregate_by_address(payments).filter("core != ''")
    names = addresses.select("core", "supplier").distinct()
    exact_matches = join_lookup(
        names, names.toDF("core", "other"), ["core"]
    ).selectExpr("supplier", "other", "0 AS edits", "false AS shares_postcode")

    with_postcode = (
        addresses.filter("postcode != ''")
        .select("postcode", "core", "supplier")
        .distinct()
    )
    normalised_pairs = _find_similar_names(addresses).union(
        with_postcode.selectExpr("postcode", "core", "core AS longer", "0").distinct()
    )
    shorter_names = with_postcode.toDF("scope", "shorter", "supplier")
    longer_names = with_postcode.toDF("scope", "longer", "other")
    shorter_matches = join_lookup(shorter_names, normalised_pairs, ["scope", "shorter"])
    postcode_matches = join_lookup(
        shorter_matches, longer_names, ["scope", "longer"]
    ).selectExpr("supplier", "other", "edits", "true")

    pairs = (
        exact_matches.union(postcode_matches)
        .filter("supplier < other OR edits > 0")
        .selectExpr(
            "*",
            "least(supplier, other) AS supplier_a",
            "greatest(supplier, other) AS supplier_b",
        )
    )
    return aggregate(
        pairs,
        ["supplier_a", "supplier_b", "edits"],
        shares_postcode="bool_or(shares_postcode)",
    )


def resolve_groups(payments: DataFrame) -> DataFrame:
    """Resolve each non-empty supplier name to a firm by transitive matching and add firm totals.

    A firm's canonical name is its most frequent variant. Connected components are computed on
    normalised names, which avoids generating pairs for all variants of the same normalised name.
    """
    addresses = _aggregate_by_address(payments)
    components = connected_components(
        _find_similar_names(addresses).selectExpr("shorter AS a", "longer AS b")
    )
    names = roll_up(addresses, "supplier", "core")
    # A name that normalises to '' becomes its own firm. The space prefix prevents key collisions,
    # as normalised names never contain spaces.
    members = materialise(
        join_lookup(
            names, components.withColumnRenamed("node", "core"), ["core"], "left"
        ).selectExpr(
            "supplier",
            "transactions",
            "spend",
            "coalesce(component, nullif(core, ''), ' ' || supplier) AS firm",
        )
    )
    firm_totals = aggregate(
        members,
        ["firm"],
        group_name="min(struct(-transactions, supplier)).supplier",
        spellings="count(*)",
        group_transactions="sum(transactions)",
        group_spend="sum(spend)",
    )
    return join_lookup(members.select("supplier", "firm"), firm_totals, ["firm"]).drop(
        "firm"
    )


def detect_resolved_anomalies(
    payments: DataFrame, groups: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Detect duplicate and concentration anomalies by resolved firm instead of raw supplier name.

    ``spellings`` counts the name variants contributing to a finding. ``revealed`` is true if no
    variant triggers the same finding on its own.
    """
    name_mapping = groups.filter("supplier != group_name").select(
        "supplier", "group_name"
    )
    projected = payments.select(*SERIES_KEY, "date")
    resolved = join_lookup(projected, name_mapping, ["supplier"], "left").selectExpr(
        "* EXCEPT (supplier, group_name)",
        "supplier AS spelling",
        "coalesce(group_name, supplier) AS supplier",
    )
    columns = (*ANOMALY_COLUMNS, "spellings", "revealed")
    duplicates = _detect_firm_duplicates(resolved, limits).selectExpr(*columns)
    return duplicates.union(
        _detect_firm_concentration(resolved, limits).selectExpr(*columns)
    )


def _aggregate_by_address(payments: DataFrame) -> DataFrame:
    """Aggregate by raw name and postcode, then add the normalised name and clean the postcode."""
    raw_totals = compute_totals(
        payments.filter("supplier != ''"), "supplier", "postcode"
    )
    clean_postcode = F.expr("replace(upper(postcode), ' ')")
    return materialise(
        raw_totals.withColumns(
            {"core": normalise_supplier_name("supplier"), "postcode": clean_postcode}
        )
    )


def _find_similar_names(addresses: DataFrame) -> DataFrame:
    candidates = addresses.filter("core != '' AND postcode != ''")
    return find_similar_pairs(
        candidates.selectExpr("postcode AS scope", "core AS text").distinct()
    )


def _detect_firm_duplicates(resolved: DataFrame, limits: AnomalyLimits) -> DataFrame:
    """Detect duplicate payments per firm, then recheck only the flagged series by name variant."""
    flagged_series = materialise(anomalies.duplicate_patterns(resolved, limits))
    flagged_payments = join_lookup(
        resolved, flagged_series.select(*SERIES_KEY), SERIES_KEY, "left_semi"
    )
    variant_stats = aggregate(
        anomalies.payment_series(flagged_payments, "spelling"),
        SERIES_KEY,
        spellings="count(*)",
        revealed=f"NOT bool_or({anomalies.duplicate_pattern_condition(limits)})",
    )
    return join_null_safe(flagged_series, variant_stats, SERIES_KEY, "inner")


def _detect_firm_concentration(resolved: DataFrame, limits: AnomalyLimits) -> DataFrame:
    firm_keys = ["department", "supplier"]
    variant_totals = materialise(compute_totals(resolved, *firm_keys, "spelling"))
    firm_totals = aggregate(
        variant_totals,
        firm_keys,
        transactions="sum(transactions)",
        spend="sum(spend)",
        spellings="count(*)",
    )
    join_keys = ["anomaly_type", *firm_keys]
    variant_findings = aggregate(
        anomalies.concentration_findings(variant_totals, limits),
        join_keys,
        alone="count(*)",
    )
    firm_findings = anomalies.concentration_findings(firm_totals, limits)
    return join_lookup(firm_findings, variant_findings, join_keys, "left").selectExpr(
        "*", "alone IS NULL AS revealed"
    )
