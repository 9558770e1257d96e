"""Evaluate classification rules against real payments and simulate rule changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.money import percent
from pursewatch.operators.categories import Tier, classify, with_lookup_category
from pursewatch.operators.keywords import with_keyword_lists
from pursewatch.primitives.grouping import aggregate, roll_up, compute_totals
from pursewatch.primitives.joins import join_lookup, with_scalars
from pursewatch.primitives.ranking import rank_all, top_per_group
from pursewatch.primitives.storage import materialise
from pursewatch.sources.tables import create_literal_table

RULE_KEY = ("department", "expense_type")


def tier_coverage(classified: DataFrame) -> DataFrame:
    """Return per-tier and cumulative payment counts, including tiers with no payments."""
    all_tiers = create_literal_table(
        classified.sparkSession,
        [(tier.value, 0) for tier in Tier],
        "tier int, payments int",
    )
    counts = aggregate(
        classified.selectExpr("tier", "1 AS payments").union(all_tiers),
        ["tier"],
        transactions="sum(payments)",
    ).selectExpr(
        "*",
        "sum(transactions) OVER (ORDER BY tier) AS cumulative_transactions",
        "sum(transactions) OVER () AS everything",
    )
    return counts.select(
        "tier",
        "transactions",
        percent("transactions", "everything").alias("pct"),
        "cumulative_transactions",
        percent("cumulative_transactions", "everything").alias("cumulative_pct"),
    )


def expense_type_coverage(
    payments: DataFrame, lookup: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each department's most frequent expense types with their row share and any rule."""
    type_counts = materialise(aggregate(payments, RULE_KEY, transactions="count(*)"))
    department_totals = aggregate(
        type_counts,
        ["department"],
        department_rows="sum(transactions)",
        distinct_types="count_if(expense_type != '')",
    )
    top_types = top_per_group(
        type_counts.filter("expense_type != ''"),
        ["department"],
        [F.desc("transactions"), "expense_type"],
        limit,
    ).selectExpr(
        "*", "sum(transactions) OVER (PARTITION BY department ORDER BY rank) AS covered"
    )
    coverage = join_lookup(top_types, department_totals, ["department"])
    return with_lookup_category(coverage, lookup, "rule_category").select(
        "department",
        "rank",
        "expense_type",
        "transactions",
        percent("transactions", "department_rows").alias("pct"),
        percent("covered", "department_rows").alias("cumulative_pct"),
        "distinct_types",
        "rule_category",
    )


def uncategorised_backlog(classified: DataFrame) -> DataFrame:
    """Rank uncategorised expense types by the number of payments a new rule would cover.

    ``coverage_after_pct`` is the share of all payments that would have a category once this type
    and all higher-ranked types have rules.
    """
    uncategorised = classified.filter(f"tier = {Tier.NONE}").fillna(
        "", ["expense_type"]
    )
    type_totals = aggregate(
        compute_totals(uncategorised, *RULE_KEY, "description"),
        RULE_KEY,
        transactions="sum(transactions)",
        spend="sum(spend)",
        common_description="""min(IF(description != '', struct(-transactions, description), NULL))
                              .description""",
    )
    ranked = rank_all(
        type_totals, [F.desc("transactions"), *RULE_KEY], running=["transactions"]
    )
    covered_sql = "everything - overall_transactions + running_transactions"
    return with_scalars(ranked, classified.selectExpr("count(*) AS everything")).select(
        *type_totals.columns,
        "rank",
        percent(covered_sql, "everything").alias("coverage_after_pct"),
    )


def find_keyword_conflicts(
    payments: DataFrame, lookup: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Classify each payment by keywords only and flag conflicts with the lookup category."""
    by_keywords = classify(payments, None, keywords)
    return with_lookup_category(by_keywords, lookup, "lookup_category").selectExpr(
        "payment_id",
        "category",
        "tier",
        "lookup_category",
        f"coalesce(tier != {Tier.NONE} AND category != lookup_category, false) AS conflict",
    )


def find_whole_word_changes(
    payments: DataFrame, lookup: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return payments whose category changes under whole-word keyword matching."""
    unmatched = join_lookup(payments, lookup.select(*RULE_KEY), RULE_KEY, "left_anti")
    by_substring = classify(unmatched, None, keywords)
    by_whole_word = classify(
        by_substring.withColumnRenamed("category", "substring_category"),
        None,
        keywords,
        whole_words=True,
    )
    change_sql = (
        "struct(substring_category, category AS word_category, tier AS word_tier)"
    )
    # A filter here would be pushed below the projection and run the keyword search twice.
    return by_whole_word.selectExpr(
        "payment_id",
        f"inline(IF(category != substring_category, array({change_sql}), NULL))",
        "amount",
    )


def keyword_effectiveness(classified: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count the payments matching each keyword rule and how often its category was assigned.

    Wins and losses only count payments with the keyword in the column that determined the
    category: the description at tier 1 and the expense type at tier 2. Payments are pre-aggregated
    so that identical text is searched once.
    """
    text_totals = compute_totals(
        classified, "description", "expense_type", "category", "tier"
    )
    text_columns = {
        "in_description": F.col("description"),
        "in_type": F.col("expense_type"),
    }
    keyword_matches = with_keyword_lists(text_totals, keywords, text_columns)
    occurrences = keyword_matches.selectExpr(
        "*", "explode(array_union(in_description, in_type)) AS keyword"
    ).selectExpr(
        "keyword",
        "transactions",
        "spend",
        f"""IF(tier = {Tier.DESCRIPTION} AND array_contains(in_description, keyword)
               OR tier = {Tier.EXPENSE_TYPE} AND array_contains(in_type, keyword),
               category, NULL) AS outcome""",
    )
    rules = keywords.select("keyword", "category").distinct()
    return aggregate(
        rules.join(roll_up(occurrences, "keyword", "outcome"), "keyword", "left"),
        ["keyword", "category"],
        matches="coalesce(sum(transactions), 0)",
        wins="sum(IF(outcome = category, transactions, 0))",
        losses="sum(IF(outcome != category, transactions, 0))",
        won_spend="sum(IF(outcome = category, spend, 0))",
    )


def apply_edits(lookup: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert each rule's latest edit into the lookup. A null category deletes the rule."""
    latest_edits = aggregate(
        edits, RULE_KEY, category="max_by(category, struct(edited_at, edit_id))"
    )
    unedited_rules = lookup.join(edits, list(RULE_KEY), "left_anti")
    return unedited_rules.unionByName(latest_edits.filter("category IS NOT NULL"))


def reclassify(
    payments: DataFrame,
    old_lookup: DataFrame,
    new_lookup: DataFrame,
    keywords: DataFrame,
) -> DataFrame:
    """Add ``category`` and ``tier`` using the new lookup, and ``old_category`` using the old."""
    baseline = classify(payments, old_lookup, keywords).withColumnRenamed(
        "category", "old_category"
    )
    return classify(baseline, new_lookup, keywords)


def summarise_category_changes(reclassified: DataFrame) -> DataFrame:
    """Aggregate payment counts and spend by department, old category and new category."""
    transitions = reclassified.withColumnRenamed("category", "new_category")
    return compute_totals(transitions, "department", "old_category", "new_category")


def lookup_rule_usage(payments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the payment count and spend for each lookup rule, to identify unused rules.

    ``near_misses`` counts unmatched payments that would match the rule if case, whitespace and
    punctuation in the expense type were ignored. This usually means the publisher retyped it.
    """
    normalised_type = F.regexp_replace(F.lower("expense_type"), r"[^\p{L}\p{Nd}]", "")
    type_totals = materialise(compute_totals(payments, *RULE_KEY))
    unmatched = type_totals.join(lookup, list(RULE_KEY), "left_anti").withColumn(
        "outline", normalised_type
    )
    near_misses = roll_up(unmatched, "department", "outline").selectExpr(
        "department", "outline", "transactions AS near_misses"
    )
    return (
        lookup.withColumn("outline", normalised_type)
        .join(type_totals, list(RULE_KEY), "left")
        .join(near_misses, ["department", "outline"], "left")
        .select(*RULE_KEY, "category", "transactions", "spend", "near_misses")
        .fillna(0)
    )
