"""Discover themes in the text of uncategorised payments, as candidates for new rules.

Implements spherical k-means on TF-IDF vectors using joins. Clusters are initialised from the most
frequent words instead of random points, so the results are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.text import payment_text
from pursewatch.primitives.grouping import aggregate, roll_up, compute_totals
from pursewatch.primitives.joins import join_lookup, with_scalars
from pursewatch.primitives.ranking import top_per_group
from pursewatch.primitives.storage import materialise

# Function words and accounting terms that say nothing about what was bought.
STOP_WORDS = (
    "and",
    "for",
    "the",
    "with",
    "per",
    "see",
    "off",
    "ref",
    "incl",
    "vat",
    "exp",
    "costs",
    "charges",
    "other",
    "non",
    "recov",
    "misc",
    "annual",
    "monthly",
    "final",
    "extra",
    "phase",
    "tier",
    "lot",
    "year",
    "end",
)
NO_THEME = 0

# Minimum cosine similarity required to assign a text to its nearest theme.
MIN_SIMILARITY = 0.2


def discover_themes(
    payments: DataFrame, themes: int = 40, typical_words: int = 5, iterations: int = 2
) -> DataFrame:
    """Cluster payments by the words in their description and expense type; one row per theme.

    Themes are numbered from 1 by descending payment count. Theme 0 holds unassigned payments, so
    the totals match the input. A theme's ``typical_words`` are frequent within it and rare
    elsewhere. Word sets are deduplicated, so each is clustered once regardless of payment count.
    """
    word_sets = materialise(_aggregate_word_sets(payments))
    terms = materialise(_compute_term_weights(word_sets))
    assignments = _initialise_clusters(terms, themes)
    for _ in range(iterations):
        assignments = materialise(_assign_to_nearest_centroid(terms, assignments))
    return _summarise_themes(
        word_sets.join(assignments, "wording", "left"), typical_words
    )


def _aggregate_word_sets(payments: DataFrame) -> DataFrame:
    """Compute totals per distinct set of ``words``, with its most frequent text as ``example``."""
    text_totals = compute_totals(payments.withColumn("text", payment_text()), "text")
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}+"), 0)
    content_words = F.sort_array(F.array_except(words, F.expr(f"array{STOP_WORDS}")))
    return aggregate(
        text_totals.withColumn("words", content_words),
        ["words"],
        wording="sha2(array_join(words, ' '), 256)",
        example="min(struct(-transactions, text)).text",
        transactions="sum(transactions)",
        spend="sum(spend)",
    )


def _compute_term_weights(word_sets: DataFrame) -> DataFrame:
    """Return one row per word set and word, with its L2-normalised TF-IDF ``weight``."""
    terms = word_sets.selectExpr("wording", "transactions", "explode(words) AS word")
    idf = with_scalars(
        aggregate(terms, ["word"], word_payments="sum(transactions)"),
        aggregate(word_sets, [], all_payments="sum(transactions)"),
    ).selectExpr(
        "word", "word_payments", "log1p(all_payments / word_payments) AS rarity"
    )
    return join_lookup(terms, idf, ["word"]).selectExpr(
        "*", "rarity / sqrt(sum(rarity * rarity) OVER (PARTITION BY wording)) AS weight"
    )


def _initialise_clusters(terms: DataFrame, themes: int) -> DataFrame:
    """Group word sets by their most frequent word and seed clusters from the largest groups."""
    candidates = aggregate(
        terms,
        ["wording", "transactions"],
        cluster="min(struct(-word_payments, word)).word",
    )
    cluster_sizes = aggregate(candidates, ["cluster"], payments="sum(transactions)")
    top_clusters = cluster_sizes.orderBy(F.desc("payments"), "cluster").limit(themes)
    return join_lookup(candidates, top_clusters, ["cluster"]).select(
        "wording", "cluster"
    )


def _assign_to_nearest_centroid(terms: DataFrame, assignments: DataFrame) -> DataFrame:
    centroids = materialise(
        aggregate(
            terms.join(assignments, "wording"),
            ["cluster", "word"],
            pull="sum(weight * transactions)",
        )
    )
    norms = aggregate(centroids, ["cluster"], length="sqrt(sum(pull * pull))")
    similarities = aggregate(
        join_lookup(join_lookup(terms, centroids, ["word"]), norms, ["cluster"]),
        ["wording", "cluster"],
        similarity="bround(sum(weight * pull / length), 9)",
    )
    return aggregate(
        similarities.filter(f"similarity >= {MIN_SIMILARITY}"),
        ["wording"],
        cluster="min(struct(-similarity, cluster)).cluster",
    )


def _summarise_themes(clustered: DataFrame, typical_words: int) -> DataFrame:
    word_totals = roll_up(
        clustered.selectExpr("*", "explode(words) AS word"), "cluster", "word"
    )
    word_scores = word_totals.selectExpr(
        "*",
        "pow(transactions, 2) / sum(transactions) OVER (PARTITION BY word) AS typicality",
    )
    top_words = aggregate(
        top_per_group(
            word_scores, ["cluster"], [F.desc("typicality"), "word"], typical_words
        ),
        ["cluster"],
        typical_words="array_join(sort_array(collect_list(struct(rank, word))).word, ', ')",
    )
    cluster_stats = aggregate(
        clustered,
        ["cluster"],
        example_text="min(struct(-transactions, example)).example",
        wordings="count(*)",
        transactions="sum(transactions)",
        spend="sum(spend)",
    )
    rank_expr = "row_number() OVER (PARTITION BY cluster IS NULL ORDER BY transactions DESC, cluster)"
    return cluster_stats.join(top_words, "cluster", "left").selectExpr(
        f"IF(cluster IS NULL, {NO_THEME}, {rank_expr}) AS theme",
        "coalesce(typical_words, '') AS typical_words",
        *cluster_stats.columns[1:],
    )
