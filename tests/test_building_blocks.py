"""Test the distributed primitives against brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations

import pytest

from pursewatch.primitives.components import connected_components
from pursewatch.primitives.edit_distance import find_similar_pairs
from pursewatch.primitives.joins import BROADCAST_SETTING, join_lookup
from pursewatch.primitives.quantiles import (
    DISTRIBUTION_QUANTILES,
    MEDIAN,
    compute_exact_quantiles,
)
from pursewatch.primitives.ranking import rank_all
from pursewatch.sources.tables import create_literal_table
from tests.builders import sort_rows, rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def edit_distance(source: str, target: str) -> int:
    previous = range(len(target) + 1)
    for row, source_char in enumerate(source, start=1):
        current = [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous[column] + (source_char != target_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[column] + 1)
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, configure, how):
    keys = (
        ["hot"] * 300 + [None] * 200 + ["absent"] * 100 + [str(n) for n in range(400)]
    )
    fact_df = create_literal_table(spark, enumerate(keys), "id int, key string")
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("7", 4), ("unused", 5)]
    lookup_df = create_literal_table(spark, lookup_rows, "key string, value int")
    broadcast_rows = rows(join_lookup(fact_df, lookup_df, ["key"], how))
    assert (
        len(broadcast_rows)
        == {"inner": 801, "left": 1300, "left_semi": 501, "left_anti": 499}[how]
    )
    configure({BROADCAST_SETTING: "0"})
    assert rows(join_lookup(fact_df, lookup_df, ["key"], how)) == broadcast_rows


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {
            BROADCAST_SETTING: "0",
            "spark.sql.shuffle.partitions": "32",
            **NO_COALESCE_CONF,
        }
    )
    fact_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = join_lookup(fact_df, spark.range(30_000).toDF("key"), ["key"])
    partition_sizes = Counter(
        row[0] for row in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert sum(partition_sizes.values()) == 30_000
    assert max(partition_sizes.values()) < 3_000


def test_exact_quantiles_match_sorted_list_reference(spark):
    rng = random.Random(1)
    groups = {
        "four": [1000, 2000, 3000, 4000],
        "one": [7],
        "equal": [500] * 50,
        None: [rng.randint(-3, 3) for _ in range(101)],
        "one band": [10**17 + rng.randrange(1000) for _ in range(200)],
        "wide": [
            rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 15)) for _ in range(1000)
        ],
    }
    amounts = {
        key: sorted(Decimal(p) / 100 for p in pennies)
        for key, pennies in groups.items()
    }
    df = create_literal_table(
        spark,
        [(key, amount) for key, values in amounts.items() for amount in values],
        "key string, amount decimal(18,2)",
    )

    def compute_quantile(values, fraction):
        if fraction == MEDIAN:
            return statistics.median(values)
        return values[math.floor((len(values) - 1) * fraction + 0.5)]

    actual = rows(compute_exact_quantiles(df, ["key"], DISTRIBUTION_QUANTILES))
    assert ("four", 4, 10, 20, 25, 30, 40, 40) in actual
    assert actual == sort_rows(
        (
            key,
            len(values),
            *(
                compute_quantile(values, fraction)
                for fraction in DISTRIBUTION_QUANTILES.values()
            ),
        )
        for key, values in amounts.items()
    )


def test_ranks_and_running_sums_continue_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "7", **NO_COALESCE_CONF})
    values = random.Random(2).sample(range(-500, 500), 300)
    df = create_literal_table(spark, [[value] for value in values], "value int")
    ranked_df = rank_all(df, ["value"], running=["value"])
    running_sums = accumulate(sorted(values))
    assert rows(ranked_df, "rank", "value", "running_value", "overall_value") == [
        (rank, value, next(running_sums), sum(values))
        for rank, value in enumerate(sorted(values), start=1)
    ]


@pytest.mark.parametrize("largest_block", [6, 10_000])
def test_similar_pairs_match_brute_force(spark, largest_block):
    rng = random.Random(3)
    texts = {"".join(rng.choices("AB🚧", k=rng.randint(1, 6))) for _ in range(80)}
    for _ in range(120):
        chars = list("NORTHERNROADS")
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choice(["", "Ø", "R"])
        texts.add("".join(chars))
    input_rows = [("here", text) for text in texts] + [("elsewhere", "NORTHERNROAD")]
    pairs_df = find_similar_pairs(
        create_literal_table(spark, input_rows, "scope string, text string"),
        largest_block,
    )
    assert rows(pairs_df) == sorted(
        ("here", shorter, longer, distance)
        for shorter, longer in combinations(sorted(sorted(texts), key=len), 2)
        if (distance := edit_distance(shorter, longer)) <= 2
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges = create_literal_table(
        spark, [*chain, *star, (2000, 2001), (2001, 2000)], "a int, b int"
    )
    nodes_by_component = defaultdict(list)
    for node, component in rows(connected_components(edges), "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(201)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]
