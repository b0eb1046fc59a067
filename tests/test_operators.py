"""Tests for the generic operators against brute-force results on random data with key skew."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, combinations_with_replacement
from threading import Timer

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from carelake.operators import itemsets, joins
from carelake.operators.components import connected_components
from carelake.operators.cooccurrence import count_cooccurrences
from carelake.operators.itemsets import frequent_itemsets
from carelake.operators.joins import asof_join, lookup_join
from carelake.operators.ranking import top_n_per_group, value_positions
from carelake.operators.similarity import find_nearest_entries
from tests.brute_force import components, itemset_counts
from tests.compare import assert_same_rows, explain_plan
from tests.rows import DAY, make_df

SKEWED_KEYS = ["hot"] * 10 + [None] * 5 + list("abcdefgh")


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def salting(as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_nested_loop_join(spark, salting, draw, how, match_nulls):
    facts = [(draw.choice(SKEWED_KEYS), draw.randrange(50)) for _ in range(300)]
    lookup = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]
    expected = []
    for key, fact in facts:
        matches = [
            (x,)
            for lookup_key, x in lookup
            if lookup_key == key and (key is not None or match_nulls)
        ]
        suffixes_by_join_type = {
            "inner": matches,
            "left": matches or [(None,)],
            "left_semi": [()] if matches else [],
            "left_anti": [] if matches else [()],
        }
        expected += [(key, fact, *suffix) for suffix in suffixes_by_join_type[how]]
    joined_df = lookup_join(
        make_df(spark, facts, "key string, fact int"),
        make_df(spark, lookup, "key string, detail int"),
        ["key"],
        how,
        match_nulls=match_nulls,
        spread_by=["fact"],
    )
    assert joins.SALT_COLUMN in explain_plan(joined_df)
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("inputs, spread_by", [(1, ["id"]), (100, [])])
def test_skewed_join_key_produces_balanced_partitions(
    spark, as_if_large, configure, inputs, spread_by
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    num_rows = 300_000
    facts_df = spark.range(num_rows, numPartitions=inputs).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(
        facts_df, spark.range(num_rows).toDF("key"), ["key"], spread_by=spread_by
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == num_rows
    assert max(partition_sizes) < 1.6 * num_rows / len(partition_sizes)


def test_asof_join_matches_latest_row_on_or_before_event(spark, salting, draw):
    days = [None, *(DAY + timedelta(offset) for offset in range(20))]
    events = [(draw.choice(SKEWED_KEYS), draw.choice(days)) for _ in range(300)]
    history = {(draw.choice(SKEWED_KEYS), draw.choice(days)) for _ in range(30)}

    def find_latest_date(key, day):
        candidates = [
            d for k, d in history if key and day and d and k == key and d <= day
        ]
        return max(candidates, default=None)

    joined_df = asof_join(
        make_df(spark, events, "key string, day date"),
        make_df(spark, history, "key string, since date"),
        key="key",
        event_day="day",
        history_day="since",
    )
    assert joins.SALT_COLUMN in explain_plan(joined_df)
    assert_same_rows(
        joined_df, [(key, day, find_latest_date(key, day)) for key, day in events]
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_value_positions_match_full_sort(spark, draw, sign):
    values = (
        [0.0] * 50 + [-3.5, 1e-9, 1e300] + [100 + cents / 100 for cents in range(100)]
    )
    rows = [(draw.choice(["a", "", None]), draw.choice(values)) for _ in range(500)]
    expected = []
    for (group, value), count in Counter(rows).items():
        group_values = [
            sign * row_value for row_group, row_value in rows if row_group == group
        ]
        expected.append(
            (
                group,
                value,
                count,
                sum(x <= sign * value for x in group_values),
                len(group_values),
            )
        )
    positions_df = value_positions(
        make_df(spark, rows, "g string, x double"), ["g"], "x", sign < 0
    )
    assert_same_rows(positions_df, expected)


def test_top_n_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id div 50 AS half")
    top_df = top_n_per_group(df, ["half"], [desc("id")], 2, "rank")
    assert "Partial" in explain_plan(top_df) and "WindowGroupLimit" in explain_plan(
        top_df
    )
    assert_same_rows(top_df, [(49, 0, 1), (48, 0, 2), (99, 1, 1), (98, 1, 2)])


def test_connected_components_handle_long_chains_stars_and_self_loops(spark, draw):
    chain = draw.sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(150, 199)),
        (300, 300),
    ]
    edges += [(draw.randrange(400, 460), draw.randrange(400, 460)) for _ in range(40)]
    roots = components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(make_df(spark, edges, "one int, other int"))
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("dense_from", [1, 64, 1000])
def test_cooccurrence_counts_are_exact_for_dense_and_sparse_paths(
    spark, draw, dense_from
):
    items = ["", "é", "\uffff", "\U0001f600", *map(str, range(200))]
    sizes = [200, 150, 64] + [1, 2, 5] * 200
    baskets = [
        (sorted(draw.sample(items, size)), draw.randrange(1, 4)) for size in sizes
    ]
    expected = Counter()
    for basket, copies in baskets:
        expected.update(dict.fromkeys(combinations_with_replacement(basket, 2), copies))
    baskets_df = make_df(spark, baskets, "items array<string>, copies bigint").coalesce(
        2
    )
    actual = {
        (a, b): count
        for a, b, count in count_cooccurrences(baskets_df, dense_from).collect()
    }
    assert actual == expected


@pytest.mark.parametrize("most", [5, 12])
def test_nearest_entry_search_matches_brute_force(spark, draw, most):
    tokens = ["", "é", *"abcdefghij", *map(str, range(most - 5))]
    dictionary = [
        (f"E{n}", draw.randrange(3), draw.sample(tokens, n % most)) for n in range(40)
    ]
    queries = [
        (f"K{n}", draw.sample([*tokens, "new"], n % (most + 1))) for n in range(200)
    ]
    expected = []
    for key, query_tokens in queries:
        similarity, _, entry = max(
            (
                len({*query_tokens} & {*entry_tokens})
                / (len(query_tokens + entry_tokens) or 1),
                weight,
                entry,
            )
            for entry, weight, entry_tokens in dictionary
        )
        expected += [(key, entry)] * (similarity > 0)
    nearest_df = find_nearest_entries(
        make_df(spark, queries, "key string, tokens array<string>"),
        make_df(spark, dictionary, "entry string, weight int, tokens array<string>"),
    )
    assert_same_rows(nearest_df, expected)


def test_frequent_itemsets_are_exact(spark, draw):
    items = ["", "é", *"abcdef"]
    baskets = [draw.sample(items, draw.randrange(1, 8)) for _ in range(150)] + [
        ["rare", *items]
    ]
    baskets_df = make_df(spark, zip(baskets), "items array<string>")
    expected = itemset_counts(map(set, baskets), 12)
    assert max(map(len, expected)) >= 4
    actual = frequent_itemsets(baskets_df, 12).collect()
    assert {tuple(itemset): count for itemset, count in actual} == expected


def test_itemset_counts_are_summed_across_blocks_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "CHUNK_CANDIDATES", 4)
    divisors_expr = (
        "filter(array('2', '3', '5', '7'), divisor -> id % int(divisor) = 0)"
    )
    late_expr = "if(id >= 66000, array('late'), array())"
    baskets_df = spark.range(70_000, numPartitions=2).selectExpr(
        f"concat({divisors_expr}, {late_expr}) AS items"
    )
    baskets = [{item for item in "2357" if n % int(item) == 0} for n in range(70_000)]
    for basket in baskets[66_000:]:
        basket.add("late")
    expected = [
        (list(items), count) for items, count in itemset_counts(baskets, 600).items()
    ]
    assert_same_rows(frequent_itemsets(baskets_df, 600), expected)


def test_mines_many_large_distinct_baskets_within_one_minute(spark):
    noise_expr = "filter(sequence(1, 400), item -> pmod(xxhash64(id, item), 4) = 0)"
    frequent_expr = "if(id % 5 = 0, array('a', 'b', 'c'), array())"
    items_expr = (
        f"concat(cast({noise_expr} AS array<string>), {frequent_expr}) AS items"
    )
    timeout_timer = Timer(60, spark.sparkContext.cancelAllJobs)
    timeout_timer.start()
    try:
        actual = frequent_itemsets(
            spark.range(20_000).selectExpr(items_expr), 4000
        ).collect()
        assert timeout_timer.is_alive()
    finally:
        timeout_timer.cancel()
    expected = [
        (list(items), 4000) for size in (2, 3) for items in combinations("abc", size)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
