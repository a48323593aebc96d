"""Compare the operators against brute-force implementations on skewed input."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, lit, row_number

from tests.checking import sort_rows, rows_of
from tests.made_up import create_df
from tillhouse.operators import running
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.cooccurrence import TILE_SIZE, count_cooccurrences
from tillhouse.operators.dedupe import get_earliest_per_key, get_latest_per_key


def test_deduplication_groups_null_keys_and_sorts_null_values_lowest(spark):
    df = create_df(
        spark,
        [("a", 1), ("a", None), ("a", 2), ("a", 2), (None, 5), (None, 6)],
        "key string, value int",
    )
    assert rows_of(get_latest_per_key(df, ["key"], ["value"])) == [(None, 6), ("a", 2)]
    assert rows_of(get_earliest_per_key(df, ["key"], ["value"])) == [
        (None, 5),
        ("a", None),
    ]


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.parametrize("slices_given", [False, True])
def test_running_measures_match_window_functions(
    spark, many_tasks, group, slices_given
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + [None, "", "b"]), n, rng.choice([None, -4, 1, n]))
        for n in range(400)
    ]
    df = create_df(spark, rows, "key string, place int, value bigint")
    measures = {
        "number": running.row_number(),
        "sum": running.total("value"),
        "max": running.preceding_max("value"),
    }
    slice_by = floor(col("place") / 37) if slices_given else None

    window = Window.partitionBy(*group).orderBy("place")
    expected_df = df.select(
        "*",
        row_number().over(window),
        coalesce(F.sum("value").over(window), lit(0)),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    actual_df = running.with_running_measures(
        df, measures, group=group, order=["place"], slice_by=slice_by
    )
    assert rows_of(actual_df) == rows_of(expected_df)


def test_ties_share_a_rank(spark, many_tasks):
    values = [None, None, *[7] * 60, *range(40), *range(20)]
    df = create_df(spark, [(value,) for value in values], "value int")
    ranked_df = running.with_running_measures(
        df, {"rank": running.rank()}, order=[desc("value")]
    )
    non_null_values = [value for value in values if value is not None]
    assert rows_of(ranked_df) == sort_rows(
        (v, 1 + sum(v is None or other > v for other in non_null_values))
        for v in values
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((250, leaf) for leaf in range(200, 300)), (7, 7)]
    edges += [(rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(50)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert rows_of(
        find_connected_components(create_df(spark, edges + edges[:9], "a int, b int"))
    ) == sort_rows(expected)


def test_cooccurrences_count_all_pairs_in_sets_larger_than_tile_size(spark):
    rng = random.Random(3)
    items = [f"p{i}" for i in range(3 * TILE_SIZE)]
    itemsets = [
        sorted(rng.sample(items, size))
        for size in (0, 1, 2, 5, TILE_SIZE, TILE_SIZE + 1, len(items))
    ] * 2
    counts_df = count_cooccurrences(
        create_df(spark, [(itemset,) for itemset in itemsets], "members array<string>"),
        "members",
    )
    expected = Counter(
        pair for itemset in itemsets for pair in combinations(itemset, 2)
    )
    assert {(a, b): count for a, b, count in counts_df.collect()} == expected
