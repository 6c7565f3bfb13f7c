"""Test the generic operators against brute-force results on skewed keys, long chains and cycles."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from mastbook.operators.components import find_connected_components
from mastbook.operators.forest import aggregate_subtrees, trace_to_root
from mastbook.operators.frames import run_concurrently
from mastbook.operators.joins import lookup_join, salted_join
from mastbook.operators.line_counts import count_lines_per_file
from mastbook.operators.numbering import (
    PIECE,
    with_group_row_numbers,
    with_running_total,
    stage_sorted,
)
from mastbook.operators.similarity import find_nearest_sets
from mastbook.operators.tally import summarise_value_counts
from tests.support import (
    SKEW_JOIN_SETTINGS,
    Stopped,
    to_multiset,
    get_final_plan,
    make_df,
    settings,
)


def test_value_counts_sort_by_code_point_and_keep_empty_strings(spark):
    df = make_df(
        spark, [(1, v) for v in ["b", "B", "b", "", "𝐋", "￮"]], "key int, value string"
    )
    assert summarise_value_counts(df, "key", "value", "text").collect() == [
        (1, "1x 1xB 2xb 1x￮ 1x𝐋")
    ]


def test_lookup_join_allows_skew_optimisation_between_aggregations(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(0, 90_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max("count"), F.max("value"))
        )


def test_lookup_join_matches_null_keys(spark):
    df = make_df(spark, [(None,), (1,), (2,)], "key int")
    lookup_df = make_df(spark, [(None, "none"), (1, "one")], "key int, name string")
    assert to_multiset(lookup_join(df, lookup_df, ["key"])) == to_multiset(
        [(None, "none"), (1, "one"), (2, None)]
    )


def test_salted_join_matches_inner_join_and_distributes_skewed_key(spark):
    left = [("hot", n) for n in range(300)] + [
        ("cold", 1),
        ("cold", 1),
        ("alone", 1),
        (None, 1),
    ]
    right = [("hot", n) for n in range(20)] + [("cold", 2), ("other", 1), (None, 1)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = salted_join(
            make_df(spark, left, "key string, a int"),
            make_df(spark, right, "key string, b int"),
            ["key"],
            rows_per_salt=10,
        )
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_row_numbering_splits_skewed_group_across_partitions(spark):
    rng = random.Random(3)
    groups = ["hot"] * 900 + [rng.choice(["a", "z", "", None]) for _ in range(300)]
    rows = [(group, rng.randrange(400)) for group in groups]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sorted_df = stage_sorted(
            make_df(spark, rows, "group string, value int"), "group", "value"
        )
    assert sorted_df.where(col("group") == "hot").select(PIECE).distinct().count() >= 4
    assert to_multiset(
        with_group_row_numbers(sorted_df, ["group"], "number")
    ) == to_multiset(
        (group, value, row_number)
        for group in set(groups)
        for row_number, value in enumerate(
            sorted(v for g, v in rows if g == group), start=1
        )
    )


def test_counts_distinct_lines_across_bitmap_word_boundaries(spark):
    line_numbers = [
        -64,
        -1,
        0,
        1,
        63,
        63,
        64,
        127,
        128,
        2**40,
        2**63 - 1,
        *range(640, 704),
    ]
    lines_df = make_df(
        spark, [(1, n) for n in line_numbers] + [(2, 0)], "file_id int, line_no bigint"
    )
    counts_df = count_lines_per_file(
        lines_df, all=lit(True), below_header=col("line_no") > 0
    )
    assert to_multiset(counts_df) == to_multiset([(1, 74, 71), (2, 1, 0)])


def test_run_concurrently_propagates_exceptions(spark):
    def fail():
        raise Stopped

    assert run_concurrently(spark, [lambda: 1, lambda: 2]) == [1, 2]
    with pytest.raises(Stopped):
        run_concurrently(spark, [lambda: 1, fail])


@pytest.fixture(scope="module")
def parents():
    """Return a child-to-parent mapping.

    It contains a long chain, an orphaned branch and cycles of several lengths, with extra
    descendants attached at random.
    """
    rng = random.Random(5)
    parent_by_gid = {
        0: None,
        **{n: n - 1 for n in range(1, 70)},
        100: -1,
        101: 100,
        102: 102,
        103: None,
    }
    for start, length in ((200, 2), (210, 4), (220, 7)):
        parent_by_gid |= {start + n: start + (n + 1) % length for n in range(length)}
    for gid in range(1000, 1300):
        parent_by_gid[gid] = 101 if gid % 3 == 0 else rng.choice(list(parent_by_gid))
    return parent_by_gid


def get_ancestor_chain(parents, gid):
    """Return the node and its ancestors, nearest first, or ``None`` if the chain reaches a cycle."""
    chain = [gid]
    while parents[chain[-1]] in parents:
        chain.append(parents[chain[-1]])
        if len(chain) > len(parents):
            return None
    return chain


def test_trace_to_root(spark, parents):
    def get_expected_row(gid):
        chain = get_ancestor_chain(parents, gid)
        if chain is None:
            return gid, "cycle", None, None
        root = chain[-1]
        return (
            gid,
            "rooted" if parents[root] is None else "orphaned",
            root,
            len(chain) - 1,
        )

    nodes_df = make_df(spark, parents.items(), "gid bigint, parent bigint")
    assert to_multiset(trace_to_root(nodes_df)) == to_multiset(
        map(get_expected_row, parents)
    )


def test_aggregate_subtrees(spark, parents):
    descendants_by_gid = defaultdict(list)
    for gid in parents:
        for depth, ancestor in enumerate(
            (get_ancestor_chain(parents, gid) or [])[1:], start=1
        ):
            descendants_by_gid[ancestor].append((depth, gid))
    nodes_df = make_df(spark, parents.items(), "gid bigint, parent bigint")
    totals_df = aggregate_subtrees(
        nodes_df.withColumn("weight", col("gid")), ["weight"]
    )
    assert to_multiset(
        totals_df.select("gid", "children", "height", "weight")
    ) == to_multiset(
        (
            gid,
            sum(depth == 1 for depth, _ in descendants),
            max(descendants)[0],
            sum(g for _, g in descendants),
        )
        for gid, descendants in descendants_by_gid.items()
    )


def test_connected_components_of_shuffled_chain_star_and_cycles(spark):
    chain = random.Random(7).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(900, n) for n in range(500, 560)], (700, 700)]
    edges += [(801, 800), (800, 801), (801, 800)]
    expected = {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(501, 560), 900], 500),
    }
    components_df = find_connected_components(make_df(spark, edges, "a int, b int"))
    assert to_multiset(components_df) == to_multiset({**expected, 801: 800}.items())


def test_nearest_sets_matches_many_identical_sets(spark):
    sets = [(n, [1, 2, 3]) for n in range(2000)] + [(5000, [1, 2, 3, 4]), (5001, [9])]
    neighbours_df = find_nearest_sets(
        make_df(spark, sets, "key int, members array<int>"), "key", "members"
    )
    rows = {row.key: row for row in neighbours_df.collect()}
    assert len(rows) == len(sets)
    assert all(rows[n].similarity == 1 and rows[n].neighbour != n for n in range(2000))
    assert (rows[5000].similarity, rows[5001].similarity) == (0.75, 0)


def test_single_set_has_no_neighbour(spark):
    sets_df = make_df(spark, [(1, [4, 5])], "key int, members array<int>")
    neighbours_df = find_nearest_sets(sets_df, "key", "members")
    assert neighbours_df.collect() == [(1, [4, 5], None, 0.0)]


def test_neighbours_do_not_depend_on_partitioning(spark):
    rng = random.Random(4)
    rows = [(key, sorted(rng.sample(range(40), 8))) for key in range(300)]
    sets_df = make_df(spark, rows, "key int, members array<int>")
    results = []
    for num_partitions in (1, 23):
        conf = {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": num_partitions,
        }
        with settings(spark, conf):
            results.append(
                to_multiset(
                    find_nearest_sets(sets_df, "key", "members", orderings=7).drop(
                        "members"
                    )
                )
            )
    assert results[0] == results[1]


def test_running_total_continues_across_partitions(spark):
    df = spark.range(1, 301).withColumn("group", when(col("id") > 10, "hot"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        totals_df = with_running_total(
            stage_sorted(df, "group", "id"), ["group"], "id", "total"
        )
    expected = [(n, n * (n + 1) // 2 - 55 * (n > 10)) for n in range(1, 301)]
    assert to_multiset(totals_df.select("id", "total")) == to_multiset(expected)
