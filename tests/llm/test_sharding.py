"""Tests for k-d tree sharding against a recursive reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, when

from mastbook.llm.sharding import with_shards, write_shards
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_edge_case_rows,
)
from tests.support import make_df, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def compute_leaf_shards(points, n_shards):
    """Return each shard's sorted IDs for ``(id, x, y, size)`` points; x and y must span the same range."""
    if n_shards == 1:
        return [sorted(point[0] for point in points)]
    axis = max(
        (1, 2), key=lambda a: max(p[a] for p in points) - min(p[a] for p in points)
    )
    points, n_left = sorted(points, key=lambda point: point[axis]), n_shards // 2
    cum_sizes = list(accumulate(point[3] for point in points))
    split = sum(
        (end - p[3] / 2) * n_shards < cum_sizes[-1] * n_left
        for end, p in zip(cum_sizes, points)
    )
    return compute_leaf_shards(points[:split], n_left) + compute_leaf_shards(
        points[split:], n_shards - n_left
    )


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_nodes_split_at_weighted_median_of_widest_dimension(spark):
    rng = random.Random(3)
    xs = rng.sample(range(257), 257)
    ys = rng.sample(range(257), 257)
    points = [(n, x, y, rng.randrange(1, 90)) for n, (x, y) in enumerate(zip(xs, ys))]
    df = make_df(spark, points, "doc_id long, x int, y double, bytes long")
    target_bytes = sum(point[3] for point in points) // 6 + 1
    with settings(spark, NO_COALESCE_SETTINGS):
        sharded = with_shards(
            df,
            ["x", "y"],
            target_bytes=target_bytes,
            size=col("bytes"),
            group=col("doc_id"),
        ).collect()
    actual = [
        [row.doc_id for row in shard] for shard in group_by_shard(sharded).values()
    ]
    assert actual == compute_leaf_shards(points, 6)


def test_splits_skewed_source_and_large_duplicate_group_but_not_small_groups(
    spark, tmp_path
):
    texts = [generate_text(0, 20)] * 1_000 + [
        generate_text(1 + n // 2, 20) for n in range(2_000)
    ]
    docs = make_documents(spark, texts).withColumn(
        "source", when(col("doc_id") < 2_500, "hot")
    )
    sharded = with_shards(docs, ["source"], shards=5)
    rows = sharded.collect()
    sizes = [
        sum(len(row.text) + 8 for row in shard)
        for shard in group_by_shard(rows).values()
    ]
    assert len(sizes) == 5 and max(sizes) < 1.02 * min(sizes)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [texts[0]]

    write_shards(sharded, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 5
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(texts)


def test_handles_edge_case_rows(spark):
    non_finite_score = when(col("doc_id") > 5, float("nan")).when(
        col("doc_id") > 3, float("inf")
    )
    docs = make_edge_case_documents(spark, "shard", "slot").withColumn(
        "score", non_finite_score
    )
    sharded = with_shards(docs, ["lang", "score", "doc_id"], shards=3)
    assert group_by_shard(
        collect_edge_case_rows(sharded, "shard", "slot", "score")
    ).keys() <= {0, 1, 2}
    assert with_shards(make_documents(spark, []), ["doc_id"], shards=2).isEmpty()


@pytest.mark.parametrize("wish", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}])
def test_requires_exactly_one_positive_sizing_option(spark, wish):
    with pytest.raises(ValueError, match="either"):
        with_shards(make_documents(spark, []), ["doc_id"], **wish)
