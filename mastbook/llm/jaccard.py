"""Exact Jaccard similarity self-join on word shingles, and connected components of the result.

1. Identical texts are deduplicated.
2. Texts that share one of their rarest signatures (see ``shingles``) form a candidate group
   (``family``). No edge crosses groups, and a text with enough unique content belongs to none.
3. Each group is hash-partitioned into chunks of bounded size. A task processes one tile (one or two
   chunks) and joins it using signature trees, which verify every edge.
4. A text is only sent to another chunk's tile if that chunk contains one of its rarest signatures.
   This avoids an all-pairs comparison in groups that grew large through chains of weak similarity.

Text is split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hash. A text
shorter than the shingle size yields one shingle, and a text with no words yields none.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mastbook.llm.documents import (
    join_results,
    deduplicate_texts,
    find_duplicate_values,
    stored,
    text_digest,
    map_text_batches,
)
from mastbook.llm.shingles import (
    SIGNATURES_SCHEMA,
    SIZE_CLASS_MASK,
    Similarity,
    build_shingle_sets,
    compute_signatures,
)
from mastbook.llm.signature_tree import (
    UnionFind,
    Node,
    build_tree,
    build_leaves,
    find_similar_leaves,
)
from mastbook.operators.components import find_connected_components
from mastbook.operators.joins import lookup_join, salted_join
from mastbook.storage.scratch import drop_staged_tables

# Target weight per chunk. A text's weight is its shingle count plus a fixed overhead.
CHUNK_WEIGHT = 1 << 18
TEXT_WEIGHT = 1 << 10
TILE_KEYS = ("family", "low", "high")
TILE_COLUMNS = (*TILE_KEYS, "chunk", "label", "first_id", "text")
CHUNKS_PER_BLOCK = 64


def with_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in the connected component.

    The similarity threshold is inclusive. A text that is null or has no words matches nothing and
    keeps its own id. Matching is by text, so rows that share an id are evaluated independently and
    duplicate rows get the same result. A null id is only chosen if the component has no other id.
    Texts are not truncated. Each input row is returned once with its other columns; existing
    columns with the output names are replaced. ``chunk_weight`` bounds memory per task and does not
    affect the result.
    """
    components = _assign_components(docs, similarity, chunk_weight).drop("is_first")
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return join_results(docs, components, digest=text_digest()).withColumn(
        "component_id", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Return the row with the lowest ``doc_id`` in each component, unchanged.

    Duplicate rows and identical texts are also reduced to one row, even if the text has no words.
    """
    representatives = _assign_components(docs, similarity, chunk_weight).where(
        "is_first"
    )
    nulls_last = struct(col("doc_id").isNull(), "doc_id")
    return (
        docs.select(
            text_digest().alias("digest"), struct("*").alias("document"), "doc_id"
        )
        .groupBy("digest")
        .agg(min_by("document", nulls_last).alias("document"))
        .join(representatives, "digest", "left_semi")
        .select("document.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_weight: int = CHUNK_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to those texts.

    Each text is represented by its lowest id. Pairs have ``doc_id`` <= ``other_id`` and the shingle
    counts ``n_shared`` and ``n_union``. The second DataFrame maps each ``doc_id`` to its
    ``representative``.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        edges = tiles.groupBy(*TILE_KEYS).applyInArrow(
            lambda tile: _find_tile_edges(tile, similarity),
            "one long, other long, n_shared long, n_union long",
        )
        ordered_ids = least("one", "other").alias("doc_id"), greatest(
            "one", "other"
        ).alias("other_id")
        return stored(edges.select(*ordered_ids, "n_shared", "n_union"))

    texts, candidates, keys = _build_candidate_groups(docs, similarity)
    singletons = candidates.withColumns(
        {"label": col("node"), "in_majority": lit(False)}
    )
    pairs = _join_across_chunks(singletons, keys, chunk_weight, find_edges)
    drop_staged_tables(candidates, keys)
    representatives = texts.select("digest", col("first_id").alias("representative"))
    membership = join_results(
        docs.select("doc_id", "text"), representatives, digest=text_digest()
    )
    return pairs, membership.drop("text")


def _assign_components(
    docs: DataFrame, similarity: Similarity, chunk_weight: int
) -> DataFrame:
    """Map each text ``digest`` to its component, flagging the representative with ``is_first``."""
    texts, candidates, keys = _build_candidate_groups(docs, similarity)
    labelled_texts = _with_component_labels(
        texts, _find_components(candidates, keys, similarity, chunk_weight)
    )
    drop_staged_tables(candidates, keys)
    representative = F.min(struct(col("first_id").isNull(), "first_id", "node"))
    representatives = labelled_texts.groupBy("label").agg(representative.alias("first"))
    return lookup_join(labelled_texts, representatives, ["label"]).select(
        "digest",
        "n_shingles",
        col("first.first_id").alias("component_id"),
        (col("first.node") == col("node")).alias("is_first"),
    )


def _build_candidate_groups(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return distinct texts with ``node`` ids, candidates with their ``family``, and the rarest keys.

    Candidates include their ``text`` and a subgroup id (``circle``): the lowest node they share a
    key with directly, rather than transitively. Near-duplicates usually fall in the same subgroup.
    """

    def compute_batch_signatures(batch: pa.Array) -> list:
        shingle_sets = build_shingle_sets(batch, similarity.words)
        return [
            shingle_sets.lengths,
            compute_signatures(shingle_sets, similarity.percent),
        ]

    signatures = stored(
        map_text_batches(
            deduplicate_texts(docs), compute_batch_signatures, SIGNATURES_SCHEMA
        )
        .drop("text")
        .withColumn("node", monotonically_increasing_id())
    )
    rarest_keys = _select_rarest_shared_keys(signatures)
    texts = stored(signatures.drop("signatures"))
    drop_staged_tables(signatures)
    key_stats = rarest_keys.groupBy("key").agg(
        F.min("node").alias("leader"), count("*").alias("count")
    )
    adjacency = stored(
        lookup_join(rarest_keys, key_stats.where(col("count") > 1), ["key"], "inner")
        .groupBy("node")
        .agg(F.min("leader").alias("circle"), collect_set("leader").alias("leaders"))
    )
    components = find_connected_components(
        adjacency.select("circle", explode("leaders").alias("leader"))
    )
    node_groups = lookup_join(
        adjacency.drop("leaders"), components.toDF("circle", "least"), ["circle"]
    ).select("node", "circle", coalesce("least", "circle").alias("family"))
    candidates = texts.join(node_groups, "node")
    candidates = stored(
        candidates.join(deduplicate_texts(docs).drop("first_id"), "digest").drop(
            "digest"
        )
    )
    drop_staged_tables(adjacency, components)
    return texts, candidates, rarest_keys


def _select_rarest_shared_keys(signed: DataFrame) -> DataFrame:
    """Return the keys each text shares with other texts, excluding the ``spare`` most frequent."""
    keys = signed.select("node", inline("signatures")).select(
        "node", "spare", explode("keys").alias("key")
    )
    shared_keys = find_duplicate_values(keys, "key")
    prefix_length = greatest(size("keys") - col("spare"), lit(0))
    rarest_keys = stored(
        keys.join(shared_keys, "key")
        .groupBy("node", "spare", col("key").bitwiseAND(SIZE_CLASS_MASK))
        .agg(sort_array(collect_list(struct("count", "key"))).alias("keys"))
        .select("node", explode(F.slice("keys.key", 1, prefix_length)).alias("key"))
    )
    drop_staged_tables(shared_keys)
    return rarest_keys


def _find_components(
    candidates: DataFrame, keys: DataFrame, similarity: Similarity, chunk_weight: int
) -> DataFrame:
    """Map each connected ``node`` to its component's ``least`` node without enumerating all edges.

    Each chunk is self-joined first, which fully resolves small groups. Large groups are also
    partitioned by subgroup (``circle``), which connects most of each near-duplicate cluster in
    linear time. Finally, texts that share a key but are still in different components are joined,
    so no connection is missed.
    """

    def find_merges(tiles: DataFrame) -> DataFrame:
        return tiles.groupBy(*TILE_KEYS).applyInArrow(
            lambda tile: _tile_merges(tile, similarity), "node long, least long"
        )

    large_groups = _find_large_groups(candidates, "family", chunk_weight)
    large_group_nodes = candidates.join(large_groups, "family", "left_semi")
    large_subgroups = _find_large_groups(large_group_nodes, "circle", chunk_weight)
    group_tiles = _build_self_join_tiles(candidates, "family", large_groups, deals=1)
    subgroup_tiles = _build_self_join_tiles(
        large_group_nodes, "circle", large_subgroups, deals=2
    )
    components = find_connected_components(
        find_merges(group_tiles.union(subgroup_tiles))
    )
    if not large_groups.isEmpty():
        initial_components = components
        unresolved = _stage_multi_label_groups(
            _with_component_labels(large_group_nodes, components), "family"
        )
        components = _join_across_chunks(
            unresolved,
            keys,
            chunk_weight,
            lambda tiles: find_connected_components(
                initial_components.union(find_merges(tiles))
            ),
        )
        drop_staged_tables(initial_components, unresolved)
    drop_staged_tables(large_groups, large_subgroups)
    return components


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "label", coalesce("least", "node")
    )


def _count_chunks(condition: Column, chunk_weight: int) -> Column:
    weight = when(condition, col("n_shingles") + TEXT_WEIGHT).otherwise(0)
    return least(ceil(F.sum(weight) / chunk_weight), count_if(condition))


def _find_large_groups(
    candidates: DataFrame, group: str, chunk_weight: int
) -> DataFrame:
    """Return a staged table of the groups that need multiple ``chunks``."""
    chunk_counts = candidates.groupBy(group).agg(
        _count_chunks(lit(True), chunk_weight).alias("chunks")
    )
    return stored(chunk_counts.where(col("chunks") > 1))


def _build_self_join_tiles(
    candidates: DataFrame, group: str, large_groups: DataFrame, deals: int
) -> DataFrame:
    """Build one tile per chunk, hash-partitioning large groups with up to ``deals`` different seeds."""
    n_chunks = coalesce("chunks", lit(1))
    seed = xxhash64(lit(group), group, "deal")
    chunk_id = xxhash64(seed, pmod(xxhash64(seed, "node"), n_chunks))
    return (
        lookup_join(candidates, large_groups, [group])
        .withColumn("deal", explode(sequence(lit(1), least(n_chunks, lit(deals)))))
        .withColumns(
            {"label": col("node"), "chunk": chunk_id, "low": chunk_id, "high": chunk_id}
        )
        .select(*TILE_COLUMNS)
    )


def _stage_multi_label_groups(df: DataFrame, group: str) -> DataFrame:
    """Stage rows from multi-label groups, flagging each group's most common label as ``in_majority``."""
    majority_labels = (
        df.groupBy(group, "label")
        .count()
        .groupBy(group)
        .agg(
            F.max(struct("count", "label")).alias("commonest"),
            count("*").alias("labels"),
        )
        .where(col("labels") > 1)
    )
    in_majority = (col("label") == col("commonest.label")).alias("in_majority")
    return stored(
        lookup_join(df, majority_labels, [group], "inner").select(
            *df.columns, in_majority
        )
    )


def _join_across_chunks(
    candidates: DataFrame,
    keys: DataFrame,
    chunk_weight: int,
    join_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``join_fn`` to tiles that cover each pair sharing a key but not a label exactly once.

    ``join_fn`` must return a staged result. Each group's majority label gets its own chunks, so the
    remaining candidates occupy as few chunks as possible.
    """
    in_majority = col("in_majority")
    n_minor = col("n_minor")
    n_major = col("n_major")
    chunk_counts = candidates.groupBy("family").agg(
        _count_chunks(~in_majority, chunk_weight).alias("n_minor"),
        _count_chunks(in_majority, chunk_weight).alias("n_major"),
    )
    node_hash = xxhash64("node")
    chunk_id = when(in_majority, n_minor + pmod(node_hash, n_major)).otherwise(
        pmod(node_hash, n_minor)
    )
    chunked_nodes = lookup_join(
        candidates, chunk_counts, ["family"], "inner"
    ).withColumn("chunk", chunk_id)
    inverted_index = _stage_multi_label_groups(
        keys.join(chunked_nodes.select("node", "label", "chunk"), "node"), "key"
    )
    tiles = chunked_nodes.join(
        _find_candidate_chunks(inverted_index), "node"
    ).withColumns(
        {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
    )
    result = join_fn(tiles.select(*TILE_COLUMNS))
    drop_staged_tables(inverted_index)
    return result


def _find_candidate_chunks(inverted_index: DataFrame) -> DataFrame:
    """Return, for each ``node``, every ``partner`` chunk that contains one of its keys.

    Nodes with a key's majority label are already connected, so they only probe for nodes with other
    labels. Chunks are joined in blocks, each encoded as a bitmask.
    """
    block = floor(col("chunk") / CHUNKS_PER_BLOCK).alias("block")
    chunk_bit = expr(f"shiftleft(1L, int(chunk % {CHUNKS_PER_BLOCK}))")
    chunk_masks = inverted_index.groupBy("key", "in_majority", block).agg(
        bit_or(chunk_bit).alias("bits")
    )
    probe_flags = when(col("in_majority"), lit([False])).otherwise(lit([False, True]))
    probes = inverted_index.select(
        "node", "key", explode(probe_flags).alias("in_majority")
    )
    return (
        salted_join(probes, chunk_masks, ["key", "in_majority"])
        .groupBy("node", "block")
        .agg(bit_or("bits").alias("bits"))
        .withColumn("bit", explode(sequence(lit(0), lit(CHUNKS_PER_BLOCK - 1))))
        .where(bit_get("bits", "bit") == 1)
        .select("node", (col("block") * CHUNKS_PER_BLOCK + col("bit")).alias("partner"))
    )


def _build_tile_trees(
    tile: pa.Table, similarity: Similarity
) -> Iterator[tuple[Node, Node]]:
    """Yield the pair of signature trees to join for a tile, or nothing if either chunk is empty."""
    leaves = build_leaves(
        build_shingle_sets(tile["text"].combine_chunks(), similarity.words)
    )
    chunk_ids = tile["chunk"].to_pylist()
    trees = {
        c: build_tree(leaf for leaf in leaves if chunk_ids[leaf.member] == c)
        for c in set(chunk_ids)
    }
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    if low in trees and high in trees:
        yield trees[low], trees[high]


def _tile_merges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    components = UnionFind(tile["label"].to_pylist())
    for trees in _build_tile_trees(tile, similarity):
        for left, right, _ in find_similar_leaves(
            *trees, similarity.percent, components.are_joined
        ):
            components.link(left, right)
    return _to_arrow_table(components.merges(), ["node", "least"])


def _find_tile_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    doc_ids = tile["first_id"].to_pylist()
    edges = [
        (
            doc_ids[left.member],
            doc_ids[right.member],
            n_shared,
            left.largest + right.largest - n_shared,
        )
        for trees in _build_tile_trees(tile, similarity)
        for left, right, n_shared in find_similar_leaves(*trees, similarity.percent)
    ]
    return _to_arrow_table(edges, ["one", "other", "n_shared", "n_union"])


def _to_arrow_table(rows: list[tuple], column_names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(column_names)
    return pa.table([pa.array(column, pa.int64()) for column in columns], column_names)
