"""A Jaccard similarity self-join on word n-grams, with Bayesian candidate pruning.

1. Identical texts are collapsed into one node, so exact duplicates add no further cost.
2. Nodes that share an LSH band of their MinHash signatures become candidates. Large buckets are
   split into blocks, and each pair of blocks (a tile) is a unit of work.
3. Within each tile, signatures are compared a few values at a time. A pair is pruned as soon as
   the posterior probability that it meets the threshold falls below the tolerance.
4. Text is fetched only for nodes with a remaining candidate pair, and those pairs are verified
   with exact Jaccard similarity.

Pairs are never shuffled. Each tile emits a link count and one spanning forest edge per node, and
the duplicate clusters are the connected components of those edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.llm.arrays import (
    SLICE_BYTES,
    Batches,
    find_group_starts,
    split_by_size,
    slice_batches,
    align_batches_to_groups,
)
from verdigrid.llm.components import connected_components, find_local_roots
from verdigrid.llm.frames import (
    id_sort_fields,
    salted_join,
    drop_group_duplicates,
    row_key,
    split_by_keys,
    checkpoint_rows,
    checkpoint_with_metrics,
    select_texts,
)
from verdigrid.llm.minhash import (
    BAND_BITS,
    TILE_KEYS,
    JaccardSettings,
    ShingleSets,
    compute_min_matches,
    compute_signatures,
    find_candidate_pairs,
)
from verdigrid.operators import skew


def find_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``text`` whose shingle sets meet the Jaccard threshold.

    Text is lower-cased and tokenised on ASCII whitespace. Returns one row per input row:
    ``doc_id``, ``class_id`` (the smallest id in the cluster), ``n_links`` (the number of other
    similar rows, including exact duplicates), ``class_size``, ``kept`` (whether it is the first
    row of its cluster) and ``row_key`` (a fingerprint of id and text). Neither bucket sizes nor
    matches per row are capped.

    The threshold is inclusive. A text with fewer words than the shingle size forms a single
    shingle, so null, empty and blank texts match only each other. Long texts are not truncated.
    Null ids sort last. Repeated rows are exact duplicates and get the same result. Empty input
    produces empty output. Other columns are ignored.
    """
    texts = select_texts(documents, row_key()).withColumn("digest", _text_digest())
    signatures = checkpoint_rows(_compute_signatures(texts, settings))
    nodes = signatures.groupBy("digest", "bytes", "signature").agg(
        F.min(F.struct(*id_sort_fields())).alias("first"), F.count("*").alias("copies")
    )
    nodes = checkpoint_rows(nodes.withColumn("node", F.monotonically_increasing_id()))

    candidates = checkpoint_rows(
        _prune_candidates(_assign_tiles(nodes, settings), settings)
    )
    links = checkpoint_rows(
        _verify_candidates(_join_texts(candidates, nodes, texts), settings)
    )

    clusters = _build_clusters(nodes.select("node", "digest", "first", "copies"), links)
    rows = salted_join(
        signatures.select("doc_id", "row_key", "digest"), clusters, "digest", "copies"
    )
    return rows.select(
        "doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        "n_links",
        "class_size",
        (F.col("keeper") == F.struct(*id_sort_fields())).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by :func:`find_near_duplicates`."""
    clusters = find_near_duplicates(documents, settings)
    return drop_group_duplicates(documents, clusters.filter("class_size > 1"))


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _compute_signatures(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    def add_signatures(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=SLICE_BYTES // 2):
            rows = pa.array(
                [row.tobytes() for row in compute_signatures(batch["text"], settings)]
            )
            yield batch.drop_columns("text").append_column("signature", rows)

    texts_with_size = texts.withColumn("bytes", F.octet_length("text"))
    return texts_with_size.mapInArrow(
        add_signatures,
        "doc_id bigint, row_key bigint, digest binary, bytes int, signature binary",
    )


def _assign_tiles(nodes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Replicate each node to its block's tiles in every LSH bucket it shares with another node."""

    def bucket_expr(band: int) -> str:
        band_sql = f"substr(signature, {band * settings.band_values + 1}, {settings.band_values})"
        return f"shiftleft(xxhash64({band_sql}), {BAND_BITS}) | {band}"

    min_load = settings.block_bytes // settings.block_texts
    banded = nodes.selectExpr(
        "node",
        f"least(greatest(bytes, {min_load}), {settings.block_bytes}) AS load",
        f"explode(array({', '.join(map(bucket_expr, range(settings.bands)))})) AS bucket",
    )
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum("load") / settings.block_bytes).alias("blocks"),
    )
    members = salted_join(
        banded.drop("load"), buckets.filter("members > 1"), "bucket", "members"
    )
    members = members.join(
        nodes.select("node", "signature").hint("merge"), "node"
    ).selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS facing",
    )
    return members.selectExpr(
        "bucket",
        "least(block, facing) AS low_block",
        "greatest(block, facing) AS high_block",
        "block",
        "node",
        "signature",
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return skew.spread(members, *TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "block", "node"
    )


def _prune_candidates(members: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Keep the members of each tile that still have a candidate pair in it after pruning."""
    min_matches = compute_min_matches(settings)

    def prune_batches(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, TILE_KEYS):
            is_candidate = np.zeros(batch.num_rows, bool)
            for left, right in find_candidate_pairs(batch, settings, min_matches):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    return _partition_by_tile(members).mapInArrow(prune_batches, members.schema)


def _join_texts(members: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    keys = nodes.join(members.hint("merge"), "node", "left_semi")
    keys, metrics = checkpoint_with_metrics(
        keys.select("node", "digest", "copies", "first.row_key")
    )
    texts = texts.select("row_key", "text")
    if metrics["rows"] > skew.BROADCAST_ROWS:
        texts, _ = split_by_keys(texts, keys.select("row_key"), exact=False)
    matched = texts.join(skew.broadcast_if_small(keys, metrics["rows"]), "row_key")
    matched = matched.filter(F.col("digest") == _text_digest()).select(
        "node", "copies", "text"
    )
    matched = matched.dropDuplicates(["node"])
    return members.join(matched.hint("merge"), "node")


def _verify_candidates(members: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Verify pairs exactly, returning each linked ``node``'s ``root`` and ``links`` per tile."""
    min_matches = compute_min_matches(settings)

    def compute_links(tiles: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = ShingleSets(tiles["text"], settings.shingle_words)
        nodes, node_idx = np.unique(tiles["node"].to_numpy(), return_inverse=True)
        copies = tiles["copies"].to_numpy()
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for left, right in find_candidate_pairs(tiles, settings, min_matches):
            is_similar = shingle_sets.similarity(left, right) >= settings.threshold
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, node_idx[left], copies[right])
            np.add.at(link_counts, node_idx[right], copies[left])
            roots = find_local_roots(
                len(nodes), roots[node_idx[left]], roots[node_idx[right]]
            )[roots]
        result = pa.record_batch(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        )
        return result.filter(link_counts > 0)

    def verify(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, TILE_KEYS):
            offsets = np.append(find_group_starts(batch, TILE_KEYS), batch.num_rows)
            tile_bytes = np.add.reduceat(
                pc.binary_length(batch["text"]).to_numpy(), offsets[:-1]
            )
            for start, stop in split_by_size(tile_bytes, SLICE_BYTES):
                yield compute_links(batch[offsets[start] : offsets[stop]])

    return _partition_by_tile(members).mapInArrow(
        verify, "node bigint, root bigint, links bigint"
    )


def _build_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``copies``, ``n_links`` and the cluster's ``keeper`` and ``class_size`` per digest."""
    edges = links.filter("node > root").selectExpr("node AS high", "root AS low")
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(edges).join(link_counts, "node")
    nodes = checkpoint_rows(nodes.join(components, "node", "left"))
    clustered = nodes.filter("component IS NOT NULL")
    clusters = clustered.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    isolated = nodes.filter("component IS NULL").selectExpr(
        "*", "first AS keeper", "copies class_size"
    )
    clustered = salted_join(clustered, clusters, "component", "class_size", narrow=True)
    return isolated.unionByName(clustered).selectExpr(
        "digest",
        "copies",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "keeper",
        "class_size",
    )
