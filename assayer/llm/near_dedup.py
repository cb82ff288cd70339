"""Near-duplicate detection with MinHash LSH, Bayesian pruning and exact verification.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes whose signatures match in a band share an LSH bucket.
3. Each node is compared with the leader of each of its buckets. This takes linear time and already
   connects the large duplicate clusters.
4. Boilerplate can create hot buckets of dissimilar texts. A bound from shingle counts rules out a
   match for most of their nodes, and the rest are compared with the node that has the fewest
   private shingles. This also takes linear time.
5. In buckets that still contain several components, all cross-component pairs are compared in tiles
   of bounded size. Pairs within a component cannot change the result and are never generated.

Each comparison prunes pairs by signature inside the task, then verifies the remaining pairs against
their full shingle sets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from assayer.execution import materialize, repartition_by_keys, stage, union_all
from assayer.llm.batches import (
    SMALL_SLICE_BYTES,
    Batches,
    batches_to_rows,
    slice_batches,
)
from assayer.llm.components import connected_components
from assayer.llm.corpus import (
    DOC_FIELD,
    document_key,
    map_to_rows,
    text_or_empty,
    with_group_aggregates,
    exclude_documents,
)
from assayer.llm.minhash import MinHash
from assayer.operators.lookup import Lookup, materialize_with_join_hint

# A tile compares two chunks of a bucket by signature, or two blocks of nodes by shingle set.
CHUNK_NODES = 384
BLOCK_SHINGLES = 500_000
# Above this many chunks of dissimilar nodes, counting shingles is cheaper than comparing all pairs.
HOT_BUCKET_CHUNKS = 4


def assign_components(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. The component ID is the
    smallest ``doc_id`` in the component, and rows with that ID are kept. Null texts and texts
    without words match nothing. A null ID is used only if the component has no other. Duplicate
    rows get the same result, and sharing an ID does not connect rows. Empty input returns no rows.
    """
    return _compute_components(docs, minhash).drop("doc")


def keep_one_per_group(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``assign_components`` marks as kept, with all columns unchanged."""
    return exclude_documents(
        docs, _compute_components(docs, minhash).filter("NOT kept")
    )


def _compute_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = docs.select(document_key(docs).alias("doc"), text_or_empty())
    signatures = _compute_signatures(texts, minhash)
    nodes = stage(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"),
            F.min("doc.id").alias("least_id"),
            *(F.min(name).alias(name) for name in ("doc", "n_shingles", "signature")),
        )
    )
    memberships = stage(_find_shared_buckets(nodes, minhash))
    candidates = stage(_build_candidate_blocks(texts, nodes, memberships, minhash))

    labels = candidates.selectExpr("node", "node AS component")
    labels = _merge(
        _build_leader_tiles(memberships, candidates), candidates, labels, minhash
    )
    labels = _merge_remaining(memberships, candidates, labels, minhash)

    labelled = nodes.join(labels, "node", "left").selectExpr(
        "digest", "least_id", "coalesce(component, node) AS component"
    )
    min_ids = with_group_aggregates(
        labelled, ["component"], ["digest"], first_id=F.min("least_id")
    )
    rows = signatures.selectExpr("doc", "doc.id AS doc_id", "n_shingles", "digest")
    min_id_lookup = Lookup(min_ids.select("digest", "first_id"), ["digest"])
    rows = min_id_lookup.attach(rows, "first_id", how="left").selectExpr(
        "doc", "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS component_id"
    )
    return rows.withColumn("kept", expr("doc_id <=> component_id"))


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_documents(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, max_bytes=SMALL_SLICE_BYTES):
            for doc, shingles in zip(
                batch["doc"].to_pylist(), minhash.shingle_sets(batch["text"])
            ):
                digest = xxhash.xxh3_128_digest(shingles)
                yield doc, len(shingles), digest, minhash.signature(shingles)

    schema = f"{DOC_FIELD}, n_shingles bigint, digest binary, signature binary"
    signatures = map_to_rows(texts, hash_documents, schema)
    return stage(signatures.withColumn("row", monotonically_increasing_id()))


def _find_shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``node``, ``band``, ``bucket`` and ``leader`` for buckets with multiple nodes."""
    band_bytes = 2 * minhash.band_hashes
    banded = nodes.withColumn("band", explode(sequence(lit(0), lit(minhash.bands - 1))))
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    return with_group_aggregates(
        banded.select("node", "band", bucket.alias("bucket")),
        ["bucket"],
        ["node"],
        col("members") > 1,
        members=count("*"),
        leader=F.min("node"),
    ).drop("members")


def _build_candidate_blocks(
    texts: DataFrame, nodes: DataFrame, memberships: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign nodes that share a bucket to blocks of bounded size and attach their texts.

    Nodes with the same minimum leader are likely to be compared with each other. Co-locating them
    in a few blocks shuffles each text once per block pair instead of once per node pair.
    """
    families = memberships.groupBy("node").agg(F.min("leader").alias("family"))
    with_block_counts = with_group_aggregates(
        materialize(families.join(nodes.select("node", "doc", "n_shingles"), "node")),
        ["family"],
        ["node"],
        blocks=ceil(F.sum(col("n_shingles") + minhash.hashes) / BLOCK_SHINGLES),
    )
    block = xxhash64("family", pmod(xxhash64("node"), col("blocks"))).alias("block")
    node_blocks = materialize_with_join_hint(
        with_block_counts.select("doc", "node", block)
    )
    with_text = texts.join(node_blocks, "doc").drop("doc").dropDuplicates(["node"])
    return with_text.join(nodes.select("node", "n_shingles", "signature"), "node")


def _build_leader_tiles(memberships: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build tiles that each compare a bucket leader with its other members from one block."""
    non_leaders = (
        memberships.filter("node != leader").select("node", "leader").distinct()
    )
    return (
        non_leaders.join(candidates.select("node", "block"), "node")
        .selectExpr(
            "xxhash64(leader, block) AS tile",
            "0 AS band",
            "stack(2, 0, leader, 1, node) AS (side, node)",
        )
        .distinct()
    )


def _merge_remaining(
    memberships: DataFrame, candidates: DataFrame, labels: DataFrame, minhash: MinHash
) -> DataFrame:
    """Update the component labels with matches that do not involve a bucket leader."""
    members, chunk_counts = _chunk_buckets(memberships, labels)
    is_hot = col("rest_chunks") > HOT_BUCKET_CHUNKS
    if not chunk_counts.frame.filter(is_hot).isEmpty():
        members = stage(chunk_counts.attach(members, "rest_chunks"))
        eligible = stage(_thin_out(members.filter(is_hot), candidates, minhash))
        labels = _merge(
            _build_leader_tiles(eligible, candidates), candidates, labels, minhash
        )
        members, chunk_counts = _chunk_buckets(
            union_all([members.filter(~is_hot), eligible]), labels
        )
    return _merge(
        _build_remaining_tiles(members, chunk_counts), candidates, labels, minhash
    )


def _thin_out(members: DataFrame, candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep members that could match another component in their bucket, and pick a new ``leader``.

    A shingle is private if it occurs in only one component, and common otherwise. Nodes in
    different components intersect only in common shingles, while the private shingles of both add
    to their union. The new leader has the fewest private shingles, which gives an upper bound on
    every cross-component Jaccard similarity in its bucket.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=SMALL_SLICE_BYTES):
            shingle_sets = list(minhash.shingle_sets(batch["text"]))
            row_indices = np.repeat(np.arange(len(batch)), list(map(len, shingle_sets)))
            hashes = pa.array(np.concatenate(shingle_sets).view(np.int64))
            yield batch.drop_columns("text").take(row_indices).append_column(
                "shingle", hashes
            )

    hot_nodes = materialize_with_join_hint(
        members.select("node", "component").distinct()
    )
    texts = candidates.join(hot_nodes, "node").select("node", "component", "text")
    shingles = texts.mapInArrow(
        explode_shingles, "node bigint, component bigint, shingle bigint"
    )
    flagged = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS common")
    )
    shingle_counts = (
        Lookup(flagged.filter("common"), ["shingle"])
        .attach(shingles, "common")
        .groupBy("node")
        .agg(count("*").alias("n_common"))
        .join(candidates.select("node", "n_shingles"), "node")
        .withColumn("n_private", col("n_shingles") - col("n_common"))
    )
    member_stats = with_group_aggregates(
        stage(members.join(shingle_counts, "node")),
        ["bucket"],
        ["node"],
        plainest=F.min(struct("n_private", "node")),
    )
    may_match = (
        f"100 * n_common >= {minhash.percent} * (n_shingles + plainest.n_private)"
    )
    return member_stats.filter(may_match).selectExpr(
        "node", "band", "bucket", "plainest.node AS leader"
    )


def _chunk_buckets(
    memberships: DataFrame, labels: DataFrame
) -> tuple[DataFrame, Lookup]:
    """Return memberships with component labels, and chunk counts for multi-component buckets."""
    members = materialize(
        memberships.select("node", "band", "bucket").join(labels, "node")
    )
    largest = F.max(struct("count", "component"))
    chunk_counts = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            largest["component"].alias("main"),
            ceil(largest["count"] / CHUNK_NODES).alias("main_chunks"),
            ceil((F.sum("count") - largest["count"]) / CHUNK_NODES).alias(
                "rest_chunks"
            ),
        )
        .filter("rest_chunks > 0")
    )
    return members, Lookup(chunk_counts, ["bucket"])


def _build_remaining_tiles(members: DataFrame, chunk_counts: Lookup) -> DataFrame:
    """Build tiles covering all node pairs in a bucket, except within its largest component."""
    chunk = """if(component = main,
                  rest_chunks + pmod(xxhash64(node), main_chunks),
                  pmod(xxhash64(node), rest_chunks))"""
    opposite = (
        "explode(sequence(0, rest_chunks + if(component = main, 0, main_chunks) - 1))"
    )
    return (
        chunk_counts.attach(members, "main", "main_chunks", "rest_chunks")
        .selectExpr("*", f"{chunk} AS chunk", f"{opposite} AS opposite")
        .selectExpr(
            "xxhash64(bucket, least(chunk, opposite), greatest(chunk, opposite)) AS tile",
            "band",
            "int(chunk > opposite) AS side",
            "node",
        )
    )


def _merge(
    tiles: DataFrame, candidates: DataFrame, labels: DataFrame, minhash: MinHash
) -> DataFrame:
    """Merge components connected by a verified match in any tile and return the updated labels."""
    members = tiles.join(candidates.drop("text").join(labels, "node"), "node").select(
        "tile", "band", "side", "node", "component", "block", "n_shingles", "signature"
    )
    candidate_pairs = map_to_rows(
        _partition_by_tile(members),
        partial(_prune_pairs, minhash=minhash),
        "node bigint, component bigint, low_block bigint, high_block bigint, "
        "partners array<bigint>",
    )
    to_verify = (
        candidate_pairs.groupBy(
            xxhash64("low_block", "high_block").alias("tile"), "node", "component"
        )
        .agg(flatten(collect_list("partners")).alias("partners"))
        .join(candidates.select("node", "text"), "node")
        .select("tile", "node", "component", "partners", "text")
    )
    edges = map_to_rows(
        _partition_by_tile(to_verify),
        partial(_verify_pairs, minhash=minhash),
        "a bigint, b bigint",
    )
    roots = connected_components(edges).withColumnRenamed("node", "component")
    merged = Lookup(roots, ["component"]).attach(labels, "root", how="left")
    return materialize(
        merged.selectExpr("node", "coalesce(root, component) AS component")
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return repartition_by_keys(rows, "tile").sortWithinPartitions("tile")


def _prune_pairs(batches: Batches, minhash: MinHash) -> Iterator[tuple]:
    """Prune each tile's candidate pairs by set size and signature.

    Both nodes of a remaining pair are emitted, but only one lists the other in ``partners``.
    """
    for _, tile in groupby(batches_to_rows(batches), itemgetter(0)):
        _, bands, sides, nodes, labels, blocks, sizes, signatures = zip(*tile)
        side = np.array(sides)
        label = np.array(labels)
        size = np.array(sizes)
        # Order the pairs of a one-sided tile by node ID so that task retries are deterministic.
        order = side if side.any() else np.array(nodes)
        size_mask = 100 * size[:, None] >= minhash.percent * size
        pairs = np.argwhere(
            (order[:, None] < order)
            & (label[:, None] != label)
            & size_mask
            & size_mask.T
        )
        hashes = np.frombuffer(b"".join(signatures), "<u2").reshape(len(nodes), -1)
        pairs = minhash.first_shared_band(
            hashes, minhash.survivors(hashes, pairs), bands[0]
        )

        partners = defaultdict(list)
        for i, j in pairs.tolist():
            partners[i, blocks[j]].append(nodes[j])
            partners.setdefault((j, blocks[i]), [])
        for (i, block), partner_nodes in partners.items():
            yield nodes[i], labels[i], *sorted((blocks[i], block)), partner_nodes


def _verify_pairs(batches: Batches, minhash: MinHash) -> Iterator[tuple[int, int]]:
    """Verify pairs against their full shingle sets, skipping any already connected in the tile."""

    def iter_shingled_rows() -> Iterator[tuple]:
        for batch in slice_batches(batches, max_bytes=SMALL_SLICE_BYTES):
            other_columns = batch.drop_columns("text").to_pydict().values()
            yield from zip(*other_columns, minhash.shingle_sets(batch["text"]))

    for _, tile in groupby(iter_shingled_rows(), itemgetter(0)):
        members = {node: details for _, node, *details in tile}
        parents: dict[int, int] = {}
        for label, partners, shingles in members.values():
            for other_label, _, other_shingles in map(members.get, partners):
                low, high = sorted(
                    (_find_root(parents, label), _find_root(parents, other_label))
                )
                if low != high and minhash.are_similar(shingles, other_shingles):
                    parents[high] = low
        yield from ((label, _find_root(parents, label)) for label in parents)


def _find_root(parents: dict[int, int], label: int) -> int:
    while label in parents:
        parents[label] = parents.get(parents[label], parents[label])
        label = parents[label]
    return label
