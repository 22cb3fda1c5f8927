"""Exact and near-duplicate clustering with Order MinHash and banded alignment.

Two texts that share a sketch key are assigned to the same cluster if alignment confirms that they are similar. Only
verified matches merge clusters. The algorithm avoids enumerating all pairs in a bucket without losing connectivity:

1. Collapse exact duplicates into a single node before any comparison.
2. Align each bucket's most central member (the pivot) with the others, then remove it from the bucket. Matches merge
   components, and a bucket is resolved once all its members are in one component. This resolves most clusters.
3. Re-bucket the members of unresolved buckets by length and by their rarest k-mers, of which similar texts must share
   at least one. This splits large groups that only share a passage, and separates outliers and excerpts from duplicates.
4. Repeat step 2 with more pivots each round, aligning only across components, until all buckets are resolved.

Every step is a join or an aggregation, so no task has to hold a whole bucket in memory.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from starsift.functions.columns import alias_columns
from starsift.llm.batches import iter_rows, map_texts, to_batches
from starsift.llm.components import connected_components, relabel
from starsift.llm.keys import digest, null_to_empty, deterministic_uniform
from starsift.llm.order_minhash import (
    ROUNDING_TOLERANCE,
    OrderMinHash,
    hash_kmer_occurrences,
)
from starsift.operators.frames import Lookup, join_row_facts
from starsift.sources.scratch import materialize, scratch_table

_EDGE_SCHEMA = pa.schema([("left", pa.int64()), ("right", pa.int64())])
_PIVOT_GROWTH = 16
# Length bins per unit of log(length), which makes each bin about 6% wide.
_LENGTH_STEPS = 16
_TEXT_CACHE_SIZE = 32


def find_duplicate_clusters(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Assign each row of ``docs`` to a duplicate cluster.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster), ``kept`` (whether the document is the cluster's
    representative) and ``class_size`` (the cluster's row count).

    Texts are compared in full, ignoring case and whitespace. Null, empty and blank texts form one cluster. Clustering
    uses only the text, so ids may be null or duplicated: a null id is the representative only if the cluster has no
    other id, ties go to the smaller text digest, and rows with the same id and text get the same ``kept`` value.
    Other columns are ignored. Empty input produces empty output.
    """
    doc_keys, clusters = _cluster_documents(docs, method)
    return join_row_facts(doc_keys, col("digest"), clusters).select(
        "doc_id",
        col("keeper.doc_id").alias("class_id"),
        (col("keeper") == struct("doc_id", "digest")).alias("kept"),
        "class_size",
    )


def deduplicate_documents(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return exactly one row per cluster found by ``find_duplicate_clusters``.

    All input columns are preserved, regardless of name. Among rows with the same id and text, the one whose JSON
    representation sorts first is kept.
    """
    doc_keys, clusters = _cluster_documents(docs, method)
    representatives = clusters.filter("digest = keeper.digest").select("keeper")
    kept_keys = join_row_facts(
        doc_keys, struct("doc_id", "digest"), representatives, "left_semi"
    )
    kept_keys = materialize(
        kept_keys.groupBy(struct("doc_id", "digest").alias("row")).count()
    )
    keyed_docs = docs.select(_dedup_key().alias("row"), struct("*").alias("whole"))
    kept_docs = join_row_facts(keyed_docs, col("row"), kept_keys)
    if kept_keys.filter("count > 1").isEmpty():
        return kept_docs.select("whole.*")
    deduped = (
        kept_docs.filter("count > 1")
        .groupBy("row")
        .agg(min_by("whole", to_json("whole")).alias("whole"))
    )
    return (
        kept_docs.filter("count = 1").select("whole.*").union(deduped.select("whole.*"))
    )


def _dedup_key() -> Column:
    return struct("doc_id", digest(null_to_empty("text")).alias("digest"))


def _cluster_documents(
    docs: DataFrame, method: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``digest``, and each digest's cluster ``keeper`` and ``class_size``."""
    sketch = map_texts(method.sketch, pa.list_(pa.int64()), "text")
    sketches = materialize(
        docs.select(
            "doc_id",
            digest(null_to_empty("text")).alias("digest"),
            sketch.alias("sketch"),
        )
    )
    # Checkpoint to keep node ids stable, since a retried task could assign different ones.
    nodes = materialize(
        sketches.groupBy("digest", "sketch")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidate_nodes = _find_shared_buckets(nodes)
    members = candidate_nodes.select(
        explode("buckets").alias("bucket"), "node", "centrality"
    )
    texts = join_row_facts(
        docs.select("doc_id", "text"),
        _dedup_key(),
        candidate_nodes.select("row", "node"),
    )
    texts = materialize(
        texts.select("node", null_to_empty("text").alias("text")).distinct()
    )

    assignments = nodes.select(
        "doc_id", "digest", "copies", col("node").alias("component")
    )
    for labels in _iter_component_merges(members, texts, method):
        assignments = relabel(assignments, "component", labels)
    assignments = materialize(assignments)
    min_key = F.min(
        struct(
            isnull("doc_id").alias("is_last"), struct("doc_id", "digest").alias("row")
        )
    )
    stats = assignments.groupBy("component").agg(
        min_key["row"].alias("keeper"), F.sum("copies").alias("class_size")
    )
    clusters = join_row_facts(assignments, col("component"), stats).select(
        "digest", "keeper", "class_size"
    )
    return sketches.select("doc_id", "digest"), clusters


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a sketch key, with their shared ``buckets`` and total bucket size as ``centrality``."""
    members = nodes.select("node", explode("sketch").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    by_node = join_row_facts(members, col("bucket"), bucket_sizes).groupBy("node")
    node_buckets = by_node.agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("size")
    )
    # Break ties by text digest, so that all buckets generate the same candidate pairs and runs are deterministic.
    centrality = (col("size") + deterministic_uniform("digest")).alias("centrality")
    row_key = struct("doc_id", "digest").alias("row")
    return materialize(
        nodes.join(node_buckets, "node").select(row_key, "node", "buckets", centrality)
    )


def _iter_component_merges(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> Iterator[DataFrame]:
    """Yield label mappings that, applied in order, map each node to its final component."""
    pivots = 1
    members = _find_unresolved_buckets(
        members.selectExpr("*", "node AS component", "false AS is_guest"), pivots
    )
    while not members.isEmpty():
        labels = connected_components(
            _aligned(_generate_candidate_pairs(members), texts, method)
        )
        yield labels
        members = relabel(members.filter("NOT is_pivot"), "component", labels)
        if pivots == 1:
            unresolved_nodes = (
                _find_unresolved_buckets(members, pivots)
                .select("node", "component")
                .distinct()
            )
            texts = materialize(join_row_facts(texts, col("node"), unresolved_nodes))
            members = _build_prefix_filter_buckets(texts, method)
        pivots *= _PIVOT_GROWTH
        members = _find_unresolved_buckets(members, pivots)


def _find_unresolved_buckets(members: DataFrame, pivots: int) -> DataFrame:
    """Return the members of buckets that span multiple components and have at least one non-guest member.

    Guests (``is_guest``) come from a shorter length bin and need not be compared with each other. ``is_pivot`` flags
    about ``pivots`` non-guest members per bucket: the most central one, plus a deterministic sample.
    """
    members = materialize(
        members.select("bucket", "node", "centrality", "component", "is_guest")
    )
    bucket_aggs = {
        "is_open": "min(component) < max(component) AND any(NOT is_guest)",
        "centre": "max_by(node, centrality) FILTER (WHERE NOT is_guest)",
        "size": "count_if(NOT is_guest)",
    }
    buckets = (
        members.groupBy("bucket").agg(*alias_columns(bucket_aggs)).filter("is_open")
    )
    is_sampled = ~col("is_guest") & (
        deterministic_uniform("node") * col("size") < float(pivots - 1)
    )
    is_pivot = (col("node") == col("centre")) | is_sampled
    flagged = join_row_facts(members, col("bucket"), buckets).select(
        *members.columns, is_pivot.alias("is_pivot")
    )
    return scratch_table(flagged)


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each pivot with its bucket's members from other components, deduplicating pairs across buckets."""
    pivots = members.filter("is_pivot").selectExpr(
        "bucket", "node AS left_node", "component AS left"
    )
    right_nodes = members.selectExpr(
        "bucket", "node AS right_node", "component AS right", "is_pivot"
    )
    pairs = right_nodes.join(pivots, "bucket").filter(
        "left <> right AND (NOT is_pivot OR left_node < right_node)"
    )
    return pairs.select("left_node", "right_node", "left", "right").distinct()


def _aligned(
    candidates: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return component edges (``left``, ``right``) for the candidate pairs that meet the similarity threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_kmers = functools.lru_cache(_TEXT_CACHE_SIZE)(
            lambda text: method.kmers(text.decode(errors="replace"))
        )
        edges = (
            {"left": pair["left"], "right": pair["right"]}
            for pair in iter_rows(batches)
            if method.are_alike(
                get_kmers(pair["left_text"]), get_kmers(pair["right_text"])
            )
        )
        return to_batches(edges, _EDGE_SCHEMA, at_once=4096)

    # Join the pivot texts first, so that the alignment tasks are partitioned by the other node of each pair.
    for side in ("left", "right"):
        side_texts = texts.selectExpr(
            f"node AS {side}_node", f"binary(text) AS {side}_text"
        )
        candidates = candidates.join(side_texts, f"{side}_node")
    return candidates.select("left", "right", "left_text", "right_text").mapInArrow(
        verify_pairs, "left bigint, right bigint"
    )


def _build_prefix_filter_buckets(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Bucket texts with an exact prefix filter, so any two similar texts in different components share a bucket.

    Similar texts share all but a few of their occurrence-labelled k-mers. Under a global k-mer ordering, their first
    shared k-mer must therefore fall within a short prefix of both. K-mers unique to one component sort first and need
    no bucket; the rest sort by ascending document frequency.

    The bucket key is a k-mer and a length bin (``step``). Two texts are compared in the longer text's bin, where the
    shorter is flagged ``is_guest`` if its own bin differs. Matching a longer text requires more overlap, so a text has
    a shorter prefix, and fewer buckets, in higher bins.
    """
    hashes = map_texts(
        lambda text: hash_kmer_occurrences(method.kmers(text)).view(np.int64),
        pa.list_(pa.int64()),
        "text",
    )
    hashed = materialize(texts.select("node", "component", hashes.alias("kmers")))
    kmers = hashed.select(
        "node",
        "component",
        size("kmers").alias("length"),
        explode("kmers").alias("kmer"),
    )
    kmer_aggs = {"is_shared": "min(component) < max(component)", "holders": "count(*)"}
    shared = Lookup(
        kmers.groupBy("kmer")
        .agg(*alias_columns(kmer_aggs))
        .filter("is_shared")
        .select("kmer", "holders")
    )
    ranked_kmers = sort_array(collect_list(struct("holders", "kmer")))["kmer"]
    length_bounds = col("length"), col("length") / method.threshold + 1
    min_bin, max_bin = (floor(log(length) * _LENGTH_STEPS) for length in length_bounds)
    longer_length = greatest("length", floor(exp(col("step") / _LENGTH_STEPS)))
    min_overlap = ceil(method.threshold * longer_length - 2 * ROUNDING_TOLERANCE)
    prefix = F.slice(
        "ranked", 1, greatest(size("ranked") - min_overlap + 1, lit(0)).cast("int")
    )
    return (
        shared.join(kmers, col("kmer"))
        .groupBy("node", "component", "length")
        .agg(ranked_kmers.alias("ranked"), count("*").alias("centrality"))
        .withColumn("step", explode(sequence(min_bin, max_bin)))
        .withColumn("kmer", explode(prefix))
        .withColumns(
            {"bucket": xxhash64("kmer", "step"), "is_guest": col("step") > min_bin}
        )
    )
