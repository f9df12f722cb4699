"""Near-duplicate document detection using SetSketch LSH, verified on the full shingle sets.

1. Sketch each document, then deduplicate identical shingle sets, keeping the lowest `doc_id`.
2. Assign documents to LSH buckets by bands of register values. Within a bucket, the joint
   likelihood estimate selects the candidate pairs.
3. Group the candidate edges into clusters (the `family` column). Every true edge lies within one.
4. Fetch each cluster's texts once and compute exact similarities.

Pairs are never shuffled: each task emits only a spanning forest of its documents.
Bloom filters drop texts that belong to no cluster before the shuffles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from streamtally.llm.common.bloom import filtered_anti_join, filtered_join
from streamtally.llm.common.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_forest,
)
from streamtally.llm.common.frames import (
    all_block_ids,
    block_count,
    deduplicate_by_id,
    assign_block,
)
from streamtally.llm.common.workspace import Workspace
from streamtally.llm.kernels.arrays import (
    lengths_to_offsets,
    slice_by_total_size,
    ranges,
    find_runs,
)
from streamtally.llm.kernels.set_sketch import REGISTER_DTYPE, SetSketch
from streamtally.llm.kernels.shingles import (
    pairwise_intersection_sizes,
    build_shingle_sets,
)
from streamtally.llm.kernels.texts import concatenate_texts, iter_chunks

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, registers binary"
_POSTING_SCHEMA = "shingle bigint, doc_ids array<bigint>"
_ESTIMATE_MARGIN_STDDEVS = 5
_ESTIMATES_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    With these defaults, the false negative rate is about one in a million for a pair exactly at
    the threshold, and far lower for more similar pairs.

    Attributes:
        percent: Minimum Jaccard similarity, in percent, for two documents to be near duplicates.
        shingle_words: Number of words per shingle.
        bands, band_registers: Number of LSH bands and registers per band. Lower thresholds need
            narrower bands.
        bucket_docs: Buckets larger than this skip estimation and go straight to exact comparison.
        spare_bands: Number of large buckets ignored per document. Similar documents share far more
            bands, while a common passage puts unrelated documents into only a few.
        block_docs, block_shingles: Approximate size limits for one block of a cluster.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 64
    band_registers: int = 4
    bucket_docs: int = 16
    spare_bands: int = 4
    block_docs: int = 512
    block_shingles: int = 500_000

    @property
    def sketch(self) -> SetSketch:
        """A SetSketch with enough registers for all bands."""
        return SetSketch(self.bands * self.band_registers)

    @property
    def least_estimate(self) -> float:
        """The similarity estimate below which a pair almost certainly misses the threshold."""
        threshold = self.percent / 100
        stddev = math.sqrt(threshold * (1 - threshold) / self.sketch.size)
        return min(threshold - _ESTIMATE_MARGIN_STDDEVS * stddev, 0.99)


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Group documents into connected components by the similarity of their word shingle sets.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle yields
    a single shingle; a null text or one without words yields none and matches nothing. Texts are
    never truncated, and the threshold is inclusive. Rows are deduplicated by id, keeping the
    greatest text. Rows with a null id are dropped, since no group could reference them. Other
    columns are ignored, and empty input gives empty output.

    Returns:
        One row per document with `doc_id`, `n_shingles`, `component_id` (the lowest id in its
        group), and `kept`, which is true for the document with that lowest id.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    texts = deduplicate_by_id(texts, "doc_id", "text")
    with Workspace(docs.sparkSession, "near-dedup") as workspace:
        sketches = workspace.table(
            texts.mapInArrow(partial(_compute_sketches, settings), _SKETCH_SCHEMA)
        )
        exact_edges = workspace.table(_find_exact_duplicate_edges(sketches, workspace))
        distinct_sketches = workspace.table(
            sketches.filter(col("n_shingles") > 0).join(
                exact_edges.select(col("right").alias("doc_id")), "doc_id", "anti"
            )
        )
        bucket_members = workspace.table(
            _assign_lsh_buckets(distinct_sketches, settings, workspace)
        )
        candidate_edges = _find_candidate_edges(
            bucket_members, distinct_sketches, settings
        ).union(_find_large_bucket_edges(bucket_members, settings))
        clusters = connected_components(candidate_edges, workspace).toDF(
            "doc_id", "family"
        )
        collisions = bucket_members.groupBy("doc_id", "n_shingles").agg(
            F.sum("size").alias("collisions")
        )
        cluster_docs = workspace.table(clusters.join(collisions, "doc_id"))
        cluster_docs = workspace.table(
            _plan_cluster_blocks(cluster_docs, settings, workspace)
        )
        cluster_docs = workspace.table(filtered_join(texts, cluster_docs, "doc_id"))
        groups = connected_components(
            exact_edges.union(_find_verified_edges(cluster_docs, settings, workspace)),
            workspace,
        )

        component_id = coalesce("component_id", "doc_id")
        return workspace.result(
            sketches.join(
                groups.toDF("doc_id", "component_id"), "doc_id", "left"
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one full row for each group's lowest `doc_id`, plus all rows with a null id."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, settings).filter(~col("kept")).select("doc_id")
    )
    deduplicated = filtered_anti_join(
        deduplicate_by_id(docs, "doc_id", "text"), duplicate_ids, "doc_id"
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated)


def _compute_sketches(
    settings: NearDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sketch = settings.sketch
    for docs in iter_chunks(batches):
        shingle_sets = build_shingle_sets(docs["text"], settings.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "registers": [
                    sketch.of(shingles).tobytes() for shingles in shingle_sets
                ],
            }
        )


def _find_exact_duplicate_edges(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return edges from the lowest `doc_id` with each shingle set to its exact duplicates."""
    digests = sketches.filter(col("n_shingles") > 0).select(
        "digest", col("doc_id").alias("right")
    )
    digest_stats = digests.groupBy("digest").agg(
        F.min("right").alias("left"), count("*").alias("docs")
    )
    duplicate_digests = workspace.table(digest_stats.filter(col("docs") > 1))
    return (
        digests.join(duplicate_digests, "digest")
        .select("left", "right")
        .filter("left != right")
    )


def _assign_lsh_buckets(
    sketches: DataFrame, settings: NearDedupConfig, workspace: Workspace
) -> DataFrame:
    """Return one row per document and LSH bucket, with the bucket size, excluding singletons."""
    band_bytes = settings.band_registers * REGISTER_DTYPE.itemsize
    buckets = transform(
        sequence(lit(0), lit(settings.bands - 1)),
        lambda band: xxhash64(
            band, substring("registers", band * band_bytes + 1, band_bytes)
        ),
    )
    assignments = sketches.select(
        "doc_id", "n_shingles", explode(buckets).alias("bucket")
    )
    bucket_stats = assignments.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("first")
    )
    return filtered_join(
        assignments, workspace.table(bucket_stats.filter(col("size") > 1)), "bucket"
    )


def _find_candidate_edges(
    bucket_members: DataFrame, sketches: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Compare sketches within each small bucket, deduplicating buckets with identical members."""
    distinct_buckets = (
        bucket_members.filter(col("size") <= settings.bucket_docs)
        .groupBy("bucket")
        .agg(sort_array(collect_list("doc_id")).alias("doc_ids"))
        .groupBy("doc_ids")
        .agg(F.min("bucket").alias("bucket"))
    )
    return (
        distinct_buckets.select("bucket", explode("doc_ids").alias("doc_id"))
        .join(sketches, "doc_id")
        .groupBy("bucket")
        .agg(collect_list(struct("doc_id", "n_shingles", "registers")).alias("docs"))
        .mapInArrow(partial(_estimate_similar_pairs, settings), EDGE_SCHEMA)
    )


def _estimate_similar_pairs(
    settings: NearDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket_sizes = batch["docs"].value_lengths().to_numpy()
        for chunk in slice_by_total_size(
            bucket_sizes * (bucket_sizes - 1) // 2, _ESTIMATES_PER_BATCH
        ):
            doc_ids, set_sizes, registers = batch["docs"][chunk].flatten().flatten()
            doc_ids = doc_ids.to_numpy()
            set_sizes = set_sizes.to_numpy()
            registers = (
                concatenate_texts(registers)[0]
                .view(REGISTER_DTYPE)
                .reshape(len(set_sizes), -1)
            )
            row_indices = np.arange(len(set_sizes))
            pair_counts = (
                bucket_sizes[chunk].cumsum().repeat(bucket_sizes[chunk])
                - row_indices
                - 1
            )
            left = row_indices.repeat(pair_counts)
            right = ranges(row_indices + 1, pair_counts)
            estimates = settings.sketch.similarity(
                registers[left], registers[right], set_sizes[left], set_sizes[right]
            )
            is_candidate = estimates >= settings.least_estimate
            yield from build_spanning_forest(
                doc_ids[left[is_candidate]], doc_ids[right[is_candidate]]
            ).to_batches()


def _find_large_bucket_edges(
    bucket_members: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Link the members of each large bucket to its lowest `doc_id`.

    Each document skips its `spare_bands` largest buckets. The bucket ordering is the same for all
    documents, so two that share more buckets than they skip both keep the smallest shared one.
    """
    size_desc_window = Window.partitionBy("doc_id").orderBy(desc("size"), "bucket")
    return (
        bucket_members.filter(col("size") > settings.bucket_docs)
        .withColumn("place", row_number().over(size_desc_window))
        .filter(col("place") > settings.spare_bands)
        .select(col("first").alias("left"), col("doc_id").alias("right"))
    )


def _required_block_count(settings: NearDedupConfig) -> Column:
    return greatest(
        block_count(count("*"), settings.block_docs),
        least(block_count(F.sum("n_shingles"), settings.block_shingles), count("*")),
    )


def _plan_cluster_blocks(
    cluster_docs: DataFrame, settings: NearDedupConfig, workspace: Workspace
) -> DataFrame:
    """Add each cluster's number of `blocks` and its `centre`, the member with most collisions."""
    block_plans = cluster_docs.groupBy("family").agg(
        _required_block_count(settings).alias("blocks"),
        max_by("doc_id", struct("collisions", "doc_id")).alias("centre"),
    )
    return cluster_docs.join(workspace.table(block_plans), "family")


def _find_verified_edges(
    cluster_docs: DataFrame, settings: NearDedupConfig, workspace: Workspace
) -> DataFrame:
    """Return enough verified edges to give the same components as an exact all-pairs comparison.

    Each block is compared with itself and the cluster centre, which resolves a large group of near
    duplicates in linear time. Multi-block clusters are then split by rare shingles, which separates
    documents that only share a passage. Within each subcluster, members not yet connected to the
    centre are compared with the other blocks.
    """
    block_ids = when(col("doc_id") == col("centre"), all_block_ids("blocks")).otherwise(
        array(assign_block("doc_id", "blocks"))
    )
    tiles = cluster_docs.withColumn("block", explode(block_ids))
    edges = workspace.table(
        _find_edges_within_tiles(tiles, ["family", "block"], settings)
    )
    multi_block_docs = cluster_docs.filter(col("blocks") > 1)
    if not multi_block_docs.count():
        return edges

    subclusters = connected_components(
        _find_prefix_filter_edges(multi_block_docs, settings, workspace), workspace
    )
    multi_block_docs = multi_block_docs.drop("family", "blocks", "centre")
    groups = connected_components(edges, workspace)
    is_disconnected = coalesce("group", "doc_id") != coalesce("centre_group", "centre")
    multi_block_docs = (
        _plan_cluster_blocks(
            multi_block_docs.join(subclusters.toDF("doc_id", "family"), "doc_id"),
            settings,
            workspace,
        )
        .join(groups.toDF("centre", "centre_group"), "centre", "left")
        .join(groups.toDF("doc_id", "group"), "doc_id", "left")
        .withColumn("is_apart", is_disconnected)
    )
    return edges.union(
        _find_cross_block_edges(workspace.table(multi_block_docs), settings, workspace)
    )


def _find_cross_block_edges(
    cluster_docs: DataFrame, settings: NearDedupConfig, workspace: Workspace
) -> DataFrame:
    """Compare members disconnected from their centre with every block, batched by `turn`."""
    batch_counts = (
        cluster_docs.filter("is_apart")
        .groupBy("family")
        .agg(_required_block_count(settings))
    )
    cluster_docs = cluster_docs.join(
        workspace.table(batch_counts.toDF("family", "turns")), "family"
    )
    block_members = cluster_docs.withColumn(
        "block", assign_block("doc_id", "blocks")
    ).withColumn("turn", explode(all_block_ids("turns")))
    probe_docs = (
        cluster_docs.filter("is_apart")
        .withColumn("block", explode(all_block_ids("blocks")))
        .withColumn("turn", assign_block("doc_id", "turns"))
    )
    return _find_edges_within_tiles(
        block_members.unionByName(probe_docs), ["family", "block", "turn"], settings
    )


def _find_edges_within_tiles(
    tiles: DataFrame, group_keys: list[str], settings: NearDedupConfig
) -> DataFrame:
    grouped = tiles.select(*group_keys, "doc_id", "text").groupBy(*group_keys)
    return grouped.applyInArrow(
        lambda docs: _compare_shingle_sets(docs, settings), EDGE_SCHEMA
    )


def _find_prefix_filter_edges(
    cluster_docs: DataFrame, settings: NearDedupConfig, workspace: Workspace
) -> DataFrame:
    """Return candidate edges from an exact prefix filter, keeping all similar documents connected.

    Two similar sets must share a shingle in their prefixes (the rarest few shingles of each).
    Documents with too few rare shingles to fill a prefix, because nearly all of their text occurs
    in more than `block_docs` documents, are linked to the cluster centre so they stay together.
    """
    postings = workspace.table(
        cluster_docs.select("doc_id", "text").mapInArrow(
            partial(_build_postings, settings), _POSTING_SCHEMA
        )
    )
    doc_frequencies = postings.groupBy("shingle").agg(
        F.sum(size("doc_ids")).alias("docs")
    )
    rare_shingles = workspace.table(
        doc_frequencies.filter(col("docs") <= settings.block_docs)
    )
    prefix_length = floor(col("n_shingles") * (100 - settings.percent) / 100) + 1
    frequency_window = Window.partitionBy("doc_id").orderBy("docs", "shingle")
    prefixes = workspace.table(
        postings.join(rare_shingles, "shingle")
        .select("shingle", "docs", explode("doc_ids").alias("doc_id"))
        .withColumn("place", row_number().over(frequency_window))
        .join(cluster_docs.select("doc_id", prefix_length.alias("prefix")), "doc_id")
        .filter("place <= prefix")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("shingle"))
    shingle_edges = prefixes.filter("docs > 1").select(min_doc_id, "doc_id")
    short_prefix_docs = cluster_docs.join(
        prefixes.filter("place = prefix"), "doc_id", "anti"
    )
    return shingle_edges.union(short_prefix_docs.select("centre", "doc_id")).toDF(
        "left", "right"
    )


def _build_postings(
    settings: NearDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build an inverted index per chunk, mapping each shingle to the documents that contain it."""
    for docs in iter_chunks(batches):
        shingle_sets = build_shingle_sets(docs["text"], settings.shingle_words)
        shingles = np.concatenate(shingle_sets).view(np.int64)
        doc_ids = (
            docs["doc_id"]
            .to_numpy()
            .repeat([len(shingle_set) for shingle_set in shingle_sets])
        )
        sort_order = shingles.argsort()
        run_starts, run_lengths = find_runs(shingles[sort_order])
        posting_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(run_lengths), doc_ids[sort_order]
        )
        yield pa.record_batch(
            {"shingle": shingles[sort_order[run_starts]], "doc_ids": posting_lists}
        )


def _compare_shingle_sets(docs: pa.Table, settings: NearDedupConfig) -> pa.Table:
    shingle_sets = build_shingle_sets(docs["text"], settings.shingle_words)
    set_sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    # Substituting union = sum of sizes - intersection gives an exact integer Jaccard test.
    thresholds = settings.percent * np.add.outer(set_sizes, set_sizes)
    left, right = np.triu(
        np.int64(100 + settings.percent) * pairwise_intersection_sizes(shingle_sets)
        >= thresholds,
        1,
    ).nonzero()
    doc_ids = docs["doc_id"].to_numpy()
    return build_spanning_forest(doc_ids[left], doc_ids[right])
