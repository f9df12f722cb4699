"""Cluster near-duplicate embeddings using an inverted multi-index.

Each vector is indexed in its nearest cell of the product grid and probes enough nearby cells to
reach the target recall. Within a cell, query vectors are compared with indexed vectors by exact
cosine similarity. Identical vectors are deduplicated before the search, and skewed cells are split
into tiles of bounded size. Matching pairs are never shuffled: each tile returns a match count per
vector and only the edges needed to preserve connectivity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    forall,
    inline,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from streamtally.llm.common.components import connected_components
from streamtally.llm.common.frames import (
    all_block_ids,
    block_count,
    bounded_sample,
    deduplicate_by_id,
    assign_block,
)
from streamtally.llm.common.sharing import share
from streamtally.llm.common.workspace import Workspace
from streamtally.llm.kernels.arrays import label_components
from streamtally.llm.kernels.multi_index import (
    MultiIndex,
    resize_vectors,
    normalize_rows,
)

_CELL_KEY = ["label", "length", "cell"]
_MATCH_SCHEMA = "point bigint, links bigint, root bigint"
_SAMPLES_PER_CODEWORD = 8


@dataclass(frozen=True)
class VectorDedupConfig:
    """Similarity threshold and index settings for near-duplicate search.

    Attributes:
        cosine: Minimum cosine similarity for two vectors to match.
        recall: Target recall for pairs exactly at the threshold; 1 searches every cell.
        sample_values: Size limit of the index training sample, in vector components.
        cell_vectors: Target average number of indexed vectors per cell and label.
        block_vectors: Approximate limit per tile on indexed vectors and, separately, query vectors.
    """

    cosine: float = 0.98
    recall: float = 0.999
    sample_values: int = 1 << 22
    cell_vectors: int = 32
    block_vectors: int = 512


def find_near_duplicate_vectors(
    vectors: DataFrame, config: VectorDedupConfig = VectorDedupConfig()
) -> DataFrame:
    """Cluster rows (`vec_id`, `embedding`, `label`) by cosine similarity within each label.

    Similarity is computed in double precision, and pairs below the threshold never match. A row has
    no matches if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite component. Vectors of different dimensions are not compared, and identical vectors
    always match. Rows are deduplicated by id, keeping the greatest vector, and rows with a null id
    are dropped. Other columns are ignored, and empty input produces empty output.

    Returns:
        One row per vector with `vec_id`; `n_links`, the number of direct matches; `component_id`,
        the minimum id in its connected component; and `kept`, which is true for the row with that id.
    """
    deduped_df = vectors.select(col("vec_id").cast("bigint"), "embedding", "label")
    deduped_df = deduplicate_by_id(deduped_df, "vec_id", "embedding", "label")
    is_valid = col("label").isNotNull() & _is_finite_nonzero("embedding")
    valid_df = deduped_df.filter(is_valid).withColumn("length", size("embedding"))
    with Workspace(vectors.sparkSession, "vector-dedup") as workspace:
        index = share(vectors.sparkSession, _fit_index(valid_df, config))
        points_df = workspace.table(
            valid_df.groupBy("label", "length", "embedding")
            .agg(F.min("vec_id").alias("point"), count("*").alias("copies"))
            .withColumn("cells", _select_probe_cells(index))
        )
        matches_df = workspace.table(
            _assign_tiles(points_df, config, workspace)
            .groupBy(*_CELL_KEY, "block", "turn")
            .applyInArrow(lambda tile: _compare_tile(tile, config), _MATCH_SCHEMA)
        )
        components_df = connected_components(
            matches_df.select("point", "root").toDF("left", "right"), workspace
        )
        duplicates_df = workspace.table(
            points_df.select("point", "copies", _fingerprint().alias("fingerprint"))
            .join(
                matches_df.groupBy("point").agg(F.sum("links").alias("links")),
                "point",
                "left",
            )
            .join(components_df.toDF("point", "component"), "point", "left")
            .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
            .filter(col("n_links") > 0)
        )
        component_id = coalesce("component", "point", "vec_id")
        fingerprints_df = deduped_df.select(
            "vec_id", when(is_valid, _fingerprint()).alias("fingerprint")
        )
        return workspace.result(
            fingerprints_df.join(duplicates_df, "fingerprint", "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
            )
        )


def _is_finite_nonzero(embedding_col: str) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall(embedding_col, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(embedding_col, lambda value: value != 0)


def _fingerprint() -> Column:
    """Return a 128-bit hash of a valid vector and its label, for use as an equi-join key."""
    hashes = (
        xxhash64(lit(salt), "label", "embedding").alias(salt)
        for salt in ("high", "low")
    )
    return struct(*hashes)


def _group_by_dimension(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each embedding dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, normalize_rows(
            embeddings.take(indices).flatten().to_numpy().reshape(-1, dim)
        )


def _fit_index(vectors: DataFrame, config: VectorDedupConfig) -> MultiIndex:
    """Fit an index sized for the largest label, with the codebook size capped by the sample size."""
    row_count, max_group_size, dim = (
        vectors.groupBy("label", "length")
        .agg(
            count("*").alias("rows"),
            count_distinct(xxhash64("embedding")).alias("points"),
        )
        .agg(
            F.sum("rows"), F.max("points"), max_by("length", struct("points", "length"))
        )
        .first()
    )
    if not row_count:
        return MultiIndex.fit(np.eye(2), 1, config.cosine, recall=1)
    max_sample_rows = max(config.sample_values // dim, 1)
    sample = bounded_sample(
        vectors.filter(col("length") <= dim), "vec_id", max_sample_rows, row_count
    )
    dim_groups = _group_by_dimension(
        sample.select("embedding").toArrow()["embedding"].combine_chunks()
    )
    sample = np.vstack(
        [resize_vectors(unit_vectors, dim) for _, unit_vectors in dim_groups]
    )
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    num_codewords = min(
        math.sqrt(max_group_size / config.cell_vectors),
        len(sample) / _SAMPLES_PER_CODEWORD,
    )
    return MultiIndex.fit(
        sample, math.ceil(num_codewords), config.cosine, config.recall
    )


def _select_probe_cells(index: Broadcast) -> Column:
    """Return each vector's own cell, then nearby cells with higher ids so pairs are compared once."""

    def find_probe_cells(embeddings: pa.Array) -> pa.Array:
        probe_cells = [[] for _ in range(len(embeddings))]
        for indices, vectors in _group_by_dimension(embeddings):
            for row_idx, cells in zip(indices, index.value.cells(vectors), strict=True):
                probe_cells[row_idx] = [cell for cell in cells if cell >= cells[0]]
        return pa.array(probe_cells, pa.list_(pa.int64()))

    return arrow_udf(find_probe_cells, "array<bigint>")("embedding")


def _assign_tiles(
    points_df: DataFrame, config: VectorDedupConfig, workspace: Workspace
) -> DataFrame:
    """Return one row per vector and tile.

    A tile pairs a block of indexed vectors (`block`) with a block of query vectors (`turn`). The
    `hosts` and `visits` flags mark a row as an indexed vector and a query vector, respectively.
    """
    probes_df = points_df.withColumn("cell", explode("cells"))
    probes_df = probes_df.withColumn("at_home", col("cell") == col("cells")[0]).drop(
        "cells"
    )
    block_counts_df = probes_df.groupBy(*_CELL_KEY).agg(
        block_count(count_if("at_home"), config.block_vectors).alias("blocks"),
        block_count(count("*"), config.block_vectors).alias("turns"),
    )
    skewed_cells_df = workspace.table(block_counts_df.filter(col("turns") > 1))
    probes_df = probes_df.join(skewed_cells_df, _CELL_KEY, "left").fillna(
        1, ["blocks", "turns"]
    )

    index_block = assign_block("point", "blocks")
    query_block = assign_block("point", "turns")
    query_tiles = transform(
        all_block_ids("blocks"), lambda block_id: _tile_key(block_id, query_block)
    )
    index_tiles = transform(
        all_block_ids("turns"), lambda block_id: _tile_key(index_block, block_id)
    )
    tiles = when(col("at_home"), array_union(query_tiles, index_tiles)).otherwise(
        query_tiles
    )
    return probes_df.select("*", inline(tiles)).withColumns(
        {
            "hosts": col("at_home") & (col("block") == index_block),
            "visits": col("turn") == query_block,
        }
    )


def _tile_key(index_block: Column, query_block: Column) -> Column:
    return struct(index_block.alias("block"), query_block.alias("turn"))


def _compare_tile(tile: pa.Table, config: VectorDedupConfig) -> pa.Table:
    point_ids, copy_counts, in_own_cell = (
        tile[name].to_numpy() for name in ("point", "copies", "at_home")
    )
    indexed_rows, query_rows = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("hosts", "visits")
    )
    [(_, vectors)] = _group_by_dimension(tile["embedding"].combine_chunks())
    left, right = (
        vectors[indexed_rows] @ vectors[query_rows].T >= config.cosine
    ).nonzero()
    left = indexed_rows[left]
    right = query_rows[right]
    # Vectors indexed in the same cell match in both directions, so keep only one of the two pairs.
    keep_mask = ~in_own_cell[right] | (point_ids[right] < point_ids[left])
    left, right = left[keep_mask], right[keep_mask]

    matched_rows, roots = label_components(left, right)
    match_counts = np.bincount(
        np.append(left, right), np.append(copy_counts[right], copy_counts[left])
    )
    match_counts = match_counts[matched_rows].astype(np.int64)
    return pa.table(
        {
            "point": point_ids[matched_rows],
            "links": match_counts,
            "root": point_ids[roots],
        }
    )
