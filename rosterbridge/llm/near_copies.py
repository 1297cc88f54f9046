"""Near-duplicate detection with bottom-k sketches of a single hash function.

1. Each distinct text is sketched as the k smallest hashes of its shingles.
2. An inverted index maps sketch values to posting lists. Near duplicates share at least
   ``min_overlap`` values, so a text can be pruned from its ``min_overlap - 1`` longest lists
   without losing a match (prefix filtering). This removes most texts from all lists, and
   boilerplate from most.
3. Posting lists with the same first text (the head) form a neighbourhood, which is split into
   blocks of bounded size that each include the head. Within a block, the sketch of a pair's union
   estimates its similarity and exact Jaccard similarity verifies it. A block returns a spanning
   forest rather than all matching pairs.
4. A neighbourhood with many blocks is rehashed into new blocks while that keeps merging its
   components, which connects any group of mutual near duplicates in linear work. Texts still
   outside its largest component are then compared with the whole neighbourhood, block by block,
   so that no edge is missed.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rosterbridge.llm.arrays import lengths_to_offsets, to_list_array
from rosterbridge.llm.documents import (
    digest_of,
    deduplicate_by_key,
    restore_columns,
    select_aliased,
    add_working_columns,
    text_or_empty,
)
from rosterbridge.llm.sketches import Similarity
from rosterbridge.llm.workers import map_slices, ship_library
from rosterbridge.operators.components import connected_components, link_to_min_node
from rosterbridge.operators.joins import lookup, semi_join
from rosterbridge.sinks.scratch import materialize, release

BLOCK_BYTES = 1 << 19
# Each text counts as at least this many bytes, which bounds the number of pairs per block.
_MIN_WEIGHT = 1024
# Go straight to cross-block comparison if it needs at most this many tiles per block.
_SMALL_TILE_COUNT = 4


def _sketch_batch(similarity: Similarity, docs: pa.RecordBatch) -> pa.RecordBatch:
    sketches = similarity.sketches(docs["text"])
    min_overlap = np.maximum(
        1, sketches.lengths - similarity.slack(sketches.n_shingles)
    )
    return pa.record_batch(
        {
            "digest": docs["digest"],
            "doc_id": docs["doc_id"],
            "n_shingles": sketches.n_shingles,
            "min_overlap": min_overlap.astype(np.int32),
            "sketch": to_list_array(
                lengths_to_offsets(sketches.lengths), sketches.values[sketches.in_use]
            ),
        }
    )


def _build_nodes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per distinct text with a node id, sketch, minimum doc id and row count."""
    schema = "digest binary, doc_id long, n_shingles long, min_overlap int, sketch array<long>"
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "min_overlap", "sketch")
    ]
    return (
        map_slices(texts, partial(_sketch_batch, similarity), schema)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows"), *sketch_aggs
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_inverted_index(nodes: DataFrame) -> DataFrame:
    """Return pruned ``(value, node)`` postings; texts with enough overlap still share a value."""
    postings = nodes.select("node", "min_overlap", explode("sketch").alias("value"))
    shared_values = postings.groupBy("value").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "value")
    return (
        lookup(postings, shared_values, ["value"])
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= col("min_overlap"))
        .select("value", "node")
    )


def _hash_to_block(block_count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64("node", lit(seed)), col(block_count_col))


def _assign_intra_block_tiles(members: DataFrame, seed: int) -> DataFrame:
    """Assign members to one tile per block, adding the neighbourhood's head to each tile."""
    tile = struct("head", _hash_to_block("blocks", seed).alias("block"))
    assignments = members.select(tile.alias("tile"), "node", "component")
    heads = (
        assignments.select("tile").distinct().select("tile", "tile.head", "tile.head")
    )
    return assignments.union(heads).withColumn("side", col("node"))


def _plan_block_layouts(members: DataFrame, block_bytes: int) -> DataFrame:
    """Compute block counts for each neighbourhood with more than one component.

    ``settled`` is the count for the largest component and ``loose`` for all the others combined.
    """
    return (
        members.groupBy("head", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("head")
        .agg(
            F.max(struct("weight", "component")).component.alias("largest"),
            ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("loose"),
            ceil(F.max("weight") / block_bytes).alias("settled"),
        )
        .filter(col("loose") > 0)
    )


def _assign_cross_block_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Assign tiles pairing nodes outside the largest component with their whole neighbourhood."""
    in_largest = col("component") == col("largest")
    n_other_blocks = col("loose")
    block = when(in_largest, n_other_blocks + _hash_to_block("settled")).otherwise(
        _hash_to_block("loose")
    )
    n_paired_blocks = when(in_largest, n_other_blocks).otherwise(
        n_other_blocks + col("settled")
    )
    side = when(col("block") == col("partner"), col("node")).otherwise(col("block"))
    block_pair = sort_array(array("block", "partner")).alias("blocks")
    return (
        lookup(members, layouts, ["head"])
        .withColumns(
            {"block": block, "partner": explode(sequence(lit(0), n_paired_blocks - 1))}
        )
        .select(
            struct("head", block_pair).alias("tile"),
            "node",
            "component",
            side.alias("side"),
        )
    )


def _links(seats: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return verified edges between components in each tile. ``seats`` assigns nodes to tiles."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        sides = tile["side"].to_numpy()
        index_pairs = list(
            similarity.spanning_links(tile["text"].combine_chunks(), components, sides)
        )
        edges = tile["node"].to_numpy()[np.array(index_pairs, np.int64).reshape(-1, 2)]
        return pa.table({"left": edges[:, 0], "right": edges[:, 1]})

    ship_library(seats.sparkSession)
    # Tiles are compute-heavy for their size, so Spark must not coalesce these partitions.
    n_partitions = int(seats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = lookup(seats, texts.select("node", "text"), ["node"]).repartition(
        n_partitions, "tile"
    )
    return tiles.groupBy("tile").applyInArrow(find_tile_edges, "left long, right long")


def _connect_neighbourhoods(
    members: DataFrame, texts: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Compute ``(node, component)`` from all edges within the neighbourhoods of ``members``."""
    assignments = _assign_intra_block_tiles(
        members.withColumn("component", col("node")), seed=0
    )
    components = connected_components(_links(assignments, texts, similarity))
    multi_block_members = members.filter(col("blocks") > 1)
    prev_n_tiles = math.inf
    n_blocks = col("loose") + col("settled")
    for seed in count(1):
        labelled = lookup(multi_block_members, components, ["node"], "left")
        labelled = labelled.withColumn("component", coalesce("component", "node"))
        layouts = materialize(_plan_block_layouts(labelled, block_bytes))
        n_tiles, total_blocks = layouts.agg(
            F.sum(col("loose") * n_blocks), F.sum(n_blocks)
        ).first()
        if not n_tiles:
            return components
        should_rehash = _SMALL_TILE_COUNT * total_blocks < n_tiles <= prev_n_tiles / 2
        if should_rehash:
            assignments = _assign_intra_block_tiles(
                semi_join(labelled, layouts.select("head")), seed
            )
        else:
            assignments = _assign_cross_block_tiles(labelled, layouts)
        components = connected_components(
            components.union(_links(assignments, texts, similarity))
        )
        if not should_rehash:
            return components
        prev_n_tiles = n_tiles


def _find_connected_components(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return ``(node, component)`` for each distinct text that has a near duplicate."""
    postings = materialize(_build_inverted_index(nodes))
    candidates = semi_join(nodes.select("node", "digest"), postings.select("node"))
    candidates = materialize(
        lookup(texts.select("digest", "text"), candidates, ["digest"])
        .select("node", "text", greatest(octet_length("text"), lit(_MIN_WEIGHT)))
        .toDF("node", "text", "weight")
        .dropDuplicates(["node"])
    )
    members = (
        link_to_min_node(postings, "node", "value").toDF("node", "head").distinct()
    )
    members = lookup(members, candidates.select("node", "weight"), ["node"])
    block_counts = members.groupBy("head").agg(
        ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    members = materialize(lookup(members, block_counts, ["head"]))
    components = _connect_neighbourhoods(members, candidates, similarity, block_bytes)
    release(postings, candidates, members)
    return components


def _classified(docs: DataFrame, similarity: Similarity, block_bytes: int) -> DataFrame:
    """Add each row's component and its representative (``keeper``) as working columns."""
    keys = {"digest": digest_of(text_or_empty()), "doc_id": col("doc_id").cast("long")}
    texts = select_aliased(docs, **keys, text=text_or_empty())
    nodes = materialize(_build_nodes(texts, similarity))
    components = _find_connected_components(texts, nodes, similarity, block_bytes)

    sort_key = struct(isnull("first_id").alias("lacks_id"), "first_id", "digest")
    connected_nodes = lookup(nodes, components, ["node"])
    representatives = connected_nodes.groupBy("component").agg(
        F.min(sort_key).alias("keeper")
    )
    representatives = lookup(components, representatives, ["component"])
    groups = materialize(
        lookup(nodes, representatives, ["node"], "left").select(
            "digest", "n_shingles", "rows", coalesce("keeper", sort_key).alias("keeper")
        )
    )
    release(nodes)

    has_words = col("n_shingles") > 0
    component_id = when(has_words, col("keeper.first_id")).otherwise(col("doc_id"))
    return lookup(add_working_columns(docs, **keys), groups, ["digest"]).withColumns(
        {"component_id": component_id, "kept": col("doc_id").eqNullSafe(component_id)}
    )


def mark_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row.

    ``component_id`` is the minimum id in the connected component, and is null only if all its ids
    are null. All rows with that id are marked as kept. Texts without words, including null and
    empty texts, have no shingles and match nothing, not even exact duplicates. See ``documents``
    for the handling of extra columns and empty tables. ``block_bytes`` does not affect the result.
    """
    working_df = _classified(docs, similarity, block_bytes)
    return restore_columns(
        working_df,
        docs,
        n_shingles="n_shingles",
        component_id="component_id",
        kept="kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row per ``mark_near_duplicates`` component, breaking id ties by digest."""
    working_df = _classified(docs, similarity, block_bytes)
    kept = working_df.filter(col("kept") & (col("digest") == col("keeper.digest")))
    return deduplicate_by_key(
        kept, docs, "digest", (col("rows") > 1) & (col("n_shingles") > 0)
    )
