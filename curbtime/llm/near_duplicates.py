"""Near-duplicate document clustering using LSH over banded DartMinHash signatures.

Two documents share an edge if the weighted Jaccard similarity of their shingle counts meets the
threshold, and each connected component is a cluster (``class_id``). Signatures only generate
candidates; every edge is verified on the shingles. Buckets are never capped or expanded into pairs:

1. Exact duplicates are collapsed into one document.
2. The best-connected member of each bucket becomes its hub, and the others are compared with it.
   This resolves a group of near duplicates of any size in linear time.
3. In buckets that still span several clusters, documents with too many unique shingles are pruned.
4. The remaining candidates are compared in bounded-size tiles, which emit only edges that merge
   clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.llm.arrays import to_list_array, mix64
from curbtime.llm.components import connected_components
from curbtime.llm.darts import dart_signatures
from curbtime.llm.documents import select_id_and_text, deduplicate_by_id
from curbtime.llm.shingles import ShingleBags, find_spanning_edges
from curbtime.llm.tables import materialise
from curbtime.llm.texts import Columns, map_texts
from curbtime.operators.joins import lookup_join

# Per-row overhead: even the shortest text needs darts for a full signature and space in a tile.
_SLICE_BYTES = 2**19
_ROW_BYTES = 4096
_ROW_SHINGLES = 64

# Only the hub is replicated across tiles, so hub tiles can be small and spread over many tasks.
_HUB_TILE_FRACTION = 1 / 16

_EDGE_SCHEMA = "doc_id bigint, other bigint"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds documents that share most of their word shingles.

    Attributes:
        bands, band_size: Documents become candidates if their signatures match on an entire band.
            With the defaults, the false negative rate at the threshold is three in a million.
        tile_shingles: Approximate number of shingles on each side of a tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    tile_shingles: int = 2**18

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, got {self.threshold}"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, class_id)`` per document; ``class_id`` is its cluster's smallest id.

        Text is lowercased and split on whitespace. A text shorter than one shingle only matches
        texts with the same words, so null and blank texts form one cluster. Duplicate and null
        ids are handled by ``deduplicate_by_id``.
        """
        docs = select_id_and_text(docs)
        schema = "doc_id bigint, digest binary, buckets array<bigint>"
        signatures = materialise(
            map_texts(docs, self._sign, schema, _SLICE_BYTES, _ROW_BYTES)
        )
        canonical_id = F.when(F.count("*") > 1, F.min("doc_id")).alias("other")
        duplicate_digests = materialise(
            signatures.groupBy("digest").agg(canonical_id).dropna()
        )
        with_canonical = lookup_join(signatures, duplicate_digests, ["digest"])
        is_duplicate = F.coalesce(F.col("other") != F.col("doc_id"), F.lit(False))

        members = with_canonical.where(~is_duplicate).select(
            "doc_id", F.explode("buckets").alias("bucket")
        )
        edges = self._links(docs, _assign_hubs(members))
        components = connected_components(
            edges.union(with_canonical.where(is_duplicate).select("doc_id", "other"))
        )
        clusters = signatures.select("doc_id").join(
            components.toDF("doc_id", "class_id"), "doc_id", "left"
        )
        return clusters.withColumn("class_id", F.coalesce("class_id", "doc_id"))

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping the full row with the smallest id in each cluster."""
        docs = deduplicate_by_id(docs)
        duplicates = self.classes(docs).where(F.col("doc_id") != F.col("class_id"))
        return docs.join(
            materialise(duplicates.select("doc_id")), "doc_id", "left_anti"
        )

    def _sign(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        bags = ShingleBags.of_texts(batch["text"], self.shingle_words)
        signatures = dart_signatures(*bags, self.bands * self.band_size)
        # Each dart maps to one coordinate, so a band's sum also distinguishes it from other bands.
        buckets = mix64(signatures.reshape(-1, self.band_size).sum(axis=1)).view(
            np.int64
        )
        yield {
            "doc_id": batch["doc_id"],
            "digest": bags.digests(),
            "buckets": to_list_array(np.arange(len(batch) + 1) * self.bands, buckets),
        }

    def _shingle(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        bags = ShingleBags.of_texts(batch["text"], self.shingle_words)
        yield {
            "doc_id": batch["doc_id"],
            "size": bags.per_bag(bags.counts),
            "shingles": to_list_array(bags.bounds, bags.shingles.view(np.int64)),
            "counts": to_list_array(bags.bounds, bags.counts),
        }

    def _links(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Return verified edges that form a path between any two similar members of a bucket."""
        candidates = docs.join(
            materialise(members.select("doc_id").distinct()), "doc_id", "left_semi"
        )
        schema = "doc_id bigint, size bigint, shingles array<bigint>, counts array<int>"
        bags = materialise(map_texts(candidates, self._shingle, schema))

        hub_groups = members.select(
            F.col("hub").alias("arena"),
            "doc_id",
            F.col("doc_id").alias("label"),
            (F.col("doc_id") == F.col("hub")).alias("is_probe"),
        ).distinct()
        with_sizes = hub_groups.join(bags.select("doc_id", "size"), "doc_id")
        hub_edges = self._compare(
            with_sizes, bags, self.tile_shingles * _HUB_TILE_FRACTION
        )
        unresolved = self._unsettled(members, hub_edges, bags)
        return hub_edges.union(self._compare(unresolved, bags, self.tile_shingles))

    def _unsettled(
        self, members: DataFrame, hub_edges: DataFrame, bags: DataFrame
    ) -> DataFrame:
        """Return the candidates in comparison groups (``arena``) that may still be missing edges.

        Each document is labelled with its highest-degree adjacent hub, so documents with the same
        label are connected. Buckets whose hubs share a label form one comparison group, and the
        documents with a different label are its probes.
        """
        adjacency = hub_edges.union(hub_edges.select("other", "other").distinct())
        degrees = materialise(adjacency.groupBy("other").count())
        best_hub = F.max_by("other", F.struct("count", "other")).alias("label")
        labels = materialise(
            lookup_join(adjacency, degrees, ["other"]).groupBy("doc_id").agg(best_hub)
        )
        labelled = lookup_join(members, labels.toDF("hub", "arena"), ["hub"])
        labelled = lookup_join(labelled, labels, ["doc_id"]).select(
            "bucket",
            "doc_id",
            F.coalesce("arena", "hub").alias("arena"),
            F.coalesce("label", "doc_id").alias("label"),
        )
        is_probe = F.col("label") != F.col("arena")
        unresolved_buckets = materialise(
            labelled.where(is_probe).select("bucket").distinct()
        )
        unresolved_members = lookup_join(
            labelled, unresolved_buckets, ["bucket"], "left_semi"
        )
        candidates = materialise(unresolved_members.drop("bucket").distinct())

        overlap_bounds = _compute_overlap_bounds(
            bags.join(candidates, "doc_id", "left_semi")
        )
        candidates = materialise(candidates.join(overlap_bounds, "doc_id"))
        min_sizes = materialise(
            candidates.groupBy("arena").agg(F.min("size").alias("smallest"))
        )
        # Jaccard upper bound: assume the smallest possible match containing every shareable shingle.
        min_union_size = F.col("size") + F.greatest(
            F.col("smallest") - F.col("shareable"), F.lit(0)
        )
        return (
            lookup_join(candidates, min_sizes, ["arena"])
            .where(F.col("shareable") / min_union_size >= self.threshold)
            .select("arena", "doc_id", "label", is_probe.alias("is_probe"), "size")
        )

    def _compare(
        self, candidates: DataFrame, bags: DataFrame, tile_shingles: float
    ) -> DataFrame:
        """Compare each group's probes with all its candidates. ``other`` is an edge's probe id."""

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            labels = tile["label"].to_numpy()
            probes = np.flatnonzero(tile["probing"].to_numpy())
            probe_idx, match_idx = find_spanning_edges(
                ShingleBags.of_table(tile), labels, probes, self.threshold
            )
            return pa.table({"doc_id": ids[match_idx], "other": ids[probe_idx]})

        assignments = _assign_tiles(materialise(candidates), tile_shingles).join(
            bags, "doc_id"
        )
        tiles = assignments.select(
            "arena", "doc_id", "label", "shingles", "counts", F.inline("seats")
        )
        return materialise(
            tiles.groupBy("arena", "tile").applyInArrow(find_tile_edges, _EDGE_SCHEMA)
        )


def _assign_tiles(candidates: DataFrame, tile_shingles: float) -> DataFrame:
    """Partition each group into a grid of tiles, with probes by row and all candidates by column."""
    tile_fraction = (F.col("size") + _ROW_SHINGLES) / tile_shingles
    is_probe = F.col("is_probe")
    grids = candidates.groupBy("arena").agg(
        F.least(
            F.ceil(F.sum(F.when(is_probe, tile_fraction))), F.count_if(is_probe)
        ).alias("rows"),
        F.least(F.ceil(F.sum(tile_fraction)), F.count("*")).alias("columns"),
    )
    row, column = (
        F.pmod(F.xxhash64("doc_id"), F.col(name)) for name in ("rows", "columns")
    )
    rows, columns = (
        F.expr(f"sequence(0L, {name} - 1)") for name in ("rows", "columns")
    )

    def build_assignment(row: Column, column: Column, probing: bool) -> Column:
        tile = row * F.col("columns") + column
        return F.struct(tile.alias("tile"), F.lit(probing).alias("probing"))

    column_tiles = F.transform(
        rows, lambda row_idx: build_assignment(row_idx, column, False)
    )
    row_tiles = F.transform(
        columns, lambda column_idx: build_assignment(row, column_idx, True)
    )
    probe_tiles = F.concat(
        row_tiles, F.array_remove(column_tiles, build_assignment(row, column, False))
    )
    return lookup_join(
        candidates, materialise(grids.where("rows > 0")), ["arena"], "inner"
    ).select(
        "arena",
        "doc_id",
        "label",
        F.when(is_probe, probe_tiles).otherwise(column_tiles).alias("seats"),
    )


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id, hub)`` rows for every bucket with more than one member.

    The hub is the member with the most collisions across all its buckets. In a group of near
    duplicates, this is the document that the others differ from least.
    """
    bucket_sizes = materialise(members.groupBy("bucket").count().where("count > 1"))
    members = materialise(lookup_join(members, bucket_sizes, ["bucket"], "inner"))
    collision_counts = members.groupBy("doc_id").agg(
        F.sum(F.col("count") - 1).alias("meetings"),
        F.collect_list("bucket").alias("buckets"),
    )
    hubs = (
        collision_counts.select(
            "doc_id", "meetings", F.explode("buckets").alias("bucket")
        )
        .groupBy("bucket")
        .agg(F.max_by("doc_id", F.struct("meetings", "doc_id")).alias("hub"))
    )
    return materialise(
        lookup_join(members.drop("count"), materialise(hubs), ["bucket"], "inner")
    )


def _compute_overlap_bounds(bags: DataFrame) -> DataFrame:
    """Return each bag's ``size`` and its count of shingles also in other bags (``shareable``)."""
    unshared_counts = (
        bags.select("doc_id", F.inline(F.arrays_zip("shingles", "counts")))
        .groupBy("shingles")
        .agg(
            F.count("*").alias("n"),
            *(F.min(name).alias(name) for name in ("doc_id", "counts")),
        )
        .where("n = 1")
        .groupBy("doc_id")
        .agg(F.sum("counts").alias("private"))
    )
    sizes = bags.select("doc_id", "size").join(unshared_counts, "doc_id", "left")
    return sizes.selectExpr("doc_id", "size", "size - zeroifnull(private) AS shareable")
