"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would saturate its upper-level bitmaps and prune nothing. The distinct sets are
therefore partitioned into *tiles* of bounded size, with near-duplicates mostly in the same tile, and one tree is built
per tile. Each tile's tree (the build side) is traversed against itself and against trees of *probe* sets: sets from
other tiles that share a prefix shingle with it (see ``shingles``). Every edge is found by one of these traversals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.components import connected_components, union_components
from tillwatch.llm.frames import (
    join_lookup,
    hint_large_side,
    store,
    with_group_aggregates,
)
from tillwatch.llm.shingles import build_sets_with_prefixes
from tillwatch.llm.signature_tree import find_similar_sets

# Target number of shingles per tree. Each set counts as at least ``_MIN_WEIGHT`` shingles.
TILE_SHINGLES = 1 << 16
_MIN_WEIGHT = 1 << 9

_Edges = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity graph of documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hash. Texts are never
    truncated, and a text with too few words forms a single shingle. Null texts and texts without words have an empty
    set and match nothing. Rows with a null id also match nothing. Rows that share an id form one node, which has the
    edges of all their texts.
    """

    threshold: Fraction
    tile_shingles: int
    rows: DataFrame
    membership: DataFrame
    sets: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        tile_shingles: int = TILE_SHINGLES,
    ) -> JaccardJoin:
        """Prepare the join, deduplicating identical sets under their smallest id.

        ``membership`` maps each ``doc_id`` that is eligible for matching to that ``representative`` id.
        """
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie in (0, 1]."
            )
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        rows = build_sets_with_prefixes(docs, shingle_words, exact_threshold)
        eligible_rows = rows.filter(
            F.col("digest").isNotNull() & F.col("doc_id").isNotNull()
        )
        min_row = F.min(
            F.struct("doc_id", "set_id", "n_shingles", "family", "n_unique", "prefix")
        ).alias("least")
        sets = store(
            eligible_rows.groupBy("digest").agg(min_row).select("digest", "least.*"),
            "distinct-sets",
        )
        representatives = sets.select("digest", F.col("doc_id").alias("representative"))
        membership = eligible_rows.select("doc_id", "digest").join(
            representatives, "digest"
        )

        n_tiles = F.ceil(
            F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))) / tile_shingles
        )
        tile = F.xxhash64("family", F.pmod(F.xxhash64("digest"), "n_tiles"))
        sets = with_group_aggregates(sets, "family", n_tiles=n_tiles).withColumn(
            "tile", tile
        )
        return cls(
            exact_threshold,
            tile_shingles,
            rows,
            store(membership.drop("digest"), "membership"),
            store(sets, "tiles"),
        )

    def links(self) -> DataFrame:
        """Return all edges ``(a, b)`` between representatives, with ``a < b``.

        The number of edges is quadratic in the size of a near-duplicate cluster.
        """
        postings = self._postings()
        probes = self._visits(postings, postings).filter(F.col("home") > F.col("tile"))
        edges = self._traverse(
            self.sets.withColumn("node", F.col("doc_id")),
            probes,
            True,
            lambda *endpoints: endpoints,
        )
        return (
            edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .filter("a < b")
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) for each input row.

        Two passes avoid comparing pairs that are already connected. In the first, only each prefix shingle's *hub*,
        the set in which it has the lowest position, probes the tiles containing that shingle. This connects a
        near-duplicate cluster in linear time. In the second, every set that is not connected to the hub of one of
        its shingles probes that shingle's tiles. If two similar sets are still in different components, at least one
        of them is disconnected from the hub, so no component stays split.
        """
        postings = self._postings()
        hub = F.min(
            F.struct("position", "doc_id", "set_id", "tile", "n_shingles", "reach")
        ).alias("hub")
        shingles = postings.groupBy("shingle").agg(
            hub, (F.min("tile") < F.max("tile")).alias("spread")
        )
        hubs = store(shingles.filter("spread").select("shingle", "hub.*"), "hubs")
        postings = store(postings.join(hubs, "shingle", "left_semi"), "shared-prefixes")

        sets = self.sets.select(
            "set_id", "doc_id", "tile", F.col("doc_id").alias("node")
        )
        edges = self._traverse(
            sets, self._visits(hubs, postings), True, _spanning_forest
        )
        labels = connected_components(edges.union(self.membership))

        hub_nodes = _with_component_labels(hubs, labels).select(
            "shingle", F.col("node").alias("hub_node")
        )
        disconnected = (
            _with_component_labels(postings, labels)
            .join(hub_nodes, "shingle")
            .filter("node != hub_node")
        )
        edges = self._traverse(
            _with_component_labels(sets, labels),
            self._visits(disconnected, postings),
            False,
            _spanning_forest,
        )
        edges = store(edges, "links-between-components")
        if not edges.isEmpty():
            labels = connected_components(edges.union(labels))
        return _with_component_labels(
            self.rows.select("doc_id", "n_shingles"), labels
        ).withColumnRenamed("node", "component_id")

    def _postings(self) -> DataFrame:
        """Return one row per set and prefix shingle.

        ``reach`` is the maximum size of a matching set for which this can be the first shared shingle.
        """
        rows = self.sets.select("*", F.posexplode("prefix").alias("at", "shingle"))
        position = F.col("n_unique") + F.col("at")
        size = F.col("n_shingles")
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = (
            F.floor((size - position) * (numerator + denominator) / numerator) - size
        )
        set_columns = "set_id", "doc_id", "tile", "n_shingles"
        return rows.select(
            "shingle",
            *set_columns,
            position.alias("position"),
            max_match_size.alias("reach"),
        )

    @staticmethod
    def _visits(probe_postings: DataFrame, postings: DataFrame) -> DataFrame:
        """For each probe set, return the other tiles that contain one of its shingles in a set of compatible size."""
        tile_bounds = postings.groupBy("shingle", "tile").agg(
            F.min("n_shingles").alias("smallest"), F.max("reach").alias("widest")
        )
        candidates = probe_postings.withColumnRenamed("tile", "home").join(
            tile_bounds, "shingle"
        )
        compatible = candidates.filter(
            "home != tile AND smallest <= reach AND n_shingles <= widest"
        )
        return compatible.select("set_id", "home", "tile").distinct()

    def _traverse(
        self,
        sets: DataFrame,
        probes: DataFrame,
        within_tiles: bool,
        reduce_edges: Callable[..., _Edges],
    ) -> DataFrame:
        """Return edges between the ``node`` values of each tile's sets and those of its matching probe sets.

        If ``within_tiles`` is true, sets in the same tile are also compared with each other.
        """
        threshold = self.threshold
        capacity = self.tile_shingles
        probes = store(probes, "visits")
        build_sets = sets if within_tiles else sets.join(probes, "tile", "left_semi")
        probe_sets = sets.drop("tile").join(probes, "set_id")
        assignments = build_sets.select(
            "set_id", "tile", F.lit(False).alias("guest"), "node"
        ).union(probe_sets.select("set_id", "tile", F.lit(True), "node"))
        # Join the shingles last, as they are by far the widest column.
        rows = (
            hint_large_side(assignments)
            .join(self.rows.select("set_id", "shingles").dropna(), "set_id")
            .drop("set_id")
        )

        def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for edges in _find_tile_edges(batches, threshold, capacity, within_tiles):
                if len(edges[0]):
                    yield pa.record_batch(list(reduce_edges(*edges)), names=["a", "b"])

        return (
            rows.repartition("tile")
            .sortWithinPartitions("tile", "guest")
            .mapInArrow(find_edges, "a long, b long")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``JaccardJoin`` component, breaking ties by column values.

    Rows with a null id match nothing, so all of them are kept.
    """
    components = JaccardJoin.of(docs, shingle_words, threshold).components()
    id_counts = (
        components.groupBy("doc_id", "component_id")
        .count()
        .filter(F.col("doc_id").isNotNull())
    )
    duplicate_ids = store(
        id_counts.filter("doc_id != component_id OR count > 1"), "near-duplicates"
    )
    unique_docs = docs.join(
        hint_large_side(duplicate_ids), "doc_id", "left_anti"
    ).select(docs.columns)
    tied_ids = duplicate_ids.filter("doc_id = component_id")
    if tied_ids.isEmpty():
        return unique_docs
    min_rows = (
        docs.join(tied_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min(F.struct(docs.columns)).alias("row"))
    )
    return unique_docs.union(min_rows.select("row.*"))


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Set ``node`` to the component label of ``doc_id``, or to ``doc_id`` itself if it has no label."""
    return join_lookup(
        df,
        labels,
        {"node": F.col("doc_id")},
        lambda match: F.struct(F.coalesce(match["component"], "doc_id").alias("node")),
    )


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch],
    threshold: Fraction,
    capacity: int,
    within_tiles: bool,
) -> Iterator[_Edges]:
    """Yield edges from rows sorted by tile, build side first. Probe sets are batched into trees of bounded size."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for (_, is_probe), group_rows in groupby(rows, itemgetter(0, 1)):
        sets = (
            (node, np.frombuffer(shingles, np.int64))
            for _, _, node, shingles in group_rows
        )
        if is_probe:
            for probe_batch in _batch_sets(sets, capacity):
                probe_nodes, probe_sets = zip(*probe_batch)
                i, j = find_similar_sets(build_sets, probe_sets, threshold)
                yield np.take(build_nodes, i), np.take(probe_nodes, j)
        else:
            build_nodes, build_sets = zip(*sets)
            if within_tiles and len(build_sets) > 1:
                i, j = find_similar_sets(build_sets, None, threshold)
                yield np.take(build_nodes, i), np.take(build_nodes, j)


def _batch_sets(
    sets: Iterable[tuple[int, np.ndarray]], capacity: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    batch, weight = [], 0
    for node, shingles in sets:
        batch.append((node, shingles))
        weight += max(len(shingles), _MIN_WEIGHT)
        if weight >= capacity:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> _Edges:
    """Reduce the edges to at most one per node while preserving the connected components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, *np.split(endpoints, 2))
    return nodes, nodes[roots]
