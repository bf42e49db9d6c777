"""Distributed stage of the metric-space join: partition regions until each fits in one task."""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm import voronoi
from reelmood.llm.frames import ScratchDir
from reelmood.llm.ragged import RaggedArray
from reelmood.operators.joins import broadcast_if_small
from reelmood.operators.ranking import top_per_group

# Each task processes at most about two blocks of this load. A set's load is its size plus a fixed
# overhead, so the limit bounds both the number of sets and their size in bytes.
BLOCK_LOAD = 1 << 20
_LOAD_EXPR = "size(shingles) + 256"

# Members sampled per oversized region. Its centre is the shingles found in a majority of them.
_CENTRE_SAMPLE_SIZE = 15

_POINT_COLUMNS = ("node", "copies", "shingles", "met_in")


def join_regions(
    points: DataFrame,
    threshold: Fraction,
    scratch: ScratchDir,
    block_load: int = BLOCK_LOAD,
    count_links: bool = True,
) -> DataFrame:
    """Find and aggregate the links (similar pairs) in each region without materializing them.

    ``points`` has ``region``, an orderable ``node``, its ``shingles``, the number of ``copies``
    it represents, and ``met_in``: the earlier regions that also contain it. The result has a row
    for each task in which a ``node`` had a link, with its component ``root`` in that task and the
    number of copies it was ``linked`` to. A pair is counted only in its first shared region.
    If ``count_links`` is false, the roots yield the same components but ``linked`` may overcount.

    If a region is too large for one task, the links within its core are first resolved without
    pairwise comparisons. It is then recursively partitioned into Voronoi cells, falling back to
    tiling when pivots no longer separate it.
    """
    points = points.selectExpr(
        "string(region) AS region",
        *_POINT_COLUMNS,
        "true AS is_resident",
        "bigint(NULL) AS parent_load",
    )
    tiles, core_links = [], None
    while True:
        points = scratch.store(points)
        region_loads = points.groupBy("region").agg(
            F.expr(f"sum(IF(is_resident, {_LOAD_EXPR}, 0)) AS resident_load"),
            F.expr(f"sum(IF(is_resident, 0, {_LOAD_EXPR})) AS visitor_load"),
            F.max("parent_load").alias("before"),
        )
        oversized_regions = scratch.store(
            region_loads.filter(
                f"greatest(resident_load, visitor_load) > {block_load}"
            ).selectExpr(
                "region",
                "resident_load",
                f"ceil(resident_load / {block_load}) AS resident_blocks",
                f"greatest(1, ceil(visitor_load / {block_load})) AS visitor_blocks",
                f"resident_load > {block_load} AND "
                f"(before IS NULL OR resident_load <= {voronoi.STALL_RATIO} * before) AS splits",
            )
        )
        sized_points = points.join(
            broadcast_if_small(oversized_regions), "region", "left"
        ).fillna({"resident_blocks": 1, "visitor_blocks": 1, "splits": False})
        tiles.append(
            _replicate_to_tiles(
                sized_points.filter("NOT splits AND resident_blocks > 0")
            )
        )
        if oversized_regions.filter("splits").isEmpty():
            tile_links = _join_tiles(reduce(DataFrame.unionByName, tiles), threshold)
            return (
                tile_links if core_links is None else tile_links.unionByName(core_links)
            )
        if core_links is None:
            with_distances = scratch.store(
                _distances_from_centres(sized_points.filter("splits"))
            )
            points, core_links = _resolve_cores(with_distances, threshold, count_links)
        else:
            points = _split(sized_points.filter("splits"), threshold)


def _replicate_per_block(regions: DataFrame, *columns: str) -> DataFrame:
    """Replicate each region's row per block, so joins never send a whole region to one task."""
    return regions.selectExpr(
        "region", *columns, "explode(sequence(0, blocks - 1)) AS block"
    )


def _distances_from_centres(points: DataFrame) -> DataFrame:
    """Assign points of oversized regions to blocks and add their ``distance`` from the centre."""
    points = points.selectExpr(
        "region", *_POINT_COLUMNS, "parent_load", "resident_blocks AS blocks"
    )
    sample = top_per_group(
        points, ["region"], "xxhash64(node, region)", _CENTRE_SAMPLE_SIZE, "voter"
    )
    shingles = sample.selectExpr("region", "blocks", "explode(shingles) AS shingle")
    majority = (
        shingles.groupBy(shingles.columns)
        .count()
        .filter(f"2 * count > {_CENTRE_SAMPLE_SIZE}")
    )
    centres = majority.groupBy("region", "blocks").agg(
        F.collect_list("shingle").alias("centre")
    )

    salted = points.selectExpr("*", "pmod(xxhash64(node), blocks) AS block")
    salted = salted.join(
        _replicate_per_block(centres, "centre"), ["region", "block"], "left"
    )
    salted = salted.withColumn(
        "common", F.array_size(F.array_intersect("shingles", "centre"))
    )
    distance = F.expr(
        "coalesce(1 - common / (size(shingles) + size(centre) - common), 1)"
    )
    return salted.withColumn("distance", distance).drop("centre", "common")


def _resolve_cores(
    points: DataFrame, threshold: Fraction, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the resident points with core members marked as visitors, and the links within cores.

    A core is the set of points that the triangle inequality proves connected, so a cluster of
    near-duplicates needs one distance per point instead of one per pair. As visitors, core points
    are still compared with all other points.

    To count links, every pair in a core must be linked, so it extends half the join radius from the
    centre. Points from an earlier region are excluded because some of their pairs are counted
    there. For connected components alone, a link to the point nearest the centre is enough, which
    allows up to twice that radius.
    """
    radius = float(1 - threshold) - voronoi.ROUNDING_TOLERANCE
    if count_links:
        is_outside_core = (F.size("met_in") > 0) | (2 * F.col("distance") > radius)
    else:
        min_distances = points.groupBy("region", "blocks").agg(
            F.min("distance").alias("nearest")
        )
        points = points.join(
            _replicate_per_block(min_distances, "nearest"), ["region", "block"]
        )
        is_outside_core = F.col("distance") + F.col("nearest") > radius
    points = points.withColumn("is_resident", is_outside_core)

    core_points = points.filter("NOT is_resident")
    totals = core_points.groupBy("region", "blocks").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    core_links = core_points.join(
        _replicate_per_block(totals, "root", "total"), ["region", "block"]
    )
    core_links = core_links.selectExpr(
        "node", "root", "total - copies AS linked"
    ).filter("linked > 0")
    return (
        points.select("region", *_POINT_COLUMNS, "is_resident", "parent_load"),
        core_links,
    )


def _split(points: DataFrame, threshold: Fraction) -> DataFrame:
    """Partition each region into Voronoi cells and windows, using sampled residents as pivots."""
    num_blocks = "(resident_blocks + visitor_blocks)"
    hash_expr = "xxhash64(node, region)"
    pivots = top_per_group(
        points.filter("is_resident"), ["region"], hash_expr, voronoi.NUM_PIVOTS, "cell"
    )
    pivots = pivots.selectExpr("*", f"explode(sequence(0, {num_blocks} - 1)) AS block")
    members = points.selectExpr(
        "*", "0 AS cell", f"pmod({hash_expr}, {num_blocks}) AS block"
    )

    def assign_to_cells(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        num_members = int((table["cell"].to_numpy() == 0).sum())
        sets, pivot_sets = (
            RaggedArray.from_arrow(t["shingles"])
            for t in (table[:num_members], table[num_members:])
        )
        is_resident = table["is_resident"].to_numpy()[:num_members]
        in_cell, in_window = voronoi.assign_cells(
            pivot_sets, sets, is_resident, threshold
        )
        cell_idx, member_idx = np.nonzero(in_cell | in_window)
        columns = {name: table[name].take(member_idx) for name in _POINT_COLUMNS}
        return pa.table(
            columns
            | {
                "region": pa.array(
                    [f"{key[0].as_py()}/{n}" for n in cell_idx], table["region"].type
                ),
                "is_resident": in_cell[cell_idx, member_idx],
                "parent_load": table["resident_load"].take(member_idx),
            }
        )

    schema = points.select(
        "region", *_POINT_COLUMNS, "is_resident", "parent_load"
    ).schema
    return (
        members.unionByName(pivots)
        .groupBy("region", "block")
        .applyInArrow(assign_to_cells, schema)
    )


def _replicate_to_tiles(points: DataFrame) -> DataFrame:
    """Replicate each point to the tiles where it is compared. Most regions have a single tile.

    Tile (i, j) contains resident block i, which is compared with itself and the first visitor
    block if j = i, with resident block j if j > i, and with visitor block -j if j < 0.
    """
    block_expr = "pmod(xxhash64(node), IF(is_resident, resident_blocks, visitor_blocks)) AS block"
    tiles_expr = """
        IF(is_resident,
           transform(sequence(1 - visitor_blocks, resident_blocks - 1), other ->
               IF(other >= 0 AND other < block,
                  named_struct('i', other, 'j', block, 'resides', false),
                  named_struct('i', block, 'j', other, 'resides', true))),
           transform(sequence(0, resident_blocks - 1), other ->
               named_struct('i', other, 'j', IF(block = 0, other, -block), 'resides', false)))
    """
    return points.selectExpr("*", block_expr).selectExpr(
        "region", *_POINT_COLUMNS, f"inline({tiles_expr})"
    )


def _join_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    def aggregate_links(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        sets = RaggedArray.from_arrow(table["shingles"])
        prior_regions = RaggedArray.from_arrow(table["met_in"])
        copies = table["copies"].to_numpy()
        is_resident = table["resides"].to_numpy()
        roots = np.arange(len(table))
        link_counts = np.zeros(len(table), np.int64)
        for left, right in voronoi.find_similar_pairs(
            sets, is_resident, key[1] == key[2], threshold
        ):
            voronoi.union_components(roots, left, right)
            if len(left) and len(prior_regions.values):
                unique_left, inverse = np.unique(left, return_inverse=True)
                is_new = (
                    voronoi.compute_intersection_sizes(
                        prior_regions.take(unique_left), prior_regions
                    )[inverse, right]
                    == 0
                )
                left, right = left[is_new], right[is_new]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
        matched = np.flatnonzero((link_counts > 0) | (roots != np.arange(len(table))))
        nodes = table["node"]
        return pa.table(
            [nodes.take(matched), nodes.take(roots[matched]), link_counts[matched]],
            schema.names,
        )

    schema = tiles.selectExpr("node", "node AS root", "copies AS linked").schema
    return tiles.groupBy("region", "i", "j").applyInArrow(aggregate_links, schema)
