"""Exact k-nearest-neighbour search over plants, without a cross join.

Plants with the same coordinates share their neighbours, so the search runs once per *site*. The
spatial index is a hierarchical grid whose cell width doubles at each level. The smallest enclosing
cell with enough plants bounds a site's search radius, and only cells of about that width are
searched. Dense areas therefore use fine grids and sparse areas use coarse grids.

Distances are rounded to whole metres, with ties broken by the smaller id. Each quarter-metre
*patch* therefore contributes only its lowest few ids as initial candidates, regardless of its size.
Its remaining plants are checked only for sites where they could still rank among the nearest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.functions.geo import chord_to_arc_m, cartesian_m, great_circle_m
from yieldcast.operators.keyed import prepare_for_skew_join, first_per_key
from yieldcast.session import checkpointed

# A cell at level n is 2**n metres wide. At the top level, a single cell contains the Earth.
_TOP_LEVEL = 25
_AXES = ("x", "y", "z")
_SITE = ["lat", "lon"]
_CELL = ["level", *(f"cell_{axis}" for axis in _AXES)]

_PATCH = "struct(int(4 * x), int(4 * y), int(4 * z))"
_PATCH_DIAGONAL_M = 0.44

_NEIGHBOUR_ALIASES = [
    "plant_id AS neighbour_id",
    "lat AS other_lat",
    "lon AS other_lon",
]
_DISTANCE = great_circle_m("lat", "lon", "other_lat", "other_lon")
_NEIGHBOUR_ORDER = ["distance_m", "neighbour_id"]


def nearest_neighbours(plants: DataFrame, k: int = 3) -> DataFrame:
    """Return up to ``k`` rows per plant with ``neighbour_no``, ``neighbour_id`` and ``distance_m``.

    ``neighbour_no`` is zero-based. Distances are great-circle distances in whole metres, with ties
    broken by the smaller id. Plants without valid coordinates are excluded.
    """
    valid_plants = plants.select("plant_id", *_SITE).where(
        "abs(lat) <= 90 AND abs(lon) <= 180"
    )
    # Fetch k + 1 neighbours, because a site's nearest plants may include the plant itself.
    sorted_neighbours = F.sort_array(F.collect_list(F.struct(*_NEIGHBOUR_ORDER))).alias(
        "nearest"
    )
    nearest = (
        _nearest_to_sites(valid_plants, k + 1).groupBy(*_SITE).agg(sorted_neighbours)
    )
    excluding_self = (
        f"slice(filter(nearest, other -> other.neighbour_id != plant_id), 1, {k})"
    )
    return (
        valid_plants.join(prepare_for_skew_join(nearest), _SITE)
        .selectExpr(
            "plant_id", f"posexplode({excluding_self}) AS (neighbour_no, other)"
        )
        .select("plant_id", "neighbour_no", "other.neighbour_id", "other.distance_m")
    )


def _nearest_to_sites(plants: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` nearest plants for each site."""
    coordinates = [f"{value} AS {axis}" for axis, value in cartesian_m(*_SITE).items()]
    points = first_per_key(plants, _SITE, ["plant_id"], n).selectExpr("*", *coordinates)
    candidates = checkpointed(points.selectExpr("*", f"{_PATCH} AS patch"))

    # The plant ranked n + 1 in a patch represents all the patch's remaining plants.
    patch_rank = F.row_number().over(Window.partitionBy("patch").orderBy("plant_id"))
    top_per_patch = candidates.withColumn("place", patch_rank).where(
        f"place <= {n + 1}"
    )
    grid_index = _explode_grid_levels(top_per_patch).selectExpr(
        *_CELL, "patch", "place", *_NEIGHBOUR_ALIASES
    )
    pairs = _cells_within_radius(_with_search_radius(candidates, n)).join(
        grid_index, _CELL
    )
    nearest = first_per_key(_measured(pairs), _SITE, _NEIGHBOUR_ORDER, n)
    if top_per_patch.where(f"place > {n}").isEmpty():
        return nearest

    nearest = checkpointed(nearest)
    remaining = _find_remaining_candidates(
        pairs.where(f"place > {n}"), nearest, candidates
    )
    return first_per_key(
        nearest.unionByName(_measured(remaining)), _SITE, _NEIGHBOUR_ORDER, n
    )


def _find_remaining_candidates(
    representatives: DataFrame, nearest: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Pair each site with the pruned plants that could still rank among its nearest.

    A pruned plant has a larger id than its patch's representative and is at most one patch diagonal
    closer to the site.
    """
    thresholds = nearest.groupBy(*_SITE).agg(
        F.max(F.struct(*_NEIGHBOUR_ORDER)).alias("to_beat")
    )
    min_distance = f"floor(greatest({_DISTANCE} - {_PATCH_DIAGONAL_M}D, 0D) + 0.5D)"
    patches_to_search = (
        representatives.join(thresholds, _SITE)
        .where(f"struct({min_distance} AS distance_m, neighbour_id) < to_beat")
        .selectExpr(*_SITE, "patch", "neighbour_id AS stand_in_id")
    )
    pairs = patches_to_search.join(
        candidates.selectExpr("patch", *_NEIGHBOUR_ALIASES), "patch"
    )
    return pairs.where("neighbour_id > stand_in_id")


def _measured(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        *_SITE, f"floor({_DISTANCE} + 0.5D) AS distance_m", "neighbour_id"
    )


def _explode_grid_levels(points: DataFrame) -> DataFrame:
    levels = points.selectExpr("*", f"explode(sequence(0, {_TOP_LEVEL})) AS level")
    return levels.selectExpr(
        "*", *(f"shiftright(int({a}), level) AS cell_{a}" for a in _AXES)
    )


def _with_search_radius(candidates: DataFrame, n_neighbours: int) -> DataFrame:
    """Return each site with a radius (``reach``) containing its ``n_neighbours`` nearest plants."""
    bounds = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    ]
    cells = (
        _explode_grid_levels(candidates)
        .groupBy(*_CELL)
        .agg(F.count("*").alias("n"), *bounds)
    )
    eligible_cells = cells.where(f"n >= {n_neighbours} OR level = {_TOP_LEVEL}")
    max_distance_sq = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES
    )
    # Pad the radius: a farther plant may round to the same distance and win the tie-break on id.
    radius = f"floor({chord_to_arc_m(f'sqrt(min({max_distance_sq}))')} + 0.51D) + 0.51D AS reach"
    enclosing_cells = _explode_grid_levels(candidates).join(
        prepare_for_skew_join(eligible_cells), _CELL
    )
    return enclosing_cells.groupBy(*_SITE, *_AXES).agg(F.expr(radius))


def _cells_within_radius(sites: DataFrame) -> DataFrame:
    """Return up to 27 cells covering each site's search radius, at the grid level of that width."""
    cells = sites.selectExpr(
        "*", f"int(least(ceil(log2(reach)), {_TOP_LEVEL})) AS level"
    )
    for axis in _AXES:
        low, high = (
            f"shiftright(int(greatest({axis} {sign} reach, 0)), level)" for sign in "-+"
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cell_{axis}"
        )
    return cells.select(*_SITE, *_CELL)
