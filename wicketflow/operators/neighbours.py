"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

Sorting points along a Z-order curve places some nearby points together, which gives each point a
search radius guaranteed to contain enough neighbours. Each point then probes only the grid cells
that overlap its radius. Cell size scales with the radius, so dense and sparse regions cost about
the same.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    getbit,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
)

from wicketflow.operators.joins import salted_join
from wicketflow.operators.ordered import (
    running_count,
    with_bounded_window_columns,
    with_running_aggregates,
    top_n_per_group,
)
from wicketflow.runtime import materialize

# The grid at level n has 2**n cells along each axis.
_FINEST_LEVEL = 20

# Rows to scan along the Z-order curve per requested neighbour. Larger values give tighter radii.
_Z_ORDER_WINDOW_FACTOR = 3

# Tolerance added to every radius to absorb floating-point error.
_EPSILON = 1e-12


def nearest_neighbours(
    points: DataFrame, id_col: str, coordinate_cols: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as (neighbour_no, neighbour, distance).

    Supports up to three ``coordinate_cols``, each between 0 and 1. Distances are Euclidean, and
    ties are broken by ``id_col``. A point is never its own neighbour.
    """
    point_locations = materialize(
        points.select(
            col(id_col).alias("id"), array(*coordinate_cols).alias("location")
        )
    )
    # Points at the same location share one search, whose results include the point itself. Only
    # the first `search_size` points at a location can be among any point's nearest neighbours.
    search_size = k + 1
    axes = range(len(coordinate_cols))
    candidates = materialize(
        top_n_per_group(point_locations, ["location"], ["id"], search_size, "member_no")
    )
    search_radii = materialize(_compute_search_radii(candidates, search_size, axes))

    candidates_in_radius = _within_radius(candidates, search_radii, axes)
    nearest_by_location = (
        top_n_per_group(
            candidates_in_radius, ["location"], ["distance", "id"], search_size, "place"
        )
        .groupBy("location")
        .agg(sort_array(collect_list(struct("distance", "id"))).alias("nearest"))
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["id"] != col("id")), 1, k
    )
    return (
        salted_join(
            point_locations,
            nearest_by_location,
            ["location"],
            "inner",
            spread_by=["id"],
        )
        .select("id", posexplode(neighbours).alias("index", "other"))
        .select(
            col("id").alias(id_col),
            (col("index") + 1).alias("neighbour_no"),
            col("other.id").alias("neighbour"),
            "other.distance",
        )
    )


def _distance(a: Column, b: Column, axes: range) -> Column:
    return sqrt(sum(F.pow(a[axis] - b[axis], 2) for axis in axes))


def _z_order(axes: range) -> Column:
    """Compute the Z-order code of ``location`` by interleaving the bits of its finest grid cell."""

    def interleave_bits(code: Column, bit: Column) -> Column:
        for axis in axes:
            code = code * 2 + getbit(
                floor(col("location")[axis] * 2**_FINEST_LEVEL), bit
            )
        return code

    return aggregate(
        sequence(lit(_FINEST_LEVEL), lit(0)), lit(0).cast("long"), interleave_bits
    )


def _compute_search_radii(
    candidates: DataFrame, search_size: int, axes: range
) -> DataFrame:
    """Compute a search ``radius`` and grid ``level`` for each location.

    The radius contains at least ``search_size`` candidates, or all of them if there are fewer.
    """
    half_window = search_size * _Z_ORDER_WINDOW_FACTOR
    encoded_df = candidates.withColumn("code", _z_order(axes))
    ranked_df = with_running_aggregates(
        encoded_df, [], ["code", "id"], curve_no=running_count()
    )

    def collect_nearby_locations(window: WindowSpec) -> dict[str, Column]:
        return {
            "nearby": collect_list("location").over(
                window.rowsBetween(-half_window, half_window)
            )
        }

    distances = transform(
        "nearby", lambda other: _distance(other, col("location"), axes)
    )
    radius = array_max(F.slice(sort_array(distances), 1, search_size)) + _EPSILON
    return (
        with_bounded_window_columns(
            ranked_df,
            [],
            "curve_no",
            collect_nearby_locations,
            before=half_window,
            after=half_window,
        )
        .where(col("member_no") == 1)
        .select(col("location").alias("centre"), radius.alias("radius"))
        .withColumn("level", least(floor(-log2("radius")), lit(_FINEST_LEVEL)))
    )


def _within_radius(
    candidates: DataFrame, search_radii: DataFrame, axes: range
) -> DataFrame:
    """Return the ``id`` and ``distance`` of candidates within each query ``location``'s radius."""

    def to_cell_index(coordinate: Column) -> Column:
        return floor(coordinate * F.pow(lit(2), "level"))

    levels_in_use = search_radii.agg(collect_set("level")).first()[0]
    grid_index = candidates.withColumn(
        "level", explode(lit(levels_in_use).cast("array<long>"))
    )
    probes, radius = search_radii, col("radius")
    for axis in axes:
        centre = col("centre")[axis]
        overlapping_cells = sequence(
            to_cell_index(centre - radius), to_cell_index(centre + radius)
        )
        probes = probes.withColumn(f"cell_{axis}", explode(overlapping_cells))
        grid_index = grid_index.withColumn(
            f"cell_{axis}", to_cell_index(col("location")[axis])
        )

    join_keys = ["level", *(f"cell_{axis}" for axis in axes)]
    return (
        salted_join(grid_index, probes, join_keys, "inner", spread_by=["id"])
        .withColumn("distance", _distance(col("location"), col("centre"), axes))
        .where(col("distance") <= radius)
        .select(col("centre").alias("location"), "id", "distance")
    )
