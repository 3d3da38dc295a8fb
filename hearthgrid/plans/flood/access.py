"""Find listings that lose road access to all grocery stores in a flood, even if they are not flooded themselves."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    signum,
    stack,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hearthgrid.functions.logic import is_true
from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.components import with_components
from hearthgrid.operators.containment import ZoneIndex
from hearthgrid.operators.enrichment import SCENARIOS, check_scenarios
from hearthgrid.operators.joins import Lookup, with_group_totals
from hearthgrid.operators.overlay import CELLS_PER_DEGREE, TOLERANCE
from hearthgrid.operators.polygons import Edge, edge_rows, explode_to_cells
from hearthgrid.plans.feeds.listings import LISTING, read_current_listings
from hearthgrid.plans.streets.network import StreetMap
from hearthgrid.plans.streets.travel import CAR, moves, nearest_nodes
from hearthgrid.plans.surroundings.inputs import (
    read_distinct_stores,
    read_flood_polygons,
)
from hearthgrid.scratch import materialize, run_concurrently

_CELL = ["strip", "grid_column"]


def _build_road_segments(car_moves: DataFrame) -> DataFrame:
    """Deduplicate directed moves into undirected segments with node IDs `a`, `b` and coordinates x1, y1, x2, y2."""
    edge = Edge(
        *(col(f"{node}.{axis}") for node in ("start", "end") for axis in POINT_COLUMNS)
    )
    node_ids = ["start.node_id", "end.node_id"]
    return car_moves.select(
        least(*node_ids).alias("a"),
        greatest(*node_ids).alias("b"),
        *edge.pointing_north(),
    ).distinct()


def _filter_to_shared_cells(other_df: DataFrame, df: DataFrame) -> DataFrame:
    """Filter `df` to the grid cells present in `other_df`, using one bigint bitmask per tile of 8x8 cells."""
    tile = expr(
        "shiftleft(shiftright(strip, 3), 32) + shiftright(grid_column, 3)"
    ).alias("tile")
    cell_bit = expr("shiftleft(1L, int((strip & 7) * 8 + (grid_column & 7)))")
    tile_masks = Lookup.of(other_df.groupBy(tile).agg(bit_or(cell_bit).alias("marks")))
    return (
        tile_masks.join(df.select("*", tile), ["tile"])
        .filter(cell_bit.bitwiseAND(col("marks")) != 0)
        .select(*df.columns)
    )


def find_closed_roads(
    roads: DataFrame, polygons: DataFrame, zone_index: ZoneIndex
) -> DataFrame:
    """Return one row per road (`a`, `b`) and `return_period` where the road intersects a flood zone's interior.

    Roads are split at polygon edges, so each subsegment is entirely flooded or dry. A subsegment is flooded if probe
    points on both sides of it are inside a zone, so a road that runs along a zone's boundary stays open.

    Most roads and polygon edges are far apart, so the join is limited to grid cells that contain both.
    """
    road = Edge.of_row()
    boundary = Edge.of_struct(col("shore"))
    fraction = col("share")
    side = col("hand")
    boundaries = explode_to_cells(
        edge_rows(polygons, ["return_period"]), CELLS_PER_DEGREE
    )
    candidate_roads = materialize(
        _filter_to_shared_cells(boundaries, explode_to_cells(roads, CELLS_PER_DEGREE))
    )
    boundary_lookup = Lookup.of(
        _filter_to_shared_cells(
            candidate_roads,
            boundaries.select(*_CELL, struct(*Edge._fields).alias("shore")),
        )
    )
    start_side = boundary.side(road.x1, road.y1)
    end_side = boundary.side(road.x2, road.y2)
    straddles = (
        signum(road.side(boundary.x1, boundary.y1))
        * signum(road.side(boundary.x2, boundary.y2))
        <= 0
    )
    candidate_pairs = boundary_lookup.join_stored(candidate_roads, _CELL).filter(
        straddles
    )
    intersections = candidate_pairs.select(
        *roads.columns, try_divide(start_side, start_side - end_side).alias("share")
    ).filter(fraction.between(0, 1))

    split_points = intersections.unionByName(roads.withColumn("share", lit(0.0)))
    next_split = lead(fraction, default=1.0).over(
        Window.partitionBy("a", "b").orderBy(fraction)
    )
    subsegments = split_points.withColumn("next_cut", next_split).filter(
        fraction < col("next_cut")
    )
    midpoint = (fraction + col("next_cut")) / 2
    offset = zeroifnull(try_divide(side * TOLERANCE, road.length()))
    probe_coords = {
        "longitude": road.x1
        + (road.x2 - road.x1) * midpoint
        - (road.y2 - road.y1) * offset,
        "latitude": road.y1
        + (road.y2 - road.y1) * midpoint
        + (road.x2 - road.x1) * offset,
    }
    probes = subsegments.withColumn("hand", explode(lit([1, -1]))).withColumns(
        probe_coords
    )
    flooded_side_counts = (
        zone_index.locate(probes, ["a", "b", "share", "hand"])
        .groupBy("a", "b", "return_period", fraction)
        .count()
    )
    return (
        flooded_side_counts.filter(col("count") == 2)
        .select("a", "b", "return_period")
        .distinct()
    )


def _count_reachable_stores(
    nodes: DataFrame, roads: DataFrame, stores: str
) -> DataFrame:
    """For each `node_id`, sum the column named by `stores` over its connected component in the road graph."""
    edges = roads.select(floor(col("x1") * 4).alias("column"), "y1", "a", "b")
    components = with_components(
        nodes.select("node_id", col(stores).alias("own")), "node_id", edges
    )
    return with_group_totals(
        components, ["component"], F.sum("own").alias(stores)
    ).select("node_id", stores)


def compute_road_access(
    listings: DataFrame, stores: DataFrame, polygons: DataFrame, streets: StreetMap
) -> DataFrame:
    """Count the stores reachable by road, with and without flooding, per scenario and listing with coordinates."""
    spark = listings.sparkSession
    scenarios = polygons.filter(col("return_period").isin(*SCENARIOS))
    inputs = (
        listings,
        stores,
        scenarios,
        moves(streets.segments(), [CAR]).select("start", "end"),
    )
    homes, stores, flood_polygons, car_moves = run_concurrently(
        spark, *[partial(materialize, df) for df in inputs]
    )
    zone_index, roads, _ = run_concurrently(
        spark,
        lambda: ZoneIndex(flood_polygons, ["return_period"]),
        lambda: materialize(_build_road_segments(car_moves)),
        lambda: check_scenarios(flood_polygons),
    )
    points = (
        homes.select(*POINT_COLUMNS).union(stores.select(*POINT_COLUMNS)).distinct()
    )
    flooded_points = (
        zone_index.locate(points, POINT_COLUMNS)
        .groupBy(*POINT_COLUMNS)
        .agg(collect_set("return_period").alias("floods"))
    )
    node_lookup, closed_roads = run_concurrently(
        spark,
        lambda: Lookup.of(
            nearest_nodes(car_moves, points).join(flooded_points, POINT_COLUMNS, "left")
        ),
        lambda: materialize(find_closed_roads(roads, flood_polygons, zone_index)),
    )

    def is_flooded(period: Column | int) -> Column:
        return is_true(array_contains("floods", period))

    open_roads = {"stores_normally": roads}
    store_filters = {"stores_normally": lit(True)}
    for period in SCENARIOS:
        closures = closed_roads.filter(col("return_period") == period)
        open_roads[f"in_{period}"], store_filters[f"in_{period}"] = roads.join(
            closures, ["a", "b"], "anti"
        ), ~is_flooded(period)
    stores_by_node = node_lookup.rows.join(
        stores.groupBy(*POINT_COLUMNS).count(), POINT_COLUMNS, "left"
    ).groupBy("node_id")
    count_aggs = [
        zeroifnull(F.sum(when(is_open, col("count")))).alias(name)
        for name, is_open in store_filters.items()
    ]
    nodes = materialize(stores_by_node.agg(*count_aggs))
    reachable_counts = run_concurrently(
        spark,
        *[
            partial(_count_reachable_stores, nodes, segments, name)
            for name, segments in open_roads.items()
        ],
    )
    reachability_lookup = Lookup.of(
        reduce(lambda left, right: left.join(right, "node_id"), reachable_counts)
    )

    stack_args = [
        value for period in SCENARIOS for value in (lit(period), col(f"in_{period}"))
    ]
    unpivoted_counts = stack(lit(len(SCENARIOS)), *stack_args).alias(
        "return_period", "stores_in_flood"
    )
    baseline_count = col("stores_normally")
    scenario_count = col("stores_in_flood")
    return (
        reachability_lookup.join(node_lookup.join(homes, POINT_COLUMNS), ["node_id"])
        .select("*", unpivoted_counts)
        .select(
            *LISTING,
            "return_period",
            "node_id",
            is_flooded(col("return_period")).alias("is_flooded"),
            baseline_count,
            scenario_count,
            ((scenario_count == 0) & (baseline_count > 0)).alias("is_cut_off"),
        )
    )


def flood_road_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per flood scenario, the current listings that lose driving access to all normally reachable grocery stores.

    Listings and stores are snapped to the nearest street node. One-way restrictions and route length are ignored,
    and flooded stores are excluded.
    """
    stores = read_distinct_stores(spark, data_dir)
    flood_polygons = read_flood_polygons(spark, data_dir)
    return compute_road_access(
        read_current_listings(spark, data_dir),
        stores,
        flood_polygons,
        StreetMap.read(spark, data_dir),
    )
