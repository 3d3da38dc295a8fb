"""Enrich listings with commute bands, flood risk and the nearest grocery store.

Bands and the flood map are indexed separately, so the fixed bands can be broadcast regardless of flood map size. Each
distinct point is looked up once. Every band and flood scenario is assigned one bit; a point's matches are packed into
a few 64-bit words before any shuffle, and only expanded into the many flag columns in the final projection.
"""

import copy
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    expr,
    floor,
    lit,
    shiftright,
    when,
)

from hearthgrid.functions.logic import bit_mask
from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.containment import ZoneIndex
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.nearest import NearestIndex
from hearthgrid.operators.routes import (
    CUTOFFS,
    ROUTE,
    Route,
    band_name,
    name_of_lowest_bit,
)
from hearthgrid.scratch import run_concurrently

# Return periods of the flood scenarios, most likely first.
SCENARIOS = (20, 100)
OUTSIDE_FLOOD_MAP = "Outside flood map"

STORE = ["name", *POINT_COLUMNS]
GROCERY_COLUMNS = ["grocery_store_name", "m_to_grocery"]

# Each route is assigned a fixed-width slot of bits within a word. The flood map uses the slot after the last route.
_SLOT_BITS = max(len(CUTOFFS), len(SCENARIOS))
_SLOTS_PER_WORD = 63 // _SLOT_BITS


class MissingScenarioError(ValueError):
    """Raised when the flood map is missing a scenario, so no listing can be classified as safe."""


@dataclass(frozen=True)
class EnrichmentSources:
    """Commute band polygons, flood polygons by return_period, and stores. Sources set to None are skipped."""

    bands: DataFrame | None = None
    flood: DataFrame | None = None
    stores: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return next(
            df for df in (self.bands, self.flood, self.stores) if df is not None
        ).sparkSession


def check_scenarios(flood: DataFrame) -> None:
    """Raise MissingScenarioError if any flood scenario has no usable geometry."""
    found_periods = (
        flood.filter(col("return_period").isin(*SCENARIOS))
        .select("return_period")
        .distinct()
        .collect()
    )
    for period in SCENARIOS:
        if (period,) not in found_periods:
            raise MissingScenarioError(
                f"the flood map has no usable shape for 1 in {period}"
            )


def _with_bit_positions(
    polygons: DataFrame, slot: Column, value: Column, allowed_values: Sequence[int]
) -> DataFrame:
    """Keep polygons with a valid slot and an allowed value, and assign each its `word` index and `bit` mask."""
    bit_position = (
        slot % _SLOTS_PER_WORD * _SLOT_BITS
        + array_position(lit(list(allowed_values)), value)
        - 1
    )
    filtered = polygons.filter((slot >= 0) & value.isin(*allowed_values))
    return filtered.select(
        floor(slot / _SLOTS_PER_WORD).alias("word"),
        bit_mask(bit_position).alias("bit"),
        "rings",
    )


def _slot_position(slot: int) -> tuple[str, int]:
    """Return the name of the word column containing a slot, and the slot's bit offset within it."""
    word_index, slot_in_word = divmod(slot, _SLOTS_PER_WORD)
    return f"_word_{word_index}", slot_in_word * _SLOT_BITS


@cache
def _route_columns(route: Route, slot: int) -> list[Column]:
    word, shift = _slot_position(slot)
    # A wide table has well over a hundred flags, so use SQL expressions, which need only one JVM call each.
    flags = [
        expr(f"({word} & {1 << bit}L) <> 0 AS `{name}`")
        for bit, name in enumerate(route.flag_columns, shift)
    ]
    return [*flags, band_name(shiftright(word, shift)).alias(route.band_column)]


class Enricher:
    """Indexes the enrichment sources once for reuse across tables or micro-batches."""

    def __init__(self, surroundings: EnrichmentSources, routes: Sequence[Route] = ()):
        self.routes = list(dict.fromkeys(routes))
        self._surroundings = surroundings
        self._slots = {route: slot for slot, route in enumerate(self.routes)}
        self._flood_slot = len(self.routes)
        self._words = list(
            dict.fromkeys(
                _slot_position(slot)[0] for slot in range(self._flood_slot + 1)
            )
        )
        self._bands, self._flood, self._stores, _ = run_concurrently(
            surroundings.spark,
            self._index_bands,
            self._index_flood,
            self._index_stores,
            self._check_flood_map,
        )

    @property
    def fingerprint(self) -> str:
        """Cache key for stored `findings`. Enrichers with the same fingerprint produce the same results."""
        digests = [
            index.digest if index else "left out"
            for index in (self._bands, self._flood, self._stores)
        ]
        return hashlib.sha256(repr((list(self._slots), digests)).encode()).hexdigest()

    def limited_to(self, routes: Sequence[Route]) -> Self:
        """Return an enricher that shares these indexes but only adds columns for a subset of their routes."""
        enricher = copy.copy(self)
        enricher.routes = list(routes)
        return enricher

    def enrich(self, listings: DataFrame) -> DataFrame:
        """Add the commute, grocery and flood columns, preserving all rows of `listings`.

        The input is scanned more than once, so pass a materialized DataFrame.
        """
        return self.widened(self._with_findings(listings), listings.columns)

    def widened(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Select `passthrough_cols` and expand the `findings` already joined to `df` into wide-format columns."""
        enrichment_cols = [
            column
            for route in self.routes
            for column in _route_columns(route, self._slots[route])
        ]
        if self._stores:
            enrichment_cols += GROCERY_COLUMNS
        if self._surroundings.flood is not None:
            risk_labels = [f"1 in {period} flood risk" for period in SCENARIOS]
            flood_mask = shiftright(*_slot_position(self._flood_slot))
            enrichment_cols.append(
                name_of_lowest_bit(flood_mask, risk_labels, OUTSIDE_FLOOD_MAP).alias(
                    "flood_risk"
                )
            )
        return self._outside_by_default(df).select(*passthrough_cols, *enrichment_cols)

    def with_route_masks(self, listings: DataFrame) -> DataFrame:
        """Add `masks`, an array containing the listing's cutoff bitmask for each route."""
        slots = [
            shiftright(*_slot_position(self._slots[route])) for route in self.routes
        ]
        masks = array(*[slot.bitwiseAND((1 << _SLOT_BITS) - 1) for slot in slots]).cast(
            "array<int>"
        )
        return self._outside_by_default(self._with_findings(listings)).select(
            *listings.columns, masks.alias("masks")
        )

    def findings(self, points: DataFrame, broadcast_points: bool = False) -> DataFrame:
        """Return the zone bitmasks and nearest store for each point with a match. `points` must be distinct.

        Set `broadcast_points` if `points` is small enough to broadcast, to avoid shuffling the zone indexes.
        """
        tasks = [
            partial(self._find_zones, idx, points, broadcast_points)
            for idx in (self._bands, self._flood)
            if idx
        ]
        agg_exprs = [bit_or(word).alias(word) for word in self._words if tasks]
        if self._stores:
            tasks.append(partial(self._find_stores, points))
            agg_exprs += [F.max(name).alias(name) for name in GROCERY_COLUMNS]
        results = run_concurrently(points.sparkSession, *tasks)
        unioned = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
        )
        return (
            unioned.groupBy(*POINT_COLUMNS).agg(*agg_exprs)
            if len(results) > 1
            else unioned
        )

    def _with_findings(self, listings: DataFrame) -> DataFrame:
        return Lookup.of(
            self.findings(listings.select(*POINT_COLUMNS).distinct())
        ).join(listings, POINT_COLUMNS, "left")

    def _outside_by_default(self, df: DataFrame) -> DataFrame:
        return df.fillna(0, self._words if self._bands or self._flood else [])

    def _find_zones(
        self, index: ZoneIndex, points: DataFrame, broadcast: bool
    ) -> DataFrame:
        word, bit = col("word"), col("bit")
        return index.bit_sets(
            points,
            {name: when(word == i, bit) for i, name in enumerate(self._words)},
            broadcast,
        )

    def _find_stores(self, points: DataFrame) -> DataFrame:
        nearest = self._stores.nearest(points, POINT_COLUMNS)
        return nearest.select(*POINT_COLUMNS, "target.name", "distance_m").toDF(
            *POINT_COLUMNS, *GROCERY_COLUMNS
        )

    def _index_bands(self) -> ZoneIndex | None:
        if self._surroundings.bands is None:
            return None
        known_routes = lit(list(map(list, self.routes))).cast("array<array<string>>")
        slot = array_position(known_routes, array(*ROUTE)) - 1
        return ZoneIndex(
            _with_bit_positions(
                self._surroundings.bands, slot, col("cutoff_time"), CUTOFFS
            ),
            ["word", "bit"],
        )

    def _index_flood(self) -> ZoneIndex | None:
        if self._surroundings.flood is None:
            return None
        scenarios = _with_bit_positions(
            self._surroundings.flood,
            lit(self._flood_slot),
            col("return_period"),
            SCENARIOS,
        )
        return ZoneIndex(scenarios, ["word", "bit"])

    def _index_stores(self) -> NearestIndex | None:
        stores = self._surroundings.stores
        return (
            None
            if stores is None
            else NearestIndex(stores.select(*STORE), tie_break=STORE)
        )

    def _check_flood_map(self) -> None:
        if self._surroundings.flood is not None:
            check_scenarios(self._surroundings.flood)
