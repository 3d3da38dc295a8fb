"""Registry of the library's queries by name, used by the CLI and the tests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.plans.archive import backfill, completeness, inspection, packing
from hearthgrid.plans.crawl import paging, tiling
from hearthgrid.plans.feeds import current, fields, pins, scope, snapshots, validation
from hearthgrid.plans.flood import access, distance, loading, risk, shapes, staging
from hearthgrid.plans.history import changes, ledgers, relisting, rentals
from hearthgrid.plans.market import price_index, sketches, summaries, value
from hearthgrid.plans.models import estimates, segments
from hearthgrid.plans.serving import (
    areas,
    daily,
    keywords,
    reports,
    retention,
    saved_searches,
    searches,
    views,
    wide,
)
from hearthgrid.plans.streets import (
    comparison,
    departures,
    graph,
    isochrones,
    network,
    travel,
)
from hearthgrid.plans.surroundings import band_geometry, bands, commutes, stores
from hearthgrid.streaming import alerts, ingest, prices, sessions, unpacking

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES: tuple[Query, ...] = (
    # Feed cleaning and loading
    fields.sale_building_fields,
    fields.sale_listing_times,
    fields.rental_id_and_availability,
    fields.rental_rooms_and_area,
    fields.rental_terms,
    fields.listing_scope,
    scope.clustered_listing_scope,
    snapshots.sale_daily_snapshots,
    snapshots.rental_daily_snapshots,
    snapshots.snapshot_catch_up,
    validation.sale_constraint_check,
    validation.rental_constraint_check,
    validation.feed_load_audit,
    validation.quarantine_reasons,
    current.sale_current_load,
    current.rental_current_load,
    pins.sale_pin_repair,
    # Page archive
    packing.sale_page_archive,
    packing.rental_page_archive,
    inspection.archive_page_scan,
    inspection.archive_day_list,
    inspection.archive_key_drift,
    completeness.crawl_completeness_audit,
    backfill.sale_archive_backfill,
    backfill.rental_archive_backfill,
    # Crawl planning and validation
    paging.page_price_manifest,
    paging.price_cursor_plan,
    tiling.grid_tile_counts,
    tiling.tile_refinement,
    tiling.tile_saturation,
    # Commute bands and stores
    bands.isochrone_table_load,
    bands.isochrone_request_plan,
    commutes.commute_bands,
    commutes.price_by_commute_band,
    commutes.point_in_band_join,
    band_geometry.band_nesting_audit,
    band_geometry.commute_overlap_area,
    stores.store_table_load,
    stores.nearest_store,
    stores.store_catchments,
    stores.stores_within_walk,
    stores.store_duplicate_groups,
    # Flood map
    loading.flood_map_load,
    staging.flood_published_staging,
    risk.listing_flood_risk,
    risk.flood_exposure,
    shapes.flood_connected_zones,
    shapes.flood_zone_outlines,
    shapes.flood_cover_by_cell,
    shapes.flood_shape_simplify,
    distance.flood_zone_distance,
    access.flood_road_access,
    # Searches, reports and daily runs
    wide.sale_wide_refresh,
    wide.rental_wide_refresh,
    wide.wide_incremental_refresh,
    searches.search_sale_commuter,
    searches.search_sale_compact,
    searches.search_sale_premium,
    searches.search_rental,
    searches.search_near_misses,
    searches.search_daily_changes,
    saved_searches.saved_search_matches,
    areas.saved_search_areas,
    keywords.description_keyword_search,
    views.serving_views_setup,
    reports.candidate_html_reports,
    daily.sale_daily_run,
    daily.rental_daily_run,
    daily.archive_daily_run,
    retention.daily_storage_retention,
    # History
    changes.sale_daily_changes,
    changes.rental_daily_changes,
    changes.sale_price_cuts,
    relisting.relisting_chains,
    ledgers.sale_price_history,
    ledgers.sale_master_upsert,
    rentals.first_seen_backfill,
    rentals.rental_time_on_market,
    # Market analytics
    summaries.market_rollup,
    summaries.rent_to_price,
    summaries.landlord_portfolios,
    price_index.asking_price_index,
    value.sale_comparables,
    value.best_value_frontier,
    sketches.price_quantiles_approx,
    sketches.distinct_listings_approx,
    # Street network
    network.map_clip_to_box,
    network.street_network_islands,
    graph.street_graph_build,
    travel.drive_time_to_places,
    travel.street_distance_to_store,
    isochrones.isochrone_build,
    departures.departure_bands,
    comparison.router_drive_comparison,
    # Models
    estimates.sale_price_model,
    estimates.rent_model,
    estimates.rental_area_impute,
    estimates.sale_type_classifier,
    estimates.rental_delisting_model,
    segments.market_segments,
    # Streaming
    ingest.stream_sale_ingest,
    ingest.stream_rental_first_seen,
    alerts.stream_search_alerts,
    prices.stream_price_changes,
    sessions.stream_crawl_sessions,
    unpacking.stream_archive_unpack,
)


def all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and the input table directory, and returns a DataFrame."""
    return {query.__name__: query for query in _QUERIES}
