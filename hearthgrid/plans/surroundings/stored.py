"""Enrichment sources stored in a dedicated warehouse and reloaded whenever a provider delivers new files."""

from hearthgrid.operators.enrichment import STORE, EnrichmentSources
from hearthgrid.plans.flood.loading import FLOOD_MAP
from hearthgrid.plans.surroundings.bands import BANDS_TABLE
from hearthgrid.plans.surroundings.stores import STORES_TABLE
from hearthgrid.sources.warehouse import Warehouse


def read_stored_surroundings(warehouse: Warehouse) -> EnrichmentSources:
    """Read the tables written by `load_bands`, `load_flood_map` and `load_stores`."""
    stores = warehouse.read(STORES_TABLE).filter("has_point").select(*STORE).distinct()
    return EnrichmentSources(
        warehouse.read(BANDS_TABLE), warehouse.read(FLOOD_MAP), stores
    )
