"""Routes and their travel-time bands.

Bands are not always nested, so a listing's band membership on a route is a bitmask: one bit per cutoff, lowest first.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, element_at, lit

from hearthgrid.functions.logic import true_condition_names

CUTOFFS = tuple(range(10, 61, 5))
BEYOND_BANDS = f"over_{CUTOFFS[-1]}_or_unknown"

ROUTE = ["place_name", "commute_mode"]
BAND = [*ROUTE, "cutoff_time"]


class Route(NamedTuple):
    """A destination and a commute mode."""

    place_name: str
    commute_mode: str

    @property
    def mode_label(self) -> str:
        return self.commute_mode.replace(", ", "_").lower()

    @property
    def flag_columns(self) -> list[str]:
        """Names of this route's flag columns in the wide table, such as work_car_30."""
        return [
            f"{self.place_name.lower()}_{self.mode_label}_{cutoff}"
            for cutoff in CUTOFFS
        ]

    @property
    def band_column(self) -> str:
        """Name of the wide table column that holds the smallest band's name, such as work_car_time."""
        return f"{self.place_name.lower()}_{self.mode_label}_time"

    @property
    def columns(self) -> list[str]:
        return [*self.flag_columns, self.band_column]


def name_of_lowest_bit(mask: Column, names: Sequence[str], default: str) -> Column:
    """Return the name for the lowest set bit, or `default` if none is set. Bits without a name are ignored."""
    capped = mask.bitwiseOR(1 << len(names))
    return element_at(lit([*names, default]), bit_count(capped.bitwiseXOR(capped - 1)))


def band_name(mask: Column) -> Column:
    """Return the name of the smallest band in a route's bitmask."""
    return name_of_lowest_bit(
        mask, [f"up_to_{cutoff}_min" for cutoff in CUTOFFS], BEYOND_BANDS
    )


def band_list(mask: Column) -> Column:
    """Return the cutoffs set in a route's bitmask as a comma-separated string."""
    return true_condition_names(
        {
            str(cutoff): mask.bitwiseAND(1 << bit) != 0
            for bit, cutoff in enumerate(CUTOFFS)
        }
    )
