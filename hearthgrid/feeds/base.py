"""Abstract base class for listing feeds."""

import copy
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from hearthgrid.functions.sphere import POINT_COLUMNS, is_valid_point
from hearthgrid.functions.text import ParseResult


class Feed(ABC):
    """Rules for transforming a site's raw records into snapshot rows, and snapshot rows into serving rows.

    Attributes:
        origin: Base URL of the site, used to convert relative links to absolute ones.
        name: Feed name used in paths and results.
        table: Input table of raw records.
        record: Schema of a raw record.
        raw_id: Name of the id field, as spelled in the source.
        key: Snapshot column that identifies a listing within a day.
        required: Non-nullable serving columns, keyed by rejection reason.
        max_lengths: Maximum length of each string column in the serving schema, in characters.
        serving_schema: Schema of the current table.
        recency: SQL expression for the time of a served listing's latest activity.
        remarks: Snapshot columns ignored when comparing rows.
        dates_first_sighting: Whether loads track first_seen_dt, because the source has no listing dates.
        keeps_unknown_keys: Whether snapshots built from JSON list the keys missing from the `record` schema.
    """

    name: str
    table: str
    record: str
    raw_id: str
    key: str
    required: Mapping[str, str]
    max_lengths: Mapping[str, int]
    serving_schema: str
    recency: str
    remarks: Sequence[str] = ()
    dates_first_sighting = False
    keeps_unknown_keys = False

    def __init__(self, origin: str):
        self.origin = origin

    @abstractmethod
    def is_unwanted(self) -> Column:
        """Return whether a raw record is out of scope (not an available home). Never null."""

    @abstractmethod
    def read_fields(self) -> dict[str, Column | ParseResult]:
        """Parse a raw record into snapshot columns. The record is rejected if any `ParseResult` is flagged as bad."""

    def helpers(self) -> dict[str, Column]:
        """Return intermediate columns added to each raw record and shared by multiple fields."""
        return {}

    def served(self) -> dict[str, Column]:
        """Return the columns narrowed or added when converting a snapshot row to a serving row."""
        has_valid_point = is_valid_point()
        return {name: when(has_valid_point, col(name)) for name in POINT_COLUMNS}

    @cached_property
    def fields(self) -> dict[str, Column | ParseResult]:
        return self.read_fields()

    @property
    def faults(self) -> dict[str, Column]:
        """Parse failure conditions, keyed by quarantine reason."""
        return {
            f"bad_{name}": field.is_bad
            for name, field in self.fields.items()
            if isinstance(field, ParseResult)
        }

    @property
    def values(self) -> dict[str, Column]:
        """Snapshot column expressions for a record with no parse failures."""
        return {
            name: field.value if isinstance(field, ParseResult) else field
            for name, field in self.fields.items()
        }

    def with_fields(
        self, fields: dict[str, Column | ParseResult], remarks: Sequence[str] = ()
    ) -> Self:
        """Return a copy of this feed with additional snapshot columns."""
        extended = copy.copy(self)
        extended.fields = self.fields | fields
        extended.remarks = (*self.remarks, *remarks)
        return extended
