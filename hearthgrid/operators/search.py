"""Declarative definitions of household searches, and ranking of their results for reports."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_first, expr

from hearthgrid.feeds import Feed
from hearthgrid.functions.logic import is_true
from hearthgrid.operators.joins import with_group_totals
from hearthgrid.operators.ranking import with_positions
from hearthgrid.operators.routes import Route


@dataclass(frozen=True)
class Search:
    """Named SQL predicates over a feed's wide table, plus the output columns. A null predicate counts as false.

    Property predicates (`home_tests`) are separate from location predicates (`place_tests`), so that an ad hoc
    search can apply them first and enrich only the remaining rows.
    """

    name: str
    feed: Feed
    home_tests: Mapping[str, str]
    place_tests: Mapping[str, str]
    columns: Sequence[str]

    @property
    def tests(self) -> dict[str, str]:
        return {**self.home_tests, **self.place_tests}

    @property
    def result_columns(self) -> list[str]:
        """The columns of the search's results, views and reports."""
        return [self.feed.key, "position", *self.columns]

    def routes_tested(self, routes: Sequence[Route]) -> list[Route]:
        return _find_referenced_routes(routes, self.place_tests.values())

    def routes_used(self, routes: Sequence[Route]) -> list[Route]:
        """Return the routes referenced by the location predicates or output columns."""
        return _find_referenced_routes(
            routes, [*self.place_tests.values(), *self.columns]
        )

    def ranked(self, wide_df: DataFrame) -> DataFrame:
        """Return the matching rows with their position, ordered by descending recency with nulls first."""
        key = self.feed.key
        recency = expr(self.feed.recency).alias("_recency")
        matches = wide_df.filter(combine_predicates(self.tests)).select(
            key, *self.columns, recency
        )
        ranked_matches = with_positions(
            matches, [desc_nulls_first("_recency"), asc(key)]
        )
        return ranked_matches.select(*self.result_columns)


def combine_predicates(predicates: Mapping[str, str]) -> str:
    """Combine SQL predicates into a single condition with AND."""
    return " AND ".join(f"({predicate})" for predicate in predicates.values()) or "true"


def _find_referenced_routes(
    routes: Sequence[Route], expressions: Iterable[str]
) -> list[Route]:
    tokens = set(re.findall(r"\w+", " ".join(expressions)))
    return [route for route in routes if tokens.intersection(route.columns)]


def with_is_new(matches: DataFrame, search_column: str) -> DataFrame:
    """Add is_new, which flags the matches with the latest `recency` in their search, including ties."""
    with_latest = with_group_totals(
        matches, [search_column], F.max("recency").alias("_newest")
    )
    return with_latest.withColumn(
        "is_new", is_true(col("recency") == col("_newest"))
    ).drop("_newest")
