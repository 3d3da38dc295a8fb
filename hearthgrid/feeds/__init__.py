"""Declarative definitions of the sale and rental listing feeds. Both feeds share all downstream jobs."""

from hearthgrid.feeds.base import Feed
from hearthgrid.feeds.rental import RentalFeed
from hearthgrid.feeds.sale import SaleFeed

SALE = SaleFeed(origin="https://sale.example")
RENTAL = RentalFeed(origin="https://rental.example")
FEEDS: dict[str, Feed] = {feed.name: feed for feed in (SALE, RENTAL)}
