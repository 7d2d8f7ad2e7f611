"""Configuration for history loads."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from listing_ledger.functions.dates import DateParser, parse_timestamp
from listing_ledger.functions.urls import DEVELOPER_BASE_URL
from listing_ledger.operators.pages import LAYOUT, Layout


def current_time() -> datetime:
    """Return the current UTC time, used as the default load timestamp."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class LoadOptions:
    """Parsing and output options for a load.

    Attributes:
        load_time: The ``inserted_at`` value for both history tables, in UTC. Defaults to each load's start time.
        base_url: The URL prefix to which a developer's name is appended to build its page URL.
        layout: The selectors used to parse the site's pages.
        read_date: The date parser. Pass ``parse_free_form`` for a site that uses other date formats.
        tidy: Whether to strip surrounding whitespace from categories and install labels.
        with_change_type: Whether to add the site's change type label for each entry to the download history.
    """

    load_time: datetime | None = None
    base_url: str = DEVELOPER_BASE_URL
    layout: Layout = LAYOUT
    read_date: DateParser = parse_timestamp
    tidy: bool = False
    with_change_type: bool = False

    def started_now(self) -> "LoadOptions":
        """Return a copy with ``load_time`` defaulted to now, so that all rows in a load share one timestamp."""
        return replace(self, load_time=self.load_time or current_time())
