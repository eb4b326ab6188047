"""Definitions of the three CSV feeds and their target tables."""

from dataclasses import dataclass

from tallyhouse.schemas import ORDER_COLUMNS, PEOPLE_COLUMNS, RETURN_COLUMNS


@dataclass(frozen=True)
class Feed:
    """A CSV feed. `locations` lists its raw directory or file names, matched case-insensitively."""

    name: str
    columns: tuple[str, ...]
    locations: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"bronze_{self.name}_quarantine"

    @property
    def skipped_table(self) -> str:
        """The table for non-data lines: headers, repeated headers and blank lines."""
        return f"bronze_{self.name}_skipped"

    @property
    def archive(self) -> str:
        """The source table that stores the feed's files, one row per line."""
        return f"{self.name}_csv"


ORDERS = Feed("orders", ORDER_COLUMNS, ("orders", "orders.csv"))
RETURNS = Feed("returns", RETURN_COLUMNS, ("returns", "returns.csv"))
PEOPLE = Feed("people", PEOPLE_COLUMNS, ("people", "people.csv", "region.csv"))
FEEDS = (ORDERS, RETURNS, PEOPLE)
