"""Register feeds with a warehouse so that later jobs can read their declarations directly from it."""

from wattmill.declarations import feed_from_json, feed_to_json
from wattmill.feeds import Feed
from wattmill.operators.frames import create_literal_frame
from wattmill.schema import REGISTERED_FEEDS
from wattmill.sources.warehouse import Warehouse


def register(feed: Feed, warehouse: Warehouse) -> None:
    """Store a feed's declaration and create its fact table.

    The declaration replaces any registered or built-in feed of the same name. Rules and retention can be updated
    this way, but the columns and key of an existing table cannot. Re-registering the same declaration is a no-op.
    """
    declaration = feed_to_json(feed)
    tables = warehouse.tables()
    for existing in tables.feeds:
        schemas = [
            (table.name, table.columns, table.key)
            for table in (existing.table, feed.table)
        ]
        if (
            existing.name == feed.name or existing.table.name == feed.table.name
        ) and schemas[0] != schemas[1]:
            raise ValueError(
                f"{feed.name} does not fit the table {existing.table.name} of the feed {existing.name}"
            )
    warehouse.create([feed.table])
    if feed_from_json(declaration) not in tables.feeds:
        row = create_literal_frame(
            warehouse.spark, REGISTERED_FEEDS.columns, [(feed.name, declaration)]
        )
        warehouse.rewrite(
            REGISTERED_FEEDS,
            lambda stored: stored.join(row, "source_name", "left_anti").union(row),
        )
