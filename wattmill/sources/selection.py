"""Select the input files for a run by mode, business date and feed."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, isnull, lit, when

from wattmill.feeds import FEEDS, Feeds, resolve_feeds
from wattmill.functions.market_time import JST, fiscal_year
from wattmill.operators.frames import per_feed
from wattmill.operators.scan import filter_by_feeds
from wattmill.schema import RUN_MODES


@dataclass(frozen=True)
class Selection:
    """A filter on files by feed and, optionally, by an inclusive range of business dates.

    Attributes:
        other_sources: Whether to include files from undeclared sources, which are then reported as unreadable.
    """

    feeds: Feeds = FEEDS
    first_date: date | None = None
    last_date: date | None = None
    other_sources: bool = False

    def __post_init__(self) -> None:
        if self.first_date and self.last_date and self.last_date < self.first_date:
            raise ValueError(
                f"the range ends on {self.last_date}, before it starts on {self.first_date}"
            )

    @classmethod
    def for_mode(
        cls,
        mode: str,
        *,
        sources: str | Iterable[str] = "all",
        day: date | None = None,
        first_date: date | None = None,
        last_date: date | None = None,
        clock: datetime | None = None,
        known: Feeds = FEEDS,
    ) -> "Selection":
        """Build the selection for a scheduled run.

        ``now`` selects today in Japan and ``daily`` selects yesterday, relative to ``clock``, unless ``day`` is
        given. ``backfill`` selects ``first_date`` through ``last_date`` and requires both.
        """
        if mode not in RUN_MODES:
            raise ValueError(f"unknown mode {mode!r}; choose from {RUN_MODES}")
        feeds = resolve_feeds(sources, known)
        if mode == "backfill":
            if not (first_date and last_date):
                raise ValueError("a backfill needs a first and a last date")
            return cls(feeds, first_date, last_date)
        if clock and not clock.tzinfo:
            raise ValueError("the clock needs a time zone")
        today = (clock or datetime.now(UTC)).astimezone(JST).date()
        day = day or (today if mode == "now" else today - timedelta(days=1))
        return cls(feeds, day, day)

    def apply(self, downloads_df: DataFrame) -> DataFrame:
        """Filter to the selected downloads. Filters are pushed down to the scan, and null dates pass any date range."""
        if not self.other_sources:
            downloads_df = filter_by_feeds(downloads_df, self.feeds)
        if self.first_date:
            downloads_df = downloads_df.filter(
                (col("biz_date") >= self.first_date) | isnull("biz_date")
            )
        if self.last_date:
            downloads_df = downloads_df.filter(
                (col("biz_date") <= self.last_date) | isnull("biz_date")
            )
        return downloads_df

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return one row per feed and business date; ``fiscal_year`` identifies the file for annual feeds."""
        if not (self.first_date and self.last_date):
            raise ValueError("a calendar needs a first and a last date")
        calendar_df = spark.range(
            0, (self.last_date - self.first_date).days + 1, numPartitions=1
        ).select(
            explode(lit([feed.name for feed in self.feeds])).alias("source_name"),
            date_add(lit(self.first_date), col("id").cast("int")).alias("biz_date"),
        )
        is_annual = per_feed(self.feeds, lambda feed: feed.is_annual)
        return calendar_df.withColumn(
            "fiscal_year", when(is_annual, fiscal_year(col("biz_date")))
        )


ALL_FILES = Selection(other_sources=True)
