"""Apply retention policies to raw files, facts and snapshots."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, lit

from wattmill.feeds import Retention
from wattmill.operators.frames import cached, per_feed, union_all
from wattmill.schema import RAW_TABLES, SOURCE_SNAPSHOT, Fact, Table
from wattmill.session import run_concurrently
from wattmill.sources.tables import to_epoch_day
from wattmill.sources.warehouse import Warehouse, collect_distinct_days


def expire(warehouse: Warehouse, as_of: date, retention: Retention) -> None:
    """Delete expired rows: raw files and snapshots by business date, and facts by timestamp.

    Applies to every registered feed. ``retention`` is the default for feeds without their own policy.

    Facts are deleted first, and a snapshot is retained while any remaining fact references it, so lineage stays
    intact even if the job is interrupted. Do not run this concurrently with a backfill of the days being expired.
    `Warehouse.retired_folders` lists the folders that are no longer needed, for their owner to remove.
    """
    initial_tables = warehouse.tables()
    policies = {feed: feed.retention or retention for feed in initial_tables.feeds}

    def is_older_than(get_days: Callable[[Retention], int]) -> Column:
        retention_days = per_feed(
            policies, lambda feed: get_days(policies[feed])
        ).otherwise(get_days(retention))
        return col("biz_date") < date_sub(lit(as_of), retention_days)

    def get_cutoffs(get_days: Callable[[Retention], int]) -> list[date]:
        return sorted(
            {
                as_of - timedelta(get_days(policy))
                for policy in (retention, *policies.values())
            }
        )

    def expire_facts(fact: Fact) -> None:
        max_days = max(
            policy.facts_days
            for feed, policy in policies.items()
            if feed.table.name == fact.name
        )
        warehouse.drop_before(fact, to_epoch_day(as_of) - max_days)

    def expire_raw(table: Table) -> None:
        earliest, *later = get_cutoffs(lambda policy: policy.raw_days)
        is_expired = is_older_than(lambda policy: policy.raw_days)
        warehouse.drop_before(table, to_epoch_day(earliest))
        if later and (
            days := collect_distinct_days(
                warehouse.tables().read(table, end=later[-1]).filter(is_expired),
                col("biz_date"),
            )
        ):
            warehouse.rewrite(table, lambda stored: stored.filter(~is_expired), days)

    fact_tasks = [
        partial(expire_facts, fact)
        for fact in initial_tables.facts
        if initial_tables.has(fact)
    ]
    run_concurrently(
        warehouse.spark,
        fact_tasks
        + [
            partial(expire_raw, table)
            for table in RAW_TABLES
            if initial_tables.has(table)
        ],
    )

    tables = warehouse.tables()
    referenced_ids = union_all(
        tables.read(fact).select("snapshot_id") for fact in tables.facts
    ).distinct()
    candidates = tables.read(
        SOURCE_SNAPSHOT, end=get_cutoffs(lambda policy: policy.snapshots_days)[-1]
    )
    past_cutoff = candidates.filter(
        is_older_than(lambda policy: policy.snapshots_days)
    ).select("snapshot_id", "biz_date")
    with cached(
        past_cutoff.join(referenced_ids, "snapshot_id", "left_anti")
    ) as expired:
        if days := collect_distinct_days(expired, col("biz_date")):
            warehouse.rewrite(
                SOURCE_SNAPSHOT,
                lambda stored: stored.join(expired, "snapshot_id", "left_anti"),
                days,
            )
