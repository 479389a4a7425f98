"""Data quality checks on warehouse tables, covering issues that per-file validation cannot detect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    percentile_approx,
    try_divide,
    when,
)

from wattmill import schema
from wattmill.feeds import FEEDS
from wattmill.functions.market_time import (
    MINUTES_PER_DAY,
    business_date,
    minutes_between,
    business_month,
)
from wattmill.operators.frames import create_literal_frame, struct_of, union_all
from wattmill.operators.series import find_gaps, find_runs, trailing_day_statistics
from wattmill.schema import (
    DIM_ASSET,
    FACT_GENERATION,
    FACT_INTERTIE,
    FACT_RESERVE,
    FACT_TRUNK,
    FACT_TABLES,
    TS_COLUMN,
    Fact,
    Table,
)
from wattmill.sources.tables import Tables

# Published values are rounded, so sums and rates may be off by this much.
AMOUNT_TOLERANCE = 0.5
RATE_TOLERANCE = 0.01


def orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """Check referential integrity by counting the rows with a missing parent for each foreign key.

    Each table is scanned once and aggregated to its distinct IDs before any join.
    """
    tables = Tables(spark, location)
    foreign_keys = {
        table: [
            name
            for name in table.columns
            if name in schema.FOREIGN_KEYS and name != table.surrogate
        ]
        for table in (DIM_ASSET, *tables.facts)
    }

    def count_references(table: Table) -> DataFrame:
        columns = foreign_keys[table]
        references = [
            struct_of(
                column_name=lit(c), parent=lit(schema.FOREIGN_KEYS[c].name), id=col(c)
            )
            for c in columns
        ]
        return (
            tables.read(table)
            .groupBy(*columns)
            .count()
            .select(_table_name_column(table), "count", inline(array(*references)))
        )

    def read_parent_ids(table: Table) -> DataFrame:
        ids_df = tables.read(table).select(
            lit(table.name).alias("parent"), col(table.surrogate).alias("id")
        )
        return ids_df.withColumn("is_found", lit(True))

    key_columns = ["table_name", "column_name"]
    references_df = union_all(map(count_references, foreign_keys)).filter(
        isnotnull("id")
    )
    id_counts_df = references_df.groupBy(*key_columns, "parent", "id").agg(
        F.sum("count").alias("n_rows")
    )
    is_orphan = isnull("is_found")
    orphan_stats_df = (
        id_counts_df.join(
            union_all(map(read_parent_ids, schema.PARENT_TABLES)),
            ["parent", "id"],
            "left",
        )
        .groupBy(*key_columns)
        .agg(
            F.sum("n_rows").alias("n_checked"),
            F.sum(when(is_orphan, col("n_rows"))).alias("n_orphans"),
            count_if(is_orphan).alias("n_missing_ids"),
            F.min(when(is_orphan, col("id"))).alias("min_missing_id"),
        )
    )
    table_column_pairs = [
        (table.name, name)
        for table, columns in foreign_keys.items()
        for name in columns
    ]
    report_df = create_literal_frame(
        spark, dict.fromkeys(key_columns, "string"), table_column_pairs
    ).join(orphan_stats_df, key_columns, "left")
    return report_df.fillna(0, ["n_checked", "n_orphans", "n_missing_ids"])


def stored_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count violations of each constraint that a database would enforce but Parquet does not.

    Returns one row per table, ``rule`` (``not_null``, ``check`` or ``unique``) and column or key, even with no
    violations. For a unique key, each row after the first with the same value counts as a violation.
    Foreign keys are checked by `orphan_keys`.
    """
    tables = Tables(spark, location)
    check_constraints = {
        "run_mode": col("run_mode").isin(*schema.RUN_MODES),
        "raw_size_bytes": col("raw_size_bytes") >= 0,
    }

    def build_finding(rule: str, columns: str, n_violations: Column) -> Column:
        return struct_of(
            rule=lit(rule), column_name=lit(columns), n_violations=n_violations
        )

    def count_row_violations(table: Table) -> DataFrame:
        required = [name for name in table.columns if name not in table.nullable]
        findings = [
            build_finding("not_null", name, count_if(isnull(name))) for name in required
        ]
        findings += [
            build_finding("check", name, count_if(~check_constraints[name]))
            for name in check_constraints
            if name in required
        ]
        findings_df = tables.read(table).agg(array(*findings).alias("findings"))
        return findings_df.select(_table_name_column(table), inline("findings"))

    def count_duplicates(table: Table, key: tuple[str, ...]) -> DataFrame:
        finding = build_finding(
            "unique", ",".join(key), coalesce(F.sum(col("count") - 1), lit(0))
        )
        return (
            tables.read(table)
            .groupBy(*key)
            .count()
            .agg(finding.alias("found"))
            .select(_table_name_column(table), "found.*")
        )

    tables_to_check = (*schema.PARENT_TABLES, *tables.facts)
    duplicate_count_dfs = [
        count_duplicates(table, key)
        for table in tables_to_check
        for key in table.unique_keys
    ]
    return union_all(
        [*map(count_row_violations, tables_to_check), *duplicate_count_dfs]
    )


def series_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find gaps in the stored time series of each line and unit, with the number of missing readings per gap."""
    tables = Tables(spark, location)

    def find_table_gaps(fact: Fact) -> DataFrame:
        return find_gaps(tables.read(fact), ["asset_id"], fact.step_minutes).select(
            _table_name_column(fact),
            "asset_id",
            col("previous")[TS_COLUMN].alias("previous_ts_jst"),
            col(TS_COLUMN).alias("next_ts_jst"),
            "n_missing",
        )

    return union_all(map(find_table_gaps, (FACT_INTERTIE, FACT_TRUNK, FACT_GENERATION)))


def stuck_meter_runs(
    spark: SparkSession, location: str, min_hours: int = 3
) -> DataFrame:
    """Detect stuck meters: runs of consecutive readings in which a line reported the same non-zero flow."""
    tables = Tables(spark, location)

    def find_stuck_runs(fact: Fact) -> DataFrame:
        nonzero_flow = nullif(fact.main_value, lit(0.0))
        min_rows = min_hours * 60 // fact.step_minutes
        return find_runs(
            tables.read(fact),
            ["asset_id"],
            nonzero_flow,
            fact.step_minutes,
            min_rows=min_rows,
        ).select(
            _table_name_column(fact),
            "asset_id",
            col("first_time").alias("first_ts_jst"),
            col("last_time").alias("last_ts_jst"),
            "n_rows",
            col("state").alias("flow_mw"),
        )

    return union_all(map(find_stuck_runs, (FACT_INTERTIE, FACT_TRUNK)))


def trunk_flow_anomalies(
    spark: SparkSession, location: str, max_z: float = 5.0, min_history: int = 24
) -> DataFrame:
    """Find trunk readings more than ``max_z`` standard deviations from the line's trailing 24-hour mean.

    Static range checks miss these spikes. A reading is not flagged if its trailing window has fewer than
    ``min_history`` rows or zero variance.
    """
    stats_df = trailing_day_statistics(
        Tables(spark, location).read(FACT_TRUNK), ["asset_id"], "flow_mw"
    )
    scored_df = stats_df.withColumn(
        "z_score", try_divide(col("flow_mw") - col("mean"), "stddev")
    )
    anomalies_df = scored_df.filter(
        (col("n_history") >= min_history) & (F.abs("z_score") > max_z)
    )
    return anomalies_df.withColumnsRenamed({"mean": "mean_mw", "stddev": "stddev_mw"})


def daily_total_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each unit's published daily total against the sum of its half-hourly readings.

    The status is ``no_total`` if the day has no published total and ``incomplete`` if slots are missing.
    All other days are either ``mismatch`` or ``ok``.
    """
    by_day = (
        Tables(spark, location)
        .read(FACT_GENERATION)
        .groupBy("asset_id", business_date(FACT_GENERATION))
    )
    totals_df = by_day.agg(
        count("*").alias("n_slots"),
        F.sum("generation_kwh").alias("slot_sum_kwh"),
        max_by(
            "daily_total_kwh", when(isnotnull("daily_total_kwh"), col(TS_COLUMN))
        ).alias("published_kwh"),
    )
    status = (
        when(isnull("published_kwh"), "no_total")
        .when(col("n_slots") != FACT_GENERATION.steps_per_day, "incomplete")
        .when(
            F.abs(col("slot_sum_kwh") - col("published_kwh")) > AMOUNT_TOLERANCE,
            "mismatch",
        )
        .otherwise("ok")
    )
    return totals_df.withColumn("status", status)


def reserve_block_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each reserve block's demand and supply with its area sums, and its rate with the recomputed rate."""

    def check_block_total(measure: str) -> Column:
        area_total = F.sum(f"area_{measure}_mw")
        published_column = f"block_{measure}_mw"
        max_difference = greatest(
            F.max(published_column) - area_total, area_total - F.min(published_column)
        )
        return (max_difference <= AMOUNT_TOLERANCE).alias(f"{measure}_ok")

    expected_rate = try_divide(100 * col("block_reserve_mw"), "block_demand_mw")
    rate_matches = coalesce(
        F.abs(col("block_reserve_rate_pct") - expected_rate) <= RATE_TOLERANCE,
        lit(False),
    )
    by_block = Tables(spark, location).read(FACT_RESERVE).groupBy(TS_COLUMN, "block_no")
    return by_block.agg(
        count("*").alias("n_areas"),
        F.sum("area_demand_mw").alias("demand_sum_mw"),
        F.sum("area_supply_mw").alias("supply_sum_mw"),
        check_block_total("demand"),
        check_block_total("supply"),
        bool_and(rate_matches).alias("rate_ok"),
    )


def asset_freshness(
    spark: SparkSession, location: str, stale_after_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Return the latest reading for each line and unit, with its lag behind the fact table's latest timestamp."""
    tables = Tables(spark, location)
    facts_by_type = {feed.asset.asset_type: feed.table for feed in FEEDS if feed.asset}

    def get_latest_readings(asset_type: str) -> DataFrame:
        readings_df = tables.read(facts_by_type[asset_type])
        latest_df = readings_df.groupBy("asset_id").agg(
            F.max(TS_COLUMN).alias("last_ts_jst"),
            max_by(facts_by_type[asset_type].main_value, TS_COLUMN).alias("main_value"),
        )
        lag_minutes = floor(minutes_between(col("last_ts_jst"), col("table_end")))
        with_table_end_df = latest_df.withColumn(
            "table_end", readings_df.select(F.max(TS_COLUMN)).scalar()
        )
        return with_table_end_df.withColumns(
            {"asset_type": lit(asset_type), "minutes_behind": lag_minutes}
        )

    assets_df = tables.read(DIM_ASSET).filter(col("asset_type").isin(*facts_by_type))
    is_stale = coalesce(col("minutes_behind") > stale_after_minutes, lit(True)).alias(
        "is_stale"
    )
    return assets_df.join(
        union_all(map(get_latest_readings, facts_by_type)),
        ["asset_id", "asset_type"],
        "left",
    ).select(
        "asset_id",
        "asset_type",
        "asset_code",
        "last_ts_jst",
        "main_value",
        "minutes_behind",
        is_stale,
    )


def measure_range_profile(
    spark: SparkSession, location: str, accuracy: int = 10_000
) -> DataFrame:
    """Return the monthly minimum, maximum and percentiles of each feed's main value, for tuning its range checks.

    The 0.1th, 50th and 99.9th percentiles come from a mergeable sketch with a rank error of ``1 / accuracy``.
    """
    tables = Tables(spark, location)

    def profile_table(fact: Fact) -> DataFrame:
        by_month = tables.read(fact).groupBy(business_month(fact))
        profile_df = by_month.agg(
            count("*").alias("n_rows"),
            F.min(fact.main_value).alias("min_value"),
            percentile_approx(fact.main_value, [0.001, 0.5, 0.999], accuracy).alias(
                "inner"
            ),
            F.max(fact.main_value).alias("max_value"),
        )
        percentiles = [
            col("inner")[index].alias(f"{name}_value")
            for index, name in enumerate(("low", "median", "high"))
        ]
        return profile_df.select(
            _table_name_column(fact),
            "month",
            "n_rows",
            "min_value",
            *percentiles,
            "max_value",
        )

    return union_all(map(profile_table, FACT_TABLES))


def _table_name_column(table: Table) -> Column:
    return lit(table.name).alias("table_name")
