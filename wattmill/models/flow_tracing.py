"""Trace each area's daily electricity supply through the interties to the areas that generated it.

Assumes proportional sharing: an area's exports have the same mix as its combined generation and imports. Spark
aggregates the readings into one small network per day, with at most one node per area. Each day's linear
system is then solved exactly, so loop flows need no iteration.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    inline,
    least,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from wattmill.functions.market_time import business_date
from wattmill.schema import FACT_GENERATION, FACT_INTERTIE
from wattmill.sources.tables import Tables
from wattmill.sources.views import read_line_endpoints

# Pickle the solver by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Net exchanges at or below this threshold are treated as rounding noise.
MIN_EXCHANGE_MWH = 0.001

_SHARES_TYPE = pa.list_(
    pa.struct(
        {
            "area_id": pa.int64(),
            "origin_area_id": pa.int64(),
            "share": pa.float64(),
            "supply_mwh": pa.float64(),
        }
    )
)


def build_daily_network(tables: Tables) -> DataFrame:
    """Build the daily edge list of net ``mwh`` from ``sender`` to ``receiver``, with generation as self-loops."""
    running = tables.read(FACT_GENERATION).where(col("generation_kwh") > 0)
    generated = running.groupBy(business_date(FACT_GENERATION), "area_id").agg(
        (F.sum("generation_kwh") / 1_000).alias("mwh")
    )

    line_days = tables.read(FACT_INTERTIE).groupBy(
        business_date(FACT_INTERTIE), "asset_id"
    )
    line_flows = line_days.agg(
        (F.sum("actual_flow_mw") / FACT_INTERTIE.steps_per_hour).alias("mwh")
    )
    src = col("from_area_id")
    dst = col("to_area_id")
    mwh = col("mwh")
    net_flows = (
        line_flows.join(read_line_endpoints(tables).where(src != dst), "asset_id")
        .groupBy(
            "day", least(src, dst).alias("lower"), greatest(src, dst).alias("upper")
        )
        .agg(F.sum(when(src < dst, mwh).otherwise(-mwh)).alias("mwh"))
    )
    exchanges = net_flows.where(F.abs(mwh) > MIN_EXCHANGE_MWH).select(
        "day",
        when(mwh > 0, col("lower")).otherwise(col("upper")).alias("sender"),
        when(mwh > 0, col("upper")).otherwise(col("lower")).alias("receiver"),
        F.abs(mwh).alias("mwh"),
    )
    self_loops = generated.select(
        "day", col("area_id").alias("sender"), col("area_id").alias("receiver"), "mwh"
    )
    return self_loops.unionByName(exchanges)


def flow_tracing(spark: SparkSession, location: str) -> DataFrame:
    """Compute the share of each area's daily supply that was generated in each origin area."""
    edges_by_day = build_daily_network(Tables(spark, location)).groupBy("day")
    networks = edges_by_day.agg(
        collect_list(struct("sender", "receiver", "mwh")).alias("network")
    )
    return networks.select(
        "day", inline(arrow_udf(_trace_days, from_arrow_type(_SHARES_TYPE))("network"))
    )


def _trace_days(networks: pa.Array) -> pa.Array:
    return pa.array(
        [_trace_day(network) for network in networks.to_pylist()], _SHARES_TYPE
    )


def _trace_day(network: list[dict]) -> list[tuple]:
    endpoints = [[edge[field] for edge in network] for field in ("sender", "receiver")]
    areas, (senders, receivers) = np.unique(endpoints, return_inverse=True)
    inflow = np.zeros((len(areas), len(areas)))
    inflow[receivers, senders] = [edge["mwh"] for edge in network]
    supply = inflow.sum(axis=1)
    generation = np.diag(inflow.diagonal())
    origins = np.flatnonzero(inflow.diagonal())

    # A cycle unreachable from any generator would make the system singular. Its shares are zero, so exclude it.
    reachable = inflow.diagonal() > 0
    for _ in areas:
        reachable = inflow @ reachable > 0
    balance = np.diag(supply) - (inflow - generation)
    shares = np.zeros((len(areas), len(origins)))
    shares[reachable] = np.linalg.solve(
        balance[np.ix_(reachable, reachable)], generation[np.ix_(reachable, origins)]
    )
    return [
        (areas[area], origin, share, supply[area])
        for area in np.flatnonzero(supply)
        for origin, share in zip(areas[origins], shares[area].clip(0, 1), strict=True)
    ]
