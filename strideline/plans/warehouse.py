"""The standard chain from landed tables to the tagged daily table.

``Warehouse`` reads the landed tables under one base folder and exposes each
layer as a DataFrame. Layers are built lazily and memoised per instance, so a
job that needs several layers shares one logical plan.

Picking the latest version of a row compares whole rows, and Spark can't prune
columns inside that comparison. A job that needs few metrics therefore names
them, and only those are read and shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline import config
from strideline.functions.dates import instant
from strideline.operators import daily as daily_ops
from strideline.operators import ingest
from strideline.sources import tables


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        base: str,
        after: str = config.BACKFILL_START,
        metrics: Sequence[str] | None = None,
        names: bool | None = None,
        landed_before: datetime | None = None,
    ):
        """``metrics``: the metrics that the layers carry, all by default. ``names``: whether they carry
        athlete names, by default only with all metrics. ``landed_before``: leaves out what arrived at that
        instant or later; teams always count whole."""
        self.spark = spark
        self.base = base
        self.after = after
        self.metrics = config.ALL_METRICS if metrics is None else list(dict.fromkeys(metrics))
        self.names = metrics is None if names is None else names
        self.landed_before = landed_before

    def _landed(self, table: DataFrame, time: str) -> DataFrame:
        return table if self.landed_before is None else table.where(F.col(time) < instant(self.landed_before))

    # landed tables
    @cached_property
    def raw_sessions(self) -> DataFrame:
        return self._landed(tables.session_stats(self.spark, self.base), "fetched_at")

    @cached_property
    def raw_activities(self) -> DataFrame:
        return self._landed(tables.activities(self.spark, self.base), "pulled_at")

    @cached_property
    def raw_payloads(self) -> DataFrame:
        return self._landed(tables.roster_payloads(self.spark, self.base), "fetched_at")

    @cached_property
    def teams(self) -> DataFrame:
        return tables.teams(self.spark, self.base)

    @cached_property
    def parameters(self) -> DataFrame:
        return tables.parameters(self.spark, self.base)

    @cached_property
    def tag_catalog(self) -> DataFrame:
        return tables.tag_catalog(self.spark, self.base)

    # ingest
    @cached_property
    def session_ingest(self) -> ingest.Ingested:
        return ingest.ingest_session_stats(self.raw_sessions, self.metrics, self.names)

    @property
    def sessions(self) -> DataFrame:
        return self.session_ingest.rows

    @cached_property
    def activity_ingest(self) -> ingest.Ingested:
        return ingest.ingest_activities(self.raw_activities, self.teams, self.after)

    @property
    def activities(self) -> DataFrame:
        return self.activity_ingest.rows

    @cached_property
    def roster_ingest(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return ingest.ingest_rosters(self.raw_payloads, self.names)

    @property
    def rosters(self) -> DataFrame:
        return self.roster_ingest[0]

    # daily layer
    @cached_property
    def daily(self) -> DataFrame:
        return daily_ops.daily_rollup(self.sessions)

    @cached_property
    def availability(self) -> DataFrame:
        return daily_ops.daily_availability(daily_ops.dated_rosters(self.rosters, self.activities))

    @cached_property
    def day_tags(self) -> DataFrame:
        return daily_ops.day_tag(daily_ops.tagged_sessions(self.sessions, self.activities))

    @cached_property
    def tagged(self) -> DataFrame:
        return daily_ops.tagged_daily(self.availability, self.day_tags, self.daily)

    @cached_property
    def heaviest(self) -> DataFrame:
        return daily_ops.keep_heaviest(self.tagged)
