"""The derived tables of one campaign folder, built lazily and shared between jobs.

``Campaign(spark, base_dir)`` reads the landed tables of a folder (``<name>.parquet``) and exposes
every derived table as a DataFrame. Within one object each derived table is built once, so a job that
uses, say, the samples twice reuses the same plan (and Spark reuses its shuffles).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aitlens.operators import detect
from aitlens.sources import config, logs, telemetry
from aitlens.session import materialize


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table inside a campaign folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class Campaign:
    """Landed and derived tables of the campaign stored under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.base_dir, name))

    # ---- landed tables -------------------------------------------------------------------------
    @cached_property
    def raw_telemetry(self) -> DataFrame:
        return telemetry.read_telemetry(self.spark, table_path(self.base_dir, "telemetry"))

    @cached_property
    def log_lines(self) -> DataFrame:
        return logs.read_log_lines(self.spark, table_path(self.base_dir, "log_lines"))

    @cached_property
    def limits(self) -> DataFrame:
        return config.read_limits(self.spark, table_path(self.base_dir, "param_limits"))

    @cached_property
    def kb(self) -> DataFrame:
        return config.read_kb(self.spark, table_path(self.base_dir, "kb_signatures"))

    @cached_property
    def hints(self) -> DataFrame:
        return config.read_hints(self.spark, table_path(self.base_dir, "kb_hints"))

    @cached_property
    def sessions(self) -> DataFrame:
        return self.read("test_sessions")

    @cached_property
    def faults(self) -> DataFrame:
        return self.read("injected_faults")

    @cached_property
    def replies(self) -> DataFrame:
        return self.read("assistant_replies")

    # ---- telemetry ---------------------------------------------------------------------------------
    @cached_property
    def samples(self) -> DataFrame:
        # Start times and positions read the distinct samples again, so these are staged first.
        distinct = materialize(telemetry.samples_without_time(self.raw_telemetry))
        return materialize(detect.sample_index(telemetry.with_relative_time(distinct)))

    @cached_property
    def telemetry_quarantine(self) -> DataFrame:
        return telemetry.telemetry_quarantine(self.raw_telemetry)

    @cached_property
    def long(self) -> DataFrame:
        return telemetry.telemetry_long(self.samples, self.limits)

    @cached_property
    def classified(self) -> DataFrame:
        return detect.classify(self.long, self.limits)

    @cached_property
    def detector_rows(self) -> DataFrame:
        # Stage the scores by sample; parameters and limits come back through broadcast joins.
        return detect.scored_rows(materialize(detect.scored_samples(self.samples)), self.limits)

    @cached_property
    def sample_flags(self) -> DataFrame:
        return detect.sample_flags(self.samples, self.detector_rows)

    @cached_property
    def anomaly_events(self) -> DataFrame:
        # Merging reads the flagged rows several times, and several results read the events.
        return materialize(detect.anomaly_events(materialize(detect.flagged_rows(self.detector_rows))))

    @cached_property
    def thinned(self) -> DataFrame:
        return detect.downsample(self.samples)

    # ---- logs ----------------------------------------------------------------------------------------
    @cached_property
    def log_events(self) -> DataFrame:
        return materialize(logs.log_events(self.log_lines))

    @cached_property
    def significant(self) -> DataFrame:
        from aitlens.operators import cluster

        return materialize(cluster.significant_events(self.log_events))

    @cached_property
    def vectors(self) -> DataFrame:
        from aitlens.operators import textvec

        return materialize(textvec.event_vectors(self.significant))

    @cached_property
    def clustering(self):
        from aitlens.operators import cluster

        return cluster.cluster_incidents(self.significant, self.vectors, self.log_events)

    @cached_property
    def incidents(self) -> DataFrame:
        return materialize(self.clustering.incidents)

    # ---- isolation forest ----------------------------------------------------------------------------
    @cached_property
    def standardised(self) -> DataFrame:
        return detect.standardise(self.long)

    @cached_property
    def iforest(self):
        from aitlens.operators import iforest

        return iforest.IsolationForestJob(self.samples, self.limits)

    @cached_property
    def multivariate_events(self) -> DataFrame:
        from aitlens.operators import iforest

        return iforest.multivariate_events(self.iforest.outliers, self.samples)

    # ---- sessions ------------------------------------------------------------------------------------
    @cached_property
    def discovered_sessions(self) -> DataFrame:
        """Sessions with at least one log line and one telemetry row (ids compared exactly)."""
        with_log = self.log_lines.select("session_id").distinct()
        with_tm = self.raw_telemetry.select("session_id").distinct()
        return with_log.join(with_tm, "session_id", "left_semi")

    def select_sessions(self, session_ids: list[str]) -> "Campaign":
        """A view of this campaign restricted to some sessions (filters reach the parquet scans)."""
        return _SessionSubset(self, session_ids)


class _SessionSubset(Campaign):
    def __init__(self, parent: Campaign, session_ids: list[str]):
        super().__init__(parent.spark, parent.base_dir)
        self._ids = list(session_ids)

    def _only(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("session_id").isin(self._ids))

    @cached_property
    def raw_telemetry(self) -> DataFrame:
        return self._only(super().raw_telemetry)

    @cached_property
    def log_lines(self) -> DataFrame:
        return self._only(super().log_lines)

    @cached_property
    def sessions(self) -> DataFrame:
        return self._only(super().sessions)

    @cached_property
    def faults(self) -> DataFrame:
        return self._only(super().faults)

    @cached_property
    def replies(self) -> DataFrame:
        return self._only(super().replies)
