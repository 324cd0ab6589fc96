"""Run audit: one row per executed step, appended to the run log table."""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkspark.schemas import PIPELINE_RUNS

STATUSES = ("RUNNING", "SUCCESS", "FAILED", "SKIPPED")


def audit_row(spark: SparkSession, run_id: str, flow: str, step: str, status: str, start: dt.datetime,
              end: dt.datetime | None, rows: int | None, error: str | None = None,
              metadata: dict | None = None, row_id: int | None = None) -> DataFrame:
    """One run-log row; duration in whole milliseconds, metadata as JSON (NULL when empty)."""
    if status not in STATUSES:
        raise ValueError(f"unknown status {status!r}")
    ms = int((end - start).total_seconds() * 1000) if end is not None else None
    rid = row_id if row_id is not None else uuid.uuid4().int >> 65
    meta = json.dumps(metadata, ensure_ascii=False, default=str) if metadata else None
    return spark.createDataFrame(
        [(rid, run_id, flow, step, status, start, end, ms, rows, error, meta)], PIPELINE_RUNS)


def append_audit(df: DataFrame, runs_path: str) -> None:
    df.write.mode("append").parquet(runs_path)


class RunLog:
    """Collects the steps of one run and appends them to ``runs_path`` as they finish."""

    def __init__(self, spark: SparkSession, runs_path: str, flow: str, run_id: str | None = None):
        self.spark, self.runs_path, self.flow = spark, runs_path, flow
        self.run_id = run_id or str(uuid.uuid4())
        self._last = time.monotonic()
        self.steps: list[tuple] = []

    def log(self, step: str, status: str, start: dt.datetime, rows: int | None = None,
            error: str | None = None, metadata: dict | None = None) -> None:
        """Append a step that began at ``start`` and took the time since the last logged one."""
        now = time.monotonic()
        end, self._last = start + dt.timedelta(seconds=now - self._last), now
        append_audit(audit_row(self.spark, self.run_id, self.flow, step, status, start, end, rows,
                               error, metadata), self.runs_path)
        self.steps.append((step, status, rows))

    def read(self) -> DataFrame:
        return self.spark.read.schema(PIPELINE_RUNS).parquet(self.runs_path).where(F.col("run_id") == self.run_id)
