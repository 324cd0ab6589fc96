"""The layers of one refresh, built lazily from a folder of raw tables.

``Pipeline`` holds the raw tables of a folder and the run settings (run time,
parameters, lookup switch) and exposes each layer as a lazy DataFrame, so that the
jobs built on it share one definition of silver and gold.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from perkspark.operators import gold as G
from perkspark.operators import reports as R
from perkspark.operators.params import Params, read_params
from perkspark.operators.silver import build_employees
from perkspark.sources.tables import Tables

# Default run time of a refresh; jobs take an explicit time so that results repeat.
RUN_AT = dt.datetime(2026, 1, 11, 6, 0, 0)


class Pipeline:
    def __init__(self, spark: SparkSession, data_dir: str, run_at: dt.datetime = RUN_AT,
                 params: Params | None = None, skip_lookups: bool = False,
                 anchor: dt.datetime | None = None, employees: DataFrame | None = None,
                 benefits: DataFrame | None = None, **raw_tables: DataFrame):
        """``raw_tables`` replace the folder's tables of those names."""
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir, **raw_tables)
        self.run_at = run_at
        self.run_date = run_at.date()
        self._params = params
        self.skip_lookups = skip_lookups
        self.anchor = anchor
        # layers already written by an earlier step replace their definitions
        if employees is not None:
            self.__dict__["employees"] = employees
        if benefits is not None:
            self.__dict__["benefits"] = benefits

    @cached_property
    def params(self) -> Params:
        return self._params or read_params(self.tables.config)

    @property
    def activities(self) -> DataFrame:
        return self.tables.strava_activities

    @cached_property
    def employees(self) -> DataFrame:
        t = self.tables
        return build_employees(t.raw_rh, t.raw_sport, t.gmaps_cache, t.routes, self.params,
                               self.run_at, skip_lookups=self.skip_lookups)

    @cached_property
    def benefits(self) -> DataFrame:
        """Employees with their gold columns, one row per employee."""
        return G.benefit_rows(self.employees, self.activities, self.params, self.run_date, self.run_at,
                              anchor=self.anchor)

    @cached_property
    def gold(self) -> DataFrame:
        return G.gold_columns(self.benefits)

    @cached_property
    def bonus_detail(self) -> DataFrame:
        return R.bonus_detail(self.benefits)

    @cached_property
    def monthly(self) -> DataFrame:
        return R.monthly_activity(self.activities, self.employees)
