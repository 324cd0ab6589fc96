"""Incremental gold refresh: process only newly arrived activities, match a full rebuild.

State, under one folder:

- ``store``: each activity id once, as (id, employee_id, date_debut), partitioned by
  the month of its start. A copy of an id has the same start, hence the same
  month, so new ids are checked against those months only.
- ``anchor``: the greatest start seen so far.
- ``batches``: markers of the processed batch keys, so a rerun of a processed
  batch changes nothing and a restart resumes at the next one.
- ``employees``: what gold needs of the employees, written once by each refresh
  object, so that no batch builds the employees table again.

After each batch the gold table is recomputed from the store for the current
anchor, reading only the month partitions inside the trailing window; its rows
equal a full recomputation over all activities processed so far.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkspark.functions.labels import month_start
from perkspark.operators.gold import compute_benefits, in_window, unique_activities, with_anchor
from perkspark.operators.params import Params
from perkspark.sources import layers

STORE_SCHEMA = "id bigint, employee_id string, date_debut timestamp_ntz, mois date"


class IncrementalGold:
    def __init__(self, spark: SparkSession, state_dir: str, employees: DataFrame, params: Params,
                 run_at: dt.datetime):
        self.spark, self.state_dir = spark, state_dir.rstrip("/")
        self.employees, self.params, self.run_at = employees, params, run_at
        self.store = f"{self.state_dir}/store"
        self.gold_path = f"{self.state_dir}/gold"

    @cached_property
    def _paid(self) -> DataFrame:
        """The employees with their salary and eligibility, read back from storage."""
        path = f"{self.state_dir}/employees/{uuid.uuid4().hex}"
        layers.write_layer(self.employees.select("id", "salaire_brut", "eligible_prime"), path)
        return layers.read_layer(self.spark, path)

    def _marker(self, key: str) -> str:
        return f"{self.state_dir}/batches/{key}"

    def processed(self, key: str) -> bool:
        return layers.path_exists(self.spark, self._marker(key))

    def anchor(self) -> dt.datetime | None:
        v = layers.read_marker(self.spark, f"{self.state_dir}/anchor")
        return dt.datetime.fromisoformat(v) if v else None

    def last_arrival(self) -> dt.datetime | None:
        v = layers.read_marker(self.spark, f"{self.state_dir}/last_arrival")
        return dt.datetime.fromisoformat(v) if v else None

    def _store_df(self) -> DataFrame:
        if not layers.path_exists(self.spark, self.store):
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.store)

    def refresh(self, batch: DataFrame, key: str) -> DataFrame:
        """Add one batch of arrived activities (once per key) and rewrite gold."""
        if self.processed(key):
            return self.gold()
        new = unique_activities(batch, "employee_id", "date_debut").withColumn("mois", month_start("date_debut"))
        # one small job: latest start, latest arrival and the (calendar-bounded) months of the batch
        info = batch.agg(F.max("date_debut").alias("start"), F.max("created_at").alias("arrived"),
                         F.collect_set(month_start("date_debut")).alias("months")).first()
        if info["months"]:
            seen = self._store_df().where(F.col("mois").isin(info["months"])).select("id")
            fresh = new.join(seen, "id", "left_anti")
            fresh.write.mode("append").partitionBy("mois").parquet(self.store)
            cur = self.anchor()
            anchor = info["start"] if cur is None or info["start"] > cur else cur
            layers.write_marker(self.spark, f"{self.state_dir}/anchor", anchor.isoformat())
        if info["arrived"] is not None:
            last = self.last_arrival()
            if last is None or info["arrived"] > last:
                layers.write_marker(self.spark, f"{self.state_dir}/last_arrival", info["arrived"].isoformat())
        self._rewrite_gold()
        layers.write_marker(self.spark, self._marker(key), "done")
        return self.gold()

    def _rewrite_gold(self) -> None:
        anchor = self.anchor()
        store = self._store_df()
        window = self.params.fenetre_activites_j
        if anchor is not None:
            first_month = (anchor - dt.timedelta(days=window)).date().replace(day=1)
            store = store.where(F.col("mois") >= F.lit(first_month))
        # The store holds each id once, so its rows are counted as they are.
        counts = (with_anchor(store, anchor).where(in_window(window))
                  .groupBy("employee_id").agg(F.count("*").alias("nb_activites_12m")))
        gold = compute_benefits(self._paid, store, self.params, self.run_at.date(), self.run_at,
                                counts=counts)
        gold.write.mode("overwrite").parquet(self.gold_path)

    def gold(self) -> DataFrame:
        return self.spark.read.parquet(self.gold_path)

    def arrived_since(self, activities: DataFrame) -> DataFrame:
        """Activities that arrived after the last processed arrival time."""
        last = self.last_arrival()
        if last is None:
            return activities
        return activities.where(F.col("created_at") > F.lit(last).cast("timestamp_ntz"))
