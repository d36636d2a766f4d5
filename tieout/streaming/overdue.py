"""Alerts for settled items that aren't loaded into the target table on time.

A stream-stream join would buffer every row of both sides for a day and compare every arrival of a hot key with
each of its loads. Instead, each batch is evaluated immediately and only pending events carry over to the next.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.dates import hours, timestamp_ntz_lit, seconds_between
from tieout.operators.entries import SIDES, SOURCE, TARGET, entries, on_side
from tieout.operators.joins import aggregate_per_key, join_to_aggregate
from tieout.sales import ARRIVAL_FIELD, ITEM_KEYS, SALES_SPEC, has_keys
from tieout.sources.scratch import materialize, materialized, scratch_scope
from tieout.sources.stored import StoredTable
from tieout.streaming.runner import get_result_table, start

_ARRIVAL_COLUMN = ARRIVAL_FIELD.name


class OverdueMonitor:
    """Emits one alert for each item arrival that has no matching load within ``allowed_hours``.

    Each stream must be in event-time order, though one may run ahead of the other. A deadline expires when the
    target watermark passes it, either because a later load is seen or through :meth:`declare_loaded`.
    """

    def __init__(
        self, spark: SparkSession, store: str, allowed_hours: int = 24
    ) -> None:
        self.spark = spark
        self.store = store
        self.allowed_hours = allowed_hours
        self._alerts = get_result_table(spark, store, partition_by="step")
        self._undecided = StoredTable(spark, f"{store}/undecided")

    def start(
        self, source: DataFrame, target: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the monitoring query. Measure columns are unused, so the streams may omit them."""
        placeholder_measures = {
            name: F.lit(0)
            for measure in SALES_SPEC.measures
            for name in (measure.source, measure.target)
        }
        sides = source.withColumns(placeholder_measures), target.withColumns(
            placeholder_measures
        )
        events = (
            entries(*sides, carry=[ARRIVAL_FIELD])
            .filter(has_keys())
            .select("side", *ITEM_KEYS, _ARRIVAL_COLUMN)
        )
        self._undecided.created(events.schema)
        self._alerts.created(self._as_alerts(events, step=0).schema)
        return start(
            self.spark,
            events.writeStream.foreachBatch(self._take_batch),
            self.store,
            interval,
        )

    def declare_loaded(self, until: datetime = datetime.max) -> None:
        """Advance the target watermark, declaring that no more loads earlier than ``until`` will arrive.

        Call this only while the stream is stopped. Use it when the input has ended or the loader has stalled,
        since no new loads will advance the watermark in those cases.
        """
        self._settle(self._undecided.read(), {TARGET: until})

    def alerts(self) -> DataFrame:
        return self._alerts.read().drop("step")

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self._undecided.bookmark().get("batch_id", -1):
            with materialized(self.spark, batch_df) as events:
                max_event_times = dict(
                    events.groupBy("side").agg(F.max(_ARRIVAL_COLUMN)).collect()
                )
                self._settle(
                    self._undecided.read().unionByName(events),
                    max_event_times,
                    batch_id=batch_id,
                )

    def _settle(
        self,
        events: DataFrame,
        max_event_times: Mapping[str, datetime],
        **progress: Any,
    ) -> None:
        """Write alerts for overdue arrivals and save the pending events.

        Alerts are committed first, partitioned by step number, so a retried step overwrites its own output.
        """
        bookmark = self._undecided.bookmark()
        step = bookmark.get("step", 0) + 1
        watermarks = {
            side: max(
                max_event_times.get(side, datetime.min),
                datetime.fromisoformat(bookmark.get(side, "0001-01-01")),
            )
            for side in SIDES
        }
        is_overdue = self._due() < timestamp_ntz_lit(watermarks[TARGET])
        # Loads at or after the source watermark may still match arrivals that haven't been read yet.
        early_loads = events.filter(
            on_side(TARGET)
            & (F.col(_ARRIVAL_COLUMN) >= timestamp_ntz_lit(watermarks[SOURCE]))
        )
        bookmark |= {
            "step": step,
            **progress,
            **{side: watermark.isoformat() for side, watermark in watermarks.items()},
        }
        with scratch_scope():
            unmatched_arrivals = materialize(self._unserved(events))
            self._alerts.replace(
                self._as_alerts(unmatched_arrivals.filter(is_overdue), step), [step]
            )
            self._undecided.replace(
                unmatched_arrivals.filter(~is_overdue).unionByName(early_loads),
                bookmark=bookmark,
            )

    def _due(self) -> Column:
        return F.col(_ARRIVAL_COLUMN) + hours(self.allowed_hours)

    def _as_alerts(self, arrivals: DataFrame, step: int) -> DataFrame:
        time_columns = F.col(_ARRIVAL_COLUMN).alias("received_at"), self._due().alias(
            "due_at"
        )
        return arrivals.select(*ITEM_KEYS, *time_columns, F.lit(step).alias("step"))

    def _unserved(self, events: DataFrame) -> DataFrame:
        """Return the distinct arrivals with no matching load within ``allowed_hours``.

        Events are bucketed into periods of that length. An arrival's window spans the end of its period and the start
        of the next, so only the last load of the former and the first load of the latter matter. Loads are aggregated
        to one row per item and period, and a hot key's arrivals are spread across tasks for the join.
        """
        period = F.floor(
            seconds_between(
                timestamp_ntz_lit(datetime(2000, 1, 1)), F.col(_ARRIVAL_COLUMN)
            )
            / (self.allowed_hours * 3600)
        )
        events = events.withColumn("period", period)
        stack_expr = f"stack(2, period, {_ARRIVAL_COLUMN}, NULL, period - 1, NULL, {_ARRIVAL_COLUMN}) AS (period, own, following)"
        loads = aggregate_per_key(
            events.filter(on_side(TARGET)).selectExpr(*ITEM_KEYS, stack_expr),
            [*ITEM_KEYS, "period"],
            F.max("own").alias("last"),
            F.min("following").alias("next"),
        )
        is_matched = (F.col("last") >= F.col(_ARRIVAL_COLUMN)) | (
            F.col("next") <= self._due()
        )
        arrivals = join_to_aggregate(
            events.filter(on_side(SOURCE)), loads, [*ITEM_KEYS, "period"], "left"
        )
        return (
            arrivals.filter(~is_matched.eqNullSafe(True))
            .select("side", *ITEM_KEYS, _ARRIVAL_COLUMN)
            .distinct()
        )
