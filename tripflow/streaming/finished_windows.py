"""Count on-time rides in sliding windows and emit each window once, when it is final.

Spark's watermark follows the fastest topic, and would close windows that still have rides in a slower topic's
backlog. This module tracks progress per topic partition (``lanes`` in the state) and closes a window only when
every topic and partition has passed it. An idle partition may just be delayed, so there is no idle timeout. Open
windows and partition progress are persisted together after each micro-batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.times import epoch_seconds
from tripflow.schemas import TIMESTAMP_TYPE
from tripflow.sources.versions import PartitionedTable
from tripflow.streaming.aggregates import (
    PICKUP_TIME_COLUMN,
    add_up,
    is_on_time,
    pane_index,
    explode_panes_to_windows,
)

log = logging.getLogger(__name__)

WINDOW_COUNT_SCHEMA = {
    "window_start": TIMESTAMP_TYPE,
    "window_end": TIMESTAMP_TYPE,
    "pulocationid": "bigint",
    "rides": "bigint",
}

MIN_TIMESTAMP = -(2**62)


@dataclass
class WatermarkState:
    """Watermark progress in epoch seconds. ``lanes`` maps each topic or partition to (latest arrival, last batch ID)."""

    batch: int = -1
    lanes: dict[str, Sequence[int]] = field(default_factory=dict)
    latest_pickup: int = MIN_TIMESTAMP
    closed_until: int = MIN_TIMESTAMP
    missed_rides: int = 0
    ended_at: int | None = None

    def advance(
        self,
        batch_id: int,
        partition_stats: Sequence[Row],
        delay: int,
        one_log: bool = False,
    ) -> None:
        """Advance the watermark for a batch. An empty batch implies that no partition is lagging only if ``one_log``."""
        for stats in partition_stats:
            self.lanes.pop(stats.topic, None)
            self.lanes[f"{stats.topic}/{stats.msg_partition}"] = (
                stats.arrival,
                batch_id,
            )
            self.latest_pickup = max(self.latest_pickup, stats.pickup)
            self.missed_rides += stats.missed
        pending_partitions = {} if one_log and not partition_stats else self.lanes
        for name, (arrival, last_batch_id) in pending_partitions.items():
            if last_batch_id < batch_id and arrival < self.latest_pickup - delay:
                log.warning(
                    "Windows stay open for %s, which is behind and sent nothing in batch %d.",
                    name,
                    batch_id,
                )
        min_progress = min(
            [
                self.latest_pickup,
                *(arrival for arrival, _ in pending_partitions.values()),
            ]
        )
        self.batch, self.closed_until = batch_id, max(
            self.closed_until, min_progress - delay
        )


class FinalizedWindows:
    """Stateful window counts. A window can be finalized once the latest on-time pickup is ``delay`` past its end.

    A ride is on time if it arrives within ``delay`` after its pickup. This uses each message's own arrival time, so
    batch boundaries and far-future pickup times have no effect. Each partition must be ordered by arrival time;
    out-of-order rides that miss a window are counted in the watermark state and logged. Set ``one_log`` when all
    partitions come from a single log ordered by arrival time, so that none can lag behind the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Sequence[str],
        length: timedelta,
        slide: timedelta,
        delay: timedelta,
        one_log: bool = False,
    ):
        self.state = PartitionedTable(spark, folder, WINDOW_COUNT_SCHEMA)
        self.topics = topics
        self.length = length
        self.slide = slide
        self.delay = delay
        self.one_log = one_log

    def progress(self) -> WatermarkState:
        return WatermarkState(
            **self.state.note()
            or {"lanes": dict.fromkeys(self.topics, (MIN_TIMESTAMP, -1))}
        )

    def arrivals(self, rides: DataFrame) -> DataFrame:
        """Aggregate on-time ride counts and latest arrival times per batch, topic partition, location and pane.

        Requires update mode. The Spark watermark is on the batch timestamp, so it drops no rows. It makes Spark run
        one empty micro-batch whenever the query has caught up with all topics.
        """
        on_time = is_on_time(self.delay)
        masked_rides = rides.withColumns(
            {
                name: F.when(on_time, F.col(name))
                for name in (PICKUP_TIME_COLUMN, "pulocationid")
            }
        )
        return (
            masked_rides.withColumn("batch_time", F.current_timestamp())
            .withWatermark("batch_time", "0 seconds")
            .groupBy(
                "batch_time",
                "topic",
                "msg_partition",
                "pulocationid",
                pane_index(self.length, self.slide),
            )
            .agg(
                F.count(PICKUP_TIME_COLUMN).alias("rides"),
                F.max(PICKUP_TIME_COLUMN).alias(PICKUP_TIME_COLUMN),
                F.max("msg_time").alias("msg_time"),
            )
        )

    def take(
        self,
        arrivals: DataFrame,
        batch_id: int,
        deliver: Callable[[DataFrame, str], None],
    ) -> None:
        """Process a batch of :meth:`arrivals` and pass the finalized windows to ``deliver`` with an idempotency key.

        A replayed batch emits the same windows with the same key.
        """
        progress = self.progress()
        arrivals.persist()
        try:
            partition_stats = self._lanes(arrivals, progress.closed_until)
            if progress.batch != batch_id:
                self._count(arrivals, partition_stats, progress, batch_id)
        finally:
            arrivals.unpersist()
        self._deliver(progress, deliver)

    def finish(self, deliver: Callable[[DataFrame, str], None]) -> None:
        """Flush windows held open only by a lagging partition. Call after all input has ended and been processed."""
        progress = self.progress()
        final_watermark = progress.latest_pickup - int(self.delay.total_seconds())
        if final_watermark > progress.closed_until:
            open_windows = self.state.read().filter(
                epoch_seconds(F.col("window_end")) > progress.closed_until
            )
            progress.closed_until = progress.ended_at = final_watermark
            self.state.replace(open_windows, **asdict(progress))
        if progress.ended_at == final_watermark:
            self._deliver(progress, deliver)

    def _deliver(
        self, progress: WatermarkState, deliver: Callable[[DataFrame, str], None]
    ) -> None:
        finalized_windows = self.state.read().filter(
            epoch_seconds(F.col("window_end")) <= progress.closed_until
        )
        if not finalized_windows.isEmpty():
            deliver(finalized_windows, f"until-{progress.closed_until}")

    def _lanes(self, arrivals: DataFrame, watermark: int) -> list[Row]:
        pickup = epoch_seconds(F.col(PICKUP_TIME_COLUMN))
        length = self.length.total_seconds()
        slide = self.slide.total_seconds()
        first_window_end = pickup + slide - F.pmod(pickup - length, F.lit(slide))
        partition_stats = arrivals.groupBy("topic", "msg_partition").agg(
            epoch_seconds(F.max("msg_time")).alias("arrival"),
            F.max(pickup).alias("pickup"),
            F.sum(
                F.when(first_window_end <= watermark, F.col("rides")).otherwise(0)
            ).alias("missed"),
        )
        return partition_stats.fillna(MIN_TIMESTAMP, ["arrival", "pickup"]).collect()

    def _count(
        self,
        arrivals: DataFrame,
        partition_stats: Sequence[Row],
        progress: WatermarkState,
        batch_id: int,
    ) -> None:
        windows = self.state.read().unionByName(
            explode_panes_to_windows(arrivals, self.length, self.slide)
        )
        open_windows = add_up(
            windows.filter(epoch_seconds(F.col("window_end")) > progress.closed_until),
            ["rides"],
        )
        if missed_count := sum(stats.missed for stats in partition_stats):
            log.warning(
                "%d timely rides came out of order, after a window of theirs had been published.",
                missed_count,
            )
        progress.advance(
            batch_id, partition_stats, int(self.delay.total_seconds()), self.one_log
        )
        self.state.replace(open_windows, **asdict(progress))
