"""Streaming usage report: recent counts and their seven-day baselines, which stay exact when events arrive late.

Spark's state store counts events per half-hour slot and group, and deduplicates users per slot. The state is also keyed
by *arrival* time, so a watermark can bound it without dropping late events: an event that is weeks late starts a new
partial count for its slot, which is added to the stored counts.

The groups changed by each batch are then joined to the stored counts for the preceding and following weeks. A late event
therefore also corrects the baselines for the next seven days, and no other shards are read or written.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    floor,
    struct,
    window,
)
from pyspark.sql.types import StructType

from wardlake.clock import HISTORY_START, start_of_day
from wardlake.operators.rows import union_all
from wardlake.plans.monitoring import usage
from wardlake.plans.monitoring.usage import GROUP, SLOTS_PER_DAY
from wardlake.run import Run
from wardlake.session import run_concurrently
from wardlake.sinks.keyed import KeyedTable
from wardlake.sinks.tables import WriteMode, Table
from wardlake.streaming.deliveries import (
    ARRIVAL_COLUMN,
    computed_once,
    process_available_batches,
    open_stream,
    with_arrival_watermark,
)

STREAM_NAME = "usage_report"
GROUP_KEY_SCHEMA = "tipo_evento string, resultado string, page string"
DAYS_PER_WEEK = 7


def build_count_updates(events: DataFrame, retention: timedelta) -> DataFrame:
    """Build a stream of updated event counts per arrival window (starting at ``since``) and new users per ``slot``."""
    watermarked = with_arrival_watermark(events.dropna(subset="created_at"), retention)
    watermarked = watermarked.withColumn(
        "slot", usage.timestamp_to_slot(col("created_at"))
    )
    arrival_window = window(ARRIVAL_COLUMN, f"{retention.total_seconds()} seconds")
    counts = (
        usage.with_page(watermarked)
        .groupBy(arrival_window, "slot", *GROUP)
        .agg(count("*").alias("events"))
    )
    users = watermarked.select(
        "slot", "autor_cpf", ARRIVAL_COLUMN
    ).dropDuplicatesWithinWatermark(["slot", "autor_cpf"])
    counts = counts.select("slot", *GROUP, col("window.start").alias("since"), "events")
    return union_all([counts, users.drop(ARRIVAL_COLUMN)])


def _get_max_per_key(df: DataFrame) -> DataFrame:
    """Return the maximum of the last column per key. That column never decreases, so this is also its latest value."""
    *key_columns, value_column = df.columns
    return df.groupBy(*key_columns).agg(F.max(value_column).alias(value_column))


@dataclass(frozen=True)
class UsageTables:
    """The stream's state tables, stored next to its checkpoint. Each table is sharded by day."""

    counts: KeyedTable
    baselines: KeyedTable
    users: KeyedTable
    sightings: Table

    @classmethod
    def of(cls, run: Run) -> UsageTables:
        def open_daily_table(
            name: str, slot_column: str, columns_ddl: str
        ) -> KeyedTable:
            schema = StructType.fromDDL(f"`{slot_column}` bigint, {columns_ddl}")
            day = floor(col(slot_column) / SLOTS_PER_DAY)
            return KeyedTable(
                run.spark, run.path("streams", STREAM_NAME, name), schema, day
            )

        return cls(
            open_daily_table(
                "counts", "slot", f"{GROUP_KEY_SCHEMA}, since timestamp, events bigint"
            ),
            open_daily_table(
                "baselines",
                "check",
                f"{GROUP_KEY_SCHEMA}, half_hour bigint, hour bigint, week bigint",
            ),
            open_daily_table("users", "check", "users bigint"),
            Table(
                run.spark,
                run.path("streams", STREAM_NAME, "sightings"),
                folders=("shard",),
            ),
        )

    def _days_around(
        self, shards: Collection[int], days_before: int, days_after: int
    ) -> list[int]:
        return sorted(
            {
                (shard + offset) % self.counts.shards
                for shard in shards
                for offset in range(-days_before, days_after + 1)
            }
        )

    def add_counts(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert running counts and recompute the baselines that depend on them."""
        if not (updated_shards := self.counts.shards_of(updates)):
            return
        self.counts.replace(
            updated_shards,
            _get_max_per_key(self.counts.read(updated_shards).unionByName(updates)),
            batch_id,
        )
        affected_shards = self._days_around(updated_shards, 0, DAYS_PER_WEEK)
        group_key = struct(*GROUP)
        changed_groups = updates.select(group_key.alias("changed")).distinct()
        join_condition = group_key == col("changed")
        history = self.counts.read(
            self._days_around(affected_shards, DAYS_PER_WEEK, 0)
        ).join(changed_groups, join_condition, "left_semi")
        recomputed = usage.with_rolling_counts(history).where(
            self.baselines.shard.isin(affected_shards)
        )
        unchanged = self.baselines.read(affected_shards).join(
            changed_groups, join_condition, "left_anti"
        )
        self.baselines.replace(
            affected_shards, unchanged.unionByName(recomputed), batch_id
        )

    def add_users(self, new_users: DataFrame, batch_id: int) -> None:
        """Append user activity and recompute distinct users for the affected checks. Duplicate rows count once."""
        # Safe to collect: there is at most one slot per half hour.
        if not (
            slots := [slot for (slot,) in new_users.select("slot").distinct().collect()]
        ):
            return
        sharded = new_users.select("*", self.counts.shard)
        self.sightings.write(sharded, WriteMode.APPEND)
        nearby_slots = {slot + offset for slot in slots for offset in (-1, 0, 1)}
        shard_filter = col("shard").isin(
            {slot // SLOTS_PER_DAY % self.counts.shards for slot in nearby_slots}
        )
        user_activity = self.sightings.read(sharded.schema).where(
            shard_filter & expr(f"slot in ({', '.join(map(str, nearby_slots))})")
        )
        user_counts = (
            usage.explode_by_check(user_activity)
            .groupBy("check")
            .agg(count_distinct("autor_cpf").alias("users"))
        )
        affected_shards = self._days_around(
            {slot // SLOTS_PER_DAY for slot in slots}, 0, 1
        )
        self.users.replace(
            affected_shards,
            _get_max_per_key(self.users.read(affected_shards).unionByName(user_counts)),
            batch_id,
        )


def update_usage_tables(
    run: Run, data_dir: str, deliveries: str | None, memory_hours: float
) -> UsageTables:
    """Update the usage tables with all events that have arrived since the last checkpoint."""
    spark, tables = run.spark, UsageTables.of(run)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as updates:
            counts = updates.dropna(subset="events").select(tables.counts.schema.names)
            users = updates.where(col("events").isNull()).select("slot", "autor_cpf")
            run_concurrently(
                spark,
                lambda: tables.add_counts(counts, batch_id),
                lambda: tables.add_users(users, batch_id),
            )

    events = open_stream(run, STREAM_NAME, data_dir, "usage_events", deliveries)
    process_available_batches(
        run,
        STREAM_NAME,
        build_count_updates(events, timedelta(hours=memory_hours)),
        process_batch,
        output_mode="update",
    )
    return tables


def stream_usage_report(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    deliveries: str | None = None,
    memory_hours: float = 24,
) -> DataFrame:
    """Update each check's counts, users and weekly averages, and return the same result as ``usage_report``.

    ``deliveries`` is a folder of incoming Parquet files. If omitted, the stored raw table is replayed. State that
    arrived more than twice ``memory_hours`` ago is evicted, which does not affect the results.
    """
    run = run or Run.trial(spark)
    tables = update_usage_tables(run, data_dir, deliveries, memory_hours)
    checks = usage.checks_between(start_of_day(HISTORY_START), run.now)
    return usage.compare_to_weekly_average(
        tables.baselines.read(), tables.users.read(), checks
    )
