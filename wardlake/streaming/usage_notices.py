"""Issue usage alerts exactly once, and correct or withdraw them when late events change the counts.

Inactivity can only be detected after all available events are counted, so alerts are evaluated after the stream's last
batch. They are computed from the stored counts, only for days with new checks or changed counts, and reconciled with
previously issued notices. Notices and evaluation progress are committed atomically, so a restart issues no duplicates.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, when
from pyspark.sql.types import StructType

from wardlake.clock import HISTORY_START, start_of_day
from wardlake.operators.rows import get_latest_records
from wardlake.plans.monitoring import usage
from wardlake.plans.monitoring.usage import SLOTS_PER_DAY
from wardlake.run import Run
from wardlake.sinks.keyed import KeyedTable
from wardlake.sinks.tables import WriteMode, Table
from wardlake.streaming.usage_baselines import update_usage_tables

ALERT_KEY_COLUMNS = ["check_at", "alert", "tipo_evento"]
NOTICE_SCHEMA = "check_at timestamp_ntz, alert string, tipo_evento string, events bigint, notice string, issue int"


def get_active_alerts(notices: DataFrame) -> DataFrame:
    """Return the alerts that have been issued and not withdrawn, each with its latest event count."""
    return (
        get_latest_records(notices, ALERT_KEY_COLUMNS, ["issue"])
        .where(col("notice") != "withdrawn")
        .select(*ALERT_KEY_COLUMNS, "events")
    )


def reconcile_alerts(expected_alerts: DataFrame, active_alerts: DataFrame) -> DataFrame:
    """Diff expected against active alerts and return a ``raised``, ``corrected`` or ``withdrawn`` notice per change."""
    current_count = col("events")
    reported_count = col("told")
    notice_type = (
        when(reported_count.isNull(), "raised")
        .when(current_count.isNull(), "withdrawn")
        .otherwise("corrected")
    )
    joined = expected_alerts.join(
        active_alerts.withColumnRenamed("events", "told"), ALERT_KEY_COLUMNS, "full"
    )
    return joined.where(~current_count.eqNullSafe(reported_count)).select(
        *ALERT_KEY_COLUMNS, "events", notice_type.alias("notice")
    )


def _get_days_to_evaluate(
    checks: range,
    first_new_check: int,
    changed_shards: Collection[int],
    num_shards: int,
) -> list[int]:
    """Return the day indexes (as used for sharding) with a new check or one whose lookback covers a changed shard."""

    def needs_evaluation(check: int) -> bool:
        return check >= first_new_check or any(
            (check - lag) // SLOTS_PER_DAY % num_shards in changed_shards
            for lag in (1, 2)
        )

    return sorted(
        {check // SLOTS_PER_DAY for check in checks if needs_evaluation(check)}
    )


def _read_issued_notices(outbox: Table) -> DataFrame:
    return outbox.read(StructType.fromDDL(NOTICE_SCHEMA))


def issue_notices(
    run: Run, counts_table: KeyedTable, outbox: Table, development: bool = False
) -> None:
    """Append all alert changes up to the run's time to the outbox, under the next ``issue`` number."""
    version = outbox.history.start()
    shard_folders = counts_table.shard_folders()
    checks = usage.checks_between(start_of_day(HISTORY_START), run.now)
    first_new_check = version.notes.get("next_check", checks.start)
    evaluated_folders = version.notes.get("shards", {})
    checks = range(checks.start, max(checks.stop, first_new_check))
    changed_shards = {
        int(shard)
        for shard, folder in shard_folders.items()
        if evaluated_folders.get(shard) != folder
    }
    if not (
        days := _get_days_to_evaluate(
            checks, first_new_check, changed_shards, counts_table.shards
        )
    ):
        return
    day_filter = floor(usage.timestamp_to_slot(col("check_at")) / SLOTS_PER_DAY).isin(
        days
    )
    counts = counts_table.read(
        {(day - lag) % counts_table.shards for day in days for lag in (0, 1)}
    )
    expected_alerts = usage.build_check_alerts(counts, checks, development).where(
        day_filter
    )
    notices = reconcile_alerts(
        expected_alerts,
        get_active_alerts(_read_issued_notices(outbox).where(day_filter)),
    )
    draft = outbox.draft()
    draft.write(
        run.by_load_day(
            run.stamp(notices.withColumn("issue", lit(version.number + 1)))
        ),
        WriteMode.APPEND,
    )
    outbox.publish(
        draft, parts=(), notes={"next_check": checks.stop, "shards": shard_folders}
    )


def stream_usage_alerts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    deliveries: str | None = None,
    memory_hours: float = 24,
    development: bool = False,
) -> DataFrame:
    """Issue each usage alert once, correct or withdraw it after late events, and return the active alerts.

    Notices are written to ``reports/usage_notices``. This job shares its stream and options with
    ``stream_usage_report``. Both advance the same checkpoint, so they must not run concurrently.
    """
    run = run or Run.trial(spark)
    outbox = run.table("reports", "usage_notices")
    issue_notices(
        run,
        update_usage_tables(run, data_dir, deliveries, memory_hours).counts,
        outbox,
        development,
    )
    return get_active_alerts(_read_issued_notices(outbox))
