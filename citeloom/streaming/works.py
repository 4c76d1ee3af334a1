"""Streaming jobs that ingest and monitor the works feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.groups import first_row_per_group
from citeloom.plans.works.feed import (
    get_valid_records,
    latest_version_order,
    parse_works,
    get_rejected_lines,
)
from citeloom.sources.scratch import discard, materialize
from citeloom.sources.workspace import Workspace
from citeloom.streaming.batches import (
    FILES_PER_BATCH,
    BatchTable,
    process_available,
    read_table_stream,
)

CURRENT_COLUMNS = ("doi", "title", "is_retracted", "cited_by_count", "n_authors")
DAILY_METRICS = ("n_lines", "n_versions", "n_late")
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

_VERSION_KEY = ("work_id", "updated")


def upsert_works(
    spark: SparkSession,
    deliveries_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert incoming records into the current works table and quarantine malformed lines.

    The latest version is selected by its update date, so the result does not depend on arrival order.
    """
    workspace = Workspace(spark, None, out_dir)
    lines = read_table_stream(
        spark, deliveries_dir, "works_dump", files_per_batch
    ).select("line_no", "line")
    parsed = parse_works(lines, CURRENT_COLUMNS)
    rejected_table = BatchTable(
        spark, workspace.path("rejected_deliveries"), get_rejected_lines(parsed).schema
    )
    works_table = BatchTable(
        spark,
        workspace.path("current_works"),
        get_valid_records(parsed).schema,
        merge=lambda versions: first_row_per_group(
            versions, ["work_id"], latest_version_order()
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        workspace.side_by_side(
            lambda: rejected_table.write(get_rejected_lines(batch_df), batch_id),
            lambda: works_table.write(get_valid_records(batch_df), batch_id),
        )
        discard(batch_df)

    process_available(
        parsed, workspace.path("checkpoints/current_works"), process_batch
    )
    return works_table.read()


def _track_version_totals(lines: DataFrame) -> DataFrame:
    """Union incoming lines (flagged ``new``) with their versions' running totals, using one state row per version."""
    updated_at = F.col("updated_date").try_cast("timestamp_ntz")
    is_on_time = F.col("delivered_at") <= updated_at + F.expr(LATENESS_THRESHOLD)
    dated_records = get_valid_records(parse_works(lines, [])).filter(
        updated_at.isNotNull()
    )
    events = dated_records.select(
        "work_id", updated_at, F.lit(1), is_on_time.cast("int")
    ).toDF(*_VERSION_KEY, "n", "timely")
    totals = events.groupBy(*_VERSION_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n", "timely"))
    )
    return events.withColumn("new", F.lit(True)).unionByName(
        totals.withColumn("new", F.lit(False))
    )


def _compute_daily_deltas(batch_df: DataFrame) -> DataFrame:
    """Compute each version's change to the daily metrics for one micro-batch.

    A batch holds a version's first delivery (or first on-time delivery) if its new lines account for the entire
    corresponding running total.
    """

    def sum_new(name: str) -> Column:
        return F.sum(F.when(F.col("new"), F.col(name)))

    def is_first_seen(name: str) -> Column:
        return (
            (sum_new(name) > 0)
            & (sum_new(name) == F.sum(F.when(~F.col("new"), F.col(name))))
        ).cast("int")

    metrics = (
        sum_new("n"),
        is_first_seen("n"),
        is_first_seen("n") - is_first_seen("timely"),
    )
    deltas = batch_df.groupBy(*_VERSION_KEY).agg(
        *(metric.alias(name) for metric, name in zip(metrics, DAILY_METRICS))
    )
    return deltas.select(F.to_date("updated").alias("update_day"), *DAILY_METRICS)


def monitor_updates(
    spark: SparkSession,
    deliveries_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Count lines, distinct versions and versions delivered over 24 hours late, grouped by update date.

    A version counts as late until an on-time delivery of it is processed.
    """
    workspace = Workspace(spark, None, out_dir)
    metrics_table = BatchTable(
        spark,
        workspace.path("daily_updates"),
        "update_day date, n_lines bigint, n_versions bigint, n_late bigint",
        merge=lambda deltas: deltas.groupBy("update_day").agg(
            *(F.sum(name).alias(name) for name in DAILY_METRICS)
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics_table.write(_compute_daily_deltas(batch_df), batch_id)

    version_counts = _track_version_totals(
        read_table_stream(spark, deliveries_dir, "works_dump", files_per_batch)
    )
    process_available(
        version_counts,
        workspace.path("checkpoints/daily_updates"),
        process_batch,
        "update",
        state_partitions,
    )
    return metrics_table.read()
