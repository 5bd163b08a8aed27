"""Sessionisation of member changesets, with a maximum inactivity gap of one hour.

Spark's session windows require a watermark, which would drop late changesets. Instead, each batch
is merged with adjacent stored sessions, so a late changeset can still merge two existing sessions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.numbers import sum_columns
from editpulse.plans.changesets import filter_by_members
from editpulse.sources.tables import read_table, stream_table
from editpulse.storage.scratch import checkpoint, resolve_output_folder
from editpulse.storage.tables import KeyedTable
from editpulse.streaming.runner import run_foreach_batch

_SESSION_GAP = "INTERVAL 60 MINUTES"


def stream_mapping_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each member's mapping sessions, for reporting time spent mapping."""
    folder = resolve_output_folder(spark, output)
    changesets = stream_table(spark, data_dir, "changesets").selectExpr(
        "uid",
        "created_at AS session_start",
        "created_at AS session_end",
        "0L AS seconds",
        "1L AS changesets",
        "num_changes AS changes",
    )
    keys = ["uid", "session_start"]
    table = KeyedTable(
        folder / "sessions", changesets.schema, keys, sort_by="session_end"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Changesets in the same clock hour always share a session, so pre-aggregate to at most
        # 24 intervals per member per day.
        hourly = batch_df.groupBy(
            "uid", F.to_date("session_start"), F.hour("session_start")
        )
        intervals = hourly.agg(*_session_agg_exprs()).selectExpr(
            *changesets.columns, "false AS stored"
        )
        intervals = filter_by_members(
            intervals, read_table(spark, data_dir, "members"), ["session_start"]
        )
        if table.version >= 0:
            intervals = checkpoint(intervals)
            intervals = intervals.unionByName(
                _near(table.read(), intervals).selectExpr("*", "true AS stored")
            )
        table.upsert(
            _merge_sessions(intervals), batch_id, delete_when=F.col("absorbed")
        )

    run_foreach_batch(changesets, folder, write_batch, every)
    return table.read()


def _session_agg_exprs() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.expr("bigint(max(session_end) - min(session_start)) AS seconds"),
        *sum_columns("changesets", "changes"),
    ]


def _near(sessions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return sessions that may merge with a member's new intervals. The scan skips older ones."""
    bounds = intervals.groupBy("uid").agg(
        F.expr(f"min(session_start) - {_SESSION_GAP} AS earliest"),
        F.expr(f"max(session_end) + {_SESSION_GAP} AS latest"),
    )
    return (
        sessions.filter(F.col("session_end") >= bounds.agg(F.min("earliest")).scalar())
        .join(bounds, "uid")
        .filter("session_end >= earliest AND session_start <= latest")
        .select(*sessions.columns)
    )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge intervals into sessions.

    Stored sessions merged into one that starts earlier are also returned, flagged as ``absorbed``
    for deletion.
    """
    member_window = Window.partitionBy("uid").orderBy("session_start")
    preceding_window = member_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_cutoff = F.expr(f"max(session_end + {_SESSION_GAP})").over(preceding_window)
    merged_start = F.expr("max(if(session_start <= reach, NULL, session_start))").over(
        member_window
    )
    labelled = intervals.withColumn("reach", gap_cutoff).withColumn(
        "opened", merged_start
    )

    sessions = labelled.groupBy("uid", "opened").agg(
        *_session_agg_exprs(), F.lit(False).alias("absorbed")
    )
    superseded = labelled.filter("stored AND session_start > opened").drop(
        "reach", "stored"
    )
    return sessions.unionByName(superseded.withColumn("absorbed", F.lit(True)))
