"""Structured Streaming jobs that incrementally update stored tables as files arrive.

No job sets a watermark, because changesets can arrive weeks late and must still be counted. Each
job stores its tables and Spark checkpoint under one ``output`` folder and resumes there on restart.
"""

from editpulse.streaming.changesets import (
    stream_changeset_totals,
    stream_country_activity,
    stream_hashtag_windows,
    stream_tile_day_rollup,
)
from editpulse.streaming.feed import stream_changeset_upsert, stream_daily_activity
from editpulse.streaming.sessions import stream_mapping_sessions
from editpulse.streaming.snapshots import (
    stream_contributor_milestones,
    stream_snapshot_series,
)

__all__ = [
    "stream_changeset_totals",
    "stream_changeset_upsert",
    "stream_contributor_milestones",
    "stream_country_activity",
    "stream_daily_activity",
    "stream_hashtag_windows",
    "stream_mapping_sessions",
    "stream_snapshot_series",
    "stream_tile_day_rollup",
]
