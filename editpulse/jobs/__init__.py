"""Batch jobs that read tables from a data directory, apply a query plan and write output files.

Every job is called as ``job(spark, data_dir, **options)`` and returns a DataFrame. Jobs that write
files take an ``output`` directory, which defaults to a new one in the shared scratch space.
"""

from editpulse.jobs.changesets import (
    changeset_filter_audit,
    changeset_totals,
    daily_rollup,
    enriched_changesets,
    mapper_tile_days,
    member_changesets,
    tile_day_hulls,
)
from editpulse.jobs.community import (
    campus_surroundings,
    chapter_engagement,
    member_share_by_country,
)
from editpulse.jobs.dashboard import (
    bbox_daily,
    daily_activity,
    daily_chapter_activity,
    dashboard_export,
    point_daily,
    tile_daily,
    tile_weekly,
    workshop_chapter_export,
)
from editpulse.jobs.geography import (
    approx_distance_quantiles,
    approx_mappers_by_tile,
    chapter_footprints,
    chapter_overlap_pairs,
    chapters_in_top_country,
    edit_hotspot_centres,
    edits_with_country,
    hexagon_activity,
    local_editing_by_chapter,
    mapathon_days,
    mapped_area_components,
    median_distance_by_continent,
    tile_pyramid,
)
from editpulse.jobs.history import (
    approx_frequent_tags,
    feature_survival,
    map_state_extract,
    mapper_influence_rank,
    member_tag_changes,
    nodes_per_country,
)
from editpulse.jobs.impact import (
    active_contributors,
    edit_concentration,
    edits_per_country,
    gender_totals,
    impact_report_export,
    monthly_gender,
    monthly_gender_wide,
    period_report,
    slice_summary,
    top_chapters,
    top_countries_by_new_features,
)
from editpulse.jobs.map_tiles import map_tile_build, vector_tile_archive
from editpulse.jobs.merges import rollup_incremental_merge, roster_upsert
from editpulse.jobs.models import (
    daily_mappers_forecast,
    mapper_segments,
    newcomer_return_model,
    predicted_reviews,
    unusual_changesets,
)
from editpulse.jobs.numbers_page import (
    chapters_index,
    monthly_activity,
    numbers_page_export,
    top_edited_countries,
)
from editpulse.jobs.refresh import full_refresh
from editpulse.jobs.snapshots import (
    hex_cell_index,
    overall_counts,
    snapshot_diff,
    snapshot_expiry,
    snapshot_extract,
    snapshot_first_load,
    snapshot_inventory,
    snapshot_publish,
    snapshot_quality_checks,
    snapshot_smoke_check,
)
from editpulse.jobs.trends import (
    approx_trailing_mappers,
    cohort_retention,
    continent_cumulative_features,
    continent_daily_users,
    hashtag_campaign_summary,
    hashtag_counts,
    monthly_rolling_participation,
    monthly_totals,
    row_hashtag_histograms,
    tool_share_by_month,
)

__all__ = [
    "active_contributors",
    "approx_distance_quantiles",
    "approx_frequent_tags",
    "approx_mappers_by_tile",
    "approx_trailing_mappers",
    "bbox_daily",
    "campus_surroundings",
    "changeset_filter_audit",
    "changeset_totals",
    "chapter_engagement",
    "chapter_footprints",
    "chapter_overlap_pairs",
    "chapters_in_top_country",
    "chapters_index",
    "cohort_retention",
    "continent_cumulative_features",
    "continent_daily_users",
    "daily_activity",
    "daily_chapter_activity",
    "daily_mappers_forecast",
    "daily_rollup",
    "dashboard_export",
    "edit_concentration",
    "edit_hotspot_centres",
    "edits_per_country",
    "edits_with_country",
    "enriched_changesets",
    "feature_survival",
    "full_refresh",
    "gender_totals",
    "hashtag_campaign_summary",
    "hashtag_counts",
    "hex_cell_index",
    "hexagon_activity",
    "impact_report_export",
    "local_editing_by_chapter",
    "map_state_extract",
    "map_tile_build",
    "mapathon_days",
    "mapped_area_components",
    "mapper_influence_rank",
    "mapper_segments",
    "mapper_tile_days",
    "median_distance_by_continent",
    "member_changesets",
    "member_share_by_country",
    "member_tag_changes",
    "monthly_activity",
    "monthly_gender",
    "monthly_gender_wide",
    "monthly_rolling_participation",
    "monthly_totals",
    "newcomer_return_model",
    "nodes_per_country",
    "numbers_page_export",
    "overall_counts",
    "period_report",
    "point_daily",
    "predicted_reviews",
    "rollup_incremental_merge",
    "roster_upsert",
    "row_hashtag_histograms",
    "slice_summary",
    "snapshot_diff",
    "snapshot_expiry",
    "snapshot_extract",
    "snapshot_first_load",
    "snapshot_inventory",
    "snapshot_publish",
    "snapshot_quality_checks",
    "snapshot_smoke_check",
    "tile_daily",
    "tile_day_hulls",
    "tile_pyramid",
    "tile_weekly",
    "tool_share_by_month",
    "top_chapters",
    "top_countries_by_new_features",
    "top_edited_countries",
    "unusual_changesets",
    "vector_tile_archive",
    "workshop_chapter_export",
]
