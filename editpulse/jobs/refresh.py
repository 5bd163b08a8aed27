"""End-to-end refresh, from raw tables to the published website files."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.jobs.dashboard import export_dashboard
from editpulse.jobs.inputs import (
    build_rollup,
    read_validated_raw_tables,
    read_countries,
)
from editpulse.jobs.map_tiles import ARCHIVE_FOLDER, WEB_MAP_LAYERS, export_archives
from editpulse.jobs.numbers_page import export_numbers_page
from editpulse.jobs.snapshots import get_next_ds, open_store
from editpulse.operators.frames import union_with_label
from editpulse.plans.edits import prepare_edits, with_position
from editpulse.session import run_concurrently
from editpulse.sinks.archives import OUTPUT_FILE_SUFFIXES, ArchiveLayout
from editpulse.sources.tables import require_columns
from editpulse.storage.location import Location, staging_folder
from editpulse.storage.releases import REPLACED_FOLDER, finalize_releases, release
from editpulse.storage.scratch import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

# Wide snapshot columns that no website export uses.
_EXCLUDED_COLUMNS = (
    "convex_hull",
    "sample_changeset_ids",
    "tools",
    "hashtags",
    "gender",
)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str | None = None,
    table: str | None = None,
    archives: bool = False,
    incremental: bool = False,
    inputs: tuple[str, ...] = (),
    area_zoom: int = ArchiveLayout.area_zoom,
    period: str = ArchiveLayout.period,
    parts: int = ArchiveLayout.parts,
) -> DataFrame:
    """Publish a snapshot of the raw tables and export the website's eleven data files from it.

    Files are staged, then renamed into the ``site`` folder (default: ``site`` under the output
    folder) once all are written. Set ``archives`` to include the web map's tile archives.
    Replaced layers are backed up in ``_replaced`` next to the site. To resume an interrupted run,
    rerun with the same output; a completed snapshot is not recomputed. If the history only grows
    by new files, set ``incremental`` to skip the files processed by previous runs.

    Returns the record count of each data file. Nothing is published if there are no changesets.
    """
    layout = ArchiveLayout(area_zoom, period, parts)
    require_columns(spark, data_dir, "countries")
    ds = get_next_ds(read_validated_raw_tables(spark, data_dir, inputs)[0])
    if not ds:
        return spark.createDataFrame([], "file string, ds string, records bigint")

    folder = resolve_output_folder(spark, output)
    site_folder = Location(spark, site) if site else folder / "site"
    backup_folder = site_folder.parent / REPLACED_FOLDER
    finalize_releases(site_folder, backup_folder)
    store = open_store(folder, table)
    if store.is_published(ds):
        logger.info(
            "Snapshot %s is there already; snapshot_publish would make it anew", ds
        )
    else:
        store.publish(
            build_rollup(spark, data_dir, folder if incremental else None, inputs), ds
        )
    store.register()

    # All exports share one column-pruned copy of the snapshot with the centroids already decoded.
    edits = prepare_edits(
        materialize(with_position(store.read(ds).drop(*_EXCLUDED_COLUMNS)))
    )
    countries = read_countries(spark, data_dir)
    report_date = date.fromisoformat(ds)
    with staging_folder(site_folder.parent) as staging:
        dashboard_exports, numbers_page_exports, *_ = run_concurrently(
            spark,
            partial(export_dashboard, edits, staging, WEB_MAP_LAYERS),
            partial(export_numbers_page, edits, countries, report_date, staging),
            *([partial(export_archives, edits, staging, layout)] if archives else []),
        )
        for export in dashboard_exports:
            (site_folder / export.name).replaceable()
        if archives:
            (site_folder / ARCHIVE_FOLDER).replaceable(OUTPUT_FILE_SUFFIXES)
            release(staging / ARCHIVE_FOLDER, site_folder, backup_folder)
        published = [
            export.move_into(site_folder, backup_folder)
            for export in dashboard_exports + numbers_page_exports
        ]
    logger.info("The files in %s now show snapshot %s", site_folder, ds)

    summary_columns = F.lit(ds).alias("ds"), F.count("*").alias("records")
    return union_with_label(
        {export.name: export.read().agg(*summary_columns) for export in published},
        "file",
    )
