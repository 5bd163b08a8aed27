"""Jobs that split the map layers into tiles for the web map."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse import defaults
from editpulse.functions import geojson
from editpulse.functions.numbers import sum_columns
from editpulse.jobs.dashboard import BOX_LAYER, POINT_LAYER, daily_layer, weekly_layer
from editpulse.jobs.inputs import read_edits
from editpulse.operators.frames import union_with_label
from editpulse.plans.layers import explode_to_tiles
from editpulse.session import run_concurrently
from editpulse.sinks.archives import OUTPUT_FILE_SUFFIXES, ArchiveLayout, write_archives
from editpulse.sinks.files import Export
from editpulse.storage.location import Location, staging_folder
from editpulse.storage.releases import release, replacing
from editpulse.storage.scratch import resolve_output_folder

# Web map layer name -> (layer, zoom levels at which it is displayed).
WEB_MAP = {
    "z8agg": (weekly_layer(8), range(2, 3)),
    "z10agg": (daily_layer(10), range(3, 6)),
    "z15agg": (POINT_LAYER, range(6, 7)),
    "z15agg_bbox": (BOX_LAYER, range(6, 7)),
}
WEB_MAP_LAYERS = [layer for layer, _ in WEB_MAP.values()]

ARCHIVE_FOLDER = "archives"

_TILE_KEY_COLUMNS = ("layer", "z", "x", "y")


def map_tile_build(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    output: str | None = None,
) -> DataFrame:
    """Write the web map's four layers, store their features by tile, and return per-tile totals.

    The ``tiles`` table is partitioned by layer and zoom, with each file sorted by tile.
    """
    edits = read_edits(spark, data_dir, ds)
    folder = resolve_output_folder(spark, output)
    tasks = (partial(layer.export, edits, folder) for layer in WEB_MAP_LAYERS)
    exports = run_concurrently(spark, *tasks)
    tiled_layers = {
        name: explode_to_tiles(geojson.from_features(export.read()), zooms)
        for (name, (_, zooms)), export in zip(WEB_MAP.items(), exports)
    }
    # Unlike a plain repartition, a rebalance splits a skewed tile across several tasks.
    features = (
        union_with_label(tiled_layers, "layer")
        .hint("rebalance", *_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS)
    )
    with replacing(folder / "tiles") as staging:
        features.write.parquet(
            str(staging), partitionBy=["layer", "z"], compression="zstd"
        )

    stored_features = spark.read.schema(features.schema).parquet(str(folder / "tiles"))
    return stored_features.groupBy(*_TILE_KEY_COLUMNS).agg(
        F.count("*").alias("features"), *sum_columns("all_feats")
    )


def export_archives(
    rows: DataFrame, staging: Location, layout: ArchiveLayout
) -> Export:
    """Write the archive folder under ``staging`` and return its manifest."""
    tiled_layers = {
        name: explode_to_tiles(layer.shapes(rows), zooms).withColumn(
            "is_box", F.lit(layer is BOX_LAYER)
        )
        for name, (layer, zooms) in WEB_MAP.items()
    }
    properties = {name: layer.properties for name, (layer, _) in WEB_MAP.items()}
    return write_archives(
        union_with_label(tiled_layers, "layer"),
        properties,
        staging / ARCHIVE_FOLDER,
        layout,
    )


def vector_tile_archive(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    output: str | None = None,
    area_zoom: int = ArchiveLayout.area_zoom,
    period: str = ArchiveLayout.period,
    parts: int = ArchiveLayout.parts,
) -> DataFrame:
    """Encode the four web map layers as vector tiles in PMTiles archives and return the manifest.

    Writes one archive per layer, area, period and part that has features. The entire ``archives``
    folder is replaced, so no stale archives remain from previous runs.
    """
    layout = ArchiveLayout(area_zoom, period, parts)
    folder = resolve_output_folder(spark, output)
    (folder / ARCHIVE_FOLDER).replaceable(OUTPUT_FILE_SUFFIXES)
    with staging_folder(folder) as staging:
        manifest = export_archives(read_edits(spark, data_dir, ds), staging, layout)
        published_folder = release(staging / ARCHIVE_FOLDER, folder)
    return replace(manifest, location=published_folder / manifest.name).read()
