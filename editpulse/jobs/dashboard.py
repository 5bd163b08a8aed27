"""Export jobs for the dashboard's timeline, chapter map and map layers."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse import defaults
from editpulse.functions import geojson
from editpulse.functions.numbers import total
from editpulse.jobs.inputs import read_edits
from editpulse.jobs.snapshots import ensure_extract
from editpulse.operators.frames import union_with_label
from editpulse.plans import layers, timeline
from editpulse.plans.edits import prepare_edits
from editpulse.session import run_concurrently
from editpulse.sinks.files import (
    Export,
    write_csv,
    write_feature_collection,
    write_feature_sequence,
)
from editpulse.storage.location import Location
from editpulse.storage.scratch import materialize, resolve_output_folder

LAYER_FOLDER = "aggregated_by_zoom"


@dataclass(frozen=True)
class Layer:
    """A map layer's file name, edits-to-shapes transform and feature properties."""

    file: str
    shapes: Callable[[DataFrame], DataFrame]
    properties: tuple[str, ...]

    def write(self, shapes: DataFrame, folder: Location) -> Export:
        features = geojson.to_features(shapes, self.properties)
        return write_feature_sequence(features, folder / LAYER_FOLDER / self.file)

    def export(self, rows: DataFrame, folder: Location) -> Export:
        return self.write(self.shapes(rows), folder)


def weekly_layer(zoom: int) -> Layer:
    build_shapes = partial(layers.weekly_points, zoom=zoom)
    return Layer(f"z{zoom}_weekly.geojsonseq", build_shapes, layers.SUMMARY_PROPERTIES)


def daily_layer(zoom: int) -> Layer:
    build_shapes = partial(layers.daily_points, zoom=zoom)
    return Layer(f"z{zoom}_daily.geojsonseq", build_shapes, layers.SUMMARY_PROPERTIES)


POINT_LAYER = Layer("z15_daily.geojsonseq", layers.edit_points, layers.EDIT_PROPERTIES)
BOX_LAYER = Layer(
    "z15_daily_bboxes.geojsonseq", layers.edit_boxes, layers.EDIT_PROPERTIES
)


def export_timeline(rows: DataFrame, folder: Location) -> Export:
    return write_csv(
        timeline.daily_activity(rows), folder / "daily_activity.csv", order=["day"]
    )


def export_chapter_map(
    rows: DataFrame, folder: Location, zoom: int = layers.CHAPTER_MAP_ZOOM
) -> Export:
    features = geojson.to_features(layers.chapter_activity(rows, zoom))
    return write_feature_collection(features, folder / "daily_chapter_activity.geojson")


def export_dashboard(
    rows: DataFrame, folder: Location, shown: Iterable[Layer]
) -> list[Export]:
    """Write the timeline, the chapter map and the map layers in ``shown`` concurrently."""
    exporters = [
        export_timeline,
        export_chapter_map,
        *(layer.export for layer in shown),
    ]
    return run_concurrently(
        folder.spark, *(partial(exporter, rows, folder) for exporter in exporters)
    )


def daily_activity(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    output: str | None = None,
) -> DataFrame:
    """Write the timeline of daily features, mappers and chapters with trailing averages as CSV."""
    return export_timeline(
        read_edits(spark, data_dir, ds), resolve_output_folder(spark, output)
    ).read()


def daily_chapter_activity(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    zoom: int = layers.CHAPTER_MAP_ZOOM,
    output: str | None = None,
) -> DataFrame:
    """Write the chapter activity map as GeoJSON, with one point per chapter, day and tile."""
    export = export_chapter_map(
        read_edits(spark, data_dir, ds), resolve_output_folder(spark, output), zoom
    )
    return geojson.from_features(export.read())


def workshop_chapter_export(
    spark: SparkSession,
    data_dir: str,
    ds: str = "latest",
    start: date = defaults.WORKSHOP_START,
    output: str | None = None,
) -> DataFrame:
    """Write a chapter map with mapper counts from ``start`` onwards, for use in workshops."""
    recent_edits = read_edits(spark, data_dir, ds).filter(F.col("edit_day") >= start)
    points = layers.chapter_activity(
        recent_edits, layers.CHAPTER_MAP_ZOOM, count_mappers=True
    )
    target = (
        resolve_output_folder(spark, output) / "daily_chapter_activity_workshop.geojson"
    )
    export = write_feature_collection(
        geojson.to_features(points.drop("quadkey")), target
    )
    return geojson.from_features(export.read())


def _write_summary_layer(layer: Layer, rows: DataFrame, folder: Location) -> DataFrame:
    """Write a layer and return its points, including the mapper and tile columns the file omits."""
    points = materialize(layer.shapes(rows))
    layer.write(points, folder)
    return points


def tile_weekly(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    zooms: tuple[int, ...] = (8, 10),
    output: str | None = None,
) -> DataFrame:
    """Write the low-zoom map layers, with one point per mapper, week and tile."""
    edits = read_edits(spark, data_dir, ds)
    folder = resolve_output_folder(spark, output)
    tasks = (
        partial(_write_summary_layer, weekly_layer(zoom), edits, folder)
        for zoom in zooms
    )
    return union_with_label(dict(zip(zooms, run_concurrently(spark, *tasks))), "zoom")


def tile_daily(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    zoom: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Write the mid-zoom map layer, with one point per mapper, day and tile."""
    edits = read_edits(spark, data_dir, ds)
    return _write_summary_layer(
        daily_layer(zoom), edits, resolve_output_folder(spark, output)
    )


def point_daily(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    output: str | None = None,
) -> DataFrame:
    """Write the high-zoom map layer that shows every edit as a point."""
    export = POINT_LAYER.export(
        read_edits(spark, data_dir, ds), resolve_output_folder(spark, output)
    )
    return geojson.from_features(export.read())


def bbox_daily(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    output: str | None = None,
) -> DataFrame:
    """Write the high-zoom map layer that shows every edit as its bounding box."""
    export = BOX_LAYER.export(
        read_edits(spark, data_dir, ds), resolve_output_folder(spark, output)
    )
    return geojson.from_features(export.read())


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    output: str | None = None,
) -> DataFrame:
    """Write the timeline, the chapter map and four map layers from a single snapshot extract.

    Reads each file back and returns its record count and feature total. Feature totals must match.
    """
    folder = resolve_output_folder(spark, output)
    edits = prepare_edits(ensure_extract(spark, data_dir, ds, folder))
    map_layers = (weekly_layer(8), weekly_layer(10), POINT_LAYER, BOX_LAYER)
    exports = export_dashboard(edits, folder, map_layers)
    return union_with_label(
        {export.name: _compute_feature_totals(export.read()) for export in exports},
        "file",
    )


def _compute_feature_totals(records: DataFrame) -> DataFrame:
    if "properties" in records.columns:
        records = records.select("properties.*")
    if "other" in records.columns:
        records = records.selectExpr(
            "0L + amenities + buildings + highways + other AS all_feats"
        )
    return records.agg(
        F.count("*").alias("records"), total("all_feats").alias("all_feats")
    )
