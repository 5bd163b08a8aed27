"""Writers for CSV, JSON and GeoJSON files.

Single-file outputs are staged next to their target and then atomically replace any existing
file. Map layers grow with the data, so they are written as folders of part files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editpulse.sources.files import (
    CSV_OPTIONS,
    read_csv,
    read_json_array,
    read_json_lines,
)
from editpulse.storage.location import Location, staging_folder
from editpulse.storage.releases import release, replacing

_KEEP_NULLS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class Export:
    """An exported file, with the schema and reader needed to load it."""

    location: Location
    schema: StructType
    reader: Callable[[Location, StructType], DataFrame]

    @property
    def name(self) -> str:
        return self.location.name

    def read(self) -> DataFrame:
        return self.reader(self.location, self.schema)

    def move_into(
        self, folder: Location, backup_folder: Location | None = None
    ) -> Export:
        """Move the file into ``folder`` using :func:`~editpulse.storage.releases.release`."""
        return replace(self, location=release(self.location, folder, backup_folder))


def write_csv(df: DataFrame, target: Location, order: Sequence[str]) -> Export:
    """Write one sorted CSV file with a header. Uses a single task, so only suits small results."""
    with staging_folder(target.parent) as staging:
        sorted_df = df.repartition(1).sortWithinPartitions(*order)
        sorted_df.write.options(**CSV_OPTIONS).csv(str(staging))
        staging.children("part-")[0].move_to(target)
    return Export(target, df.schema, read_csv)


def write_json_array(
    df: DataFrame, target: Location, before: str = "", after: str = ""
) -> Export:
    """Write the rows, in order, to one file as a JSON array between ``before`` and ``after``.

    Tasks serialise the records in parallel, each with a leading comma. The first comma is dropped
    when the part files are concatenated.
    """
    lines_df = df.select(F.concat(F.lit(","), F.to_json(F.struct("*"), _KEEP_NULLS)))
    with staging_folder(target.parent) as staging:
        lines_df.write.text(str(staging))
        parts = [part for part in staging.children("part-") if part.size()]
        parts.sort(key=lambda part: int(part.name.split("-")[1]))
        header, footer, merged = (staging / name for name in ("open", "close", "whole"))
        header.write_text(f"{before}[\n")
        footer.write_text(f"]{after}\n")
        sources = [(part, 0 if index else len(",")) for index, part in enumerate(parts)]
        merged.join_from([(header, 0), *sources, (footer, 0)])
        merged.move_to(target)
    return Export(target, df.schema, read_json_array)


def write_feature_collection(features_df: DataFrame, target: Location) -> Export:
    return write_json_array(
        features_df, target, '{"type":"FeatureCollection","features":', "}"
    )


def write_feature_sequence(features_df: DataFrame, target: Location) -> Export:
    """Write a folder of part files with one GeoJSON feature per line."""
    with replacing(target) as output_folder:
        features_df.write.options(**_KEEP_NULLS).json(str(output_folder))
    return Export(target, features_df.schema, read_json_lines)
