"""Readers for exported files. Each takes the schema the data was written with."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editpulse.storage.location import Location

# RFC 4180 quoting with whitespace preserved. Null is an empty field, and an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null unless nullValue is set to something else, so use a Unicode noncharacter.
_SENTINEL_TEXT = "￿"


def read_csv(file: Location, schema: StructType) -> DataFrame:
    reader = file.spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(
        str(file), multiLine=True, nullValue=_SENTINEL_TEXT, mode="FAILFAST"
    )


def read_json_lines(path: Location, schema: StructType) -> DataFrame:
    """Read a file or folder of newline-delimited JSON, such as a GeoJSON sequence."""
    return path.spark.read.schema(schema).json(str(path), mode="FAILFAST")


def read_json_array(file: Location, schema: StructType) -> DataFrame:
    """Read an exported JSON array. It has one record per line, so it can be read in parallel."""
    line = F.col("value")
    record = F.when(
        ~line.endswith("[") & ~line.startswith("]"), F.ltrim(line, F.lit(","))
    )
    records_df = file.spark.read.text(str(file)).filter(record.isNotNull())
    return records_df.select(
        F.inline(F.array(F.from_json(record, schema, {"mode": "FAILFAST"})))
    )
