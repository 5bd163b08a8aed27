"""Column expressions for parsing changeset and map element tags."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag(tags: Column, key: str) -> Column:
    """Return a tag's value, or null if the key is missing."""
    return F.try_element_at(tags, F.lit(key))


def parse_hashtags(tags: Column) -> Column:
    """Split the ``hashtags`` tag, preserving order, whitespace and empty strings."""
    return F.split(tag(tags, "hashtags"), ";")


def parse_editor_name(tags: Column) -> Column:
    """Extract the editor name from the ``created_by`` tag, without the version suffix."""
    return F.substring_index(tag(tags, "created_by"), " ", 1)


def normalize_hashtags(hashtags: Column) -> Column:
    """Trim, lowercase and deduplicate an array of hashtags, dropping empty strings."""
    normalized = F.transform(
        F.array_distinct(hashtags), lambda text: F.lower(F.trim(text))
    )
    return F.array_remove(F.array_distinct(normalized), "")


def histogram(values: Column) -> Column:
    """Return a map from each array element to its count, or an empty map for a null array.

    Sorts and run-length encodes the array, which takes O(n log n) rather than O(n^2).
    """

    def run_length_encode(sorted_arr: Column) -> Column:
        def is_run_end(i: Column) -> Column:
            return (i > 0) & ~F.get(sorted_arr, i - 1).eqNullSafe(F.get(sorted_arr, i))

        def build_count_map(ends: Column) -> Column:
            keys = F.transform(ends, lambda end: F.get(sorted_arr, end - 1))
            counts = F.transform(
                ends, lambda end, i: end - F.zeroifnull(F.get(ends, i - 1))
            )
            return F.map_from_arrays(keys, counts)

        return _let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_arr)), is_run_end),
            build_count_map,
        )

    return _let(F.sort_array(F.coalesce(values, F.array())), run_length_encode)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``body``; inside a lambda Spark would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]
