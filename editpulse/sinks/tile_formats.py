"""Binary encoding of Mapbox Vector Tiles in a PMTiles 3 archive.

Each tile is one gzip stream made of independently encoded and compressed chunks. The framing is
derived from chunk sizes and checksums, so no complete tile or archive is held in memory.
"""

import gzip
import json
import struct
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Tile width in tile-local coordinates.
EXTENT = 4096

# Protocol buffer field keys for the tile, layer, feature and value messages.
_LAYER_FIELD_KEY = 0x1A
_NAME = 0x0A
_FEATURE = 0x12
_KEY = 0x1A
_VALUE = 0x22
_EXTENT = 0x28
_VERSION = 0x78
_TAGS, _TYPE, _GEOMETRY = 0x12, 0x18, 0x22
_SIGNED = 0x30

# Geometry types, and drawing commands with their repeat counts.
_POINT, _POLYGON = 1, 3
_MOVE_ONCE, _LINE_THRICE, _CLOSE = 9, 26, 15

# Archive flags: clustered by tile id, gzip for the directory and for tiles, and vector tile type.
_FLAGS = (1, 2, 2, 1)
_HEADER_BYTES = 127
_FIRST_REQUEST_BYTES = 16_384

# Sentinel for matrix entries that are skipped during encoding.
_PADDING = -1

_GZIP_HEADER = b"\x1f\x8b\x08\0\0\0\0\0\0\xff"
# The last two bytes of a sync flush marker (00 00 ff ff), and the empty block that ends a stream.
_FLUSH_END, _LAST_BLOCK = b"\xff\xff", b"\x03\0"
# CRC-32 polynomials are bit-reflected: the lowest power is in the highest bit.
_CRC_POLYNOMIAL, _CRC_ONE = 0xEDB88320, 1 << 31


def _zigzag_encode(values: np.ndarray) -> np.ndarray:
    return (values << 1) ^ (values >> 63)


def _varint_sizes(values: np.ndarray) -> np.ndarray:
    """Return the varint size of each value in bytes, or zero for padding."""
    return np.searchsorted(
        [0, *(128**power for power in range(1, 9))], values, side="right"
    )


def _stack_columns(*columns) -> np.ndarray:
    """Stack columns, matrices and scalars into one matrix, repeating scalars in every row."""
    num_rows = next((len(column) for column in columns if np.ndim(column)), 1)
    return np.column_stack([c if np.ndim(c) else np.full(num_rows, c) for c in columns])


def _encode_varints(*columns) -> bytes:
    """Stack the columns and encode their values as varints in row-major order."""
    values = _stack_columns(*columns).ravel()
    values = values[values != _PADDING]
    sizes = _varint_sizes(values)
    buffer = np.empty(sizes.sum(), np.uint8)
    offsets = np.cumsum(sizes) - sizes
    while len(values):
        has_more = values > 127
        buffer[offsets] = values & 127 | has_more * 128
        values = values[has_more] >> 7
        offsets = offsets[has_more] + 1
    return buffer.tobytes()


def _encode_packed_fields(key: int, values: np.ndarray) -> np.ndarray:
    """Prefix each row with its field key and byte length to form a length-delimited field."""
    return _stack_columns(key, _varint_sizes(values).sum(axis=1), values)


def _encode_field(key: int, content: bytes) -> bytes:
    return _encode_varints(key, len(content)) + content


def _drawing(boxes: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the geometry type and drawing commands for (left, top, width, height) rows."""
    left, top, width, height = _zigzag_encode(boxes).T
    if not width.any():
        return _POINT, _stack_columns(_MOVE_ONCE, left, top)
    deltas = (width, 0, 0, height, _zigzag_encode(-boxes[:, 2]), 0)
    return _POLYGON, _stack_columns(
        _MOVE_ONCE, left, top, _LINE_THRICE, *deltas, _CLOSE
    )


def _features(values: np.ma.MaskedArray, boxes: np.ndarray, value_offset: int) -> bytes:
    """Encode one feature per row of ``values`` and ``boxes``, followed by their value table."""
    value_table = np.unique(values.compressed())
    value_indices = value_offset + np.searchsorted(value_table, values.data)
    pairs = np.broadcast_arrays(np.arange(values.shape[1]), value_indices)
    tags = np.where(values.mask[..., None], _PADDING, np.stack(pairs, axis=-1)).reshape(
        len(values), -1
    )
    geometry_type, commands = _drawing(boxes)
    features = _stack_columns(
        _encode_packed_fields(_TAGS, tags),
        _TYPE,
        geometry_type,
        _encode_packed_fields(_GEOMETRY, commands),
    )
    value_fields = _stack_columns(_SIGNED, _zigzag_encode(value_table))
    return _encode_varints(_encode_packed_fields(_FEATURE, features)) + _encode_varints(
        _encode_packed_fields(_VALUE, value_fields)
    )


def _deflate(content: bytes) -> bytes:
    """Compress to non-final, sync-flushed DEFLATE blocks. The caller must append ``_FLUSH_END``."""
    stream = zlib.compressobj(level=5, wbits=-zlib.MAX_WBITS)
    return (stream.compress(content) + stream.flush(zlib.Z_SYNC_FLUSH)).removesuffix(
        _FLUSH_END
    )


def _crc_product(crc: int, shift: int) -> int:
    """Return a CRC's contribution to a combined CRC, given the ``shift`` of the following bytes."""
    product = 0
    for bit in reversed(range(32)):
        product ^= shift * (crc >> bit & 1)
        shift = shift >> 1 ^ _CRC_POLYNOMIAL * (shift & 1)
    return product


def _compress(content: bytes) -> bytes:
    return gzip.compress(content, compresslevel=5, mtime=0)


def tile_id(z: int, x: int, y: int) -> int:
    """Return the PMTiles tile id, which orders tiles by zoom and then along a Hilbert curve."""
    index = (4**z - 1) // 3
    for bit in reversed(range(z)):
        x_bit, y_bit = x >> bit & 1, y >> bit & 1
        index += (3 * x_bit ^ y_bit) << 2 * bit
        if not y_bit:
            x, y = (~y, ~x) if x_bit else (y, x)
    return index


def encode_piece(names: Sequence[str], features: pa.Table, value_offset: int) -> dict:
    """Encode a tile chunk as compressed ``content`` and metadata for :func:`encode_archive_framing`.

    Each row has the integer properties ``names``, a tile-local box and a ``copies`` count.
    Points have zero size. ``value_offset`` counts the value table entries in earlier chunks.
    """
    sort_columns = (*names, "left", "top", "width", "height")
    features = features.sort_by([(name, "ascending") for name in sort_columns])
    features = features.take(
        np.repeat(np.arange(len(features)), features["copies"].to_numpy())
    )

    def to_matrix(*columns: str) -> np.ndarray:
        return np.column_stack(
            [features[name].cast(pa.int64()).fill_null(0) for name in columns]
        )

    null_mask = np.column_stack([features[name].is_null() for name in names])
    values = np.ma.array(to_matrix(*names), mask=null_mask, shrink=False)
    uncompressed = _features(
        values, to_matrix("left", "top", "width", "height"), value_offset
    )
    content = _FLUSH_END + _deflate(uncompressed)
    zeros = bytes(len(uncompressed))
    return {
        "features": len(features),
        "plain_bytes": len(uncompressed),
        "crc": zlib.crc32(uncompressed),
        "shift": zlib.crc32(zeros, _CRC_ONE) ^ zlib.crc32(zeros),
        "bytes": len(content),
        "content": content,
    }


def _encode_tile_framing(
    layer: str, names: Sequence[str], chunks: Sequence[dict]
) -> tuple[bytes, bytes]:
    """Return the prefix and suffix that wrap a tile's chunks as one layer in one gzip stream."""
    keys = b"".join(_encode_field(_KEY, name.encode()) for name in names)
    fields = (
        _encode_varints(_VERSION, 2, _EXTENT, EXTENT)
        + _encode_field(_NAME, layer.encode())
        + keys
    )
    size = sum(chunk["plain_bytes"] for chunk in chunks)
    layer_header = _encode_varints(_LAYER_FIELD_KEY, len(fields) + size) + fields
    crc = zlib.crc32(layer_header)
    for chunk in chunks:
        crc = _crc_product(crc, chunk["shift"]) ^ chunk["crc"]
    trailer = struct.pack("<2I", crc, (len(layer_header) + size) % 2**32)
    return _GZIP_HEADER + _deflate(layer_header), _FLUSH_END + _LAST_BLOCK + trailer


def _encode_directory(ids: list[int], sizes: list[int]) -> bytes:
    """Encode id deltas, run lengths, sizes and offsets (0 means right after the previous tile)."""
    run_lengths = [1] * len(ids)
    offsets = [1] + [0] * (len(ids) - 1)
    directory = _compress(
        _encode_varints(
            [len(ids), *np.diff(ids, prepend=0), *run_lengths, *sizes, *offsets]
        )
    )
    if _HEADER_BYTES + len(directory) > _FIRST_REQUEST_BYTES:
        raise ValueError(
            f"{len(ids)} tiles are too many for an archive without leaf directories"
        )
    return directory


def encode_archive_framing(
    title: str,
    layer: str,
    names: Sequence[str],
    tiles: dict[int, list[dict]],
    zooms: Sequence[int],
    bounds: Sequence[float],
) -> list[bytes]:
    """Return the byte segments to write before each tile's chunks, in id order, and after the last.

    Like a chunk, each ends with a zero byte: from a sync flush, or the metadata size's high byte.
    """
    ids = sorted(tiles)
    min_zoom = min(zooms)
    max_zoom = max(zooms)
    west, south, east, north = (round(degrees * 10**7) for degrees in bounds)
    prefixes, suffixes = zip(
        *(_encode_tile_framing(layer, names, tiles[id_]) for id_ in ids)
    )
    sizes = [
        len(prefix) + sum(chunk["bytes"] for chunk in tiles[id_]) + len(suffix)
        for id_, prefix, suffix in zip(ids, prefixes, suffixes)
    ]
    fields = dict.fromkeys(names, "Number")
    layer_metadata = {
        "id": layer,
        "fields": fields,
        "minzoom": min_zoom,
        "maxzoom": max_zoom,
    }
    metadata = _compress(
        json.dumps({"name": title, "vector_layers": [layer_metadata]}).encode()
    )
    directory = _encode_directory(ids, sizes)
    data_bytes = sum(sizes)
    data_offset = _HEADER_BYTES + len(directory)
    header = [
        struct.pack("<7sB", b"PMTiles", 3),
        # Offset and length of the root directory, metadata, leaf directories and tile data.
        struct.pack("<2Q", _HEADER_BYTES, len(directory)),
        struct.pack("<2Q", data_offset + data_bytes, len(metadata)),
        struct.pack("<2Q", data_offset, 0),
        struct.pack("<2Q", data_offset, data_bytes),
        # The counts of addressed tiles, directory entries and tile contents are all equal.
        struct.pack("<3Q", len(ids), len(ids), len(ids)),
        struct.pack("<6B4i", *_FLAGS, min_zoom, max_zoom, west, south, east, north),
        # Initial map view: zoom, longitude and latitude.
        struct.pack("<B2i", min_zoom, (west + east) // 2, (south + north) // 2),
    ]
    preamble = b"".join([*header, directory])
    return [
        before + after
        for before, after in zip([preamble, *suffixes], [*prefixes, metadata])
    ]
