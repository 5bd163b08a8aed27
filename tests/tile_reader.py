"""Minimal reader for PMTiles archives and vector tiles, implemented from their specifications."""

import gzip
import io
import json
import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate


def _read_varint(stream: io.BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)


def _decode_packed_varints(data: bytes) -> list[int]:
    stream, values = io.BytesIO(data), []
    while stream.tell() < len(data):
        values.append(_read_varint(stream))
    return values


def _decode_zigzag(value: int) -> int:
    return -(value + 1) // 2 if value % 2 else value // 2


def _parse_message(data: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values keyed by field number."""
    stream = io.BytesIO(data)
    fields = defaultdict(list)
    while stream.tell() < len(data):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        value = _read_varint(stream)
        assert wire_type in (0, 2)
        fields[field_number].append(stream.read(value) if wire_type == 2 else value)
    return fields


def _tile_id_to_zxy(tile_id: int) -> tuple[int, int, int]:
    """Decode a Hilbert curve tile ID into (z, x, y) coordinates."""
    z = x = y = 0
    while tile_id >= 4**z:
        tile_id -= 4**z
        z += 1
    for side in (2**level for level in range(z)):
        tile_id, quadrant = divmod(tile_id, 4)
        quadrant_coords = [
            (y, x),
            (x, y + side),
            (x + side, y + side),
            (2 * side - 1 - y, side - 1 - x),
        ]
        x, y = quadrant_coords[quadrant]
    return z, x, y


def read_archive(data: bytes) -> tuple[dict, dict[tuple[int, int, int], bytes]]:
    """Return the archive metadata and the decompressed tiles keyed by (z, x, y)."""
    magic, version, *sections = struct.unpack_from("<7sB8Q", data)
    assert (magic, version) == (b"PMTiles", 3)
    root_directory, metadata, _, tile_data = (
        data[pos : pos + n] for pos, n in zip(sections[::2], sections[1::2])
    )
    assert len(data) == 127 + sum(sections[1::2])

    count, *entries = _decode_packed_varints(gzip.decompress(root_directory))
    id_deltas, run_lengths, sizes, offsets = (
        entries[n * count : (n + 1) * count] for n in range(4)
    )
    assert set(run_lengths) == {1}
    tiles, end = {}, 0
    for tile_id, size, offset in zip(accumulate(id_deltas), sizes, offsets):
        start = offset - 1 if offset else end
        end = start + size
        tiles[_tile_id_to_zxy(tile_id)] = gzip.decompress(tile_data[start:end])
    return json.loads(gzip.decompress(metadata)), tiles


def read_features(tile: bytes) -> Iterator[tuple[str, dict, list[tuple[float, float]]]]:
    """Yield each feature's layer name, properties and vertices (normalized by the tile extent)."""
    for layer in map(_parse_message, _parse_message(tile)[3]):
        [name], [extent], [version] = layer[1], layer[5], layer[15]
        assert version == 2
        keys = [key.decode() for key in layer[3]]
        values = [_decode_zigzag(_parse_message(value)[6][0]) for value in layer[4]]
        for feature in map(_parse_message, layer[2]):
            tags, geometry = _decode_packed_varints(
                feature[2][0]
            ), _decode_packed_varints(feature[4][0])
            # A point is encoded as one MoveTo; a box as MoveTo, LineTo (count 3) and ClosePath.
            valid_commands = {(1, 9), (3, 9, 26, 15)}
            assert (
                *feature[3],
                geometry[0],
                *geometry[3:4],
                *geometry[10:],
            ) in valid_commands
            deltas = [
                _decode_zigzag(value) / extent
                for value in geometry[1:3] + geometry[4:10]
            ]
            properties = {
                keys[key]: values[value] for key, value in zip(tags[::2], tags[1::2])
            }
            vertices = list(zip(accumulate(deltas[::2]), accumulate(deltas[1::2])))
            yield name.decode(), properties, vertices
