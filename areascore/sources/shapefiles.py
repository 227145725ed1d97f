"""Read attributes and bounding boxes from zipped shapefiles.

Both are stored at fixed offsets defined by the shapefile and dBASE specifications, so the full
geometry is never decoded.
"""

import struct
import zipfile
from collections.abc import Sequence
from typing import NamedTuple

from areascore.sources.archives import FileStatus, UnusableFileError, find_first_member

# Shapefile format: the .shp and .shx file header, the record header, and the shape types.
FILE_CODE = struct.pack(">i", 9994)
FILE_HEADER_BYTES = 100
RECORD_HEADER_BYTES = 8
NULL_SHAPE = 0
SHAPE_TYPES_WITH_BBOX = {3, 5, 8, 13, 15, 18, 23, 25, 28, 31}
# dBASE format: one block for the header and one per field descriptor, then a terminator byte.
DBF_BLOCK_BYTES = 32
DBF_END_OF_FIELDS = 0x0D


class Layer(NamedTuple):
    """A decoded shapefile. Records hold the requested attribute strings, then four bbox values."""

    member_name: str
    field_names: list[str]
    records: list[tuple]


def read_layer(archive: zipfile.ZipFile, attributes: Sequence[str]) -> Layer:
    """Decode the archive's first shapefile, pairing shapes and attribute records by position."""
    shp = find_first_member(
        archive, lambda name: name.lower().endswith(".shp"), "*.shp"
    )
    stem = shp.filename[: -len(".shp")]

    def find_sidecar(suffix: str) -> zipfile.ZipInfo:
        def is_sidecar(name: str) -> bool:
            return name.startswith(stem) and name[len(stem) :].lower() == suffix

        return find_first_member(archive, is_sidecar, stem + suffix)

    dbf = find_sidecar(".dbf")
    shx = find_sidecar(".shx")
    try:
        bboxes = _read_bounding_boxes(archive.read(shp), archive.read(shx))
        field_names, values = _read_dbf_attributes(
            archive.read(dbf), attributes, len(bboxes)
        )
    except (struct.error, IndexError, ValueError) as error:
        raise UnusableFileError(
            FileStatus.MISSING_COLUMN, f"cannot decode {stem}: {error}"
        ) from error
    return Layer(
        shp.filename, field_names, [(*row, *bbox) for row, bbox in zip(values, bboxes)]
    )


def _read_bounding_boxes(
    shp_data: bytes, shx_data: bytes
) -> list[tuple[float | None, ...]]:
    """Return (x min, y min, x max, y max) for each shape, with all None for a null shape."""
    for data in (shp_data, shx_data):
        if len(data) < FILE_HEADER_BYTES or not data.startswith(FILE_CODE):
            raise ValueError("no shapefile header")
    bboxes = []
    for offset_in_words, _length in struct.iter_unpack(
        ">II", shx_data[FILE_HEADER_BYTES:]
    ):
        start = 2 * offset_in_words + RECORD_HEADER_BYTES
        (shape_type,) = struct.unpack_from("<i", shp_data, start)
        if shape_type == NULL_SHAPE:
            bboxes.append((None,) * 4)
        elif shape_type in SHAPE_TYPES_WITH_BBOX:
            bboxes.append(struct.unpack_from("<4x4d", shp_data, start))
        else:
            raise ValueError(f"shape type {shape_type} has no box")
    return bboxes


def _read_dbf_attributes(
    dbf_data: bytes, wanted: Sequence[str], n_shapes: int
) -> tuple[list[str], list[list[str | None]]]:
    """Return all field names and each shape's ``wanted`` field values, with None for blanks."""
    n_records, header_bytes, record_bytes = struct.unpack_from("<4xIHH", dbf_data)
    if n_records < n_shapes or len(dbf_data) < header_bytes + n_shapes * record_bytes:
        raise ValueError("fewer attribute records than shapes")

    names, field_slices = [], []
    # A record's first byte is its deletion flag.
    field_start = 1
    for offset in range(DBF_BLOCK_BYTES, header_bytes, DBF_BLOCK_BYTES):
        if dbf_data[offset] == DBF_END_OF_FIELDS:
            break
        name, width = struct.unpack_from("<11s5xB", dbf_data, offset)
        names.append(name.partition(b"\0")[0].decode().strip(" "))
        field_slices.append(slice(field_start, field_start + width))
        field_start += width
    if missing := [name for name in wanted if name not in names]:
        raise UnusableFileError(
            FileStatus.MISSING_COLUMN, f"no attribute {', '.join(missing)}"
        )

    selected = [field_slices[names.index(name)] for name in wanted]
    record_offsets = (header_bytes + i * record_bytes for i in range(n_shapes))
    records = (dbf_data[start : start + record_bytes] for start in record_offsets)
    return names, [
        [_decode_field(record[field]) for field in selected] for record in records
    ]


def _decode_field(field: bytes) -> str | None:
    return field.rstrip(b"\0").strip(b" ").decode() or None
