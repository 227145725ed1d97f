"""Archive builders for creating synthetic landed files that tests can ingest or corrupt."""

import csv
import io
import struct
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

LANDED_AT = datetime(2026, 5, 1, 12)


def landed(files: Mapping[str, bytes]) -> list[dict]:
    """Build rows for the landed files table from a mapping of path to content."""
    return [
        {"file_path": path, "modified_at": LANDED_AT, "content": content}
        for path, content in files.items()
    ]


def build_zip(
    members: Mapping[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_csv(header: Sequence[str], records: Iterable[Sequence]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *records])
    return buffer.getvalue()


def build_shapefile(
    basename: str,
    fields: Sequence[str],
    records: Sequence[tuple[Sequence, Sequence[float] | None]],
) -> dict[str, bytes]:
    """Build polygon .shp, .shx and .dbf files from (attributes, bounding box or None) records."""
    field_width = 90
    shp = shx = struct.pack(">i", 9994).ljust(100, b"\0")
    for record_number, (_, bbox) in enumerate(records, 1):
        body = struct.pack("<i4dii", 5, *bbox, 0, 0) if bbox else struct.pack("<i", 0)
        shx += struct.pack(">ii", len(shp) // 2, len(body) // 2)
        shp += struct.pack(">ii", record_number, len(body) // 2) + body

    dbf_sizes = len(records), 33 + 32 * len(fields), 1 + field_width * len(fields)
    dbf = struct.pack("<B3xIHH20x", 3, *dbf_sizes)
    dbf += b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", field_width) for name in fields
    )
    dbf += b"\r"
    for values, _ in records:
        cells = (b"" if value is None else str(value).encode() for value in values)
        dbf += b" " + b"".join(cell.ljust(field_width) for cell in cells)
    return {f"{basename}.shp": shp, f"{basename}.shx": shx, f"{basename}.dbf": dbf}
