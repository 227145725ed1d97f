"""Token file I/O: one zstandard frame per document, in the published zstandard seekable format.

::

    frame ...          a document's token ids, as little-endian unsigned integers of 2 or 4 bytes
    skippable frame    the token id width (1 byte), then each frame's doc_id (8 bytes)
    skippable frame    the seek table: the compressed size, decompressed size and checksum of each
                       frame above; then the number of frames, a flag byte and a magic number

Any zstandard tool can decompress the file to raw token ids. The seek table lets a reader fetch and
decompress individual documents.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from areascore.llm.corpus import sizes_to_offsets

# Magic numbers and the checksum flag, as defined by the zstandard format specifications.
DOC_IDS_FRAME = 0x184D2A50
SEEK_TABLE_FRAME = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

HEADER, ENTRY, FOOTER = "<II", "<III", "<IBI"
HEADER_BYTES, ENTRY_BYTES, FOOTER_BYTES = map(struct.calcsize, (HEADER, ENTRY, FOOTER))


class DamagedFile(ValueError):
    """Raised when a token file is truncated or corrupt, such as on a frame checksum mismatch."""


def checksum(content: bytes) -> int:
    """Return the low 32 bits of the XXH64 hash of a frame's decompressed content."""
    return xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Appends compressed frames to a stream. :meth:`finish` adds the two trailing frames."""

    def __init__(self, stream: BinaryIO, id_bytes: int) -> None:
        self._stream = stream
        self._doc_ids = bytearray([id_bytes])
        self._entries = bytearray()

    def append(
        self, doc_id: int, frame: bytes, content_size: int, content_checksum: int
    ) -> None:
        self._stream.write(frame)
        self._doc_ids += doc_id.to_bytes(8, "little", signed=True)
        self._entries += struct.pack(ENTRY, len(frame), content_size, content_checksum)

    def finish(self) -> None:
        size = self._write_skippable(DOC_IDS_FRAME, self._doc_ids)
        self._entries += struct.pack(ENTRY, size, 0, checksum(b""))
        n_frames = len(self._entries) // ENTRY_BYTES
        footer = struct.pack(FOOTER, n_frames, HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._write_skippable(SEEK_TABLE_FRAME, self._entries + footer)

    def _write_skippable(self, magic: int, content: bytearray) -> int:
        return self._stream.write(struct.pack(HEADER, magic, len(content)) + content)


class SeekableReader:
    """Random-access reader for a token file. Opening it reads only the trailing frames.

    ``doc_ids`` holds each frame's document id, and ``starts`` holds its token offset.
    """

    def __init__(self, stream: BinaryIO, size: int) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = struct.unpack(
            FOOTER, self._read(size - FOOTER_BYTES, size)
        )
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC):
            raise DamagedFile("the file does not end with a seek table")
        table_start = size - FOOTER_BYTES - n_frames * ENTRY_BYTES
        entries = np.frombuffer(
            self._read(table_start, size - FOOTER_BYTES), "<u4"
        ).reshape(-1, 3)
        self._offsets = sizes_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        if self._offsets[-1] + HEADER_BYTES != table_start:
            raise DamagedFile("the seek table does not add up to the file's size")
        metadata = self._read(self._offsets[-2] + HEADER_BYTES, self._offsets[-1])
        self._id_type = np.dtype(f"<u{metadata[0]}")
        self.doc_ids = np.frombuffer(metadata[1:], "<i8")
        self.starts = sizes_to_offsets(entries[:-1, 1]) // self._id_type.itemsize

    def ids(self, frame: int) -> np.ndarray:
        """Read, decompress and verify one frame, and return its token ids."""
        try:
            content = self._decompressor.decompress(
                self._read(*self._offsets[frame : frame + 2])
            )
        except zstandard.ZstdError as error:
            raise DamagedFile(f"document {self.doc_ids[frame]}: {error}") from error
        if checksum(content) != self._checksums[frame]:
            raise DamagedFile(
                f"document {self.doc_ids[frame]} does not match its checksum"
            )
        return np.frombuffer(content, self._id_type)

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise DamagedFile("the file is cut short")
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))
