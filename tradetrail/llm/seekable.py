"""Read and write token id files in the Zstandard seekable format.

    frame ... frame | document index | seek table

Frames are compressed independently and hold little-endian token ids. The index and seek table are
skippable frames, so any Zstandard tool decompresses the file to the raw ids. The seek table stores
each frame's compressed size, decompressed size and content checksum, so a reader can fetch and
verify only the frames it needs.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tradetrail.llm.arrays import lengths_to_bounds

# Magic numbers, binary layouts and checksum flag of the seekable format.
_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_FRAME_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_CHECKSUM_FLAG = 0x80

# The index is compressed and holds one byte for the token id width, then one record per document.
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<i8")])


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class Writer:
    """Appends documents to a stream, buffering only the index and seek table until ``finish``."""

    def __init__(self, stream: BinaryIO, id_bytes: int, frame_tokens: int):
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_tokens = frame_tokens
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self._frames, self._documents = [], []
        self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        fields = [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(bounds)]
        self._documents.append(np.rec.fromarrays(fields, _DOCUMENT_DTYPE).tobytes())
        self.n_tokens += len(token_ids)
        token_ids = token_ids.astype(f"<u{self._id_bytes}")
        for start in range(0, len(token_ids), self._frame_tokens):
            content = token_ids[start : start + self._frame_tokens].tobytes()
            self._add_frame(self._compress(content), content)

    def finish(self) -> None:
        index = self._compress(b"".join([bytes([self._id_bytes]), *self._documents]))
        self._add_frame(_pack_skippable_frame(_INDEX_MAGIC, index), b"")
        footer = _FOOTER.pack(len(self._frames), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        seek_table = np.array(self._frames, _FRAME_DTYPE).tobytes()
        self._stream.write(_pack_skippable_frame(_TABLE_MAGIC, seek_table + footer))

    def _add_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class Reader:
    """Random-access reader for a token file. Exposes its ``doc_ids`` and their token ``bounds``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._last_frame = (-1, np.empty(0))
        self._frames = self._seek_table()
        self._positions = lengths_to_bounds(self._frames["stored"])
        index = _decompress(
            self._stored(len(self._frames) - 1)[_SKIPPABLE_HEADER.size :]
        )
        self._id_type = np.dtype(f"<u{index[0]}")
        self._frame_bounds = (
            lengths_to_bounds(self._frames["size"][:-1]) // self._id_type.itemsize
        )

        documents = np.frombuffer(index, _DOCUMENT_DTYPE, offset=1)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
        )
        self.bounds = lengths_to_bounds(documents["n_tokens"])

    def read(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token ids of documents ``[start_doc, end_doc)``, reading only their frames."""
        start = self.bounds[start_doc]
        end = self.bounds[end_doc]
        low, high = (
            np.searchsorted(self._frame_bounds, [start, end - 1], side="right") - 1
        )
        token_ids = np.concatenate(
            [self._frame(frame_idx) for frame_idx in range(low, high + 1)]
        )
        return token_ids[
            start - self._frame_bounds[low] : end - self._frame_bounds[low]
        ]

    def _frame(self, frame_idx: int) -> np.ndarray:
        if self._last_frame[0] != frame_idx:
            content = _decompress(self._stored(frame_idx))
            _, size, checksum = self._frames[frame_idx]
            if (len(content), _checksum(content)) != (size, checksum):
                raise CorruptTokenFile(
                    f"Frame {frame_idx} does not match the seek table"
                )
            self._last_frame = (frame_idx, np.frombuffer(content, self._id_type))
        return self._last_frame[1]

    def _stored(self, frame_idx: int) -> bytes:
        return self._file.read_at(
            self._frames["stored"][frame_idx], self._positions[frame_idx]
        )

    def _seek_table(self) -> np.ndarray:
        end = self._file.size() - _FOOTER.size
        if end > 0:
            n_frames, flags, magic = _FOOTER.unpack(
                self._file.read_at(_FOOTER.size, end)
            )
            start = end - n_frames * _FRAME_DTYPE.itemsize
            if (flags, magic) == (_CHECKSUM_FLAG, _FOOTER_MAGIC) and 0 < start < end:
                frames = np.frombuffer(
                    self._file.read_at(end - start, start), _FRAME_DTYPE
                )
                if frames["stored"].sum() + _SKIPPABLE_HEADER.size == start:
                    return frames
        raise CorruptTokenFile("The file does not end in a valid seek table")


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _decompress(frame: bytes) -> bytes:
    try:
        return zstandard.decompress(frame)
    except zstandard.ZstdError as error:
        raise CorruptTokenFile(f"A frame cannot be read: {error}") from error
