"""Block format for token files: integers of one to four bytes, with their lengths in separate control bytes.

Values are encoded with Stream VByte (Lemire, Kurz and Rupp, 2018). Block layout, all little-endian:

    header     magic bytes "SVB1", then the document, value and data byte counts (uint32)
    documents  per document: id (int64), id validity flag (uint8) and value count (uint32)
    control    two bits per value, least significant first: its byte length minus one
    data       the low-order bytes of each value
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4sIII"
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup table from a control byte to a mask of which of its four values' 16 bytes are stored.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None, None] >> _SHIFTS[:, None] & 3)
).reshape(256, 16)


def _stored_byte_indices(control: np.ndarray, n_values: int) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * n_values])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for max_value in (0xFF, 0xFFFF, 0xFFFFFF):
        extra_bytes[: len(values)] += values > max_value
    control = np.bitwise_or.reduce(
        [extra_bytes[slot::4] << shift for slot, shift in enumerate(_SHIFTS)]
    )
    return control, values.view(np.uint8)[_stored_byte_indices(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode the output of `encode`, using a lookup table on each control byte to position its data bytes."""
    padded = np.zeros(4 * n_values, np.uint8)
    padded[_stored_byte_indices(control, n_values)] = data
    return padded.view("<u4")


def write_block(stream: BinaryIO, documents: np.ndarray, values: np.ndarray) -> None:
    control, data = encode(values)
    stream.write(
        struct.pack(_HEADER_FORMAT, _MAGIC, len(documents), len(values), len(data))
    )
    for section in (documents, control, data):
        stream.write(section.tobytes())


def read_blocks(stream: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the documents and values of each block. Raise ValueError for an unrecognized or truncated block."""

    def read_section(dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(stream.read(dtype.itemsize * count), dtype, count)

    byte_dtype = np.dtype(np.uint8)
    while header := stream.read(struct.calcsize(_HEADER_FORMAT)):
        if len(header) < struct.calcsize(_HEADER_FORMAT) or not header.startswith(
            _MAGIC
        ):
            raise ValueError("This is not a block of a token file.")
        _, n_documents, n_values, n_bytes = struct.unpack(_HEADER_FORMAT, header)
        documents = read_section(DOCUMENT_DTYPE, n_documents)
        control = read_section(byte_dtype, -(-n_values // 4))
        yield documents, decode(control, read_section(byte_dtype, n_bytes), n_values)
