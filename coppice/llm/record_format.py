"""Binary format of token record files. All numbers are little-endian.

``NAME.records`` is a sequence of frames and can be read sequentially without the index::

    uint64  payload length
    uint32  masked CRC-32 of the length bytes
    payload: int64 doc_id, uint8 doc_id presence flag, uint8 bytes per token id, then the token ids
    uint32  masked CRC-32 of the payload

``NAME.index`` has one ``INDEX_ENTRY`` per frame, which allows random access to records.
"""

import struct
import zlib

import numpy as np

# The frame's offset and size in bytes, and the number of token ids preceding it in the file.
INDEX_ENTRY = np.dtype([("offset", "<i8"), ("size", "<i8"), ("start", "<i8")])

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_FORMAT = "<q?B"
# The constant that LevelDB and TFRecord use to mask their checksums.
_CRC_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a file's contents do not match its checksums, index or manifest."""


def masked_checksum(data: bytes) -> bytes:
    """Return a rotated and offset CRC-32, which stays reliable for data with embedded checksums."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    payload = (
        struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def from_frame(frame: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a frame's length and checksums, and return its ``doc_id`` and token ids."""
    payload_offset = _LENGTH_BYTES + _CHECKSUM_BYTES
    length = frame[:_LENGTH_BYTES]
    payload = frame[payload_offset:-_CHECKSUM_BYTES]
    if frame[_LENGTH_BYTES:payload_offset] != masked_checksum(length):
        raise CorruptRecordError("the length of a record fails its checksum")
    if int.from_bytes(length, "little") != len(payload):
        raise CorruptRecordError("a record is not as long as it says")
    if frame[-_CHECKSUM_BYTES:] != masked_checksum(payload):
        raise CorruptRecordError("a record fails its checksum")
    doc_id, has_doc_id, bytes_per_id = struct.unpack_from(_HEADER_FORMAT, payload)
    token_ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_HEADER_FORMAT)
    )
    return doc_id if has_doc_id else None, token_ids
