"""Base58 encoding and decoding of 32-byte keys, using Arrow UDFs since Spark has no built-in."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from poolscope.runtime import ship_with_udfs

ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
KEY_BYTES = 32

# 58^5 fits in 30 bits, so long division of 32-bit limbs fits in 64 bits; nine passes cover a key.
_DIGITS_PER_PASS = 5
_DIGITS = 9 * _DIGITS_PER_PASS

ship_with_udfs(__name__)


def decode_key(text: str | None) -> bytes | None:
    """Decode a base58 string to 32 bytes, or return None if it is not a valid key."""
    return _decode_batch(pa.array([text], pa.string()))[0].as_py()


def to_base58(key: Column) -> Column:
    """Encode a column of 32-byte keys as base58 strings."""
    return F.arrow_udf(_encode_batch, StringType())(key)


def from_base58(text: Column) -> Column:
    """Decode a column of base58 strings to bytes; invalid keys become null."""
    return F.arrow_udf(_decode_batch, BinaryType())(text)


def _decode_batch(texts: pa.Array) -> pa.Array:
    """Decode a batch using vectorized long multiplication over nine 32-bit limbs."""
    count = len(texts)
    if count == 0:
        return pa.array([], pa.binary())
    is_base58 = pc.match_substring_regex(
        texts, f"^[{ALPHABET}]{{1,{_DIGITS}}}$"
    ).fill_null(False)
    texts = pc.if_else(is_base58, texts, "")
    padded = (
        pc.ascii_lpad(texts, _DIGITS, ALPHABET[0]).cast(pa.binary(_DIGITS)).buffers()[1]
    )
    characters = np.frombuffer(padded, np.uint8, count * _DIGITS).reshape(
        count, _DIGITS
    )
    digits = np.searchsorted(np.frombuffer(ALPHABET.encode(), np.uint8), characters)

    limbs = np.zeros((KEY_BYTES // 4 + 1, count), np.int64)
    place_values = 58 ** np.arange(_DIGITS_PER_PASS)[::-1]
    for carry in (digits.reshape(count, -1, _DIGITS_PER_PASS) @ place_values).T:
        for limb in limbs[::-1]:
            carry, limb[:] = np.divmod(limb * 58**_DIGITS_PER_PASS + carry, 1 << 32)
    octets = np.ascontiguousarray(limbs[1:].T, ">u4").view(np.uint8)

    # A valid encoding has exactly one leading zero digit for each leading zero byte.
    zero_digits = _leading_zeros(digits) - (
        _DIGITS - pc.binary_length(texts).to_numpy()
    )
    is_valid_key = (limbs[0] == 0) & (zero_digits == _leading_zeros(octets))
    keys = pa.Array.from_buffers(
        pa.binary(KEY_BYTES), count, [None, pa.py_buffer(octets)]
    )
    return pc.if_else(is_valid_key, keys.cast(pa.binary()), None)


def _encode_batch(keys: pa.Array) -> pa.Array:
    """Encode each distinct key once by vectorized long division; pool and mint keys often repeat."""
    encoded = keys.dictionary_encode()
    count = len(encoded.dictionary)
    if count == 0:
        return pa.nulls(len(keys), pa.string())
    packed = encoded.dictionary.cast(pa.binary(KEY_BYTES)).buffers()[1]
    octets = np.frombuffer(packed, np.uint8, count * KEY_BYTES).reshape(
        count, KEY_BYTES
    )

    limbs = np.ascontiguousarray(octets.view(">u4").T, np.uint64)
    digits = np.empty((_DIGITS, count), np.uint8)
    for last_index in range(_DIGITS - 1, 0, -_DIGITS_PER_PASS):
        remainder = np.zeros(count, np.uint64)
        for limb in limbs:
            limb[:], remainder = np.divmod(
                (remainder << 32) | limb, 58**_DIGITS_PER_PASS
            )
        for index in range(last_index, last_index - _DIGITS_PER_PASS, -1):
            remainder, digits[index] = np.divmod(remainder, 58)
    digits = digits.T

    # Strip the padding, keeping one zero digit for each leading zero byte.
    pad_lengths = _leading_zeros(digits) - _leading_zeros(octets)
    trimmed_digits = digits[np.arange(_DIGITS) >= pad_lengths[:, None]]
    characters = np.frombuffer(ALPHABET.encode(), np.uint8)[trimmed_digits]
    offsets = np.concatenate([[0], np.cumsum(_DIGITS - pad_lengths)]).astype(np.int32)
    texts = pa.StringArray.from_buffers(
        count, pa.py_buffer(offsets), pa.py_buffer(characters)
    )
    return texts.take(encoded.indices)


def _leading_zeros(rows: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate(rows == 0, axis=1).sum(axis=1)
