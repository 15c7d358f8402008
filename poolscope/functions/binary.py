"""Field types for fixed-width binary layouts, and the Spark SQL expressions that decode them.

Integers are little-endian. Values of up to 32 bits decode to ints and wider ones to exact decimal
strings. A layout has hundreds of expressions, so they are generated as SQL strings: the same tree
built from ``Column`` calls takes a second to plan.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

_U64_BYTES = 8


def reverse_bytes_sql(data: str) -> str:
    """Return SQL that reverses the bytes of ``data``; Latin-1 maps each byte to one character."""
    return f"encode(reverse(decode({data}, 'ISO-8859-1')), 'ISO-8859-1')"


def key_column(offset: int) -> str:
    """Return the name of the caller-provided column holding the base58 key at ``offset``."""
    return f"key_at_{offset}"


@dataclass(frozen=True)
class Cursor:
    """An offset into a ``size``-byte record (``data``) and its byte-reversed copy (``mirror``).

    Reversing the record once makes all its integers big-endian, as ``conv`` expects.
    ``steps`` are SQL terms added to the offset inside array lambdas.
    """

    data: str
    mirror: str
    size: int
    offset: int = 0
    steps: tuple[str, ...] = ()

    def __add__(self, count: int) -> "Cursor":
        return replace(self, offset=self.offset + count)

    def bytes(self, count: int) -> str:
        start = " + ".join([str(self.offset + 1), *self.steps])
        return f"substring({self.data}, {start}, {count})"

    def digits64(self) -> str:
        start = " - ".join([str(self.size - self.offset - _U64_BYTES + 1), *self.steps])
        return f"conv(hex(substring({self.mirror}, {start}, {_U64_BYTES})), 16, 10)"

    def decimal64(self) -> str:
        return f"CAST({self.digits64()} AS DECIMAL(20,0))"

    def filled_with(self, hex_byte: str, count: int) -> str:
        return f"{self.bytes(count)} = X'{hex_byte * count}'"


@dataclass(frozen=True)
class Scalar:
    """A scalar type: its size in bytes, its decoder, and the SQL value for all-zero bytes."""

    size: int
    read: Callable[[Cursor], str] | None
    zero: str | None = None

    def key_offsets(self, offset: int) -> Iterator[int]:
        if self is KEY:
            yield offset


@dataclass(frozen=True)
class FixedArray:
    """An array of ``count`` contiguous elements."""

    count: int
    element: "FieldType"

    @property
    def size(self) -> int:
        return self.count * self.element.size

    @property
    def zero(self) -> str:
        return f"array_repeat({self.element.zero}, {self.count})"

    def key_offsets(self, offset: int) -> Iterator[int]:
        for index in range(self.count):
            yield from self.element.key_offsets(offset + index * self.element.size)

    def read(self, at: Cursor) -> str:
        stride = self.element.size
        if list(self.element.key_offsets(0)):
            elements = (
                self.element.read(at + index * stride) for index in range(self.count)
            )
            return f"array({', '.join(elements)})"
        return self._each(at, self.element.read)

    def _each(self, at: Cursor, read: Callable[[Cursor], str]) -> str:
        # Each reference to a binary column copies all its bytes; a lambda variable avoids the copy.
        bytes_var = f"bytes{len(at.steps)}"
        index_var = f"i{len(at.steps)}"
        step = f"{index_var} * {self.element.size}"
        cursor = replace(
            at,
            data=f"{bytes_var}[0]",
            mirror=f"{bytes_var}[1]",
            steps=(*at.steps, step),
        )
        shared_buffers = f"array_repeat(array({at.data}, {at.mirror}), {self.count})"
        return (
            f"transform({shared_buffers}, ({bytes_var}, {index_var}) -> {read(cursor)})"
        )


class SparseArray(FixedArray):
    """An array of mostly all-zero elements, which get their zero value without being decoded.

    Only non-zero slots are byte-reversed, individually, rather than the whole account.
    """

    def read(self, at: Cursor) -> str:
        stride = self.element.size

        def read_nonzero_slot(slot: Cursor) -> str:
            buffers = (
                f"array({slot.bytes(stride)}, {reverse_bytes_sql(slot.bytes(stride))})"
            )
            return f"if({slot.filled_with('00', stride)}, NULL, {buffers})"

        value = self.element.read(Cursor("slot[0]", "slot[1]", stride))
        slots = self._each(replace(at, mirror="NULL"), read_nonzero_slot)
        return f"transform({slots}, slot -> if(slot IS NULL, {self.element.zero}, {value}))"


class Record:
    """A struct of named fields, stored in declaration order without padding."""

    def __init__(self, **fields: "FieldType"):
        self.size = 0
        self.fields: dict[str, FieldType] = {}
        self.offsets: dict[str, int] = {}
        for name, field in fields.items():
            if field.read:
                self.fields[name] = field
                self.offsets[name] = self.size
            self.size += field.size

    @property
    def zero(self) -> str:
        return self._struct(lambda name: self.fields[name].zero)

    def key_offsets(self, offset: int) -> Iterator[int]:
        for name, field in self.fields.items():
            yield from field.key_offsets(offset + self.offsets[name])

    def read_field(self, name: str, at: Cursor) -> str:
        return self.fields[name].read(at + self.offsets[name])

    def read(self, at: Cursor) -> str:
        return self._struct(lambda name: self.read_field(name, at))

    def _struct(self, field_sql: Callable[[str], str]) -> str:
        return f"struct({', '.join(f'{field_sql(name)} AS {name}' for name in self.fields)})"


type FieldType = Scalar | FixedArray | Record


def unread(size: int) -> Scalar:
    """Return a field of ``size`` bytes that is skipped during decoding."""
    return Scalar(size, None)


def _small_int_sql(at: Cursor, size: int) -> str:
    big_endian = ", ".join((at + offset).bytes(1) for offset in reversed(range(size)))
    return f"CAST(conv(hex(concat({big_endian})), 16, 10) AS BIGINT)"


def _wide_digits_sql(high: str, low: str) -> str:
    """Return SQL for ``high * 2^64 + low`` as a decimal string, where ``high >= 1``.

    The result can have 39 digits but Spark decimals hold 38, so the last is computed separately.
    """
    tens, ones = divmod(2**64, 10)
    remainder = f"({high} * {ones} + {low})"
    return f"concat({high} * {tens}BD + floor({remainder} * 0.1), {remainder} % 10)"


def _unsigned128_sql(at: Cursor) -> str:
    high = at + _U64_BYTES
    wide = _wide_digits_sql(high.decimal64(), at.decimal64())
    return f"if({high.filled_with('00', _U64_BYTES)}, {at.digits64()}, {wide})"


def _signed128_sql(at: Cursor) -> str:
    high = at + _U64_BYTES
    magnitude = _wide_digits_sql(
        f"({2**64 - 1}BD - {high.decimal64()})", f"({2**64}BD - {at.decimal64()})"
    )
    return f"""CASE WHEN hex({(at + 15).bytes(1)}) < '80' THEN {_unsigned128_sql(at)}
        WHEN {high.filled_with('FF', _U64_BYTES)} THEN CAST({at.decimal64()} - {2**64}BD AS STRING)
        ELSE concat('-', {magnitude}) END"""


KEY = Scalar(32, lambda at: key_column(at.offset))
BOOL = Scalar(1, lambda at: f"(NOT {at.filled_with('00', 1)})", "false")
ALWAYS_FALSE = Scalar(0, lambda at: "false", "false")
U8 = Scalar(1, lambda at: f"CAST({_small_int_sql(at, 1)} AS INT)", "0")
U16 = Scalar(2, lambda at: f"CAST({_small_int_sql(at, 2)} AS INT)", "0")
I32 = Scalar(
    4,
    lambda at: f"CAST(shiftright(shiftleft({_small_int_sql(at, 4)}, 32), 32) AS INT)",
    "0",
)
U64 = Scalar(8, Cursor.digits64, "'0'")
U128 = Scalar(16, _unsigned128_sql, "'0'")
I128 = Scalar(16, _signed128_sql, "'0'")
