"""Protobuf serialization with built-in SQL expressions, using the shortest valid proto3 encoding."""

VARINT = 0
LENGTH_DELIMITED = 2


def tag(number: int, wire_type: int) -> str:
    """Encode the single-byte tag for a field numbered 1 to 15."""
    if not 1 <= number <= 15:
        raise ValueError(f"field number {number} does not fit a one-byte tag")
    return f"X'{number << 3 | wire_type:02x}'"


def varint(value: str, bits: int = 64) -> str:
    """Encode an integer of at most ``bits`` bits as a little-endian base-128 varint; negatives need all 64 bits."""
    continuation_bytes = ", ".join(
        f"chr(shiftright({value}, {shift}) & 127 | 128)"
        for shift in range(0, bits - 7, 7)
    )
    count = f"int((length(bin({value})) - 1) DIV 7)"
    digits = f"concat(substr(concat({continuation_bytes}), 1, {count}), chr(shiftrightunsigned(bigint({value}), 7 * {count})))"
    return (
        f"IF({value} & -128 = 0, binary(chr({value})), encode({digits}, 'ISO-8859-1'))"
    )


def delimited(value: str) -> str:
    """Encode a string or binary value with a varint length prefix."""
    return f"concat({varint(f'octet_length({value})', bits=31)}, binary({value}))"


def short_delimited(value: str) -> str:
    """Like ``delimited``, but only for values under 128 bytes, whose length prefix is a single byte."""
    size = f"octet_length({value})"
    return f"concat(binary(IF({size} > 127, raise_error('{value} is too long'), chr({size}))), binary({value}))"


def number_field(number: int, value: str) -> str:
    """Encode an integer field with its tag, omitting the field if it is null or zero."""
    return f"IF({value} != 0, concat({tag(number, VARINT)}, {varint(value)}), X'')"


def text_field(number: int, value: str) -> str:
    """Encode a string field with its tag, omitting the field if it is null or empty."""
    return f"IF({value} != '', concat({tag(number, LENGTH_DELIMITED)}, {delimited(value)}), X'')"
