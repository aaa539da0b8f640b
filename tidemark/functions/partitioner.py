"""The partition that Kafka producers choose for a key, so that Spark can place messages where future ones will go."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEED, _FACTOR = 0x9747B28C, 0x5BD1E995
_WORD = 0xFFFFFFFF  # the hash works on unsigned 32-bit numbers, held here in longs


def _times(number: Column) -> Column:
    return (number * F.lit(_FACTOR)).bitwiseAND(F.lit(_WORD))


def _folded(number: Column, bits: int) -> Column:
    return number.bitwiseXOR(F.shiftright(number, bits))


def _little_endian(hex_digits: Column) -> Column:
    """Up to four bytes in hexadecimal as a number, the first byte lowest."""
    turned = F.regexp_replace(F.rpad(hex_digits, 8, "0"), "(..)(..)(..)(..)", "$4$3$2$1")
    return F.conv(turned, 16, 10).cast("long")


def murmur2(text: Column) -> Column:
    """32-bit MurmurHash2 of a string's UTF-8 bytes, unsigned, with the seed of Kafka's partitioner."""
    data = F.encode(text, "UTF-8")
    digits, size = F.hex(data), F.octet_length(data)
    blocks = F.regexp_extract_all(digits, F.lit(".{8}"), F.lit(0))
    rest = F.substr(digits, F.size(blocks) * 8 + 1)
    return F.aggregate(
        blocks, F.lit(_SEED).bitwiseXOR(size.cast("long")),
        lambda h, block: _times(h).bitwiseXOR(_times(_folded(_times(_little_endian(block)), 24))),
        lambda h: _folded(_times(_folded(F.when(size % 4 == 0, h).otherwise(_times(h.bitwiseXOR(_little_endian(rest)))), 13)), 15))


def key_partition(key: Column, partitions: int) -> Column:
    """Partition of a keyed message among `partitions`; NULL for a NULL key."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
