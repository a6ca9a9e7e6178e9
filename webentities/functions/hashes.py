"""JVM-compatible 32-bit hash codes, commonly used as keys for strings and pairs.

The arithmetic uses unsigned 32-bit values stored in longs, so it never overflows in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    lit,
    shiftleft,
    shiftright,
    split,
    when,
)

from webentities.functions.evaluation import bind

_MASK = 0xFFFFFFFF

# MurmurHash3 (x86, 32-bit) constants and Scala's seed for tuple hashing.
_BLOCK_FACTORS = (0xCC9E2D51, 0x1B873593)
_STATE_INCREMENT = 0xE6546B64
_AVALANCHE_FACTORS = (0x85EBCA6B, 0xC2B2AE35)
_TUPLE_SEED = 0xCAFEBABE


def string_hash(text: Column) -> Column:
    """Compute Java's ``String.hashCode`` for a string column."""
    return _to_signed_int(_unsigned_string_hash(text))


def pair_hash(first: Column, second: Column) -> Column:
    """Compute Scala 2.11's ``Tuple2.hashCode`` for a pair of strings."""
    blocks = array(_unsigned_string_hash(first), _unsigned_string_hash(second))
    state = aggregate(blocks, lit(_TUPLE_SEED), _mix).bitwiseXOR(2)
    state = _multiply_uint32(_xor_shift(state, 16), _AVALANCHE_FACTORS[0])
    state = _multiply_uint32(_xor_shift(state, 13), _AVALANCHE_FACTORS[1])
    return _to_signed_int(_xor_shift(state, 16))


def _unsigned_string_hash(text: Column) -> Column:
    def update_hash(state: Column, character: Column) -> Column:
        code = F.ascii(character)
        # Code points above U+FFFF are hashed as a UTF-16 surrogate pair.
        high = 0xD800 + shiftright(code - 0x10000, 10)
        low = 0xDC00 + code.bitwiseAND(0x3FF)
        return (
            when(code < 0x10000, state * 31 + code)
            .otherwise((state * 31 + high) * 31 + low)
            .bitwiseAND(_MASK)
        )

    return aggregate(split(text, ""), lit(0).cast("long"), update_hash)


def _mix(state: Column, block: Column) -> Column:
    scrambled = _multiply_uint32(
        _rotate_left(_multiply_uint32(block, _BLOCK_FACTORS[0]), 15), _BLOCK_FACTORS[1]
    )
    return (
        _rotate_left(state.bitwiseXOR(scrambled), 13) * 5 + _STATE_INCREMENT
    ).bitwiseAND(_MASK)


def _multiply_uint32(value: Column, factor: int) -> Column:
    signed_factor = factor - 2**32 if factor >= 2**31 else factor
    return (value * signed_factor).bitwiseAND(_MASK)


def _rotate_left(value: Column, bits: int) -> Column:
    return bind(
        shiftleft(value, bits),
        lambda shifted: shifted.bitwiseAND(_MASK).bitwiseOR(shiftright(shifted, 32)),
    )


def _xor_shift(value: Column, bits: int) -> Column:
    return bind(value, lambda bound: bound.bitwiseXOR(shiftright(bound, bits)))


def _to_signed_int(value: Column) -> Column:
    return shiftright(shiftleft(value, 32), 32).cast("int")
