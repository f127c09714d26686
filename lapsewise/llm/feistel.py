"""A keyed permutation of mixed-radix symbol sequences, as a column expression.

This is an alternating Feistel network: symbols at even indices are shifted by a keyed hash of those
at odd indices, then vice versa. Each shift can be inverted by subtraction, so the network is a
bijection on sequences with the given radices, regardless of the hash function.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    conv,
    get,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

_NUM_ROUNDS = 10


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def permute(
    symbols: Column, radices: Column, key: Column, tweak: Column, inverse: bool = False
) -> Column:
    """Encrypt an array of integers, each below its radix. Each tweak gives a different mapping."""
    context = concat_ws("|", sha2(key, 256), tweak, _join_with_commas(radices))

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_active(index: Column) -> Column:
            return index % 2 == round_index % 2

        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            digest = sha2(concat_ws("|", seed, index), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            shifted = pmod(
                symbol - shift if inverse else symbol + shift, get(radices, index)
            )
            return when(is_active(index), shifted.cast("int")).otherwise(symbol)

        fixed_half = F.filter(state, lambda _, index: ~is_active(index))
        return bind(
            sha2(
                concat_ws("|", context, round_index, _join_with_commas(fixed_half)), 256
            ),
            lambda seed: transform(
                state, lambda symbol, index: shift_symbol(seed, symbol, index)
            ),
        )

    rounds = sequence(lit(0), lit(_NUM_ROUNDS - 1))
    return aggregate(reverse(rounds) if inverse else rounds, symbols, apply_round)


def _join_with_commas(numbers: Column) -> Column:
    return array_join(numbers.cast("array<string>"), ",")
