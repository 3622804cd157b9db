"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

Uses an alternating Feistel network with symbol-wise addition (Bellare, Ristenpart, Rogaway and Stegers,
SAC 2009). Each round shifts every other symbol by an offset derived with SHA-256 from the key and the remaining
symbols. Addition is modulo each symbol's radix, so the permutation is format-preserving.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
    xxhash64,
)

from airshed.llm.frames import let

ROUNDS = 10


def permute(
    values: Column, radices: Column, tweak: Column, secret: str, inverse: bool = False
) -> Column:
    """Apply the keyed permutation to the array `values`, or undo it if `inverse` is true.

    Each value must be less than its radix in `radices`. Each combination of `secret`, `tweak` and `radices`
    selects a separate permutation.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    key = lit(hashlib.sha256(secret.encode()).hexdigest())
    rounds = (
        sequence(lit(ROUNDS - 1), lit(0))
        if inverse
        else sequence(lit(0), lit(ROUNDS - 1))
    )

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_symbols(digest: Column) -> Column:
            def shift_symbol(value: Column, index: Column) -> Column:
                offset = pmod(xxhash64(digest, index), radices[index])
                shifted = pmod(
                    value - offset if inverse else value + offset, radices[index]
                )
                return when(is_active(index), shifted).otherwise(value)

            return transform(state, shift_symbol)

        inactive = F.filter(state, lambda _, index: ~is_active(index))
        hash_inputs = (
            tweak,
            radices.cast("array<string>"),
            round_number.cast("string"),
            inactive.cast("array<string>"),
        )
        return let(sha2(concat_ws("|", key, *hash_inputs, key), 256), shift_symbols)

    return aggregate(rounds, values.cast("array<bigint>"), apply_round)
