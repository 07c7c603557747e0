"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

This is an alternating Feistel network with digit-wise addition, based on Bellare, Rogaway and Spies,
"The FFX Mode of Operation for Format-Preserving Encryption" (2010), with keyed SHA-256 as the round
function. The two halves are the digits at even and odd positions. Each digit stays below its radix,
so every round is a permutation of exactly the valid values and no cycle walking is needed.
"""

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from seqledger.llm.corpus import let

_NUM_ROUNDS = 10


def derive_working_key(spark: SparkSession, key: str) -> Column:
    """Return the key's SHA-256 digest as a scalar subquery over a single-value table.

    A literal would be exposed in query plans and event logs, whereas table contents are not.
    Select the result as a separate column, since Spark does not allow subqueries inside lambdas.
    """
    if not key:
        raise ValueError("the key must not be empty")
    digest = hashlib.sha256(key.encode()).hexdigest()
    return spark.sql("VALUES (:digest)", {"digest": digest}).scalar()


class FeistelCipher:
    """Encrypts digit arrays with a working key, or decrypts them if ``inverse`` is set."""

    def __init__(self, key: Column, inverse: bool = False):
        self._key = key
        self._direction = -1 if inverse else 1

    def permute(self, digits: Column, radices: Column, domain: str) -> Column:
        """Encrypt or decrypt a digit array. The permutation depends on ``domain`` and ``radices``."""
        rounds = F.lit(list(range(_NUM_ROUNDS))[:: self._direction])
        return let(
            radices,
            lambda bases: F.aggregate(
                rounds,
                digits.cast("array<bigint>"),
                lambda state, round_index: self._shift_half(
                    state, round_index, bases, domain
                ),
            ),
        )

    def _shift_half(
        self, digits: Column, round_index: Column, radices: Column, domain: str
    ) -> Column:
        """Run one round: shift one half's digits by offsets derived from the key and other half."""

        def is_fixed(position: Column) -> Column:
            return (position + round_index) % 2 == 1

        def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
            hash_prefix = F.sha2(F.concat(seed, position.cast("string")), 256).substr(
                1, 12
            )
            offset = F.conv(hash_prefix, 16, 10).cast("long") * self._direction
            return F.when(is_fixed(position), digit).otherwise(
                F.pmod(digit + offset, radices[position])
            )

        fixed_half = F.filter(digits, lambda _, position: is_fixed(position))
        seed_inputs = [self._key, F.lit(domain), radices, round_index, fixed_half]
        return let(
            F.sha2(
                F.concat_ws("|", *(part.cast("string") for part in seed_inputs)), 256
            ),
            lambda seed: F.transform(
                digits, lambda digit, position: shift_digit(seed, digit, position)
            ),
        )
