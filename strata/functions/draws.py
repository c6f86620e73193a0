"""Hash-based pseudorandom values that are deterministic across executors and retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, shiftrightunsigned, size, xxhash64

_DOUBLE_BITS = 53


def uniform(seed: int | str, *keys: Column) -> Column:
    """Return a uniformly distributed double in the range ``[0, 1)``."""
    bits = shiftrightunsigned(xxhash64(lit(str(seed)), *keys), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def random_int(limit: Column | int, seed: int | str, *keys: Column) -> Column:
    """Return an integer in the range ``[0, limit)``."""
    return floor(uniform(seed, *keys) * limit)


def random_choice(choices: Column | Sequence, seed: int | str, *keys: Column) -> Column:
    """Pick an element from an array column or a list; repeating an element gives it more weight."""
    options = choices if isinstance(choices, Column) else lit(list(choices))
    return get(options, random_int(size(options), seed, *keys).cast("int"))
