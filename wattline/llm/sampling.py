"""Bounded, deterministic sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 53


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest hash of `key`, or all rows if there are fewer.

    Prefiltering on the hash reduces the table to slightly more than `max_rows` rows, so the input
    to the final top-k does not grow with the number of partitions.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )
