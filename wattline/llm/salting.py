"""Key salting for joining a group's aggregate back to its rows when the join key is skewed.

Each row gets a `salt`, and the aggregation records each group's salts in a bitmask.
`explode_salts` then replicates the aggregate once per used salt, so a join on the key and the salt
splits a large group 64 ways while a single-row group needs only one copy. Both sides of the join
come directly from a shuffle, which lets adaptive query execution split skewed partitions further.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

N_SALTS = 64


def salt(*cols: Column | str) -> Column:
    """Return a `salt` column hashed from `cols`, so task retries assign the same salts."""
    return pmod(xxhash64(*cols), lit(N_SALTS)).cast("int").alias("salt")


def salt_bitmask() -> Column:
    """Return the `salts` aggregate, with a bit set for each non-null `salt` in the group."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(groups_df: DataFrame) -> DataFrame:
    """Replicate each row once per salt in its `salts` bitmask."""
    all_salts = sequence(lit(0), lit(N_SALTS - 1))
    used_salts = F.filter(
        all_salts, lambda salt_value: getbit("salts", salt_value) == 1
    )
    return groups_df.withColumn("salt", explode(used_salts)).drop("salts")
