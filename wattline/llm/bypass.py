"""A fixed-size Bloom filter that lets non-matching rows bypass a join.

Updates and deletes affect a small fraction of a corpus, but joining them to it would shuffle every
text. The filter is a table of bitmaps, and each key sets a few bits in one of them (Putze, Sanders
and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). It is built and probed with
Spark expressions. A false positive only shuffles one extra row, since the downstream join is exact.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from wattline.llm.expressions import unique_column_name

# Each block is 4 KB, so the broadcast is 16 MB regardless of the number of keys.
N_BLOCKS = 4096

_BLOCK_BITS = 1 << 15
_BITS_PER_KEY = 2


def split_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, n_blocks: int = N_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    Each row appears in exactly one output, and each output scans `df`. Null is treated as a regular
    key. `keys_df` must have a single column and is read twice, so it should be materialized. The
    false positive rate is 2% at ten million keys. Above one key per two bits, the second scan costs
    more than the filter saves, so the filter is skipped and all rows go to the first output.
    """
    if 2 * keys_df.count() > n_blocks * _BLOCK_BITS:
        return df, df.limit(0)
    block_col = unique_column_name(df, "block")
    bitmap_col = unique_column_name(df, "bitmap")
    build_block, build_bits = _places(col("key"), n_blocks)
    # Give every block a bitmap so both outputs can use inner joins and share one broadcast.
    all_blocks = df.sparkSession.range(n_blocks).withColumn("bit", lit(None))
    # Repartition before aggregating so that each task does not shuffle its own copy of every bitmap.
    bitmaps = (
        keys_df.toDF("key")
        .select(build_block.alias(block_col), explode(array(*build_bits)).alias("bit"))
        .union(all_blocks)
        .repartition(block_col)
        .groupBy(block_col)
        .agg(bitmap_construct_agg("bit").alias(bitmap_col))
    )
    probe_block, probe_bits = _places(key, n_blocks)
    joined = df.withColumn(block_col, probe_block).join(broadcast(bitmaps), block_col)
    is_hit = reduce(operator.and_, (_is_bit_set(bitmap_col, bit) for bit in probe_bits))
    return joined.filter(is_hit).drop(block_col, bitmap_col), joined.filter(
        ~is_hit
    ).drop(block_col, bitmap_col)


def _places(key: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """Hash a key to a block index and its bit positions within that block."""
    seeded_sizes = enumerate([n_blocks, *[_BLOCK_BITS] * _BITS_PER_KEY])
    block, *bits = (
        pmod(xxhash64(lit(seed), key), lit(size)) for seed, size in seeded_sizes
    )
    return block, bits


def _is_bit_set(bitmap_col: str, bit: Column) -> Column:
    byte = substring(bitmap_col, shiftright(bit, 3).cast("int") + 1, lit(1))
    value = conv(F.hex(byte), 16, 10).cast("int")
    return getbit(value, (bit % 8).cast("int")) == 1
