"""Prefilter a large table to avoid a full shuffle when only a batch of its keys is needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1% for a batch of
# ten million keys and rises gradually for larger batches.
FILTER_WORDS = 2**21


def prefilter(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop most rows of `table` whose join key is not in `batch`, at scan time.

    The batch is recomputed to build a bounded-size Bloom filter, which is broadcast. There are no
    false negatives, and rows with the same key are either all kept or all dropped.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS))
    bit_positions = (
        f"int(shiftright(xxhash64(`{key}`), {shift}) & 63)" for shift in (40, 46, 52)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return table.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def find_duplicate_candidates(df: DataFrame, *columns: str) -> DataFrame:
    """Return all rows that are duplicated on the given columns, plus a few false positives.

    A row with a unique hash has no duplicate, so only hashes are shuffled. The input is read twice.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    return prefilter(hashed, duplicate_hashes, "_hash").drop("_hash")
