"""Prefilter join inputs with a Bloom filter to avoid shuffling unmatched texts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64


def bloom_filter_by_id(
    df: DataFrame, ids_df: DataFrame, num_words: int = 2**18
) -> DataFrame:
    """Return all rows whose ``doc_id`` is in ``ids_df``, plus possible false positives.

    The ids must have the same type on both sides and are hashed into a broadcast bitmap of at
    most ``num_words`` longs. The false positive rate rises as the bitmap fills.
    """
    word_index = pmod(xxhash64("doc_id"), lit(num_words))
    bit_mask = expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(doc_id), 58)))")
    bitmap = ids_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == bitmap["word"]) & (bitmap["bits"].bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "semi")
