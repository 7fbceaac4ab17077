"""Deterministic sampling based only on row ids, so a retried task selects the same rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

MAX_CLASSES = 256


def assign_fold(doc_id: str | Column, num_folds: int) -> Column:
    """Return the CRC-32 of the id string modulo ``num_folds``, which other tools can reproduce."""
    id_string = (col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return crc32(id_string.cast("binary")) % num_folds


def uniform(salt: str, *columns: str) -> Column:
    """Hash the columns to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(salt), *columns), 11) / float(2**53)


def class_sizes(labelled: DataFrame, label_col: str) -> dict:
    """Count rows per non-null label, in label order. Raises if labels exceed ``MAX_CLASSES``."""
    sizes = labelled.filter(col(label_col).isNotNull()).groupBy(label_col).count()
    rows = sizes.orderBy(label_col).take(MAX_CLASSES + 1)
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    return dict(rows)


def stratified_sample(
    labelled: DataFrame, label_col: str, sizes: dict, per_class: int
) -> DataFrame:
    """Sample at most ``per_class`` documents for each label returned by ``class_sizes``.

    Each class is first downsampled to about twice that many, so no task receives a large class.
    """
    class_size = map_from_arrays(lit(list(sizes)), lit(list(sizes.values())))[
        col(label_col)
    ]
    random_key = uniform("class sample", "doc_id")
    rank = row_number().over(Window.partitionBy(label_col).orderBy(random_key, "text"))
    downsampled = labelled.select("doc_id", "text", label_col).filter(
        random_key * class_size < 2 * per_class
    )
    return downsampled.withColumn("place", rank).filter(col("place") <= per_class)
