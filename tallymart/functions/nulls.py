"""Null checks that support predicate pushdown to the Parquet scan."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all of the given columns are non-null."""
    return reduce(and_, map(isnotnull, columns))
