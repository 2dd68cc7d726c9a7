"""Case folding used by staging.  Values are never trimmed: a padded value
stays padded so that the quality checks can see it."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_lower(c: Column) -> Column:
    return F.lower(c)


def fold_upper(c: Column) -> Column:
    return F.upper(c)
