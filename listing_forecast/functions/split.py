"""Stable train/test side of a vehicle from a hash of its id.

The bucket is the first 8 hexadecimal digits of the lower-case MD5 of ``salt || vehicle_id``
(UTF-8), read as an unsigned number, modulo 100. Every row of a vehicle lands on the same side,
whatever the row order, partitioning or repeats, so no vehicle is on both sides of an evaluation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_forecast.constants import SPLIT_SALT, TRAIN_PERCENT


def hash_bucket(key: Column, salt: str = SPLIT_SALT) -> Column:
    """Bucket 0..99 of a key."""
    digest = F.md5(F.concat(F.lit(salt), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def hash_side(key: Column, salt: str = SPLIT_SALT, train_percent: int = TRAIN_PERCENT) -> Column:
    """``'train'`` when the bucket is below ``train_percent``, else ``'test'``."""
    return F.when(hash_bucket(key, salt) < train_percent, F.lit("train")).otherwise(F.lit("test"))
