"""Seeded, partition-independent pseudo-random draws.

A draw is the integer value of the first eight hex digits of
``md5('<seed>|<salt>|<key>')``. It depends only on the seed, a salt naming the
decision and the row's own key, so a bill or a sample is the same however the
data is partitioned, and any SQL engine with ``md5`` can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, salt: str, key: Column) -> Column:
    """Unsigned 32-bit integer drawn from ``seed``, ``salt`` and ``key``."""
    digest = F.md5(F.concat(F.lit(f"{seed}|{salt}|"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_draw(seed: int, salt: str, key: Column) -> Column:
    """A draw scaled into ``[0, 1)``."""
    return draw(seed, salt, key) / F.lit(4294967296.0)


def pair_key(order_id: Column | str, seller_id: Column | str) -> Column:
    """Text key of an (order, seller) pair, ``order|seller``."""
    o = F.col(order_id) if isinstance(order_id, str) else order_id
    s = F.col(seller_id) if isinstance(seller_id, str) else seller_id
    return F.concat(o, F.lit("|"), s)
