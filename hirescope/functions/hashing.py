"""Deterministic, partitioning-independent row assignment by hashed id.

A row's bucket depends only on its id and a seed, so splits and folds are the
same however the data is partitioned or ordered, and can be reproduced in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 42
TEST_PERCENT = 20
FOLDS = 5


def hash_unsigned(key: Column) -> Column:
    """First 8 hex digits of md5(key) read as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def is_test_row(id_col: Column, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> Column:
    """True for the hold-out share: hash of 'seed:id' mod 100 below the percent."""
    key = F.concat(F.lit(f"{seed}:"), id_col.cast("string"))
    return (hash_unsigned(key) % 100) < test_percent


def fold_of(id_col: Column, seed: int = SPLIT_SEED, folds: int = FOLDS) -> Column:
    """Cross-validation fold 0..folds-1 from the hash of 'fold:seed:id'."""
    key = F.concat(F.lit(f"fold:{seed}:"), id_col.cast("string"))
    return (hash_unsigned(key) % folds).cast("int")
