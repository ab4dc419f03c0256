"""Join helpers with explicit size checks.

Spark's adaptive execution already turns a shuffle join into a broadcast
join at run time when one side turns out small, so most joins in the library
are plain equi-joins.  The helper here covers the one shape an equi-join
cannot express: giving every row of a table to each member of a small set
(the user list in each management user's bundle, the global customer sketch
for each management user).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest set replicated through an in-task array; beyond it a salted
# equi-join spreads the work instead.
MAX_REPLICATED_ROWS = 10_000
SALT_BUCKETS = 64


def fan_out(big: DataFrame, small: DataFrame, col: str,
            max_rows: int = MAX_REPLICATED_ROWS, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Each row of ``big`` once for every value of ``small[col]`` (added as ``col``).

    The size of ``small`` is checked first.  Up to ``max_rows`` values are
    gathered into one array by a scalar subquery and exploded next to each
    row, so ``big`` streams through without a shuffle.  A larger set is
    replicated over ``salt_buckets`` salts and joined on the salt, which
    spreads the output evenly over the cluster instead of building one huge
    broadcast.
    """
    values = small.select(col).distinct()
    n = values.limit(max_rows + 1).count()
    if n == 0:
        return big.withColumn(col, F.lit(None).cast("string")).limit(0)
    if n <= max_rows:
        arr = values.agg(F.sort_array(F.collect_list(col))).scalar()
        return big.withColumn(col, F.explode(arr))
    salted_small = values.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)))
    return salted_big.join(salted_small, "_salt").drop("_salt")
