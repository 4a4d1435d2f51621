"""Finding where the contents of two tables differ.

Rows are compared as a bag: order plays no part, repeats do. The tables are first
summed up in branches: rows of one side count plus one and those of the other minus
one, and so do their hashes. Branches whose sums are all zero are equal. Rows are
compared one by one only in the others, and only their years are read again. A branch
holds keys that are equal but for the day of the month: tables keep these together, so
most of a branch is summed up where it lies, and few rows share a branch with one that
differs. Equal tables cost one pass, others two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.joins import broadcast_if_small
from stationlake.session import written

# Differing branches that are shipped to every task; each is one number.
MAX_BRANCHES = 1_000_000


def _differing(sides: DataFrame) -> DataFrame:
    """The year and number of the branches whose rows differ."""
    signed = (F.col("side") * F.col("hash").cast("decimal(38,0)")).alias("signed")
    return (
        sides.select("year", "branch", "side", signed).groupBy("year", "branch")
        .agg(F.sum("side").alias("rows"), F.sum("signed").alias("hashes")).filter("rows != 0 OR hashes != 0").select("year", "branch")
    )


def differing_keys(left: DataFrame, right: DataFrame, columns: list[str], keys: list[str], year: str = "year") -> DataFrame:
    """(*keys, left_rows, right_rows, difference): keys for which the sides don't hold the same rows equally often.

    Both sides need `columns`, the keys among them, and `year`, which must follow
    from the keys. Two NULLs are equal. `difference` is 'repeats' when both sides
    hold the same distinct rows and 'values' otherwise.
    """
    names = [f"value{i}" for i in range(len(columns))]
    dates = {name for name, kind in left.select(*keys).dtypes if kind == "date"}

    def side(table: DataFrame, sign: int) -> DataFrame:
        rows = table.select(F.col(year).alias("year"), *[F.col(c).alias(n) for c, n in zip(columns, names)])
        branch = F.xxhash64(*[F.trunc(n, "month") if k in dates else n for k in keys for n in [names[columns.index(k)]]])
        return rows.select("*", F.lit(sign).alias("side"), F.xxhash64(*names).alias("hash"), branch.alias("branch"))

    # Stored, so that finding the years, the size check and the join don't sum up the tables again.
    differing = written(_differing(side(left, 1).union(side(right, -1))), "differing-branches")
    years = [r.year for r in differing.select("year").distinct().collect()]
    known = F.col("year").isin([y for y in years if y is not None])
    chosen = (known | F.col("year").isNull()) if None in years else known
    # Filtered before the union, so that only these years' partitions are read.
    sides = side(left, 1).filter(chosen).union(side(right, -1).filter(chosen))
    # The year follows from the branch.
    rows = sides.join(broadcast_if_small(differing.select("branch"), MAX_BRANCHES), "branch", "left_semi").groupBy(*names).agg(
        F.count_if(F.col("side") > 0).alias("left"), F.count_if(F.col("side") < 0).alias("right")
    )
    values = F.when(F.min(F.least("left", "right")) > 0, "repeats").otherwise("values")
    return (
        rows.groupBy(*[F.col(names[columns.index(k)]).alias(k) for k in keys])
        .agg(F.sum("left").alias("left_rows"), F.sum("right").alias("right_rows"), values.alias("difference"), F.max(F.abs(F.col("left") - F.col("right"))).alias("most"))
        .filter("most > 0").drop("most")
    )
