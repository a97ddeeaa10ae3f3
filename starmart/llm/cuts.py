"""Where to cut groups ordered by a key so that their weights reach an amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 16


def weighted_cuts(rows: DataFrame, amounts: DataFrame) -> DataFrame:
    """The key up to which each group's weights come nearest to its amount.

    ``rows`` has ``grp`` (string), ``key`` (double in [0, 1)) and ``weight``
    (long, not negative); ``amounts`` has ``grp`` and ``amount`` (double), a row
    per group. Returns ``grp`` and ``cut``: taking the rows with ``key <= cut``
    takes a total weight as near to the amount as whole keys allow. A cut of -1
    takes none and one of 1 takes all.

    A histogram over the key finds the bucket in which the amount is reached, so
    only that bucket's rows (about 1/65536 of the group) are put in order.
    """
    bucket = F.floor(F.col("key") * BUCKETS).cast("int")
    histogram = rows.groupBy("grp", bucket.alias("bucket")).agg(F.sum("weight").alias("weight"))
    running = Window.partitionBy("grp").orderBy("bucket")
    reached = (
        histogram.withColumn("upto", F.sum("weight").over(running))
        .join(amounts, "grp")
        .where(F.col("upto") >= F.col("amount"))
        .groupBy("grp", "amount")
        .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("weight")).alias("before"))).alias("at"))
        .select("grp", "amount", F.col("at.bucket").alias("bucket"), F.col("at.before").alias("before"))
    )
    inside = (
        rows.withColumn("bucket", bucket)
        .join(F.broadcast(reached), ["grp", "bucket"])
        .groupBy("grp", "amount", "before", "key")
        .agg(F.sum("weight").alias("weight"))
    )
    step = Window.partitionBy("grp").orderBy("key")
    options = inside.select(
        "grp",
        F.col("key").alias("cut"),
        F.abs(F.col("before") + F.sum("weight").over(step) - F.col("amount")).alias("miss"),
    ).unionByName(
        reached.select(
            "grp",
            F.when(F.col("bucket") == 0, F.lit(-1.0))
            .otherwise(F.col("bucket") / F.lit(float(BUCKETS)) - F.lit(2.0**-40))
            .alias("cut"),
            F.abs(F.col("before") - F.col("amount")).alias("miss"),
        )
    )
    nearest = options.groupBy("grp").agg(F.min(F.struct("miss", "cut")).alias("best"))
    return amounts.join(nearest, "grp", "left").select(
        "grp", F.coalesce(F.col("best.cut"), F.lit(1.0)).alias("cut")
    )
