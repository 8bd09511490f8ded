"""Product history on two time axes: when a version was valid, and between which loads the warehouse knew it so."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.silver import crm_prd_info
from strata.schemas import BRONZE, SILVER


def product_history_as_known(first_load: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The silver rows of products with the loads between which they were known, ``known_from`` and ``known_to``.

    ``first_load`` has raw product versions, and ``deliveries`` those that came later, with
    ``delivered_at``; what arrives at one time is one load. After each load silver is what the
    cleansing gives for all distinct rows so far. A new version only changes rows of its own
    source key, so a key's rows are cleansed anew for the loads that brought rows of it, and
    for no others. NULL in ``known_from`` means the first load, in ``known_to`` that the row is
    known to the end. A row known again after a break has one row for each run.
    """
    raw, known = BRONZE["crm_prd_info"].names, SILVER["crm_prd_info"].names
    rows = first_load.select(*raw, F.lit(None).cast("timestamp_ntz").alias("at")).unionByName(
        deliveries.select(*raw, F.col("delivered_at").alias("at"))
    )
    start = F.struct(F.col("at").isNotNull().alias("later"), F.col("at").alias("at"))  # the first load comes first
    arrived = rows.groupBy(*raw).agg(F.min(start).alias("arrived"))
    loads = arrived.select(F.col("prd_key").alias("key"), F.col("arrived").alias("load")).distinct()
    following = F.lead("load").over(Window.partitionBy("key").orderBy("load"))
    loads = loads.withColumn("until", following)
    # A key's rows as of one of its loads are told from those as of others by a number in front of the key.
    as_of = arrived.join(loads, F.expr("prd_key <=> key AND arrived <= load"))
    silver = crm_prd_info(as_of, group=["prd_key", "load"], keep=("load", "until"))
    # Loads without an end come last; two source keys may give equal rows, whose times then overlap.
    span = Window.partitionBy(*known).orderBy("load", F.col("until").isNull(), "until")
    before = span.rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.max(F.col("until").isNull()).over(before)
    broken = F.coalesce(~open_before & (F.max("until").over(before) < F.col("load")), F.lit(True))
    runs = silver.distinct().withColumn("broken", broken.cast("int")).withColumn("run", F.sum("broken").over(span.rowsBetween(Window.unboundedPreceding, 0)))
    end = F.when(~F.max(F.col("until").isNull()), F.max("until.at"))
    return runs.groupBy(*known, "run").agg(F.min("load").getField("at").alias("known_from"), end.alias("known_to")).drop("run")
