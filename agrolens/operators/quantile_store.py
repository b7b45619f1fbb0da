"""Long-term NDVI quantiles per farm that grow with each run, without old pixels being read again.

`{store}/run=...` holds one mergeable quantile sketch per farm that the run
brought pixels for. Those of all runs up to one, merged, cover all pixels seen
by then, so a run adds to the store without moving what it holds. A sketch is
no larger than its values, its size is limited, and its error stays the same
however often it was merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens.operators.sinks import path_exists

# Size parameter of the sketches: ranks are off by about 0.3 %.
SKETCH_SIZE = 1000
STORED = "city string, pixels bigint, sketch binary, run string"


def stored_sketches(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, store):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(store)


def extend_quantiles(values: DataFrame, store: str, run: str, value: str = "ndvi") -> None:
    """Add one run's `values` (city and `value`, not null) to the store.

    Farms without new values get no row. Runs count in the order of their
    names; repeating one replaces what it stored.
    """
    new = values.groupBy("city").agg(F.count("*").alias("pixels"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))
    new.write.mode("overwrite").parquet(f"{store}/run={run}")


def stored_quantiles(spark: SparkSession, store: str, quantiles: dict[str, float]) -> DataFrame:
    """city, run, pixels and the named quantiles after each run that brought the city new values."""
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()]
    upto = Window.partitionBy("city").orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = stored_sketches(spark, store).select("city", "run", F.sum("pixels").over(upto).alias("pixels"),
                                                F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(upto).alias("sketch"))
    return held.select("city", "run", "pixels", *found)
