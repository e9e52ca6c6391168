import pandas as pd
from pyspark.sql import functions as F

from shopfloor.llm.tables import written


def test_large_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    rows = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    found = [r["size"] for r in written(rows.mapInPandas(sizes, "size long"), "sizes").collect()]
    assert sum(found) == 40_000_000 and max(found) < 10_000_000
