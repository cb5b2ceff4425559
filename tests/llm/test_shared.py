import pyarrow as pa
from pyspark.sql import functions as F

from eventide.llm.shared import saved


def test_saving_passes_few_texts_at_once(spark):
    @F.arrow_udf("int")
    def batch(values: pa.Array) -> pa.Array:
        return pa.array([len(values)] * len(values), pa.int32())

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    rows = saved(spark.range(0, 5000, 1, 1).select("id", batch("id").alias("n")))
    assert rows.agg(F.count("*"), F.max("n")).first() == (5000, 1000)
    assert spark.conf.get(name) == before
