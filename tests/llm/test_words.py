import pyarrow as pa
from pyspark.sql import functions as F

from plumbline.llm.words import BATCH_BYTES, BATCH_SETTING, limit_arrow_batch_size


def test_arrow_batches_respect_byte_limit(spark):
    spark.conf.unset(BATCH_SETTING)
    limit_arrow_batch_size(spark)
    texts_df = spark.range(0, 2_000, 1, 1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )

    def get_batch_sizes(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    total_rows, max_batch_bytes = (
        texts_df.mapInArrow(get_batch_sizes, "rows bigint, bytes bigint")
        .agg(F.sum("rows"), F.max("bytes"))
        .first()
    )
    assert total_rows == 2_000 and max_batch_bytes < 1.01 * BATCH_BYTES


def test_preserves_existing_session_batch_limit(spark, settings):
    settings(BATCH_SETTING, "1000000")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_SETTING) == "1000000"
