import numpy as np
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tillhouse.llm.batches import SLICE_BYTES, with_text_metrics

TEXT_BYTES = 10_000


def long_texts(session):
    text = F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x").alias("text")
    return session.range(1000, numPartitions=1).select(text)


def test_text_bytes_per_python_batch_are_bounded(spark):
    def measure_batch(texts):
        return {
            "together": np.full(len(texts), pc.sum(pc.binary_length(texts)).as_py()),
            "sent": get_buffer_sizes(texts),
        }

    def get_buffer_sizes(texts):
        return np.full(len(texts), texts.buffers()[2].size)

    metrics = with_text_metrics(
        long_texts(spark.newSession()), measure_batch, "together bigint, sent bigint"
    )
    row_count, max_text_bytes, max_buffer_bytes = metrics.agg(
        F.count("*"), F.max("together"), F.max("sent")
    ).first()
    assert row_count == 1000
    assert max_text_bytes <= (1 << 20) + TEXT_BYTES
    assert max_buffer_bytes <= SLICE_BYTES + 2 * TEXT_BYTES


def test_preserves_configured_arrow_batch_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "12345678")
    with_text_metrics(
        long_texts(session), lambda texts: {"n": pc.binary_length(texts)}, "n int"
    )
    assert session.conf.get(config_key) == "12345678"
