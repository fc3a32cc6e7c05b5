"""Tests for the Arrow batching of texts sent to Python workers."""

import pyarrow as pa

from windrow.llm import batches
from windrow.session import overriding


def test_slice_batches_does_not_split_or_drop_texts():
    texts = ["ab", "", "c" * 50, "de", "fg", ""]
    slices = [
        batch["text"].to_pylist()
        for batch in batches.slice_batches([pa.record_batch({"text": texts})], size=4)
    ]
    assert slices == [["ab", "", "c" * 50], ["de", "fg"], [""]]


def test_arrow_batch_size_is_capped_unless_overridden_in_session(spark):
    def get_max_batch_bytes(session):
        def measure_batches(record_batches):
            return (
                pa.record_batch({"size": [batch.nbytes]}) for batch in record_batches
            )

        texts_df = session.range(0, 2000, numPartitions=1).selectExpr(
            "repeat('x', 10000)"
        )
        return (
            batches.map_batches(texts_df, measure_batches, "size bigint")
            .groupBy()
            .max()
            .first()[0]
        )

    new_session = spark.newSession()
    assert get_max_batch_bytes(new_session) < 1.1 * batches.ARROW_BATCH_BYTES
    with overriding(new_session, {batches.ARROW_BATCH_BYTES_CONF: "64m"}):
        assert get_max_batch_bytes(new_session) > 20_000_000
