"""Texts reach Python in batches of bounded size.  All texts are made up for the test."""

from __future__ import annotations

import pyarrow as pa

from quarry.llm.text_batches import BATCH_BYTES, BATCH_SETTING, append_text_columns, bound_batches


def test_long_texts_come_in_small_batches(spark):
    docs = spark.range(0, 4000, 1, 1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 500) AS text")

    def bytes_of_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([texts.buffers()[2].size] * len(texts), pa.int64())]
    before = spark.conf.get(BATCH_SETTING, None)
    try:
        spark.conf.unset(BATCH_SETTING)
        bound_batches(spark)
        found = append_text_columns(docs, "text", "batch long", lambda: bytes_of_batch).selectExpr("count(*)", "max(batch)").first()
        spark.conf.set(BATCH_SETTING, "1000000")
        bound_batches(spark)
        assert spark.conf.get(BATCH_SETTING) == "1000000"
    finally:
        if before is None:
            spark.conf.unset(BATCH_SETTING)
        else:
            spark.conf.set(BATCH_SETTING, before)
    assert found[0] == 4000
    assert found[1] < 2 * BATCH_BYTES
