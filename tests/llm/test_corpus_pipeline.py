"""Steps of the corpus pipeline on small tables.

All texts here are made up for the tests.
"""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.conftest import scale_dir

EXTRA = ["score", "n_bytes", "kept", "n_words", "hit_items", "_text"]


@pytest.mark.parametrize("step", [stage for _, stage in corpus_pipeline.STAGES[:4]])
def test_steps_leave_columns_of_the_documents_alone(spark, step):
    rows = [(i, f"stone number {i} walks slowly over the river again", "en", *[f"{c} {i}" for c in EXTRA]) for i in range(5)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *EXTRA])
    assert sorted(map(tuple, step(spark, docs, scale_dir("sf0.001")).collect())) == rows


def test_cuts_take_parted_characters_and_no_others(spark):
    # The last bytes of these two letters are equal, so the repeated passage begins inside them.
    passage = " ".join(f"stone {i}" for i in range(40))
    docs = spark.createDataFrame([(1, "one \ufffd é" + passage), (2, "two ũ" + passage + "\ufffd")], "doc_id long, text string")
    cleaned = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert dict(map(tuple, cleaned.collect())) == {1: "one \ufffd ", 2: "two \ufffd"}


def test_whole_run_without_labels_and_on_an_empty_table(spark, scratch):
    rows = [(i, f"Tides number {i} rise {i * 7} times and fall {i * 5} times before dawn {i}", None, None, 0) for i in range(20)]
    rows += [(90, rows[3][1], None, None, 0), (91, None, None, None, 0), (92, "12 34", None, None, 0)]
    benchmark = spark.createDataFrame([("a", "an item that no document holds")], "item_id string, text string")
    for name, part in (("unlabelled", rows), ("nothing", [])):
        folder = f"{scratch}/corpus-{name}"
        spark.createDataFrame(part, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
        benchmark.write.parquet(f"{folder}/benchmark.parquet")
        done = corpus_pipeline.run(spark, folder).collect()
        assert sorted(r["doc_id"] for r in done) == list(range(20 if part else 0))
        assert all(r["restored"] and r["token_ids"] for r in done)
