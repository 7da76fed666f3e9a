"""From raw documents to token ids: the steps that prepare a training corpus.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir), where
``docs`` is what the step before it kept and ``sf_dir`` the folder of the
stored tables, and returns the documents that go on.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, decontamination, language_id, repeated_text, similarity_join
from quarry.llm.text_batches import bound_batches
from quarry.session import fresh_path
from quarry.sources.tables import table_path


def keep_own_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(docs)`` with the columns of ``docs`` only.

    Operators replace columns that have the names of theirs, so the step sees
    all columns that it does not need under other names."""
    names = [c if c in ("doc_id", "text", "n_chars") else f"_own_{i}" for i, c in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(*[F.col(name).alias(c) for name, c in zip(names, docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is unclear.

    The languages are learned from the documents that name theirs.  If none
    does, no language can be told, and all documents with letters stay."""
    bound_batches(spark)
    model = language_id.train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return keep_own_columns(docs, lambda own: language_id.identify_languages(own, model).where("lang_accepted"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word phrases.

    Documents without words all stay; of repeated rows one stays."""
    return keep_own_columns(docs, similarity_join.keep_one_of_each_class)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that stand in several places.

    A character parted by a cut goes too.  All documents stay."""
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return keep_own_columns(docs, lambda own: repeated_text.remove_repeats(own, whole_characters=True).withColumn("text", text)
                            .withColumn("n_chars", F.length("text").cast("long")))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text.

    Those without words stay."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return keep_own_columns(docs, lambda own: decontamination.mark_benchmark_words(own, benchmark)
                            .where(~decontamination.is_contaminated()))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same bytes.

    Null and empty texts have no ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode_and_decode(docs, path)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "token_ids", same.alias("restored"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written to the
    shared folder and read again, so a lost executor repeats one stage at most."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
