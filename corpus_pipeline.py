"""Prepare a corpus for training: drop poor, repeated and contaminated documents, then pack the rest.

``STAGES`` lists the stages in order.  Each takes the session, the documents
its predecessor kept and the folder of tables, and returns what it keeps; the
last returns the place of every piece of text in the packed sequences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import decontamination, packing, quality, simhash
from rivulet.llm.common import stored, table, tokenizer_file


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: four-word shingles, at most four differing bits."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written before the next stage reads it.

    Null and empty texts are documents like any other; of repeated rows one
    stays.  Without documents there are no sequences.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline", name.replace(" ", "_"))
    return docs


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per source and language: documents, those that each filtering stage drops, those kept, and shares.

    Shows which sources are hardly worth crawling: the least kept come first.
    Documents are rows, so repeated rows count as dropped duplicates.
    ``kept_chars_share`` is the share of the text, in characters, that is
    kept; null if there is none.  A null source or language is a group of its own.
    """
    docs = table(spark, sf_dir, "documents")
    filters = [(name.replace(" ", "_").replace("-", "_").lower(), stage) for name, stage in STAGES[:-1]]
    left = [docs]
    for name, stage in filters:
        left.append(stored(stage(spark, left[-1], sf_dir), "corpus_quality_report", name))
    counts = [kept.groupBy("source", "lang").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars"))
              .withColumn("stage", F.lit(i)) for i, kept in enumerate(left)]
    after = lambda i, column="n": F.coalesce(F.sum(F.when(F.col("stage") == i, F.col(column))), F.lit(0))
    last = len(filters)
    return reduce(DataFrame.unionByName, counts).groupBy("source", "lang").agg(
        after(0).alias("documents"),
        *[(after(i) - after(i + 1)).alias(f"dropped_by_{name}") for i, (name, _) in enumerate(filters)],
        after(last).alias("kept"), (after(last) / after(0)).alias("kept_share"),
        F.try_divide(after(last, "chars"), after(0, "chars")).alias("kept_chars_share"),
    ).orderBy("kept_share", F.desc("documents"), "source", "lang")
