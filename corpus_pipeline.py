"""From raw documents to token ids: rules, deduplication, source mix and encoding, one stage at a time.

Each stage takes ``(spark, docs, lake_dir)`` and returns a DataFrame, which is written as Parquet before
the next one reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import exact_dedup, mixing, piece_encoding, quality_rules, simhash
from payrisk.llm.lexicon import load_lexicon
from payrisk.llm.text import word_count
from payrisk.session import new_run_dir
from payrisk.sources.lake import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from sources that mostly do."""
    measured = stored(quality_rules.measure_documents(docs), f"{new_run_dir(spark, 'corpus-quality')}/measured")
    return quality_rules.judge_hosts(measured).filter("kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_exact_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them: not at all, once or repeatedly."""
    sized = docs.withColumn("mix_words", word_count(F.col("text")))
    mixed = mixing.mix_sources(sized, size_col="mix_words").filter("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    return piece_encoding.encode_texts(docs.select("doc_id", "source", "text"), load_lexicon(), keep_text=False)


STAGES = [
    ("quality rules", good_documents),
    ("exact deduplication", distinct_documents),
    ("near deduplication", dissimilar_documents),
    ("source mix", mixed_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Apply all stages to the lake's documents."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, lake_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, lake_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
