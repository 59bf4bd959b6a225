"""Ready-made jobs over the text tables of a lake folder, each ``(spark, lake_dir) -> DataFrame``.

They run the operators with production settings and add digests that make results easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import (collision_search, exact_dedup, mixing, pii, piece_encoding, quality_rules, repeated_passages,
                         resharding, simhash, token_counts, whitening)
from payrisk.llm.lexicon import load_lexicon
from payrisk.llm.text import filled, word_count
from payrisk.session import new_run_dir
from payrisk.sources.lake import read_table


def exact_copies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    docs = read_table(spark, lake_dir, "documents").select("doc_id", "text")
    marked = exact_dedup.mark_exact_copies(
        docs, outputs={"text_sha256": F.sha2(filled(F.col("text")), 256), "text": F.lit(None)})
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quality measures of each document and whether it and its source are good enough."""
    docs = read_table(spark, lake_dir, "documents").select("doc_id", "text", "source")
    path = f"{new_run_dir(spark, 'document-quality')}/measured"
    quality_rules.measure_documents(docs).drop("text").write.parquet(path)
    return quality_rules.judge_hosts(spark.read.parquet(path)).select(
        "doc_id", *quality_rules.MEASURES, "base_failed", "host_failure_rate", "kept")


def personal_data_spans(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where each document holds personal data, counted by kind."""
    docs = read_table(spark, lake_dir, "documents")
    found = docs.select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*pii.KINDS[:4]))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in pii.KINDS[:4]],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def similar_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies that it belongs to."""
    path = f"{new_run_dir(spark, 'similar-documents')}/fingerprints"
    read_table(spark, lake_dir, "documents").select(
        "doc_id", simhash.simhash(F.col("text")).alias("fingerprint")).write.parquet(path)
    return simhash.near_duplicate_groups(spark.read.parquet(path)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    path = f"{new_run_dir(spark, 'source-mix')}/sizes"
    read_table(spark, lake_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(path)
    return mixing.mix_sources(spark.read.parquet(path)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def even_shards(spark: SparkSession, lake_dir: str, old_shards: int = 32, new_shards: int = 40) -> DataFrame:
    """The documents moved to shards of near equal size, and the place of each as its new shard has it.

    The documents are taken to lie in shards by source, as a writer that keeps sources together leaves
    them. Shards that change are written with their texts, and described as read back.
    """
    size = (F.octet_length(filled(F.col("text"))) + 16).cast("long")
    docs = read_table(spark, lake_dir, "documents").select(
        "doc_id", "text", size.alias("size"), F.pmod(F.xxhash64("source"), F.lit(old_shards)).cast("int").alias("old_shard"))
    placed = resharding.reshard(docs, old_shards, new_shards)
    shards = resharding.write_changed_shards(placed).collect()  # one row for each shard
    rows = placed.filter(F.col("shard").isin([s["shard"] for s in shards if not s["changed"]]))
    written = [s["path"] for s in shards if s["changed"]]
    if written:
        moved = spark.read.option("basePath", written[0].rsplit("/", 1)[0]).parquet(*written).select(*placed.columns)
        rows = moved if len(written) == len(shards) else moved.union(rows)
    return rows.select("doc_id", size.alias("size"), F.crc32(filled(F.col("text"))).alias("text_crc32"),
                       F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The number of unigram tokens of each document."""
    docs = read_table(spark, lake_dir, "documents")
    return docs.select("doc_id", token_counts.token_count(spark, F.col("text"), load_lexicon()).alias("n_tokens"))


def document_pieces(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, and a digest of the text that they decode to."""
    docs, lexicon = read_table(spark, lake_dir, "documents").select("doc_id", "text"), load_lexicon()
    return piece_encoding.encode_texts(docs, lexicon, keep_text=False).select(
        "doc_id", "ids", F.sha2(piece_encoding.decode_ids(spark, F.col("ids"), lexicon), 256).alias("decoded_sha256"))


def unrepeated_text(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    docs = read_table(spark, lake_dir, "documents").select("doc_id", "text")
    cleaned = repeated_passages.remove_repeated_passages(docs)
    kept = word_count(F.col("kept_text"))
    return cleaned.select("doc_id", "n_words", (F.col("n_words") - kept).alias("n_removed"),
                          F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = read_table(spark, lake_dir, "embeddings").select("vec_id", "embedding")
    return collision_search.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def whitened_vectors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each embedding's whitened components, with its exact squared distance from the mean, times n squared.

    That ``deviation`` is null where it doesn't fit a long.
    """
    white = whitening.whiten(read_table(spark, lake_dir, "embeddings").select("vec_id", "embedding"))
    off = lambda x, total: F.try_subtract(F.try_multiply(F.col("n"), x), total)
    squares = F.zip_with("x", "sums", lambda x, total: F.try_multiply(off(x, total), off(x, total)))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    # One row for each vector first, so that the deviation isn't taken again for each component.
    rows = white.select("vec_id", "n", deviation.alias("deviation"), "explained", "identity_error", "whitened")
    return rows.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"), "identity_error")
