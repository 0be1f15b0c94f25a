"""Named corpus queries: each reads its table below ``source_dir`` and reports
one row per document with counts and a digest of the text that is kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.llm.byte_dedup import remove_repeated_bytes
from costscope.llm.decontamination import find_benchmark_passages
from costscope.llm.exact_dedup import find_exact_copies
from costscope.llm.html_text import extract_main_text
from costscope.llm.line_dedup import drop_repeated_lines
from costscope.llm.packing import pack_documents
from costscope.llm.set_join import join_similar
from costscope.llm.token_counts import count_after_edits, mask_edits
from costscope.llm.toxicity import score_toxicity
from costscope.llm.vector_search import scaled, search
from costscope.llm.whitening import on_grid, whiten
from costscope.llm.word_dedup import remove_repeated_passages


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed per document because an earlier document holds the same 13 words."""
    kept = remove_repeated_passages(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes removed per document because their 400-byte string occurs more than once."""
    kept = remove_repeated_bytes(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped per document because a document with a smaller id holds them."""
    kept = drop_repeated_lines(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and benchmark items per document that overlap in ten-word windows."""
    found = find_benchmark_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of all documents in token sequences of at most 2048, with a checksum of their ids."""
    pieces = pack_documents(_table(spark, source_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 highest integer inner products for every 50th embedding."""
    vectors = scaled(_table(spark, source_dir, "embeddings"))
    return search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def masked_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts per document before and after masking personal data."""
    return count_after_edits(mask_edits(_table(spark, source_dir, "documents")))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score per document, learned from four fifths of the labels by a hash of doc_id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, source_dir, "labels").where(~held_out)
    scores = score_toxicity(_table(spark, source_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component per document of links by 4-word shingles with a Jaccard similarity of at least 0.85."""
    return join_similar(_table(spark, source_dir, "documents"), words=4, hundredths=85)


def identical_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document that stays of each group of texts that differ in white space at most."""
    return find_exact_copies(_table(spark, source_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, one row each."""
    whitened = whiten(on_grid(_table(spark, source_dir, "embeddings")), components=32)
    return (whitened.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")))
            .select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error"))
