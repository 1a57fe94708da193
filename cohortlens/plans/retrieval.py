"""Retrieval jobs over the policy documents, their passage vectors and the topic queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import retrieval as RT
from cohortlens.operators.audit import step_entries
from cohortlens.session import new_run_folder, stable
from cohortlens.sources.outputs import write_outputs
from cohortlens.sources.tables import read_table

# Date against which document staleness is judged.
AS_OF = "2026-12-31"


def document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chunk table of the policy documents.

    Chunking runs Python over every document and its table feeds the
    vocabulary, the index and the hit lookups, so it is computed once and
    kept (checkpointed to the shared folder when the session names one).
    """
    docs = read_table(spark, data_dir, "policy_docs")
    return stable(RT.chunk_documents(docs, "doc_id", "body", 500, 100))


def build_document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping 500-character chunks of every policy document with ids, totals and sections, from a saved index."""
    return RT.load_index(spark, saved_index(spark, data_dir))[0].select(
        "doc_id", "chunk_index", "chunk_id", "total_chunks", "section", "text")


def saved_index(spark: SparkSession, data_dir: str) -> str:
    """Build the document index and return its new folder.

    It holds the chunks, vocabulary, postings and manifest, the documents' paths
    and sizes, and an audit entry with the counts.
    """
    folder = new_run_folder(spark, "document_index")
    docs = read_table(spark, data_dir, "policy_docs")
    chunks = document_chunks(spark, data_dir)
    vocab = vocabulary(spark, data_dir, chunks)
    RT.save_index(chunks, vocab, RT.build_index(chunks, vocab), folder)
    counts = chunks.agg(F.count(F.lit(1)).alias("chunks")).crossJoin(docs.agg(F.count(F.lit(1)).alias("documents")))
    write_outputs({"documents": docs.select("doc_id", "path", F.length("body").alias("size_chars")),
                   "audit": step_entries(folder, "retrieval", {"index": (counts, {
                       "rows_in": F.col("documents"), "rows_out": F.col("chunks")})})}, folder, run_id=folder)
    return folder


def chunk_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive-separator chunks of every policy document, each prefixed with the previous tail."""
    return RT.chunk_documents_recursive(read_table(spark, data_dir, "policy_docs"), "doc_id", "body", 500, 100) \
        .select("doc_id", "chunk_index", "chunk_id", "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Too short, too long and stale documents."""
    return RT.document_quality(read_table(spark, data_dir, "policy_docs"), AS_OF)


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, chunks, mean chunk length, sources, short and unsectioned chunks."""
    return RT.corpus_stats(document_chunks(spark, data_dir), read_table(spark, data_dir, "policy_docs"))


def vocabulary(spark: SparkSession, data_dir: str, chunks: DataFrame | None = None) -> DataFrame:
    chunks = chunks if chunks is not None else document_chunks(spark, data_dir)
    return RT.build_vocabulary(chunks, 5000)


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most frequent unigrams and bigrams of the chunks with df and idf."""
    return vocabulary(spark, data_dir)


def build_tfidf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length tf-idf weights of every chunk over the capped vocabulary."""
    chunks = document_chunks(spark, data_dir)
    return RT.build_index(chunks, vocabulary(spark, data_dir, chunks))


def sparse_hits(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    chunks = document_chunks(spark, data_dir)
    vocab = vocabulary(spark, data_dir, chunks)
    index = RT.build_index(chunks, vocab)
    queries = read_table(spark, data_dir, "topic_queries")
    hits = RT.search_sparse(index, queries, vocab, k, "query_id", "topic")
    return hits.join(chunks.select("chunk_id", "doc_id", "text", "section"), "chunk_id")


def search_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best chunks per topic query by tf-idf cosine."""
    return sparse_hits(spark, data_dir).select("query_id", F.col("rank").cast("int").alias("rank"), "chunk_id",
                                               "doc_id", "score")


def embedding_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken passage vectors and the PASS / EXCLUDE / HALT decision."""
    return RT.embedding_gate(read_table(spark, data_dir, "passage_vectors"))


def search_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best passage vectors per topic query by cosine, at least 0.22."""
    hits = RT.search_dense(read_table(spark, data_dir, "passage_vectors"), read_table(spark, data_dir, "topic_queries"),
                           3, 0.22)
    return hits.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "doc_id", "source_type", "score")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chunk manifest: chunk id, document, section and a 100-character preview."""
    return RT.manifest(document_chunks(spark, data_dir), 100)
