"""Predefined corpus jobs over a data folder with the tables `documents`, `labels`, `embeddings` and `pages`.

Each job applies one operator to a full table and reports large outputs, such as token ids, as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.llm.embedding_dedup import find_near_duplicate_vectors
from papertone.llm.jaccard_join import jaccard_join
from papertone.llm.license_scan import scan_licenses
from papertone.llm.packing import pack_mixture
from papertone.llm.quality_classifier import QualityModel, classify_quality
from papertone.llm.quality_rules import evaluate_quality
from papertone.llm.secret_scan import BASE_RULES, scan_secrets
from papertone.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from papertone.llm.token_store import read_token_store, write_token_store
from papertone.llm.tokenization import (
    DocumentTokenizer,
    token_count,
    resolve_tokenizer_path,
)
from papertone.llm.warc import extract_page_records, read_warc, write_warc
from papertone.operators.lookups import SkewedRows
from papertone.sources.data_folder import repartition_if_needed, table_path
from papertone.storage.scratch import new_scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning if needed to use all cores."""
    return repartition_if_needed(spark.read.parquet(table_path(data_dir, table_name)))


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on all labelled documents outside the holdout set."""
    docs, labels = (
        spark.read.parquet(table_path(data_dir, name))
        for name in ("documents", "labels")
    )
    train_labels = labels.where(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return QualityModel.train(
        SkewedRows(docs.select("doc_id", "text"), "doc_id").join(train_labels)
    )


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level BPE tokens, each matching the corpus's source mixture."""
    tokenizer = DocumentTokenizer.load(
        docs.sparkSession,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=0,
    )
    pieces = pack_mixture(docs, tokenizer, length=1024).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    doc_columns = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    return pieces.select(*doc_columns, "sequence_id", "offset", "source", "ids")


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the length, repetition and per-language perplexity rules."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components at cosine similarity >= 0.9, marking the first of each as kept."""
    return find_near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings")), threshold=0.9
    )


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return one metadata row per piece."""
    return pack_corpus(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and then decode every document with a SentencePiece model."""
    model = PieceModel.load(
        spark, resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    decoded = decode_pieces(
        encode_pieces(read_corpus_table(spark, data_dir, "documents"), model), model
    )
    return decoded.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the licenses that each document contains or declares."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn("licenses", F.array_join("licenses", ","))


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to bit-packed files, then read them back and summarize each document."""
    store_path = output or new_scratch_path(spark, "tokens")
    tokenizer = DocumentTokenizer.load(
        spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    write_token_store(
        spark.read.parquet(table_path(data_dir, "documents")), store_path, tokenizer
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to Zstandard-compressed WARC files, deduplicating payloads, then read back the page records."""
    warc_dir = output or new_scratch_path(spark, "archives")
    write_warc(
        spark.read.parquet(table_path(data_dir, "pages")),
        warc_dir,
        min_revisit_bytes=1000,
    )
    pages = extract_page_records(read_warc(spark, warc_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_secrets(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Count and locate secrets in every document. Given a previous run's `ledger`, only new texts are scanned."""
    scanned = scan_secrets(
        spark.read.parquet(table_path(data_dir, "documents")),
        ledger or new_scratch_path(spark, "ledger"),
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 0.9 over three-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on two thirds of the labels and score every document."""
    scored = classify_quality(
        read_corpus_table(spark, data_dir, "documents"),
        fit_corpus_quality_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
