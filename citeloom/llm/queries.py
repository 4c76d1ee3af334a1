"""Queries that run each operator on its full table with standard parameters, returning digests of large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm.corpus import deduplicate_by_id, read_corpus_table, select_texts
from citeloom.llm.decontamination import contamination_report, find_leaks
from citeloom.llm.jaccard.join import similar_documents
from citeloom.llm.language_id import identify_languages, train_language_models
from citeloom.llm.line_dedup import (
    count_dropped_lines,
    build_keep_bitmaps,
    apply_keep_bitmap,
    split_lines,
)
from citeloom.llm.packing import pack_documents
from citeloom.llm.personal_data import PATTERN_KINDS, find_personal_data, train_tagger
from citeloom.llm.sharding import assign_shards, build_content_links
from citeloom.llm.token_counts import count_tokens
from citeloom.llm.tokenizer import Tokenizer
from citeloom.llm.top_k import quantise, top_inner_products
from citeloom.llm.warc import read_archives, write_archives
from citeloom.sources.scratch import materialize, create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
TOKEN_LIMIT = 2048
VECTOR_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
N_NEIGHBOURS = 20
N_SHARDS = 8


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return similar_documents(read_corpus_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the supporting evidence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def personal_data_summary(docs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Train on ``labelled_df`` and return each document's PII spans, with counts and a digest of the regex spans."""

    def serialise_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = find_personal_data(docs, train_tagger(labelled_df))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: ~span["learnt"])
    ).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(serialise_spans(F.col("base")), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_learnt"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        Tokenizer.load(TOKENIZER_FILE),
        cache_dir,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_piece_digests(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and the CRC-32 of its token ids."""
    pieces = pack_documents(docs, Tokenizer.load(TOKENIZER_FILE), END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_piece_digests(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = archive_dir or f"{create_scratch_folder(spark)}/archives"
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir, payloads=False).records.select(
        F.col("fields")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("fields")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 20, return the top 20 other vectors by quantised inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        N_NEIGHBOURS,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of duplicate lines dropped, and the SHA-256 of the remaining text."""
    docs = deduplicate_by_id(
        select_texts(read_corpus_table(spark, data_dir, "documents"))
    )
    text, bitmap = F.col("text"), F.col("keep")
    return docs.join(build_keep_bitmaps(docs), "doc_id", "left").select(
        "doc_id",
        F.size(split_lines(text)).cast("long").alias("n_lines"),
        count_dropped_lines(bitmap).alias("n_dropped"),
        F.sha2(apply_keep_bitmap(text, bitmap), 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts."""
    docs = deduplicate_by_id(
        select_texts(read_corpus_table(spark, data_dir, "documents"))
    )
    size = (F.octet_length("text") + 1).alias("size")
    doc_stats = materialize(
        docs.select("doc_id", size, F.crc32("text").alias("text_crc32"))
    )
    assignments = assign_shards(doc_stats, build_content_links(docs), N_SHARDS).join(
        doc_stats.drop("size"), "doc_id"
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )
