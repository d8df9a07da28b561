"""Verifiable reports that run each operator on its full table with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    count,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rowkeeper.llm import chat, credentials, packing, simhash, token_files, warc
from rowkeeper.llm.decontamination import with_contamination
from rowkeeper.llm.embedding_dedup import find_near_duplicate_vectors
from rowkeeper.llm.html_text import with_main_text
from rowkeeper.llm.joins import skew_safe_left_join, materialize
from rowkeeper.llm.language import train_filters, with_language
from rowkeeper.llm.tokens import get_tokenizer_path
from rowkeeper.runtime import new_work_path

END_ID = 2
SEQUENCE_TOKENS = 1024
TOKEN_FILE_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, with leaked item and word counts."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "contaminated",
        "n_items",
        "leaked_words",
        _format_spans(col("leaks"), "item_id").alias("leaks"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of its strong-rule matches.

    A strong-rule span covers the full match, so an assignment starts at the variable name. Spans
    are sorted by start offset, then by rule.
    """
    strong_kinds = [rule.kind for rule in credentials.STRONG_RULES]

    def to_span(secret: Column) -> Column:
        rule_rank = array_position(lit(strong_kinds), secret["kind"])
        return struct(
            (
                secret["start"]
                - when(rule_rank > 0, secret["prefix_length"]).otherwise(0)
            ).alias("start"),
            when(rule_rank > 0, rule_rank)
            .otherwise(len(strong_kinds) + 1)
            .alias("rank"),
            secret["kind"].alias("kind"),
            secret["end"].alias("end"),
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    secrets_df = credentials.with_secrets(read_table(spark, data_dir, "documents"))
    return secrets_df.withColumn(
        "secrets", sort_array(transform("secrets", to_span))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(_format_spans(filter_by_kind(*strong_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    output_dir = new_work_path(spark, "token-files")
    docs_df = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs_df, output_dir, get_tokenizer_path(TOKEN_FILE_VOCABULARY), END_ID
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% and holding out the rest for evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")
    return with_language(docs_df, train_filters(docs_df.filter(~is_held_out))).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return piece_placements(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the canonical id of its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the canonical vector of its group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = with_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and report payload sizes and digests.

    Revisit records report the payload of the response they refer to.
    """
    archive_dir = new_work_path(spark, "web-archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = warc.read_records(
        warc.read_index(spark, archive_dir), archive_dir
    ).selectExpr(
        "page_id",
        "record_type",
        "refers_to",
        "struct(coalesce(refers_to, page_id) AS page_id, digest) AS response",
        "CAST(length(payload) AS bigint) AS own_bytes",
        "sha2(payload, 256) AS own_digest",
    )
    records_df = materialize(records_df, "archive-records").rows
    revisited_df = (
        records_df.groupBy("response")
        .agg(
            F.max("own_bytes").alias("bytes"),
            F.max("own_digest").alias("digest"),
            count("refers_to").alias("revisits"),
        )
        .filter("revisits > 0")
    )
    return skew_safe_left_join(
        records_df, materialize(revisited_df, "revisited"), "response", "page_id"
    ).selectExpr(
        "page_id",
        "coalesce(own_bytes, bytes) AS payload_bytes",
        "coalesce(own_digest, digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def piece_placements(docs_df: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with their checksum."""
    pieces_df = packing.split_into_pieces(
        docs_df, get_tokenizer_path(PACKING_VOCABULARY), END_ID, SEQUENCE_TOKENS
    )
    return packing.pack(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def conversation_digests(
    turns_df: DataFrame, segment_turns: int = chat.TURNS_PER_SEGMENT
) -> DataFrame:
    """Format conversations, parse them back, and hash the parsed turns and loss-masked text.

    SHA-256 digests cannot be merged across segments, so long conversations are reassembled first.
    """
    formatted_df = chat.format_conversations(turns_df, segment_turns=segment_turns)
    segments_df = chat.parse_conversations(formatted_df).selectExpr(
        "conv_id",
        "segment",
        "turns",
        "loss_text",
        "CAST(length(formatted) AS bigint) AS chars",
    )
    reassembled_df = (
        segments_df.filter("segment IS NOT NULL")
        .groupBy("conv_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(segment, turns, loss_text))) AS parts"
            ),
            F.sum("chars").alias("chars"),
        )
        .selectExpr(
            "conv_id",
            "flatten(parts.turns)",
            "array_join(parts.loss_text, '')",
            "chars",
        )
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return (
        segments_df.filter("segment IS NULL")
        .drop("segment")
        .union(reassembled_df)
        .select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
            length("loss_text").cast("long").alias("loss_chars"),
            sha2("loss_text", 256).alias("loss_sha256"),
            col("chars").alias("formatted_chars"),
        )
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated `label:start:end` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span[label_field], span.start, span["end"])
    )
    return array_join(entries, ",")
