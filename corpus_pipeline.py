"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents` and `benchmark`
tables. All stages but the last preserve the input columns, regardless of their names. Texts are
never truncated, rows with a null id are processed normally, and every stage accepts empty input.
`run` materializes each stage's output to shared storage, so losing an executor never triggers
recomputation of an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rowkeeper.llm.credentials import redact_secrets
from rowkeeper.llm.decontamination import drop_contaminated
from rowkeeper.llm.language import drop_unidentified, train_filters
from rowkeeper.llm.queries import piece_placements, read_table
from rowkeeper.llm.simhash import drop_near_duplicates
from rowkeeper.runtime import write_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the labelled documents and drop unidentified documents.

    Texts that are null, empty or contain no letters are dropped. Unlabelled rows are classified but
    not used for training. Duplicate rows are either all kept or all dropped.
    """
    return drop_unidentified(docs, train_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null and blank texts form one group. Null ids sort last, and ties are broken by text hash.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, including all their duplicate rows.

    Null and empty texts are kept. If the benchmark is empty, nothing is dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scan_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`, without dropping any documents.

    A null text stays null and gets a null `n_chars`. Duplicate rows are preserved.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence.

    A null or empty text counts as a single end token. Duplicate rows are packed separately.
    """
    return piece_placements(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", scan_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, passing each stage's full output to the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_result(stage(spark, docs, sf_dir), name)
    return docs
