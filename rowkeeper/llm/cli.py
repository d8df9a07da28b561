"""Prepare training corpora. Each command reads whole tables and writes to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from rowkeeper.llm import (
    chat,
    credentials,
    language,
    packing,
    simhash,
    token_files,
    warc,
)
from rowkeeper.llm.decontamination import drop_contaminated
from rowkeeper.llm.embedding_dedup import find_near_duplicate_vectors
from rowkeeper.llm.html_text import with_main_text
from rowkeeper.session import build_session


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages to indexed web archives, with each repeated payload stored once."""
    warc.write_archive(spark.read.parquet(args.pages), args.output)


def _unarchive(spark: SparkSession, args: Namespace) -> None:
    """Read the pages that a condition on the index selects back from web archives."""
    selected = warc.read_index(spark, args.archive).filter(args.where)
    warc.read_pages(selected, args.archive).write.parquet(args.output)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Turn pages into documents: `html` becomes its main `text`, and `page_id` the `doc_id`."""
    docs = with_main_text(spark.read.parquet(args.pages)).drop("html", "doc_id")
    docs.withColumnRenamed("page_id", "doc_id").write.parquet(args.output)


def _filter_language(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents in a language that the labelled ones teach."""
    filters = language.train_filters(
        spark.read.parquet(args.labelled), args.training_documents
    )
    kept = language.drop_unidentified(
        spark.read.parquet(args.documents), filters, args.min_score
    )
    kept.write.parquet(args.output)


def _dedup(spark: SparkSession, args: Namespace) -> None:
    """Keep one document of each group of near duplicates."""
    docs = spark.read.parquet(args.documents)
    kept = simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)
    kept.write.parquet(args.output)


def _group_vectors(spark: SparkSession, args: Namespace) -> None:
    """Give each embedding its group of near duplicates, and mark the one to keep."""
    vectors = spark.read.parquet(args.embeddings)
    find_near_duplicate_vectors(
        vectors, args.min_cosine, args.min_recall
    ).write.parquet(args.output)


def _decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents that hold no passage of the benchmark."""
    docs, benchmark = map(spark.read.parquet, (args.documents, args.benchmark))
    drop_contaminated(docs, benchmark).write.parquet(args.output)


def _redact(spark: SparkSession, args: Namespace) -> None:
    """Blank out the secrets in every document."""
    docs = spark.read.parquet(args.documents)
    credentials.redact_secrets(docs).write.parquet(args.output)


def _tokenize(spark: SparkSession, args: Namespace) -> None:
    """Write the token ids of all documents to compressed files, in the order of their ids."""
    docs = spark.read.parquet(args.documents)
    token_files.write_token_files(docs, args.output, args.tokenizer, args.end_id)


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Tokenize documents and pack them into training sequences."""
    docs = spark.read.parquet(args.documents)
    pieces = packing.split_into_pieces(docs, args.tokenizer, args.end_id, args.capacity)
    packing.assemble_sequences(packing.pack(pieces, args.capacity)).write.parquet(
        args.output
    )


def _format_chats(spark: SparkSession, args: Namespace) -> None:
    """Turn conversations into training text with a loss mask."""
    turns = spark.read.parquet(args.conversations)
    chat.format_conversations(turns, args.loss_role).write.parquet(args.output)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rowkeeper.llm", description=__doc__)
    parser.add_argument(
        "--conf", action="append", type=_setting, default=[], metavar="NAME=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    vocabulary = ArgumentParser(add_help=False)
    vocabulary.add_argument(
        "--tokenizer", required=True, help="its file's path on the executors"
    )
    vocabulary.add_argument(
        "--end-id", type=int, required=True, help="follows each document"
    )

    def command(
        action: Callable, inputs: str, *shared: ArgumentParser, **defaults: object
    ) -> None:
        name = action.__name__.strip("_").replace("_", "-")
        text = action.__doc__
        added = commands.add_parser(name, help=text, description=text, parents=shared)
        added.set_defaults(action=action)
        for place in (*inputs.split(), "output"):
            added.add_argument(place)
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            added.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )

    command(_archive, "pages")
    command(_unarchive, "archive", where="true")
    command(_extract, "pages")
    command(
        _filter_language,
        "documents labelled",
        min_score=language.MIN_SCORE,
        training_documents=language.TRAINING_DOCUMENTS,
    )
    command(_dedup, "documents", shingle_words=3, max_distance=2)
    command(_group_vectors, "embeddings", min_cosine=0.9, min_recall=0.98)
    command(_decontaminate, "documents benchmark")
    command(_redact, "documents")
    command(_tokenize, "documents", vocabulary)
    command(_pack, "documents", vocabulary, capacity=1024)
    command(_format_chats, "conversations", loss_role="assistant")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Like any failure, an output that was written before raises an error."""
    args = _build_parser().parse_args(argv)
    args.action(build_session(dict(args.conf)), args)
