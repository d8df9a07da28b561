"""End-to-end CLI tests, from crawled pages to training sequences. All input is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from rowkeeper.llm import cli
from rowkeeper.llm.token_files import read_token_files
from rowkeeper.llm.tokens import TOKEN_ID_DTYPE, get_tokenizer_path
from tests.llm.corpus import prose

END_ID = 50256


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command on space-separated paths relative to `tmp_path`."""

    def run_command(command, paths, *options):
        cli.main([command, *(str(tmp_path / name) for name in paths.split()), *options])

    return run_command


def test_pipeline_converts_pages_to_sequences_and_token_files(spark, tmp_path, run):
    benchmark_text = prose(20, 0)
    clean_text = prose(300, 1)
    secret_prefix = f"{prose(50, 2)} password="
    texts = [
        clean_text,
        clean_text,
        f"{prose(50, 3)} {benchmark_text}",
        f"{secret_prefix}not-a-real-one",
        "Привет, мир",
    ]
    pages = [f"<nav>Home</nav><article>{text}</article>" for text in texts]
    pq.write_table(
        pa.table({"page_id": range(5), "url": [""] * 5, "html": pages}), tmp_path / "in"
    )
    labelled = {"doc_id": range(4), "text": texts[:4], "lang": ["xx"] * 4}
    pq.write_table(pa.table(labelled), tmp_path / "labelled")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}), tmp_path / "benchmark"
    )
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    options = "--tokenizer", tokenizer_path, "--end-id", str(END_ID)

    run("archive", "in crawl")
    run("unarchive", "crawl pages")
    run("extract", "pages texts")
    run("filter-language", "texts labelled known")
    run("dedup", "known distinct")
    run("decontaminate", "distinct benchmark clean")
    run("redact", "clean safe")
    run("tokenize", "safe tokens", *options)
    run("pack", "safe sequences", *options, "--capacity", "2048")

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for doc_id, text in [(0, clean_text), (3, f"{secret_prefix}[REDACTED]")]
    }
    actual = read_token_files(spark, str(tmp_path / "tokens")).collect()
    assert {
        row.doc_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in actual
    } == expected
    [sequence] = pq.read_table(tmp_path / "sequences").to_pylist()
    doc_tokens = np.split(
        np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE), sequence["offsets"][1:]
    )
    assert dict(zip(sequence["doc_ids"], map(list, doc_tokens))) == expected


def test_groups_vectors_by_cosine_similarity_threshold(tmp_path, run):
    vectors = {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [0.8, 0.6], [-1.0, 0.0]]}
    pq.write_table(pa.table(vectors), tmp_path / "vectors")
    run("group-vectors", "vectors groups", "--min-cosine", "0.75")
    groups = pq.read_table(tmp_path / "groups").sort_by("vec_id")
    assert groups["component_id"].to_pylist() == [1, 1, 3]


def test_formats_chats_and_does_not_overwrite_output(tmp_path, run):
    turns = {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "role": ["user", "bot"],
        "text": ["Hi", "Yes?"],
    }
    pq.write_table(pa.table(turns), tmp_path / "turns")
    run("format-chats", "turns chats", "--loss-role", "bot")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("format-chats", "turns chats")
    [chat] = pq.read_table(tmp_path / "chats").to_pylist()
    [span] = chat["loss_spans"]
    assert chat["formatted"][span["start"] : span["end"]] == "Yes?"
