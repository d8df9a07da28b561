"""Tests that each corpus pipeline stage removes exactly the content it targets."""

import pyarrow as pa

import corpus_pipeline
from rowkeeper.runtime import write_result
from tests.llm.corpus import prose, table
from tests.support import values

TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
BENCHMARK_ITEM = prose(20, 99)


def save_tables(spark, data_dir, texts):
    rows = [
        (doc_id, text, "xx" if doc_id != 7 else None, None, None)
        for doc_id, text in texts
    ]
    docs = table(
        spark, rows, TYPES, "score", "fingerprint", "contaminated", "secrets", "length"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    items_df = table(
        spark, [(1, BENCHMARK_ITEM)], {"item_id": pa.int64(), "text": pa.string()}
    )
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    long_text = prose(30_000, 1)
    # The password below is fake.
    texts = [long_text, f"{long_text} bub", f"{prose(50, 2)} {BENCHMARK_ITEM}"]
    texts += [
        f"{prose(50, 3)} password=not-a-real-one",
        None,
        "",
        "12 34",
        "Привет, мир",
    ]
    docs = save_tables(
        spark, tmp_path, [*enumerate(texts), (0, long_text), (None, prose(50, 4))]
    )
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_result(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == columns
        ids_by_stage.append([doc_id for doc_id, _ in values(docs, "doc_id", "score")])
    assert ids_by_stage == [
        [None, 0, 0, 1, 2, 3],
        [None, 0, 2, 3],
        [None, 0, 3],
        [None, 0, 3],
    ]
    redacted = f"{prose(50, 3)} password=[REDACTED]"
    assert values(docs, "doc_id", "text", "n_chars", "score")[1:] == [
        (0, long_text, len(long_text), "theirs"),
        (3, redacted, len(redacted), "theirs"),
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert values(packed_df.filter("piece = 0"), "doc_id") == [(None,), (0,), (3,)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    save_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
