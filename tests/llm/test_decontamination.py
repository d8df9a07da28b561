"""Tests that spaced-seed contamination detection matches brute-force window comparison."""

import random
import re
from itertools import combinations, product

import pyarrow as pa

from rowkeeper.llm import decontamination, queries
from rowkeeper.llm.decontamination import (
    SEED_MASKS,
    WINDOW_WORDS,
    allowed_substitutions,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample,
    table,
    random_words,
)
from tests.support import sample_dir, values

SEED_WORDS = min(map(len, SEED_MASKS))


def benchmark(spark, rows):
    return table(spark, rows, {"item_id": pa.int64(), "text": pa.string()})


def find_contaminated_positions(text, item):
    text, item = (re.findall(r"\w+", (value or "").lower()) for value in (text, item))
    width = min(len(item), WINDOW_WORDS)
    positions = set()
    text = [*[None] * WINDOW_WORDS, *text, *[None] * WINDOW_WORDS]
    for text_pos in range(len(text) - width + 1) if width >= SEED_WORDS else ():
        for item_pos in range(len(item) - width + 1):
            matches = [
                text_pos + n
                for n in range(width)
                if text[text_pos + n] == item[item_pos + n]
            ]
            if width - len(matches) <= allowed_substitutions(width):
                positions.update(matches)
    return positions


def test_seed_masks_cover_all_allowed_substitutions():
    masks = [[n for n, bit in enumerate(mask) if bit == "1"] for mask in SEED_MASKS]
    for width in range(SEED_WORDS, WINDOW_WORDS + 1):
        placements = [
            {pos + n for n in mask} for mask in masks for pos in range(width - mask[-1])
        ]
        for substituted in combinations(range(width), allowed_substitutions(width)):
            assert any(placement.isdisjoint(substituted) for placement in placements)


def test_edited_passages_match_brute_force_across_index_blocks(spark):
    rng = random.Random(0)
    items = [random_words(count, seed=count) for count in (3, 5, 7, 11, 14, 16, 17, 30)]
    texts = []
    for seed in range(150):
        item, edit_rate = rng.choice(items), rng.choice([0, 0.15, 0.3])
        passage = ["other" if rng.random() < edit_rate else word for word in item]
        padding = random_words(rng.choice([0, 4]), seed)
        texts.append(" ".join([*padding, *passage[rng.choice([0, 0, 2]) :], *padding]))
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    items = [" ".join(item) for item in items]
    items_df = benchmark(spark, enumerate([*items, None, ""]))
    result_df = decontamination.with_contamination(
        documents(spark, rows), items_df, block_bytes=300
    )
    expected = [
        (doc_id, [find_contaminated_positions(text, item) for item in items])
        for doc_id, text in rows
    ]
    assert values(result_df, "doc_id", "contaminated", "n_items", "leaked_words") == [
        (doc_id, any(leaks), sum(map(bool, leaks)), len(set().union(*leaks)))
        for doc_id, leaks in expected
    ]
    assert 40 < sum(any(leaks) for _, leaks in expected) < 120


def test_detects_twelve_word_overlap_at_any_position(spark):
    item, padding = random_words(30, 1), prose(20, 2)
    texts, expected = [], []
    for count in range(11, 16):
        for start in (0, 7, len(item) - count):
            passage = " ".join(item[start : start + count])
            for prefix, suffix in product(("", f"{padding} "), ("", f" {padding}")):
                texts.append(prefix + passage + suffix)
                expected.append(
                    [(7, len(prefix), len(prefix + passage))] if count >= 12 else []
                )
    docs = documents(spark, enumerate(texts))
    items_df = benchmark(spark, [(7, " ".join(item))])
    result_df = decontamination.with_contamination(docs, items_df)
    assert values(result_df, "doc_id", "leaks") == list(enumerate(expected))
    assert decontamination.drop_contaminated(docs, items_df).count() == expected.count(
        []
    )


def test_matches_do_not_cross_document_boundaries(spark):
    item = random_words(16, 1)
    docs = documents(spark, enumerate([" ".join(item[:8]), " ".join(item[8:])] * 20))
    result_df = decontamination.with_contamination(
        docs, benchmark(spark, [(7, " ".join(item))])
    )
    assert result_df.filter("contaminated").count() == 0


def test_spans_use_original_text_offsets_in_short_and_long_documents(spark):
    item = "¿Cuál es la capital de España, y por qué?"
    passage = "CUÁL es — la capital\nde ESPAÑA y por qué"
    long_text = f"😀 {prose(100_000, 1)} {passage}"
    docs = documents(
        spark,
        [(None, passage), (1, long_text), (1, long_text)],
        "contaminated",
        "item_id",
    )
    result_df = decontamination.with_contamination(
        docs, benchmark(spark, [(9, item), (4, item)])
    )
    long_row = (1, [(4, len(long_text) - len(passage), len(long_text))])
    assert values(result_df, "doc_id", "leaks") == [
        (None, [(4, 0, len(passage))]),
        long_row,
        long_row,
    ]


def test_detects_edited_passage_in_script_without_spaces(spark):
    item = "下列哪一条河流是世界上最长的河流并且流经多个国家"
    edited = item.replace("最长", "第二")
    docs = documents(
        spark, [(1, f"请回答Q1{edited}谢谢"), (2, "这条河流经过我的家乡"), (3, "河")]
    )
    result_df = decontamination.with_contamination(docs, benchmark(spark, [(7, item)]))
    assert values(result_df, "doc_id", "leaks") == [
        (1, [(7, 5, 5 + len(item))]),
        (2, []),
        (3, []),
    ]


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS), "contaminated")
    assert values(
        decontamination.drop_contaminated(docs, benchmark(spark, []))
    ) == values(docs)


def test_sample_contamination_flags_match_substring_search(spark):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower().replace("ß", "ss")))

    items = [normalize(row["text"]) for row in sample("benchmark")]
    texts = {row["doc_id"]: normalize(row["text"]) for row in sample("documents")}
    result_df = queries.benchmark_overlaps(spark, sample_dir("sf0.01"))
    assert dict(values(result_df, "doc_id", "contaminated")) == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
