"""Tests for language filter accuracy on held-out documents and for n-gram hashing."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from rowkeeper.llm import language, queries
from tests.llm.corpus import documents, prose, sample, table
from tests.support import sample_dir, values


def labelled(spark, rows):
    types = {"doc_id": pa.int64(), "lang": pa.string(), "text": pa.string()}
    return table(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], types)


def random_cjk_texts(count):
    # Synthetic text sampled from a Zipf distribution over 3,500 ideographs, with no separators.
    weights = 1 / np.arange(1, 3501)
    offsets = np.random.default_rng(0).choice(
        3500, (count, 700), p=weights / weights.sum()
    )
    return ["".join(map(chr, 0x4E00 + row)) for row in offsets]


def test_predicts_language_of_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in sample("documents")}
    rows = queries.language_predictions(spark, sample_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert all(language.MIN_SCORE <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("count, copies", [(50, 0), (400, 0), (400, 1500)])
def test_retains_documents_with_large_alphabet(spark, count, copies):
    texts = random_cjk_texts(count + 20)
    valid_rows = [("zh", text) for text in texts[:count] + texts[:1] * copies]
    valid_rows += [(None, text) for text in texts[count:]]
    valid_rows += [("en", f"the river runs past the old mill {n}") for n in range(20)]
    # Synthetic gibberish and texts in scripts absent from the labelled training data.
    unknown = [
        "tnh rsl dpv mlt hrs uoa",
        "это совсем другой язык",
        "다른 언어로 쓴 글",
        "12",
        None,
    ]
    docs = labelled(spark, [*valid_rows, *((None, text) for text in unknown)])
    identified_df = language.drop_unidentified(docs, language.train_filters(docs))
    assert sorted(row.doc_id for row in identified_df.collect()) == list(
        range(len(valid_rows))
    )


def test_supports_more_than_64_languages(spark):
    # Synthetic languages with disjoint three-letter alphabets.
    texts = {
        f"l{n:02}": "".join(chr(0x4E00 + 3 * n + k) for k in (0, 1, 2, 1))
        for n in range(70)
    }
    rows = [*texts.items(), (None, "ignored"), ("digits", "123"), ("l00", None)]
    rows.append(("twin", texts["l05"]))
    filters = language.train_filters(labelled(spark, rows))
    assert filters.languages == (*texts, "twin")

    rows = [
        *enumerate(
            [*texts.values(), None, "", "12 😀 \u0301", f"{texts['l69']} " * 200_000]
        )
    ]
    docs = documents(spark, [*rows, rows[0]], "score", "lang")
    predictions = values(
        language.with_language(docs, filters), "doc_id", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in predictions] == [
        "l00",
        *texts,
        "und",
        "und",
        "und",
        "l69",
    ]
    assert [score for *_, score in predictions[:-1]] == pytest.approx(
        [1] * 71 + [0] * 3
    )
    identified_df = language.drop_unidentified(
        documents(spark, [rows[1], (2, "latin")], "score"), filters
    )
    assert values(identified_df) == [(*rows[1], "theirs")]


def test_prediction_corrects_for_false_positives_in_saturated_filter():
    texts = pa.array([prose(3000, 1)])
    slices = np.where(
        np.random.default_rng(0).random((1, 1 << language.SLOT_BITS)) < 0.9, 128, 0
    )
    for _, hashes in language._hash_ngrams(pa.array([prose(3000, 2)])):
        slices[0, np.concatenate(language._slots(hashes))] |= 64
    for _, hashes in list(language._hash_ngrams(texts))[:1]:
        slices[0, np.concatenate(language._slots(hashes))] &= 64
    filters = language.LanguageFilters(("crowded", "related"), slices.astype(np.uint8))
    (lang,), (score,) = filters.predict(texts)
    assert lang == "related" and score < filters.false_positive_rates[0]


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["Ab, cd!", "", "x", "12", "ab cd"]
    for order, (doc_idx, hashes) in zip(
        language.ORDERS, language._hash_ngrams(pa.array(texts))
    ):
        counts = np.bincount(doc_idx, minlength=6)[:5].tolist()
        assert (
            counts
            == {1: [4, 0, 1, 0, 4], 3: [5, 0, 1, 0, 5], 5: [3, 0, 0, 0, 3]}[order]
        )
        assert hashes[doc_idx == 0].tolist() == hashes[doc_idx == 4].tolist()


def test_ngrams_are_independent_of_chunk_size(monkeypatch):
    def collect_ngrams():
        chunks = language._hash_ngrams(pa.array([prose(30, 1), "", "x", prose(9, 2)]))
        return sorted(
            pair
            for doc_idx, hashes in chunks
            for pair in zip(doc_idx, hashes)
            if pair[0] < 4
        )

    expected = collect_ngrams()
    for chunk_size in (1, 7, 64):
        monkeypatch.setattr(language, "GRAMS_AT_ONCE", chunk_size)
        assert collect_ngrams() == expected


def test_unlabelled_corpus_predicts_undetermined_and_retains_prose(spark):
    filters = language.train_filters(labelled(spark, [(None, "some text")]))
    docs = documents(spark, [(1, "some text"), (2, "42"), (3, None)])
    assert set(values(language.with_language(docs, filters), "lang_pred", "score")) == {
        ("und", 0)
    }
    assert values(language.drop_unidentified(docs, filters)) == [(1, "some text")]
