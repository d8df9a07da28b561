"""Tests for HTML main-text extraction and WARC archives, using synthetic pages."""

import gzip
import hashlib
import html
import re
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from rowkeeper.llm import joins, queries, warc
from rowkeeper.llm.html_text import extract_main_text, with_main_text
from rowkeeper.llm.queries_sql import ARCHIVE_ROUND_TRIP_SQL
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, sample, table
from tests.support import assert_matches_sql, sample_dir, values

TYPES = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
LONG_PARAGRAPH = " ".join(
    ["The river rose in the night, and by morning it had reached the old mill."] * 4
)
LINKS = '<ul><li><a href="/a">Home</a><li><a href="/b">World news</a></ul>'

CASES = {
    "short blocks follow their neighbours": (
        f"{LINKS}<div><h2>Flood</h2><p>{LONG_PARAGRAPH}<p>Short.<p>{LONG_PARAGRAPH}</div>{LINKS}",
        ["Flood", LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
    ),
    "short blocks away from the text go": (
        f"{LINKS}<p>Between menus.</p>{LINKS}<div><p>{LONG_PARAGRAPH}</div><div>© 2020</div>",
        [LONG_PARAGRAPH],
    ),
    "no stop words": (
        f"<div><p>{LONG_PARAGRAPH}</div><p>{'cheap pills casino bonus ' * 12}",
        [LONG_PARAGRAPH],
    ),
    "a keyword list in the article": (
        f"<article><h1>Title</h1><p>{LONG_PARAGRAPH}<div>{'cheap pills casino bonus ' * 12}</div>"
        f"<p>{LONG_PARAGRAPH}!<p>End",
        ["Title", LONG_PARAGRAPH, f"{LONG_PARAGRAPH}!", "End"],
    ),
    "an article that is mostly a list": (
        f"<article><p>{LONG_PARAGRAPH}<p>{'oak, ash, elm, yew;' * 30}",
        [LONG_PARAGRAPH, "oak, ash, elm, yew;" * 30],
    ),
    "code needs no stop words": (
        f"<article><p>{LONG_PARAGRAPH}</p><pre>{'total += price;' * 30}",
        [LONG_PARAGRAPH, "total += price;" * 30],
    ),
    "an article in a language with other stop words": (
        f"<article><p>{'Река поднялась ночью.' * 20}",
        ["Река поднялась ночью." * 20],
    ),
    "the body lies outside the article": (
        f"{LINKS}<article><h1>Title</h1><p>Lead.</article><div><p>{LONG_PARAGRAPH}<p>Short.<p>{LONG_PARAGRAPH}!</div>"
        f"{LINKS}<p>{'cheap pills casino bonus ' * 12}",
        ["Title", "Lead.", LONG_PARAGRAPH, "Short.", f"{LONG_PARAGRAPH}!"],
    ),
    "comments do not outweigh the article": (
        f"<article><h1>Title</h1><p>{LONG_PARAGRAPH}</article><h3>3 Comments</h3>"
        + f"<p>{LONG_PARAGRAPH}!" * 3,
        ["Title", LONG_PARAGRAPH],
    ),
    "named comments": (
        f'<p>{LONG_PARAGRAPH}</p><div id="userComments"><article>{LONG_PARAGRAPH}!</div>',
        [LONG_PARAGRAPH],
    ),
    "prose outside the article": (
        f"<p>{LONG_PARAGRAPH}!</p><article><header><h1>Title</h1></header>{LONG_PARAGRAPH}</article>",
        ["Title", LONG_PARAGRAPH],
    ),
    "articles nested in the article are replies": (
        f"<main><article><h1>Title</h1>{LONG_PARAGRAPH}<article>{LONG_PARAGRAPH}!</article></article><p>{LONG_PARAGRAPH}?</main>",
        ["Title", LONG_PARAGRAPH],
    ),
    "the headline shows an unmarked article": (
        f"<div><h1>Site</h1>{LINKS}</div><p>{LONG_PARAGRAPH}?</p><table><td><h1>Title</h1><p>{LONG_PARAGRAPH}<p>End"
        f"</td></table><div><b>Ann</b><p>{LONG_PARAGRAPH}!</div>",
        ["Title", LONG_PARAGRAPH, "End"],
    ),
    "sections with a headline each": (
        f"{LINKS}<div><h1>One</h1><p>{LONG_PARAGRAPH}</div><div><h1>Two</h1><p>{LONG_PARAGRAPH}</div>",
        ["One", LONG_PARAGRAPH, "Two", LONG_PARAGRAPH],
    ),
    "furniture in the article": (
        f"<article>{LONG_PARAGRAPH}<aside>Ad</aside>End{LINKS}More{LINKS}</article>",
        [LONG_PARAGRAPH, "End"],
    ),
    "a teaser is no article": (
        f"<div><p>{LONG_PARAGRAPH}</div>{LINKS}<article>A teaser</article>",
        [LONG_PARAGRAPH],
    ),
    "wrappers": (
        '<form><main class="has-sidebar">Kept<p hidden>Gone</p></main></form>',
        ["Kept"],
    ),
    "a form around the page": (
        f"<form>{LINKS}<p>{LONG_PARAGRAPH}<footer>{LONG_PARAGRAPH}!</footer></form>",
        [LONG_PARAGRAPH],
    ),
    "a layout named after its sidebar": (
        f'<div class="sidebar-left"><article class="comments-open"><h1>Title</h1>{LONG_PARAGRAPH}</article>'
        f'<div class="sidebar">{LONG_PARAGRAPH}?</div></div><div class="comments">{LONG_PARAGRAPH * 3}</div>',
        ["Title", LONG_PARAGRAPH],
    ),
    "furniture with a headline of its own": (
        f'<div class="masthead"><h1>Site</h1>{LONG_PARAGRAPH}</div><p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</p><form>Write to us',
        [f"{LONG_PARAGRAPH} {LONG_PARAGRAPH}"],
    ),
    "a long form below a short article": (
        f"<article><h1>Title</h1><p>Brief.<form><p>{LONG_PARAGRAPH}</form></article>",
        ["Title", "Brief."],
    ),
    "anchors and coloured code": (
        '<article><h2 id="related-work">Related work</h2><pre>x = 1 <b class="comment"># one',
        ["Related work", "x = 1 # one"],
    ),
    "icons and custom elements within a line": (
        "<article><p>See <svg><g><title/></g></svg> it <button>Copy</button> <x-day>today</x-day>.",
        ["See it today."],
    ),
    "self-closed tags": (
        '<article><iframe src="x"/><script src="y" /><svg/>Kept',
        ["Kept"],
    ),
    "white space and references": (
        "<article>a<br>b<br> <br>c<b>d</b>&nbsp;\n &lt;p&gt; &#x1F600;",
        ["a b", "cd <p> 😀"],
    ),
    "broken markup": (
        '<article><SCRIPT>"</p>x"</SCRIPT><!-- <p>y -->1 < 2<p title="a>b">z<a href="',
        ["1 < 2", "z"],
    ),
    "absurd references": (f"<article>&#{'9' * 5000}; &#xD800;", ["\ufffd \ufffd"]),
    "only menus": (LINKS, []),
    "comments that only their heading shows": (
        f"<article><h1>Title</h1><p>{LONG_PARAGRAPH}<h3>2 Comments</h3><h4>Ann</h4><p>{LONG_PARAGRAPH}!<h4>Bo</h4>"
        f"<p>{LONG_PARAGRAPH}?<h3>Leave a reply</h3>",
        ["Title", LONG_PARAGRAPH],
    ),
    "a section about comments": (
        f"<article><p>{LONG_PARAGRAPH}</p><h2>Comments</h2><p>{LONG_PARAGRAPH}!</p><h2>Strings</h2><p>{LONG_PARAGRAPH}?",
        [
            LONG_PARAGRAPH,
            "Comments",
            f"{LONG_PARAGRAPH}!",
            "Strings",
            f"{LONG_PARAGRAPH}?",
        ],
    ),
    "a count of comments above the text": (
        f"<article><h1>Title</h1><h4>2 Comments</h4><p>{LONG_PARAGRAPH}",
        ["Title", "2 Comments", LONG_PARAGRAPH],
    ),
    "comments that only their bylines show": (
        f"<div><h1>Title</h1><p>{LONG_PARAGRAPH}</div>"
        + f"<div><b>Ann wrote:</b><p>{LONG_PARAGRAPH}!</div>" * 8,
        ["Title", LONG_PARAGRAPH],
    ),
    "a quotation is no comment": (
        f"<article><p>{LONG_PARAGRAPH}<p>Ann wrote:</p><blockquote><p>{LONG_PARAGRAPH}!</blockquote>",
        [LONG_PARAGRAPH, "Ann wrote:", f"{LONG_PARAGRAPH}!"],
    ),
    "more names of furniture": (
        f'<article><p>{LONG_PARAGRAPH}</p><div class="adslot">Buy</div><div aria-label="Advertisement">Buy'
        '</div><ol class="commentlist"><li>First!</ol><div itemprop="comment">Second!</div>',
        [LONG_PARAGRAPH],
    ),
    "labels of adverts": (
        f"<article><h1>Advertisement</h1><p>{LONG_PARAGRAPH}<p>- ADVERTISEMENT -<p>Short.<p>Anzeige",
        ["Advertisement", LONG_PARAGRAPH, "Short."],
    ),
    "hidden by style": (
        '<article><p style="backface-visibility:hidden">Kept<p style="DISPLAY: None">Gone'
        '<p style="visibility:hidden">Gone',
        ["Kept"],
    ),
    "a copyright line below the text": (
        f"<p>{LONG_PARAGRAPH}<p>&copy; 2020 The Mill",
        [LONG_PARAGRAPH],
    ),
    "a heading above nothing but links": (
        f"<article><p>{LONG_PARAGRAPH}</p><h3>More</h3>{LINKS}",
        [LONG_PARAGRAPH],
    ),
    "a heading that links to itself": (
        f'<article><p>{LONG_PARAGRAPH}</p><h2><a href="#two">Part two</a></h2><p>{LONG_PARAGRAPH}',
        [LONG_PARAGRAPH, "Part two", LONG_PARAGRAPH],
    ),
    "a section named after its heading": (
        f'<article><section id="social-history"><h2>Social history</h2><p>{LONG_PARAGRAPH}</section>'
        f'<section id="newsletter"><h2>Newsletter</h2><p>{LONG_PARAGRAPH}!</section>',
        ["Social history", LONG_PARAGRAPH],
    ),
}


@pytest.mark.parametrize("page, expected", CASES.values(), ids=CASES)
def test_classifies_blocks_by_content_and_context(page, expected):
    assert extract_main_text(page) == "\n".join(expected)


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article(page):
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    assert values(queries.page_texts(spark, sample_dir("sf0.1"))) == sorted(
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in sample("pages", "sf0.1")
    )


def test_extraction_handles_empty_malformed_and_large_pages(spark):
    pages = [
        None,
        "",
        "<" * 50_000,
        "<b>" * 50_000 + "<hr>x" * 5000,
        f"<p>{LONG_PARAGRAPH}" * 5000,
    ]
    rows = [(None, None, None), *((n, None, page) for n, page in enumerate(pages))]
    rows += [(5, "repeated", "")] * 2
    actual = values(
        with_main_text(table(spark, rows, TYPES, "text")), "page_id", "text"
    )
    assert [text for _, text in actual] == [""] * 5 + [
        "\n".join([LONG_PARAGRAPH] * 5000),
        "",
        "",
    ]


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, -1])
def test_archive_deduplicates_identical_payloads(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    warc_like_payload = "WARC/1.1\r\n\r\nHTTP/1.1 200 OK\r\n\r\n" * 9
    pages = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "x" * 99,
        warc_like_payload,
        prose(300_000, 1),
    ] * 2
    url = "http://a.example/ é\r\n"
    rows = [
        (None, None, warc_like_payload),
        *((n, url, page) for n, page in enumerate(pages)),
    ]
    rows = sorted(
        [*rows, rows[11], rows[-2]], key=lambda row: -1 if row[0] is None else row[0]
    )
    table(spark, rows, TYPES, "digest", "payload").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, page in rows:
        payload = (page or "").encode()
        first_id = pages.index(page)
        is_revisit = len(payload) >= 100 and page_id not in (first_id, None)
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert values(queries.archive_round_trip(spark, str(tmp_path))) == expected


def test_sample_archive_round_trip_matches_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.archive_round_trip(spark, data_dir), ARCHIVE_ROUND_TRIP_SQL, data_dir
    )


def test_reads_only_selected_byte_ranges(spark, tmp_path):
    rows = [(n, f"http://a.example/{n}", prose(40, n % 5)) for n in range(6)]
    pages = table(spark, rows, TYPES).coalesce(1)
    warc.write_archive(pages, str(tmp_path), datetime(2020, 1, 2, tzinfo=UTC))
    (warc_path,), index = tmp_path.glob("*.warc.gz"), warc.read_index(
        spark, str(tmp_path)
    )
    content = gzip.decompress(warc_path.read_bytes()).decode()
    assert (
        content.count("WARC/1.1\r\n")
        == content.count("WARC-Date: 2020-01-02T00:00:00Z")
        == 6
    )
    assert (
        re.findall("Refers-To: (.*)", content)
        == re.findall("Record-ID: (.*)", content)[:1]
    )

    # Corrupt one record so that selecting it raises an error.
    corrupted = bytearray(warc_path.read_bytes())
    corrupted[index.filter("page_id = 2").first().offset + 40] ^= 1
    warc_path.write_bytes(corrupted)
    selected_df = warc.read_records(index.filter("url RLIKE '[135]$'"), str(tmp_path))
    assert values(selected_df, "page_id", "refers_to", "payload") == [
        (1, None, rows[1][2].encode()),
        (3, None, rows[3][2].encode()),
        (5, 0, None),
    ]
    with pytest.raises(Exception, match="damaged"):
        warc.read_records(index, str(tmp_path)).collect()


def test_coalesces_nearby_byte_ranges():
    ranges = [(0, 10), (0, 10), (12, 8), (40, 5), (45, 30), (75, 100)]
    groups = list(warc.coalesce_ranges(ranges, max_gap=5, max_read=50))
    assert groups == [ranges[:3], ranges[3:5], ranges[5:]]


def test_empty_input_produces_empty_archive_and_no_text(spark, tmp_path):
    table(spark, [], TYPES).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archive_round_trip(spark, str(tmp_path)).count() == 0
    assert queries.page_texts(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_read_pages_resolves_revisits_to_unselected_responses(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    # The combined size of the first payload's duplicates far exceeds a task's output batch size.
    payloads = [prose(20_000, 1), prose(50, 2), None, "<p>é😀", prose(50, 3)]
    rows = [(n, f"https://example.org/ü/{n}", payloads[n % 5]) for n in range(1500)]
    rows += [(1500, None, prose(50, 4)), rows[5], (None, None, payloads[1])]
    warc.write_archive(table(spark, rows, TYPES), str(tmp_path))
    index = warc.read_index(spark, str(tmp_path)).selectExpr(
        "*", "1 AS own", "1 AS response"
    )
    pages = warc.read_pages(
        index.filter("page_id >= 2 OR page_id IS NULL"), str(tmp_path)
    )
    actual = pages.selectExpr("page_id", "url", "md5(html)").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (page_id, url, hashlib.md5((page or "").encode()).hexdigest())
        for page_id, url, page in rows[2:]
    )
    assert warc.read_pages(index.filter("false"), str(tmp_path)).isEmpty()
