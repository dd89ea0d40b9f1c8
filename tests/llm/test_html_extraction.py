"""Tests for the suffix array against a naive sort, and for text extraction on synthetic sites with known articles."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymix.llm.html_extraction import (
    _hash_words,
    _parse_pages,
    _build_cell_requests,
    _Site,
    extract_main_text,
    page_main_texts,
)
from staymix.llm.markup import read_pages
from staymix.llm.shared_keys import get_response_keys
from staymix.llm.suffix_array import RepeatedSubstrings, build_suffix_array
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_df, in_order, generate_text, write_corpus

_HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "<!--",
    "<![",
    "p",
    "div",
    "svg",
    "b hidden",
    " a='",
    "&#",
    "9" * 5000,
    "x",
]


def extract_texts(
    spark, pages: list[str], host: str = "one.example", **options
) -> list[str]:
    rows = [
        (page_id, f"https://{host.format(page_id)}/{page_id}", html)
        for page_id, html in enumerate(pages)
    ]
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(make_df(spark, "pages", rows), **options),
            "page_id",
            "text",
        )
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-1, 2), max_size=60), st.integers(1, 5))
def test_suffix_array_and_cross_document_repeats_match_brute_force(tokens, length):
    array = np.array(tokens, np.int64)
    positions = range(len(tokens))
    assert build_suffix_array(array).tolist() == sorted(
        positions, key=lambda start: tokens[start:]
    )
    repeats = RepeatedSubstrings(array, np.full(len(tokens), length))
    starts = range(len(tokens) - length + 1)
    ngrams = [tokens[start : start + length] for start in starts]
    shared_starts = [
        a
        for a in starts
        for b in starts
        if a // 20 != b // 20 and ngrams[a] == ngrams[b]
    ]
    coverage_mask = repeats.cover(repeats.spread(np.arange(len(tokens)) // 20) > 1)
    assert coverage_mask.tolist() == [
        any(start <= position < start + length for start in shared_starts)
        for position in positions
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(_HTML_FRAGMENTS)))
def test_malformed_html_parses_into_valid_blocks(fragments):
    (blocks,) = read_pages(["".join(fragments)])
    assert all(
        block.text and index < block.reach <= len(blocks)
        for index, block in enumerate(blocks)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("a\0\xe9", max_size=30)), st.integers(0, 3))
def test_word_hashes_are_position_independent_and_do_not_collide(words, offset):
    hashes = _hash_words(pa.array(words, pa.string())[offset:]).tolist()
    assert hashes == [_hash_words(pa.array([word]))[0] for word in words[offset:]]
    assert len(set(hashes)) == len(set(words[offset:]))


def make_site_shard(pages: list[str], repeat_tokens: int) -> _Site:
    rows = [
        {"host": "one.example", "shard": 0, "shards": 2, "cells": 2**40, "html": html}
        for html in pages
    ]
    return _Site(
        pa.Table.from_batches(_parse_pages([pa.RecordBatch.from_pylist(rows)])),
        repeat_tokens,
    )


def test_shard_requests_far_fewer_cells_than_it_has_windows():
    site = make_site_shard(
        [generate_text(seed, 500) for seed in range(10)], repeat_tokens=8
    )
    assert (
        0
        < len(get_response_keys(_build_cell_requests(site), "cells"))
        < 0.6 * len(set(site.hashes))
    )


@pytest.mark.parametrize("repeat_tokens", [1, 3, 4, 8, 13])
def test_identical_windows_map_to_same_cell_across_shards(repeat_tokens):
    pages = [
        f"<p>{generate_text(n, 20 + n)} {generate_text(9, 30)} {generate_text(-n)}<p>Print<p>{generate_text(n + 20)}"
        for n in (1, 2)
    ]
    sites = [make_site_shard([page], repeat_tokens) for page in pages]
    left_cells, right_cells = (
        dict(zip(site.hashes, site.cell_of_window)) for site in sites
    )
    assert len(left_cells.keys() & right_cells.keys()) >= 10
    assert all(
        left_cells[window_hash] == right_cells[window_hash]
        for window_hash in left_cells.keys() & right_cells.keys()
    )


def test_removes_repeated_boilerplate_in_every_shard_without_markup_hints(spark):
    def make_page(seed: int) -> str:
        ad = f"<div class=q><p>{generate_text(1000 + seed % 3, 12)}</p></div>"
        ending = (
            f"<p>{generate_text(-seed - 500)} {generate_text(2000, 18)}</p><p>Print</p>"
        )
        article = f"<div><p>{generate_text(seed)}</p>{ad}{ending}</div>"
        return f"<body><div><p>{generate_text(2001, 30)}</p></div>{article}<div><p>Imprint</p></div></body>"

    articles = [
        f"{generate_text(seed)} {generate_text(-seed - 500)}" for seed in range(120)
    ]
    assert (
        extract_texts(spark, [make_page(seed) for seed in range(120)], shard_pages=40)
        == articles
    )


def test_removes_ads_repeated_across_shards_for_any_shard_size(spark):
    articles = [generate_text(seed) for seed in range(120)]
    pages = [
        f"<div><p>{text}<div class=q>{generate_text(1000 + n % 60, 12)}</div></div>"
        for n, text in enumerate(articles)
    ]
    for shard_pages in (1, 10, 120):
        assert extract_texts(spark, pages, shard_pages=shard_pages) == articles


def test_duplicates_count_once_and_rare_slot_is_kept_for_any_shard_size(spark):
    articles = [[generate_text(seed), generate_text(700, 12)] for seed in range(4)] + [
        [generate_text(seed)] for seed in range(4, 60)
    ]
    articles += [[generate_text(60), generate_text(700, 12)]] * 60
    pages = [
        f"<nav>Menu {n}</nav><div><p>{'<p class=q>'.join(blocks)}</div>"
        for n, blocks in enumerate(articles)
    ]
    for shard_pages in (8, 200):
        assert extract_texts(spark, [*pages, None, ""], shard_pages=shard_pages) == [
            *map(" ".join, articles),
            "",
            "",
        ]


def test_preserves_full_article_for_quotations_duplicates_and_near_duplicates(spark):
    footer = generate_text(900, 18)
    quote = generate_text(901, 60)
    articles = [
        *([generate_text(seed), quote] for seed in range(4)),
        *([generate_text(seed)] for seed in range(4, 10)),
        *[[generate_text(10)]] * 30,
        *([generate_text(11, 200), f"Edition {edition}"] for edition in range(60)),
        [generate_text(12), footer],
    ]
    pages = [
        f"<div class=c><p>{'<p>'.join(blocks)}</div><div class=f>{footer}</div>"
        for blocks in articles
    ]
    assert extract_texts(spark, pages) == [" ".join(blocks) for blocks in articles]


def test_single_page_hosts_use_markup_heuristics(spark):
    cases = {
        "<title>T</title><script>a='</p>'</script><style>p{}</style>Seen": "Seen",
        "<p>a &amp;\n <b>b</b>c<br>d<!-- e --></p>": "a & bc d",
        "<header>H</header><article><header><h1>Title</h1></header>Body<aside>S</aside></article><p>Else": "Title Body",
        "<article>Post<article>Comment</article></article><div id=comments><article>More</article></div>": "Post",
        "<div class='page has-sidebar'><p>Text<div class=cookieNotice>Accept</div><p>on</div>": "Text on",
        "<div class=sidebar-left><div><h1>Title</h1>Body</div><div class=sidebar>Side</div></div>": "Title Body",
        "<form><div class=x>Buy</div><div class=post-header><h1>Title</h1></div><div>The body</div>": "Title The body",
        "<div class=x>Buy now</div><div><h1>Title</h1>The body</div>": "Title The body",
        "<form>Search</form><p>Found": "Found",
        "<form><main><p>Inside<span hidden><span>un</span>seen</span><button>Go</button> it</main></form>": "Inside it",
        "<ul><li><a href=/>Home</a><li><a href='/a>b'>About</a></ul>Text": "Text",
        "<p>See <a href=x>it</a>, as 1 < 2": "See it, as 1 < 2",
        f"<div class=a><p>{generate_text(1)}</div><div class=b><div class=c>{generate_text(2, 20)}</div></div>": generate_text(
            1
        ),
        "<p>&lt;p&gt; &#x1F600; &#000000000065;<a href='cut off": "<p> \U0001f600 A",
    }
    assert extract_texts(spark, list(cases), host="{}.example") == list(cases.values())


def test_returns_text_for_every_edge_case_row(spark, tmp_path):
    long_text = generate_text(1, 100_000)
    pages = [
        (1, None, None, ""),
        (2, "http://a.example/", "", ""),
        (3, "http://b.example/", "<nav>Only a menu</nav>", ""),
        (None, "not a url", "Plain \U0001f600", "Plain \U0001f600"),
        *[(4, "HTTP://user@C.example:80", "<p>Twice", "Twice")] * 2,
        (5, "//c.example", "<div>" * 20_000 + long_text, long_text),
    ]
    result_df = page_main_texts(spark, write_corpus(tmp_path, pages=pages))
    expected = in_order(
        (page_id, url, text, len(text)) for page_id, url, _, text in pages
    )
    assert (
        collect_sorted_rows(result_df, "page_id", "url", "text", "n_chars") == expected
    )
    assert (
        collect_sorted_rows(page_main_texts(spark, write_corpus(tmp_path / "empty")))
        == []
    )
