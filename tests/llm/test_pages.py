"""Main text of pages and web archives, on made-up pages."""

from __future__ import annotations

import hashlib
import time

from spendtrail.llm import warc
from spendtrail.llm.main_text import extract_main_text, main_text

PROSE = "The river rose again on Monday and several roads near the old mill were closed until noon."


def test_main_text_leaves_out_page_furniture():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{a:1}}</style></head><body class="home">
    <div class="cookie-notice">We use cookies to make this site better for every reader of it.</div>
    <header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
    <article><h1>Floods &amp; rain</h1><p>{PROSE} <b>More</b>&nbsp;to<br>come.<p>Yes.</p>
    <script>var x = "</p><p>no";</script><!-- <p>no</p> --><div class="ad">Buy this wonderful umbrella today, friends.</div>
    <section id="comments"><p>{PROSE}</p></section></article>
    <aside><p>{PROSE}</p></aside><form><p>Sign up</p></form><footer>&copy; 2024 {PROSE}</footer>"""
    assert main_text(page) == f"Floods & rain\n\n{PROSE} More to come.\n\nYes."


def test_quotes_delimit_values_after_an_equals_sign_only():
    page = f"""<article><p data-by=O'Neil title = "a > b">{PROSE}</p><p it's>We didn't know.</p></article>"""
    assert main_text(page) == f"{PROSE}\n\nWe didn't know."


def test_text_hidden_to_the_end_stays_hidden():
    for end in ("<script>if (a > b) no", "<!-- no > no", "<style>p", "<script>"):
        assert main_text(f"<article><p>{PROSE}</p>{end}") == PROSE, end


def test_broken_pages_take_little_time():
    began = time.process_time()
    assert main_text(f"<article><p>{PROSE}</p></article>" + "a <b " * 20_000).startswith(PROSE)
    assert main_text("<b class=ad><div>" * 20_000 + "</i></b>x" * 20_000 + f"<article><p>{PROSE}</p></article>").endswith(PROSE)
    assert main_text("<div>" * 20_000 + "</b></section>" * 20_000 + f"<article><p>{PROSE}</p></article>") == PROSE
    assert time.process_time() - began < 3


def test_main_text_without_an_article_element():
    page = f"<body><div><a href=x>Home</a> <a href=y>News</a></div><div><p>{PROSE}</p><p>{PROSE}</p></div><div><a href=z>Imprint</a></div>"
    assert main_text(page) == f"{PROSE}\n\n{PROSE}"


def test_text_after_empty_and_custom_elements_is_kept():
    for tag in ('<svg width="9" />', "<svg/>", "<math/>", "<button-group></button-group>", "<title-card>", "<svg><path/></svg>"):
        page = f"<article><p>{PROSE}</p>{tag}<p>{PROSE}</p><svg><text>no</text></svg><p>{PROSE}</p></article>"
        assert main_text(page) == "\n\n".join([PROSE] * 3), tag


def test_names_around_an_article_do_not_hide_it():
    article = f'<h1>Floods</h1><p>{PROSE}</p><section id="related-work"><h2 id="search">Search</h2><p>{PROSE}</p></section>'
    expected = f"Floods\n\n{PROSE}\n\nSearch\n\n{PROSE}"
    for wrapper in ("layout has-sidebar", "with-header", "widget page", "content"):
        for tag in ("article", "main"):
            page = f'<div class="{wrapper}"><{tag}>{article}<div class="ad">Buy this umbrella.</div></{tag}></div>'
            assert main_text(page) == expected, (wrapper, tag)
    teaser = f'<div class="related"><article><p>{PROSE}</p></article></div>'
    assert main_text(f"<article>{article}</article>{teaser}") == expected
    long = " ".join([PROSE] * 5)
    assert main_text(f'<div class="search-widget"><p>{long}</p><p>{long}</p><p>{long}</p></div>') == "\n\n".join([long] * 3)


def test_odd_pages(spark):
    rows = [(1, None, "old"), (2, "", "old"), (3, "<", "old"), (4, "<article>a < b", "old"), (5, "<article>" + "x " * 300_000, "old")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert (found[1], found[2], found[4], len(found[5])) == ("", "", "a < b", 599_999)


def test_archive_round_trip(spark, scratch_dir):
    big, tricky = "é" * 60, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 4
    rows = [(5, "http://a", big), (2, None, big), (9, "http://b\r\nX: y", big), (3, "u", "small"), (4, "u", "small"), (6, "u", None), (7, "u", tricky), (8, "u", tricky)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archive = warc.write_archive(pages, f"{scratch_dir}/archive")
    records = warc.read_archive(spark, f"{scratch_dir}/archive", archive)
    stored = {r.record_id: r.payload for r in records.where("record_type = 'response'").collect()}
    assert {k: bytes(v).decode() for k, v in stored.items()} == {"2": big, "3": "small", "4": "small", "6": "", "7": tricky}
    found = {int(r.record_id): r for r in warc.resolve_revisits(records).collect()}
    for page_id, _, html in rows:
        body = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {5: "2", 9: "2", 8: "7"}
    empty = warc.write_archive(pages.limit(0), f"{scratch_dir}/empty")
    assert warc.read_archive(spark, f"{scratch_dir}/empty", empty).count() == 0
