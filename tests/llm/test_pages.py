"""Web page operators on made-up pages."""

import json

from ledgerlens.llm import main_text, warc_derivatives
from ledgerlens.llm.html_blocks import read_page

PAGE = """<html><head><title>A &amp; B</title><style>p{{}}</style></head><body><nav><a href="/m">Menu</a></nav>
<div class="{style}">Read our paper, it is good</div><div class="story"><h1>Title {n}</h1><p><b>First   &eacute; {n}<br>line
<p>Second {n}</p><div class="comments"><p>Nice!</p></div></div><footer>End</footer>"""


def test_repeated_branches_of_a_site_are_removed(spark):
    pages = [(n, "http://a.example/x", PAGE.format(n=n, style="top")) for n in range(12)]
    pages += [(90, None, None), (91, "http://b.example", ""), (92, "http://b.example/1", PAGE.format(n=1, style="top"))]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string"))
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert texts[3] == "Title 3\nFirst é 3 line\nSecond 3"
    assert texts[90] == texts[91] == ""
    # One page alone can't tell what its site repeats.
    assert texts[92] == "Read our paper, it is good\nTitle 1\nFirst é 1 line\nSecond 1"


def test_pages_keep_text_that_others_do_not_repeat(spark):
    body = lambda n: f"<h1>Title {n}</h1><p>{'Shared' if n % 100 < 80 else f'Own {n}'}</p>"
    pages = [(n, "http://plain.example/", f"<body>{body(n)}") for n in range(100)]
    pages += [(n, "http://marked.example/", f"<body><article>{body(n)}</article>") for n in range(100, 200)]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string"))
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert texts[5] == "Title 5" and texts[95] == "Title 95\nOwn 95"
    assert texts[105] == "Title 105\nShared" and texts[195] == "Title 195\nOwn 195"


def test_notices_within_marked_articles_are_removed(spark):
    page = "<article><h1>Title {0}</h1><p>A long enough story of its own, the {0}th, is told here.</p><div>Get our app</div></article>"
    pages = [(n, "http://c.example/", page.format(n)) for n in range(12)]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()}[7] == "Title 7\nA long enough story of its own, the 7th, is told here."


def test_text_after_an_open_head_and_under_telling_classes():
    for start in ("<body class='has-sidebar'><article class='comments-open'>", "<p>", "<span>", ""):
        page = read_page(f"<html><head><title>T</title><style>p{{}}</style>\n{start}Text <b>here</b>")
        assert page.title == "T" and [b.text for b in main_text.candidate_blocks(page)] == ["Text here"]
    assert not read_page("<head><noscript><img><p>Hidden</p></noscript></head>").blocks


def test_derived_records_refer_to_their_response(spark):
    message = "HTTP/1.1 200 OK\r\nServer: x\r\nServer: y\r\n\r\n" + PAGE.format(n=1, style="top")
    rows = [("<r1>", "http://a.example/d/", "2026-01-01T00:00:00Z", "sha1:X", message), ("<r2>", None, None, None, None)]
    found = warc_derivatives.derive_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, payload_digest string, message string")).collect()
    assert sorted((r["refers_to"], r["record_type"]) for r in found) == [
        (i, k) for i in ("<r1>", "<r2>") for k in ("conversion", "metadata")]
    assert len({r["record_id"] for r in found}) == 4
    about = json.loads(next(r["content"] for r in found if r["refers_to"] == "<r1>" and r["record_type"] == "metadata"))
    assert about["headers"] == [["Server", "x"], ["Server", "y"]] and about["title"] == "A & B"
    assert about["links"] == ["http://a.example/m"]
    assert {r["payload_digest"] for r in found if r["refers_to"] == "<r1>"} == {"sha1:X"}
