"""Archives, page texts and preference pairs."""

from __future__ import annotations

import hashlib
import io
import random
import time
import zlib

from adpulse.llm import article_text, preferences, warc


def test_archive_round_trip(spark, scratch):
    big = random.Random(1).randbytes(9_000_000).hex()
    # Made-up pages: null, small equal, large equal and very long payloads.
    pages = [(1, "u", None), (2, "u", "x" * 50), (3, "u", "x" * 50), (4, None, "é" * 600), (5, "a b", "é" * 600), (6, "u", big), (None, "u", "n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    got = {r.page_id: r for r in warc.read_archives(spark, scratch, range_bytes=1 << 20).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got[page_id].payload == (None if page_id == 4 else payload)
    assert (got[4].record_type, got[4].refers_to, got[5].record_type) == ("revisit", 5, "response")


def test_every_range_owns_its_records():
    # Payloads that hold the gzip magic must not start a record.
    rng = random.Random(2)
    records = [b"WARC/1.1\r\nn: %d\r\n\r\n" % i + warc.GZIP_MAGIC * 3 + rng.randbytes(rng.randrange(2000)) for i in range(60)]
    archive = b"".join(zlib.compress(r, rng.choice((0, 6)), 31) for r in records)
    for size in (97, 1000, len(archive)):
        parts = [warc.records_in_range(io.BytesIO(archive), at, at + size) for at in range(0, len(archive), size)]
        assert [r for part in parts for r in part] == records


def test_article_text():
    tree = article_text.trained_tree()
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies to make this page work well for all of our many readers.</div>
    <article><h1>A &amp; B</h1><p>First   <b>bold</b><br>line.<p>Short.</p><div class="ad">Buy now</div></article>
    <section id="comments"><p>I think this article is wrong in many ways and should be changed.</p></section>
    <footer>Imprint</footer></body></html>"""
    assert article_text.main_text(page, tree) == "A & B\nFirst bold line.\nShort."
    for broken in (None, "", "<", "<p", "a < b", "<div class='x", "<script>never closed", "</div></div>"):
        assert isinstance(article_text.main_text(broken, tree), str)


def test_preferences(spark):
    # Made-up chat turns.
    u, a, b = ("user", "hi"), ("assistant", "good"), ("assistant", "bad <|im_end|>")
    pairs = [(1, [u, a, u, a], [u, a, u, b]), (2, [u, a], [u, a]), (3, None, [u, b]), (4, [], None), (5, [u, a, u], [u, a])]
    turns = "array<struct<role:string,text:string>>"
    rows = spark.createDataFrame(pairs, f"pair_id long, chosen {turns}, rejected {turns}")
    got = {r.pair_id: r for r in preferences.format_preferences(rows).collect()}
    assert [got[i].n_prompt_turns for i in range(1, 6)] == [3, 2, 0, 0, 2]
    assert [got[i].different for i in range(1, 6)] == [True, False, True, False, True]
    (span,) = got[1].chosen_loss
    assert got[1].chosen[span.start : span.end] == "good<|im_end|>"
    assert got[1].prompt.count("<|im_start|>") == 3 and got[1].rejected.count("<|im_end|>") == 1
    assert got[2].chosen == got[2].rejected == "" and got[4].prompt == ""


def _text(html):
    return article_text.main_text(html, article_text.trained_tree())


def test_wrappers_with_telling_names_keep_their_article():
    # Made-up pages: class names mention parts that the element does not consist of.
    story, other = " ".join(["story"] * 60), " ".join(["aside"] * 50)
    pages = [
        f"<div class='content with-sidebar'><p>{story}</p></div><div class='sidebar'>{other}</div>",
        f"<article class='post has-comments'><p>{story}</p></article><div id='comments'><article class='comment'>{other}</article></div>",
        f"<form id='page'><div class='sidebar-layout'><p>{story}</p></div><nav>{other}</nav></form>".replace(other, "menu"),
        f"<article><p>{story}</p><div class='share'>{other}</div></article>",
        f"<article><p>{story}</p><ul>{'<li><a href=x>other news today</a></li>' * 4}</ul></article>",
    ]
    assert [_text(page) for page in pages] == [story] * len(pages)
    assert _text(f"<div class='entry-header'><h1>A title for it</h1></div><p>{story}</p>").endswith(story)
    linked = f"<article><p>{story}</p><p><a href=x>one linked line</a></p><p>{story}</p></article>"
    assert _text(linked).split("\n") == [story, "one linked line", story]


def test_broken_markup_takes_time_in_proportion():
    for broken in ("<p ", '<a b="', "<iframe>", '<a ">" ', "<ul></div>", "<!x", "<a href='"):
        started = time.process_time()
        _text(broken * (400_000 // len(broken)))
        assert time.process_time() - started < 5, broken


def test_articles_of_odd_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>" + "word " * 50), (3, "u", "<p>" + "word " * 50), (None, "u", "<nav>menu")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted(article_text.extract_articles(pages).collect(), key=repr)
    assert sorted((r.page_id or 0, r.n_chars) for r in got) == [(0, 0), (1, 0), (2, 0), (3, 249), (3, 249)]
    assert article_text.extract_articles(pages.limit(0)).count() == 0


def test_records_of_other_writers():
    # Made-up records: header names in lower case, a revisit without a digest, one with a digest of another kind.
    head = b"warc/1.1\r\nwarc-type: %b\r\ncontent-length: 42\r\nWarc-Target-Uri: u\r\n%b\r\n"
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\nbody"
    assert warc.parse_record(head % (b"response", b"") + http)[1:5] == ("response", "u", None, 4)
    for digest in (b"", b"warc-payload-digest: md5:00\r\n"):
        assert warc.parse_record(head % (b"revisit", digest) + http)[1:] == ("revisit", "u", None, 4, None, None)
