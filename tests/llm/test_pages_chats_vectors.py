"""Archives, page texts, conversations and vector search: round trips and plain versions.
All pages, turns and vectors are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile
import time

from pyspark.sql import functions as F

from orderly.llm.chat import format_conversations, parse_conversation
from orderly.llm.main_text import extract_main_text, main_text
from orderly.llm.warc import base32_sha1, read_warc, write_warc


def test_archives_round_trip_and_are_the_same_on_every_run(spark):
    rows = [(i, f"http://a/{i % 7}\n", None if i % 10 == 0 else f"<p>page {i % 40}é</p>\r\n\r\n" * (1 + i % 3)) for i in range(120)]
    rows += [(None, None, "<p>no id</p>"), (500_000, "u", "far")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = []
    for source in (pages, pages.repartition(5)):
        folder = tempfile.mkdtemp(prefix="orderly-warc-") + "/archive"
        write_warc(source, folder, range_bytes=1000, file_bytes=2000)
        files.append({f: open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.startswith("pages-")})
        got = {r["page_id"]: r for r in read_warc(spark, folder).collect()}
        first: dict[str, int] = {}
        for page_id, url, html in rows:
            data, record = (html or "").encode(), got[page_id]
            original = first.setdefault(html or "", page_id)
            again = original != page_id
            assert (record["url"], record["payload_bytes"], record["payload_digest"]) == (url or "", len(data), base32_sha1(data))
            assert (record["record_type"], record["refers_to"]) == (("revisit", original) if again else ("response", None))
            assert record["payload"] == (None if again else data)
    assert len(files[0]) > 2 and files[0] == files[1]
    empty = tempfile.mkdtemp(prefix="orderly-warc-") + "/archive"
    assert write_warc(pages.limit(0), empty).count() == 0 and read_warc(spark, empty).count() == 0


def test_archives_spread_pages_whatever_their_ids(spark):
    rows = [(i, "u", f"page {i:05d}") for i in range(1000)] + [(1 << 60, "u", "far away")] + [(None, "u", f"none {i:05d}") for i in range(1000)]
    folder = tempfile.mkdtemp(prefix="orderly-warc-") + "/archive"
    files = write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, range_bytes=1000).collect()
    assert sum(f["records"] for f in files) == 2001 and max(f["records"] for f in files) < 250


def test_main_text_leaves_out_what_stands_around_an_article(spark):
    around = '<nav><a href="/">Home</a></nav><header>Site</header><div class="cookie-notice">We use cookies, always.</div>'
    story = "<h1>Title</h1><p>One,\n two &amp; three<br>four.<p><b>Five</b>, six <i>seven</i>.</p><ul><li>eight</li></ul>"
    after = '<form>Sign up</form><section id="comments"><p>Great, great, great, really great story, thanks!</p></section><footer>©</footer>'
    want = "Title\n\nOne, two & three four.\n\nFive, six seven.\n\neight"
    for opening, closing in (("<article>", "</article>"), ("<div>", "</div>"), ('<div id="content">', "</div>")):
        page = f"<html><head><title>T</title><script>var a='<p>'</script></head><body>{around}{opening}{story}{closing}{after}</body>"
        assert main_text(page) == want
    assert main_text("") == "" and main_text("<p>short") == "short" and main_text("<div>" * 20_000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>x")], "page_id long, url string, html string")
    assert [tuple(r) for r in extract_main_text(pages).orderBy("page_id").collect()] == [(1, None, ""), (2, "u", "x")]


def test_main_text_of_pages_without_the_end_of_the_head():
    head = "<html><head><meta charset=utf-8><title>T</title> <script>var a='<p>'</script><template><p>no</p></template>\n"
    for page in ("<body><p>One.", "<p>One.", "<body><article><p>One.</article>", "One.", "One.<br>"):
        assert main_text(head + page) == "One."


def test_main_text_keeps_articles_whose_names_mention_their_surroundings():
    story = "<p>" + "One, two and three. " * 20 + "</p>"
    want = " ".join(["One, two and three."] * 20)
    for names in ('class="content has-sidebar"', 'class="no-sidebar"', 'class="elementor-widget elementor-widget-theme-post-content"',
                  'class="widget"', "id=comments", 'class="right-sidebar"'):
        assert main_text(f"<body><div {names}>{story}</div></body>") == want
    linked = '<p title="the hidden cost">See <a href="/hidden-gems" data-id="nav">the gems</a>.</p>'
    assert main_text(f"<body><div>{story}{linked}</div></body>") == want + "\n\nSee the gems."
    comments = f'<div class="comments-area">{story * 9}</div><div class="site-footer">{story}</div>'
    for tag in ("div", "article", "main"):
        assert main_text(f"<body><{tag}>{story}</{tag}>{comments}</body>") == want
    assert main_text(f'<body><div class="ad">{story}</div><article><p>Short.</article></body>') == "Short."
    assert main_text(f'<body><main>{story}</main><div class="sidebar">{story * 9}</div></body>') == want


def test_main_text_keeps_all_sections_of_an_article_without_a_mark():
    long, short = "a, b, c, d, " + "e" * 288, "f, " + "g" * 147
    links = "<ul>" + '<li><a href="/">Elsewhere, far away</a></li>' * 9 + "</ul>"
    first, second = f"<section>{f'<p>{long}</p>' * 4}</section>", f"<section><p>{short}</p></section>"
    want = [*[long] * 4, short]
    assert main_text(f"<body>{links}<div>{first}{second}</div></body>").split("\n\n") == want
    assert main_text(f"<body>{links}<div><div>{first}</div>{links}<div>{second}</div></div></body>").split("\n\n") == want
    beside = '<ul><li>h</li></ul><table><tr><td>i</td></tr></table>bare <a href="/">j</a> text'
    assert main_text(f"<body><div>{first}{second}{beside}</div></body>").split("\n\n") == [*want, "h", "i", "bare j text"]
    assert main_text('<body><div><p>One, two. <a href="/">Three, four and five</a></p></div><p>Six.</body>') == "One, two. Three, four and five\n\nSix."


def test_conversations_read_back_whatever_they_say(spark):
    rng = random.Random(5)
    parts = ["[INST]", "[/INST]", "</s>", "<s>", "\\", "[", "<", "ok", " ", "\n", "é😀", "[ROLE]", "[TEXT]", "[/ROLE]", "<<SYS>>", "\x01", "$1"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool", None]), "".join(rng.choices(parts, k=rng.randint(0, 9))) or None)
            for c in range(200) for t in range(rng.randint(1, 5))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = format_conversations(turns).withColumn("back", parse_conversation(F.array_join(F.transform("segments", lambda s: s["text"]), "")))
    for row in out.collect():
        own = sorted(r[1:] for r in rows if r[0] == row["conv_id"])
        assert [tuple(t) for t in row["back"]] == [(role or "", text or "") for _, role, text in own]
        assert sum(s["learned"] for s in row["segments"]) == sum(role == "assistant" for _, role, _ in own)


def test_turn_order_is_validated(spark):
    cases = {"ua": True, "sua": True, "uaua": True, "u": False, "au": False, "uu": False, "sa": False, "uxa": False}
    role = {"u": "user", "a": "assistant", "s": "system", "x": None}
    rows = [(k, t, role[c], "hi") for k in cases for t, c in enumerate(k)]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    assert {r["conv_id"]: r["valid"] for r in format_conversations(turns).collect()} == cases


def test_main_text_leaves_out_comments_inside_a_short_article():
    story, comments = "<p>Short, but all there is.</p>", "<p>" + "Great, great, really great story. " * 20 + "</p>"
    for names in ('id="comments"', 'class="comment-list"', 'class="disqus thread"'):
        assert main_text(f"<body><article>{story}<section {names}>{comments}</section></article>") == "Short, but all there is."
    assert main_text(f'<body><article><h1>Title</h1><div class="ad-container">{comments}</div></article>').startswith("Title\n\nGreat")


def test_main_text_of_broken_markup():
    assert main_text('<p>One <a href="two>three</a> four') == "One three four"
    begin = time.process_time()
    assert main_text("<b>" * 20_000 + "</i>" * 20_000 + "<p>x") == "x"
    assert time.process_time() - begin < 10
