"""Language identification on held-out documents, and derivatives of made-up responses."""

import base64
import gzip
import hashlib
import time
import zlib

from pyspark.sql import functions as F

from paylens.llm import archives, language
from paylens.llm.tables import read_documents


def test_held_out_languages(spark, data_dir):
    found = language.corpus_languages(spark, f"{data_dir}/sf0.01")
    truth = read_documents(spark, f"{data_dir}/sf0.01").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97 and found.count() == truth.count()


def test_texts_without_letters_and_labels(spark):
    rows = spark.createDataFrame([(1, "the cat sat on the mat", "en"), (2, "der Hund und die Katze", "de"),
                                  (3, None, "en"), (4, "12 34 !?", None), (5, "", None), (None, "é", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_language(rows, language.fit_languages(rows)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert found[None].lang_pred in ("en", "de") and all(0 <= r.score <= 1 for r in found.values())
    empty = rows.limit(0)
    assert language.identify_language(empty, language.fit_languages(empty)).count() == 0


def test_derivatives_link_to_their_response(spark):
    # Made-up pages, one cut short and one without an HTTP head.
    page = ('<html lang="fr"><head><title>Caf&eacute;</title><style>p{}</style></head><body><p>Un&nbsp;<b>deux</b><br>trois'
            '<script>var x="<p>no</p>"</script><a href="/a?b=1&amp;c=2">ici</a></p></body></html>').encode("latin-1")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Id: 7\r\n\r\n" + page
    rows = spark.createDataFrame([("<urn:1>", "http://a/", "2024-01-01T00:00:00Z", bytearray(block), 1),
                                  (None, None, None, None, 2), ("<urn:3>", "http://c/", None, bytearray(b"<p>bare \xff"), 3)],
                                 "record_id string, target_uri string, warc_date string, block binary, refers_to int")
    made = archives.build_derivatives(rows).collect()
    assert len(made) == 6 and len({r.record_id for r in made}) == 6
    meta, text = (next(r for r in made if r.refers_to == "<urn:1>" and r.record_type == kind)
                  for kind in ("metadata", "conversion"))
    assert text.content == "Un deux\ntroisici"
    assert "title: Café\r\n" in meta.content and "outlink: /a?b=1&c=2\r\n" in meta.content and "language: fr" in meta.content
    assert [tuple(h) for h in text.source_headers] == [("Content-Type", "text/html; charset=latin-1"), ("X-Id", "7")]
    assert f"source-payload-digest: {text.source_payload_digest}\r\n" in meta.content
    assert b"source-header: X-Id: 7\r\n" in archives.warc_record(meta.asDict())
    assert text.source_payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()
    assert text.block_digest == archives.digest(text.content.encode()) and text.content_length == len(text.content.encode())
    assert b"WARC-Refers-To: <urn:1>\r\n" in archives.warc_record(text.asDict())
    assert archives.build_derivatives(rows.limit(0)).count() == 0


def response(headers, body):
    return b"HTTP/1.1 200 OK\r\n" + headers.encode() + b"\r\n\r\n" + body


def test_encoded_bodies_are_read():
    page = ("<p>" + "Käse und Brot " * 9000 + "</p>").encode()
    text = ("Käse und Brot " * 9000).strip()
    chunked = b"".join(b"%x;note\r\n%s\r\n" % (len(page[i:i + 999]), page[i:i + 999]) for i in range(0, len(page), 999)) + b"0\r\n\r\n"
    bare = zlib.compressobj(wbits=-15)
    packed = gzip.compress(page)
    for headers, body in [
            ("Content-Encoding: gzip", packed), ("content-encoding: GZIP", gzip.compress(page[:999]) + gzip.compress(page[999:])),
            ("Content-Encoding: deflate", zlib.compress(page)), ("Content-Encoding: deflate", bare.compress(page) + bare.flush()),
            ("Transfer-Encoding: chunked", chunked), ("Content-Encoding: gzip", page), ("Transfer-Encoding: chunked", page),
            ("Content-Encoding: br", page),  # decoded by the crawler, header kept
            ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", b"%X\r\n%s\r\n0\r\n\r\n" % (len(packed), packed))]:
        meta, made = archives.derive("<urn:1>", None, None, response(headers, body))
        assert made["content"] == text, headers
        assert made["source_payload_digest"] == archives.digest(body)
    cut = archives.derive("<urn:1>", None, None, response("Content-Encoding: gzip", packed[:-20]))[1]["content"]
    assert text.startswith(cut[:-1]) and len(cut) > 1000
    assert archives.derive("<urn:1>", None, None, response("Content-Encoding: br", bytes(range(256))))[1]["content"] == ""


def test_text_of_untidy_pages():
    # Made-up pages with quotes, unclosed parts and stray signs.
    for page, text in [('<p title="a > b">x</p>', "x"), ("<p title=it's>x</p> y'", "x\ny'"), ("a < b && c <3", "a < b && c <3"),
                       ("one\ntwo<br/>three", "one two\nthree"), ("<pre>a  b\nc</pre>d", "a b\nc\nd"), ("x<!-- <p>y", "x"),
                       ("x<script>if (a<b) '</p>'</SCRIPT >y", "xy"), ("x<a href=", "x"), ("&amp;lt;p&gt;", "&lt;p>"), ("", ""),
                       ("<template><p>no</p></template>yes", "yes"), ("<title>t</title><div>a<b>b</b></div>", "ab")]:
        assert archives.read_page(page)[0] == text, page
    fields = archives.read_page("<HTML LANG='de'><a class=x HREF='/a?b&amp;c'>1</a><a href=/d>2</a><a href=/d>3</a><a>4</a><a href = \"it's'\">5</a>")[1]
    assert fields == [("language", "de"), ("outlink", "/a?b&c"), ("outlink", "/d"), ("outlink", ""), ("outlink", "it's'")]


def test_unclosed_markup_takes_time_in_proportion():
    for part in ("<script", "<a href=\"", "<!--", "<title>", "<p a='", "</", "<a b=c "):
        begun = time.monotonic()
        archives.read_page(part * 200_000)
        assert time.monotonic() - begun < 5, part
