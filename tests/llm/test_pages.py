"""Operators on web pages, odd rows included."""

from base64 import b32encode
from hashlib import sha1
from random import Random

from learnlytics.llm import page_wrappers, url_filter, warc_archive
from learnlytics.session import fresh_dir

PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div>{0}<div id="comments"><p>first!</p></div><footer>&copy; x</footer></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, 1, "x") for i, (url, html) in enumerate(rows)], "page_id bigint, url string, html string, size int, digest string")


def test_text_of_articles(spark):
    article = "<article><header><h1>A &amp; B</h1></header><p><b>one\n two<br>three<p>four<form>mail</form><ul><li>x<li>y</ul></article>"
    plain = "<div class=body><div class=text{0}><p>long running text {0} of the page</p><p>and more of it {0}</p></div></div>"
    rows = [("http://a.org/1", PAGE.format(article)), *((f"http://b.org/{i}", PAGE.format(plain.format(i))) for i in range(3))]
    rows += [("http://a.org/2", None), (None, ""), ("x", "just text"), ("http://a.org/3", "<p>cut <b")]
    found = [r.text for r in page_wrappers.extract_text(pages(spark, rows)).orderBy("page_id").collect()]
    assert found[0] == "A & B\none two three\nfour\nx\ny"
    assert found[1:4] == [f"long running text {i} of the page\nand more of it {i}" for i in range(3)]
    assert found[4:] == ["", "", "just text", "cut"]
    assert page_wrappers.extract_text(pages(spark, [])).count() == 0


def test_title_and_lead_beside_the_text_stay(spark):
    body = "<div class=wrap><h1>Title {0}</h1><p>lead {0}</p><div class=text><p>{1}</p><p>{1}</p></div></div>"
    rows = [(f"http://c.org/{i}", PAGE.format(body.format(i, "long running text " * 9))) for i in range(3)]
    found = [r.text.split("\n") for r in page_wrappers.extract_text(pages(spark, rows)).orderBy("page_id").collect()]
    assert [(len(lines), *lines[:2]) for lines in found] == [(4, f"Title {i}", f"lead {i}") for i in range(3)]


def test_wrapper_has_slots_options_and_repeats():
    one, two = "<body><h1>Site</h1><p>a</p><p>b</p></body>", "<body><h1>Site</h1><div>ad</div><p>c</p></body>"
    wrapper = page_wrappers.merge(page_wrappers.page_wrapper(one), page_wrappers.page_wrapper(two))
    assert page_wrappers.expression(wrapper) == "<body><h1>Site</h1>(<p>#</p>)+(<div>ad</div>)?</body>"


def test_archive_stores_each_payload_once(spark):
    rows = [("http://a/1", "same"), ("http://a/2\r\nX: y", "same"), (None, None), ("u", ""), ("u", "é\r\n\r\nWARC/1.1"), ("u", "same")]
    path = fresh_dir(spark, "archive")
    warc_archive.write_archive(pages(spark, rows), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    found = warc_archive.read_archive(spark, path).orderBy("page_id").collect()
    assert [(r.record_type, r.refers_to) for r in found] == [("revisit", 5), ("revisit", 5), ("revisit", 3), ("response", None), ("response", None), ("response", None)]
    for row, (_, html) in zip(found, rows, strict=True):
        data = (html or "").encode()
        assert (bytes(row.payload), row.payload_bytes, row.payload_digest) == (data, len(data), b32encode(sha1(data).digest()).decode())
    records = {r.page_id: bytes(r.record) for r in warc_archive.warc_records(spark, path).collect()}
    assert records[4].endswith("\r\n\r\né\r\n\r\nWARC/1.1\r\n\r\n".encode()) and b"X: y" in records[1].split(b"\r\n")[4]
    warc_archive.write_archive(pages(spark, rows), f"{path}-long", min_bytes=4)
    assert warc_archive.read_archive(spark, f"{path}-long").where("record_type = 'revisit'").count() == 2


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    cases = {
        "http://Example.com/en/1": ("example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://m.example.com?x": (None, None),
        "http://x.com/": ("com/", "allow"),
        "http://a.net/es/2#z": ("net/es/", "block"),
        "no scheme": (None, None),
        None: (None, None),
    }
    # made-up hosts
    good = [f"https://site{chr(97 + i % 26)}.org/en/{i}" for i in range(300)]
    bad = [f"https://www.casino-win{chr(97 + i % 26)}.org/en/{i}?page=2" for i in range(60)]
    labelled = spark.createDataFrame([(u, 0.0) for u in good[::2]] + [(u, 1.0) for u in bad[::2]], "url string, blocked double")
    every = [*cases, *good, *bad]
    found = url_filter.judge_urls(pages(spark, [(u, "") for u in every]), labelled).orderBy("page_id").collect()
    for row, (rule, verdict) in zip(found, cases.values(), strict=False):
        assert row.rule == rule and (verdict is None or row.verdict == verdict)
    assert (found[0].host, found[0].path, found[6].host, found[6].path) == ("example.com", "/en/1", "", "")
    unseen = [(r.verdict, u) for r, u in zip(found, every, strict=True) if u in {*good[1::2], *bad[1::2]}]
    assert sum((v == "block") == ("casino" in u) for v, u in unseen) > 0.95 * len(unseen)


def test_words_not_hyphens_condemn_unseen_hosts(spark):
    # made-up hosts; one of them is unwanted
    random = Random(3)
    names = ["".join(random.choices("abcdefghilmnoprstu", k=random.randint(4, 10))) for _ in range(150)]
    urls = [f"http://{random.choice(['', 'www.', 'm.'])}{name}.example.org/en/{i}" for i, name in enumerate(names * 4)]
    urls += [f"http://www.spam-farm.example.org/en/{i}" for i in range(20)]
    labelled = url_filter.weak_labels(pages(spark, [(u, "") for u in [*urls, None, "", "no scheme", "http://", "HTTP://A.b/"]]))
    good = ["www.new-york", "city-library", "m.health-care", "window-shop", "gardening", "old-town-hall"]
    bad = ["casino", "porn", "www.spam-farm", "grandcasino", "cheap-pills", "m.adult"]
    every = [f"https://{name}.example.org/de/7" for name in good + bad] + ["http://" + "ab-" * 50_000 + "/"]
    found = url_filter.judge_urls(pages(spark, [(u, "") for u in every]), labelled).orderBy("page_id").collect()
    assert [r.verdict for r in found[:-1]] == ["allow"] * len(good) + ["block"] * len(bad)
