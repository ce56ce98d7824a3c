"""URL verdicts against a plain reading of the rules, and archives by round trip."""

import hashlib
import re

from sharecast.llm import url_filter, web_archive

URLS = [None, "", "no scheme/org/", "http://a.ORG/", "https://example.org/es/1?x=/en/", "http://x.example.org/en/12",
        "http://badexample.org/es/", "http://example.com", "http://shop.com/fr/#a", "http://shop.com/de/1/2/3/4/5",
        "http://b.net/?q", "http://c.com?x://org/", "ftp://d.com/de/", "http://example.org/en/2"]


def judged(url):
    rest = url.partition("://")[2] if url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in url_filter.SITE_RULES
            if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)) + [(0, None)], "page_id long, url string")
    got = url_filter.filter_urls(pages.selectExpr("*", "'x' as host", "'y' as verdict"), url_filter.SITE_RULES).collect()
    assert len(got) == len(URLS) + 1
    for r in got:
        assert (r["host"], r["path"], r["rule"]) == judged(URLS[r["page_id"]])
        assert r["verdict"] == url_filter.SITE_RULES.get(r["rule"], r["verdict"]) and r["verdict"] in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0), url_filter.SITE_RULES).isEmpty()


def test_templates_split_only_where_labels_differ(spark):
    rows = [("h", f"/{branch}/{i}", branch == "ads") for i in range(40) for branch in ("ads", "news", "blog")]
    urls = spark.createDataFrame([*rows, ("h", "/ads/new", None), ("h", "/other/new", None)],
                                 "host string, path string, blocked boolean")
    found = url_filter.path_templates(urls)
    assert {r["template"] for r in found.select("template").distinct().collect()} == {"h/ads/*", "h/news/*", "h/blog/*", "h/*/*"} \
        or {r["template"] for r in found.select("template").distinct().collect()} == {"h/ads/*", "h/*/*"}
    share = {r["template"]: r["blocked_share"] for r in url_filter.template_purity(found).collect()}
    assert share["h/ads/*"] > 0.9 and share["h/*/*"] < 0.4


def test_templates_reach_deep_sections(spark):
    rows = [("h", f"/a/b/c/d/{branch}/{i}", branch == "ads") for i in range(40) for branch in ("ads", "news")]
    found = url_filter.path_templates(spark.createDataFrame(rows, "host string, path string, blocked boolean"))
    share = {r["template"]: r["blocked_share"] for r in url_filter.template_purity(found).collect()}
    assert len(share) == 2 and min(share.values()) < 0.1 and max(share.values()) > 0.9


def test_archives_return_captures(spark, tmp_path):
    long, record = "é" * 600, "\r\n\r\nWARC/1.1\r\n\r\n" * 80  # a payload that looks like records
    html = {1: None, 2: "", 3: "short", 4: "short", 5: long, 6: long, 7: long, 8: record, 9: "x" * 200_000}
    pages = spark.createDataFrame([(k, f"http://h/{k}\r\nX: 1" if k > 1 else None, v, "x") for k, v in html.items()],
                                  "page_id long, url string, html string, type string")
    path = str(tmp_path / "warc")
    web_archive.write_archives(pages, path)
    got = web_archive.assemble_captures(web_archive.read_archives(spark, path)).collect()
    assert len(got) == len(html)
    for r in got:
        page = int(re.search(r"\d+", r["record_id"])[0])
        data = (html[page] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert r["refers_to"] == ("<urn:response:7>" if page in (5, 6) else None)
        assert r["payload"] is None if page in (5, 6) else bytes(r["payload"]) == data
        assert r["request"]["target_uri"] == r["target_uri"] and f"page: {page}".encode() in bytes(r["metadata"]["payload"])
    empty = str(tmp_path / "none")
    web_archive.write_archives(pages.limit(0), empty)
    assert web_archive.assemble_captures(web_archive.read_archives(spark, empty)).isEmpty()
