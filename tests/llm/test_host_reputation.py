"""URL rules against a plain reading of them, and reputations on made-up hosts."""

from passflow.llm.host_reputation import filter_urls, page_outcomes, with_domain
from passflow.llm.jobs import URL_RULES, url_verdicts
from tests.conftest import tables_at


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:].split("?", 1)[0].split("#", 1)[0]
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end]), path


def rule_for(host, path):
    fits = []
    for verdict, rule in URL_RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return max(fits)[1:] if fits else (None, None)


def check(rows, urls):
    assert len(rows) == len(urls)
    for r in rows:
        host, path = parts(urls[r.page_id])
        rule, verdict = rule_for(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_whole_table(spark):
    root = tables_at("sf0.01")
    pages = spark.read.parquet(f"{root}/pages.parquet").collect()
    rows = url_verdicts(spark, root).collect()
    check(rows, {p.page_id: p.url for p in pages})
    assert any(r.reputation is not None for r in rows)


def test_odd_urls(spark):
    urls = [
        None, "", "no scheme", "http://", "HTTP://A.Example.ORG", "http://x.org/es/", "http://example.org/es/1?a=/b#c", "http://EXAMPLE.org/en/12",
        "http://a.b.com/fr/x", "http://com/de/", "http://notcom/de/", "http://É.com/de/", "a://b://c/d", "http://x.com?u=http://y.org/", "http://x.com:80/fr/", "\nhttp://q.com/de/\n1",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    none = spark.createDataFrame([], "host string, good double, pages double")
    rows = filter_urls(pages, none, URL_RULES).collect()
    check(rows, dict(enumerate(urls)))
    assert all(r.verdict == "allow" for r in rows if r.rule is None)


def test_hosts_lean_on_their_domain(spark):
    """Made-up outcomes: bad.com is bad throughout, good.com is good, and mixed.com has one bad page."""
    outcomes = [("a.bad.com", 1.0, 60.0), ("b.bad.com", 0.0, 50.0), ("new.bad.com", 0.0, 0.0), ("a.good.com", 60.0, 60.0), ("b.good.com", 48.0, 50.0), ("c.mixed.com", 0.0, 1.0), ("d.fine.net", 9.0, 9.0)]
    known = spark.createDataFrame(outcomes, "host string, good double, pages double")
    pages = spark.createDataFrame([(i, f"http://{o[0]}/x") for i, o in enumerate(outcomes)], "page_id long, url string")
    verdict = {r.host: r.verdict for r in filter_urls(pages, known, []).collect()}
    assert [h for h in verdict if verdict[h] == "block"] and {h for h in verdict if verdict[h] == "block"} <= {"a.bad.com", "b.bad.com", "new.bad.com"}
    assert verdict["a.bad.com"] == verdict["b.bad.com"] == "block"


def test_registered_domains(spark):
    hosts = spark.createDataFrame([("a.b.co.uk",), ("x.example.com:80",), ("com",), ("",), ("u@h.de",)], "host string")
    assert [(r.domain, r.suffix) for r in with_domain(hosts).collect()] == [("b.co.uk", "co.uk"), ("example.com", "com"), ("com", "com"), ("", ""), ("h.de", "de")]


def test_outcomes_follow_shown_documents(spark):
    docs = spark.createDataFrame([(1, "short\nA longer line & more."), (2, "Other text here"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 0, 0)], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame(
        [("http://a.com/1", "<p>short</p><p>A longer line &amp; more.</p>"), ("http://b.com/", "<p>Other  text here"), ("http://b.com/2", None)],
        "url string, html string",
    )
    found = page_outcomes(pages, docs, labels).groupBy("host").sum("good", "pages").collect()
    assert sorted(map(tuple, found)) == [("a.com", 1.0, 1.0), ("b.com", 0.0, 1.0)]
