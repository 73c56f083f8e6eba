from pricecast.llm import urls

# Invented pages: links between aliases in every form a page may write them.
PAGES = [
    (1, "https://a.net/x", '<link rel="canonical" href="https://plain.com/p?a=1&amp;b=2">'),
    (2, "http://plain.com/p?a=1&b=2#top", ""),
    (3, "https://plain.com/p?a=1", ""),
    (4, "https://hop.com/dir/one.html", "<META content='0; URL=two.html' http-equiv=refresh>"),
    (5, "https://hop.com/dir/two.html", "<link href=//www.a.net/ rel='nofollow canonical'>"),
    (6, "https://good.com/", '<link rel=canonical href="/both">'),
    (7, "https://good.com/both", '<link rel="canonical" href="http://www.example.net/en/1">'),
    (8, "https://bad.net/z", '<link rel="canonical" href="https://good.com/both">'),
    (9, "https://quoted.com/", "<!-- <link rel='canonical' href='http://a.net/'> --><script>'<link rel=canonical href=http://a.net/>'</script>"),
    (10, "HTTPS://WWW.Example.ORG/fr/A?x#y", None),
    (11, "no scheme", '<link rel="canonical" href="https://a.net/">'),
    (12, None, None),
    (None, "https://net", ""),
    (13, "https://x.example.com/de/?q", ""),
    (13, "https://x.example.com/de/?q", ""),
    (14, "https://internet/", ""),
    (15, "https://a.net", ""),  # the same page as the next, but with no path that a rule could fit
    (16, "https://a.net/", ""),
    (17, "https://slow.com/", "<meta http-equiv=refresh content='5; url=https://a.net/x'>"),
]
VERDICTS = [
    (None, "net", "", None, "allow"),
    (1, "a.net", "/x", "net/", "block"),
    (2, "plain.com", "/p", None, "block"),
    (3, "plain.com", "/p", None, "allow"),
    (4, "hop.com", "/dir/one.html", None, "block"),
    (5, "hop.com", "/dir/two.html", None, "block"),
    (6, "good.com", "/", None, "allow"),
    (7, "good.com", "/both", None, "allow"),
    (8, "bad.net", "/z", "net/", "block"),
    (9, "quoted.com", "/", None, "allow"),
    (10, "www.example.org", "/fr/A", "org/fr/", "allow"),
    (11, "", "", None, "allow"),
    (12, "", "", None, "allow"),
    (13, "x.example.com", "/de/", "example.com/de/", "block"),
    (13, "x.example.com", "/de/", "example.com/de/", "block"),
    (14, "internet", "/", None, "allow"),
    (15, "a.net", "", None, "allow"),
    (16, "a.net", "/", "net/", "block"),
    (17, "slow.com", "/", None, "allow"),
]


def test_rules_and_aliases_decide_pages(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").selectExpr("*", "'x' AS host", "1 AS rule")
    rules = urls.rule_table(spark, urls.SITE_RULES)
    found = urls.filter_urls(pages, rules).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0] or 0) == VERDICTS
    assert urls.filter_urls(pages.limit(0), rules).count() == 0


def test_rules_equal_a_plain_search_on_all_pages(spark, sf001):
    found = urls.judge_pages(spark, sf001).collect()
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()}
    assert len(found) == len(pages)
    for row in found:
        host, _, path = pages[row.page_id].split("://", 1)[1].split("?")[0].split("#")[0].partition("/")
        host, path = host.lower(), "/" + path
        fits = [h + p for h, p, _ in urls.SITE_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (row.host, row.path, row.rule) == (host, path, max(fits, key=len, default=None))


def test_pages_are_grouped_by_address_and_shared_targets(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (9, "https://h.com/a/b/c?x=1#top", ""),
        (8, "HTTPS://H.com/a/b/c?x=1", None),  # the same address
        (7, "https://h.com/a/b/d", link("c?x=1")),
        (6, "https://h.com/a/z/e", link("../b/./c?x=1#f")),
        (5, "https://h.com/a/b/c", link("?x=1")),
        (20, "http://h.com/a/b/c?x=1", ""),  # another scheme is another address
        (31, "https://p.com/1", link("https://gone.com/q")),  # both name a page that isn't there
        (30, "https://q.com/2", "<META CONTENT=\"0;URL='https://gone.com/q'\" HTTP-EQUIV=refresh>"),
        (40, "https://r.com/", link("mailto:someone") + "<meta http-equiv=refresh content=30>"),
        (41, "https://r.com/A", "<!-- " + link("/") + " -->"),
        (42, "https://r.com/a", "<script>" + link("/")),
        (50, None, link("https://r.com/")),
        (51, None, None),
    ]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r.page_id: r.group_id for r in urls.alias_groups(table).collect()}
    assert found == {9: 5, 8: 5, 7: 5, 6: 5, 5: 5, 20: 20, 31: 30, 30: 30, 40: 40, 41: 41, 42: 42, 50: 50, 51: 51}
    assert urls.alias_groups(table.limit(0)).count() == 0


def test_groups_equal_a_plain_search_on_all_linked_pages(spark, sf001):
    """Targets by Python's own html parser and url resolution, groups by relabelling."""
    import re
    from html.parser import HTMLParser
    from urllib.parse import urldefrag, urljoin, urlsplit

    def address(url):
        parts = urlsplit(urldefrag(url)[0])
        return parts._replace(scheme=parts.scheme.lower(), netloc=parts.netloc.lower(), path=parts.path or "/").geturl()

    class Targets(HTMLParser):
        def handle_starttag(self, tag, attrs):
            said = {k: v or "" for k, v in attrs}
            if tag == "link" and "canonical" in said.get("rel", "").lower().split():
                self.found.append(said.get("href", ""))
            refresh = re.match(r"(?i)\s*0\s*;\s*url=['\"]?([^'\"]+)", said.get("content", ""))
            if tag == "meta" and said.get("http-equiv", "").lower() == "refresh" and refresh:
                self.found.append(refresh[1])

    table = spark.read.parquet(f"{sf001}/linked_pages.parquet")
    near = {}
    for page in table.collect():
        parser = Targets()
        parser.found = []
        parser.feed(page.html or "")
        own = near.setdefault(address(page.url), set())
        own.add(page.page_id)
        for target in parser.found:
            own.add(address(urljoin(page.url, target)))
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, others in near.items():
        for b in others:
            root[find(a)] = find(b)
    groups = {}
    for page in table.select("page_id").collect():
        groups.setdefault(find(page.page_id), []).append(page.page_id)
    expected = {p: min(own) for own in groups.values() for p in own}
    found = {r.page_id: r.group_id for r in urls.group_linked_pages(spark, sf001).collect()}
    assert found == expected and len(set(found.values())) < len(found)
