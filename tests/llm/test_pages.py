"""URL rules, main text and WARC packages on small invented pages."""

import hashlib
import io
import random
import re
import time
import zipfile

import pyarrow as pa
import pytest

from millgain.llm import extraction, urlrules, webarchive
from millgain.sources.store import materialize, new_run_dir

RULES = [urlrules.site_rule("com/", "allow"), urlrules.site_rule("example.com/en/", "block"),
         urlrules.site_rule("www.example.com/en/", "allow"), urlrules.site_rule("net/es/", "block"),
         *urlrules.unwanted_hosts()]


def test_url_verdicts(spark):
    expected = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://Example.COM/en/x?q#f": ("example.com", "/en/x", "example.com/en/", "block"),
        "https://a.WWW.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://a.net/es": ("a.net", "/es", None, "allow"), "http://a.net/ES/": ("a.net", "/ES/", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"), "http://casino-win.org/": ("casino-win.org", "/", None, "block"),
        "http://casinos.org/": ("casinos.org", "/", None, "block"),
        "http://a.org/casino": ("a.org", "/casino", None, "allow"), "http://casinova.org/": ("casinova.org", "/", None, "allow")}
    pages = spark.createDataFrame([(u, "kept") for u in expected], "url string, host string")
    found = urlrules.judge_urls(pages, RULES).select("row.url", "host", "path", "rule", "verdict").collect()
    assert {r["url"]: tuple(r)[1:] for r in found} == expected
    assert urlrules.judge_urls(pages.limit(0), RULES).count() == 0


def test_same_as_trying_every_rule(spark):
    """The index loses no rule: each made-up URL is also held against all of them, by plain comparison of strings."""
    rnd = random.Random(3)
    labels, paths = ("a", "b", "ab", "a-b", "ad", "pills", "x1"), ("", "/", "/a", "/a/b", "/ab/", "/b/a/x1")
    host = lambda: ".".join(rnd.choice(labels) for _ in range(rnd.randint(1, 4)))
    sites = {host() + rnd.choice(paths): rnd.choice(("allow", "block")) for _ in range(40)}
    urls = [f"http://{host()}{rnd.choice(paths)}{rnd.choice(('', 'b', '?a/b', '#x'))}" for _ in range(600)]

    def expected(url):
        at, slash, rest = re.split("[?#]", url[7:])[0].partition("/")
        fitting = [site for site in sites if ("." + at).endswith("." + site.partition("/")[0])
                   and (slash + rest).startswith("".join(site.partition("/")[1:]))]
        if fitting:
            longest = max(fitting, key=len)
            return len(longest), sites[longest]
        return None, "block" if {"ad", "pills"} & set(re.split("[^a-z0-9]", at)) else "allow"

    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rules = [*(urlrules.site_rule(*site) for site in sites.items()), *urlrules.unwanted_hosts()]
    found = urlrules.judge_urls(pages, rules).select("row.url", "rule", "verdict").collect()
    assert len(found) == len(urls)
    # Of different rules with one length either may decide.
    one_verdict = {len(s) for s in sites if len({v for t, v in sites.items() if len(t) == len(s)}) == 1}
    for url, rule, verdict in found:
        length, wanted = expected(url)
        assert (rule and len(rule)) == length
        assert verdict == wanted or length not in one_verdict and length is not None


PAGE = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=/>menu</a></nav><header>site</header>"
        "<div class='ad x'>buy</div><article><header><h1>Title {0}</h1></header><p>One &amp; <b>two\n three<br>four<p>{0} five</p>"
        "<p>Read more on our site</p><ul><li>a<li>b</ul><form>f</form><div id=comments><p>nice</p></div></article>"
        "<aside>side</aside><footer>&copy; all</footer></body></html>")


def test_main_text_without_constant_parts(spark):
    """Texts that all pages of a host share go as template; a single page of another host keeps them."""
    rows = [(i, "http://a.org/", PAGE.format(str(i) * 60)) for i in range(20)] + [
        (20, "http://b.org/", PAGE.format("x")), (21, None, None), (22, "http://b.org/", "plain <i>text"), (23, "u", "<p>a<!-- open")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    text = {r["page_id"]: r["text"] for r in extraction.extract_text(pages).select("row.page_id", "text").collect()}
    assert text[3] == "Title {0}\n\n{0} five".format("3" * 60)
    assert text[20] == "Title x\n\nOne & two three four\n\nx five\n\nRead more on our site\n\na\n\nb"
    assert (text[21], text[22], text[23]) == ("", "plain text", "a")
    assert extraction.extract_text(pages.limit(0)).count() == 0


def test_copies_of_one_page_keep_their_text(spark):
    pages = spark.createDataFrame([(i, "http://a.org/", PAGE.format(1)) for i in range(12)], "page_id int, url string, html string")
    assert {r["text"] for r in extraction.extract_text(pages).collect()} == {
        "Title 1\n\nOne & two three four\n\n1 five\n\nRead more on our site\n\na\n\nb"}


def _texts(spark, pages, parts=4):
    """Main texts of pages of one host, in order."""
    rows = spark.createDataFrame([(i, "http://a.org/", html) for i, html in enumerate(pages)], "page_id int, url string, html string")
    found = extraction.extract_text(rows.repartition(parts)).select("row.page_id", "text").collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_names_and_forms_around_the_article(spark):
    """A class word or form around the article, or around most of the text, does not hide it."""
    pages = ["<div class='has-sidebar'><article>one</article></div>", "<form><div><main>two</main></div><p>x</p></form>",
             "<div class='content no-sidebar'><p>three and more text</p><div class=sidebar>side</div></div>",
             "<form><p>four and more text</p></form><div class=ad>buy</div>"]
    assert _texts(spark, pages) == ["one", "two", "three and more text", "four and more text"]


@pytest.mark.parametrize("beside", [
    "<div class='comments'>" + "<div class=c><p>made-up reader comment, long and chatty</p></div>" * 20 + "</div>",
    "<div id=sidebar>" + "<p>more from this site</p>" * 20 + "</div>",
    "<form action=/>" + "<p>tell us what you think</p>" * 20 + "</form>"])
@pytest.mark.parametrize("page", ["<article><p>short</p>{}</article>", "<div><p>short</p></div>{}", "{}<div class=x><p>short</p>{}</div>"])
def test_long_parts_beside_a_short_article(page, beside):
    nodes = extraction.parse(page.replace("{}", beside))
    extraction.weigh(nodes, set())
    assert extraction.main_text(nodes[0]) == "short"


@pytest.mark.parametrize("piece", ["<script ", "<a '", "<a x=\"", "<p>", "<!-- ", "<b><i>", "< ", "</", "<a '\"><p \"'>"])
def test_broken_pages_take_linear_time(piece):
    started = time.monotonic()
    extraction.parse(piece * ((1 << 20) // len(piece)))
    assert time.monotonic() - started < 30


def test_short_articles_between_long_constant_texts(spark):
    pages = [f"<div class=x>{'same ' * 100}</div><div class=y><p>{str(i) * 30}</p></div>" for i in range(12)]
    assert _texts(spark, pages) == [str(i) * 30 for i in range(12)]


def test_deeply_nested_elements_keep_the_article_open(spark):
    deep = "<div><article>" + "<div>" * 3000 + "<p>deep</p><nav>menu</nav>" + "</div>" * 3000 + "<p>after</p></article></div>"
    assert _texts(spark, [deep]) == ["deep\n\nafter"]


def test_every_layout_of_a_host_has_a_template(spark):
    """60 layouts of 10 places each; the result does not depend on how the pages are spread."""
    words = [a + b for a in "abcdefgh" for b in "abcdefgh"][:60]
    pages = [f"<div class=x{w}>" + "".join(f"<div class={w}{k}>menu {w} {k}</div>" for k in "abcdefghi")
             + f"<p>text {w} {i}</p></div>" for i in range(10) for w in words]
    expected = [f"text {w} {i}" for i in range(10) for w in words]
    assert _texts(spark, pages, 1) == expected
    assert _texts(spark, pages, 7) == expected


def test_records_read_back(spark):
    rows = [(1, "h" * 2000), (2, "h" * 2000), (2, "h" * 2000), (None, "h" * 2000), (5, None), (6, "é" * 500), (7, "é" * 500),
            (8, "a"), (9, "a")]
    pages = spark.createDataFrame([(i, "http://é x/", h) for i, h in rows], "page_id int, url string, html string")
    packages = materialize(webarchive.write(pages, new_run_dir(spark, "archive-test")), "archive-test-packages")
    found = webarchive.read(spark, packages).collect()
    last = {"h" * 2000: "2", "é" * 500: "7"}
    expected = []
    for i, html in rows:
        raw, name = (html or "").encode(), None if i is None else str(i)
        again = html in last and last[html] != name
        expected.append((name, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if again else "response",
                         last[html] if again else None, None if again else raw))
    assert sorted(map(str, ((r[0], *r[2:]) for r in map(tuple, found)))) == sorted(map(str, expected))
    assert webarchive.write(pages.limit(0), new_run_dir(spark, "archive-test")).count() == 0


@pytest.mark.parametrize("zip64", [False, True])
def test_package_reads_ranges_of_stored_members(monkeypatch, zip64):
    if zip64:  # make small files use the fields of large ones
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr("first", b"0123456789" * 5)
        with package.open("second", "w", force_zip64=True) as member:
            member.write(b"abcdefghijklmnop")
    found = webarchive.Package(pa.BufferReader(out.getvalue()))
    assert found.read("second", 3, 4) == b"defg"
    assert found.read("first") == b"0123456789" * 5
