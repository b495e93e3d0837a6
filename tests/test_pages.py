"""Page extraction on small pages written for these tests (all markup is made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirelake.operators import pages as X
from hirelake.plans import pages as PG

WHEN = dt.datetime(2026, 1, 30, 6, tzinfo=dt.timezone.utc)

FLAT_PAGE = """<html><head><script>var cfg = {"x": "</p>"};</script>
<script type="application/ld+json">{bad json</script>
<script type="application/ld+json">{"@type": "Organization", "name": "Org"}</script>
<script type="application/ld+json">[{"@type": "JobPosting", "title": "LD  Title", "hiringOrganization": {"name": "LD Co"},
 "jobLocation": [{"address": {"addressLocality": "X"}}], "baseSalary": {"value": {"value": "10 - 20 PLN"}}}]</script>
</head><body><h1 class="offer-title"><a href="/o/1">Link  Title</a></h1>
<div><i class="fa-regular fa-buildings"></i> <span>Acme <b>Group</b></span></div>
<div><i class="fa-regular fa-location-dot"></i></div><p>unclosed <b>bold<div><span>Kraków</span></div>
<div class="offer-details-requirements"><div class="badge badge-light">SQL</div>
<div class="badge badge-light"><i class="fa-signal-bars"></i> Senior</div><span>SQL</span><span>sql</span><span>SQL</span></div>
<div class="offer-details-details"><h3>Kogo poszukujemy</h3><div><p>must <br>have</p></div></div>
<span class="font-weight-500 h3">12 000 PLN</span></body></html>"""

NESTED_PAGE = """<html><body><h1> Dev </h1><h2 data-test="text-offerEmployer"><span>Firma:</span>Acme <i>Co</i></h2>
<div data-test="text-salary-value"><span data-test="text-contractSalary">1 000–2 000</span>
<span data-test="text-contractUnits">zł  netto</span><span data-test="text-contractTimeUnits">/ mies.</span></div>
<div data-test="text-currentLocation1">Gdańsk</div><div data-test="content-positionLevels">Mid / Senior</div>
<h3>Nice to have</h3><div><div data-test="chip-technology" title="Go"><span>x</span></div>
<div data-test="chip-technology"><span> Rust </span></div></div>
<h3>Empty</h3><div></div>
<h3>Required</h3><div><div data-test="chip-technology" title=" Java ">j</div></div>
<ul data-test="section-requirements-expected"><li> a <b>b</b></li><li>  </li></ul>
<ul data-test="section-offered"></ul></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame([(u, s, WHEN, h) for u, s, h in rows],
                                 "url STRING, site STRING, fetched_at TIMESTAMP, html STRING")


def test_flat_page_fields():
    f = X.flat_page_fields(FLAT_PAGE)
    assert f["company"] == "Acme Group"
    assert f["location"] == "Kraków"
    assert f["category"] is None
    assert f["seniority"] == "Senior"
    assert f["salary"] == "12 000 PLN"
    assert f["h1"] == "Link Title" and f["h1_link"] == "Link Title"
    assert f["must_have"] == "must have"
    assert f["skills"] == ["SQL", "sql", "SQL"]


def test_nested_page_fields():
    f = X.nested_page_fields(NESTED_PAGE)
    assert f["title"] == "Dev"
    assert f["company"] == "AcmeCo"
    assert f["salary"] == "1 000–2 000 zł  netto / mies."
    assert f["location"] == "Gdańsk"
    assert f["level"] == "Mid / Senior"
    assert f["tech_required"] == ["Go", "Rust"]
    assert f["tech_nice_to_have"] == ["Java"]
    assert f["expected"] == ["ab"] and f["offered"] == [] and f["benefits"] == []


def test_secondary_salary_and_empty_page():
    f = X.nested_page_fields('<div data-test="text-salary-value" data-is-secondary="true"> 5 <b>k</b> </div>')
    assert f["salary"] == "5k"
    empty = X.nested_page_fields("")
    assert empty["title"] is None and empty["tech_required"] == [] and empty["expected"] == []


def test_jsonld_posting(spark):
    df = pages(spark, [("u1", "solidjobs", FLAT_PAGE), ("u2", "nfj", FLAT_PAGE), ("u3", "solidjobs", "")])
    p = X.jsonld_posting(F.col("html"), F.col("site") == "solidjobs")
    f = X.posting_fields(p, F.col("site") == "solidjobs")
    got = {r.url: (r.found, r.title, r.org, r.locality, r.salary)
           for r in df.select("url", *[v.alias(k) for k, v in f.items()]).collect()}
    assert got == {"u1": (True, "LD  Title", "LD Co", None, "10 - 20 PLN"),
                   "u2": (False, None, None, None, None), "u3": (False, None, None, None, None)}


def test_flat_offer_uses_structured_data_first(spark):
    offers = PG.flat_offers(pages(spark, [("https://b/o/1", "solidjobs", FLAT_PAGE), ("https://b/o/2", "solidjobs", "")]))
    got = {r.url: r.offer for r in offers.collect()}
    assert got["https://b/o/1"]["title"] == "LD Title"
    assert got["https://b/o/1"]["company"] == "LD Co"
    assert got["https://b/o/1"]["location"] == "Kraków"
    assert got["https://b/o/1"]["salary_raw"] == "10 - 20 PLN"
    assert got["https://b/o/1"]["tech_stack"] == ["SQL", "sql"]
    assert got["https://b/o/2"]["title"] == "" and got["https://b/o/2"]["error"] == "no_html"


def test_listing_cards():
    html = ('<a class="posting-list-item x" href="/pl/job/a"></a><a class="posting-list-item" href="pl/job/b"></a>'
            '<a class="posting-list-item" href="  "></a><div class="posting-list-item" href="/no"></div>'
            '<a class="posting-list-item" href="https://other/job/c"></a><a class="posting-list-item-x" href="/d"></a>')
    assert X.listing_cards(html, "https://board-d.example/") == [
        {"position": 0, "link": "https://board-d.example/pl/job/a"},
        {"position": 1, "link": "https://board-d.example/pl/job/b"},
        {"position": 3, "link": "https://other/job/c"}]


def test_extract_with_captures_failures(spark):
    def parser(html, url):
        if "boom" in html:
            raise ValueError("cannot parse")
        return {"title": html.upper()}

    df = pages(spark, [("a", "s", "ok"), ("b", "s", ""), ("c", "s", "boom")])
    got = {r.url: (r.title, r.error) for r in X.extract_with(df, parser, "title STRING").collect()}
    assert got == {"a": ("OK", None), "b": ("", "no_html"), "c": ("", "cannot parse")}


def test_listing_offer_validation(spark):
    html = '<h1 data-cy="posting-title-position">Dev</h1><span class="posting-info__location">Kraków</span>' \
           '<h2>Opis oferty</h2><div><p>fully remote</p></div><section data-cy="must-have"><ul><li> Go </li></ul></section>'
    df = pages(spark, [("https://d/pl/job/1", "nfj", html), ("ftp://d/x", "nfj", html), ("https://d/2", "nfj", "")])
    got = {r.url: r for r in PG.listing_offers(df).collect()}
    ok = got["https://d/pl/job/1"]
    assert (ok.title, ok.location, ok.work_mode, ok.tech_stack, ok.error) == ("Dev", "Kraków", "unspecified", ["Go"], None)
    assert ok.offer_description == "fully remote"
    assert got["ftp://d/x"].error == "url" and got["https://d/2"].error == "no_html"


def test_malformed_card_link_skips_its_card_only():
    html = '<a class="posting-list-item" href="http://[x/y">a</a><a class="posting-list-item" href="/job/b">b</a>'
    assert [c["link"] for c in X.listing_cards(html, "https://board.example/")] == ["https://board.example/job/b"]


def test_first_board_reads_both_of_its_markups():
    body = '<{0}><span>Spark</span></{1}><{2} sectiontitle="Wymagania"><div class="html-card">SQL</div></{3}>'
    classes = body.format('div class="offer-details-requirements"', "div", 'div class="offer-details-details"', "div")
    names = body.format(*["offer-details-requirements"] * 2, *["offer-details-details"] * 2)
    assert X.flat_page_fields(classes) == X.flat_page_fields(names)
    assert X.flat_page_fields(names)["skills"] == ["Spark"]


def test_section_follows_label_order_then_heading_rank():
    html = "<h3>Must have</h3><p>second</p><h4>Obowiązkowe</h4><p>first</p><h2>Mile widziane</h2><p></p><h4>Nice to have</h4><p>x</p>"
    fields = X.listing_page_fields(html)
    assert (fields["must_have"], fields["nice_to_have"], fields["responsibilities"]) == ("first", "x", None)


def test_a_whole_nested_offer(spark):
    """Every field of one made-up page, and of the same board's failed and bare pages."""
    page = """<h1> Dev <b>Ops</b></h1><h2 data-test="text-offerEmployer"><span>Firma</span> Acme <i>Co</i></h2>
    <div data-test="text-salary-value" data-is-secondary="true"> 100 <b>zł</b></div>
    <div data-test="text-currentLocation1">Łódź</div><div data-test="text-primaryLocation"> Opole </div>
    <div data-test="content-positionLevels">Mid / Senior</div>
    <h3>Bare</h3><div><p>no chip</p></div><h3>Needed</h3><div><a data-test="chip-technology" title=" Go ">x</a>
    <a data-test="chip-technology"> SQL </a><a data-test="chip-technology"> </a></div><h3>Welcome</h3><div><div>
    <a data-test="chip-technology">Rust</a></div></div><h3>Third</h3><div><a data-test="chip-technology">C</a></div>
    <section data-test="section-requirements-expected"><ul><li> one <i>two</i><li></li></ul></section>
    <section data-test="section-benefits"><li>tea</li></section><li>elsewhere</li>"""
    rows = [(f"u{i}", PG.NESTED_SITE, WHEN, html) for i, html in enumerate((page, "", "<p>bare</p>"))]
    offers = {r.url: r.offer.asDict(recursive=True) for r in PG.nested_offers(
        spark.createDataFrame(rows, "url string, site string, fetched_at timestamp, html string")).collect()}
    nothing = {"company": None, "location": None, "level": None, "salary": None, "tech_required": [], "tech_nice_to_have": [],
               "requirements": {"expected": [], "optional": []}, "responsibilities": None,
               "offered": {"offered": None, "benefits": None}}
    assert offers == {
        "u0": {"title": "DevOps", "company": "AcmeCo", "location": "Opole", "level": ["mid", "senior"], "salary": "100zł",
               "tech_required": ["Go", "SQL"], "tech_nice_to_have": ["Rust"],
               "requirements": {"expected": ["onetwo"], "optional": []}, "responsibilities": None,
               "offered": {"offered": None, "benefits": ["tea"]}, "url": "u0", "error": None},
        "u1": nothing | {"title": "", "url": "u1", "error": "no_html"}, "u2": nothing | {"title": None, "url": "u2", "error": None}}
