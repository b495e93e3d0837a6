"""Field extraction from fetched pages, one parse per page inside Spark tasks.

Each board has a profile of selectors.  A page is parsed once on an
executor and every raw field of that board is emitted together through
``mapInArrow``; cleaning then happens in JVM expressions.  The JSON-LD
posting needs no tree at all and is read with regular expressions and the
variant type, fully JVM-side.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from hirelake.functions import json as J
from hirelake.operators.htmltree import (Page, any_of, attr_is, class_has, class_token, tag_is)
from hirelake.session import ship_package

_WS = re.compile(r"[\s\x1c-\x1f]+")


def collapse(text: str | None) -> str:
    """Collapse white-space runs to one space and trim (``''`` for None)."""
    return _WS.sub(" ", text).strip() if text else ""


# ----------------------------------------------------------------------------- JSON-LD (JVM side)

LD_SCRIPT = r"(?is)<script\b[^>]*\btype\s*=\s*[\"']?application/ld\+json[\"']?[^>]*>(.*?)</script\s*>"


def jsonld_posting(html: Column, allow_lists: Column | bool) -> Column:
    """The first JSON-LD object whose ``@type`` is exactly ``JobPosting``, as a variant.

    Script contents that are not valid JSON are skipped.  With
    ``allow_lists``, a top-level array contributes its elements in order.
    """
    blocks = F.regexp_extract_all(html, F.lit(LD_SCRIPT), 1)
    parsed = F.transform(blocks, J.parse_json)
    as_list = F.transform(parsed, lambda v: F.coalesce(
        F.when(F.lit(allow_lists) if isinstance(allow_lists, bool) else allow_lists,
               F.try_variant_get(v, "$", "array<variant>")),
        F.array(v)))
    candidates = F.flatten(as_list)
    postings = F.filter(candidates, lambda v: J.string_value(F.try_variant_get(v, "$['@type']", "variant"))
                        == F.lit("JobPosting"))
    return F.get(postings, 0)


def posting_fields(p: Column, with_salary: Column | bool) -> dict:
    """String fields of a JSON-LD posting (NULL when absent or not a string)."""
    def s(path):
        return J.string_value(F.try_variant_get(p, path, "variant"))
    salary = s("$.baseSalary.value.value")
    return {
        "found": p.isNotNull(),
        "title": s("$.title"),
        "org": s("$.hiringOrganization.name"),
        "locality": s("$.jobLocation.address.addressLocality"),
        "description": s("$.description"),
        "salary": F.when(F.lit(with_salary) if isinstance(with_salary, bool) else with_salary, salary),
    }


# ----------------------------------------------------------------------------- first page board

def _icon_span(page: Page, icon: str):
    i = page.first(lambda n: n.tag == "i" and icon in (n.attrs.get("class") or ""))
    if i is None:
        return None
    span = page.next_after(i, tag_is("span"))
    return collapse(span.text()) if span is not None else None


_SENIORITY_WORD = re.compile(r"(junior|mid|regular|senior|expert)", re.I)
FLAT_SECTIONS = {"must_have": "Kogo poszukujemy", "responsibilities": "Czym będziesz się zajmować"}


def _named(name: str):
    """An element of this name, or one with it in its class: the board has used both."""
    return any_of(tag_is(name), class_has(name))


def _flat_section(page: Page, label: str):
    for block in page.all(_named("offer-details-details")):
        title = block.attrs.get("sectiontitle")
        heading = None
        if title is None:
            heading = block.find(any_of(tag_is("h2"), tag_is("h3"), tag_is("h4")))
            title = heading.stripped_text(" ") if heading is not None else ""
        if label.lower() in title.lower():
            body = block.find(class_token("html-card"))
            if body is None:
                parts = [c for c in block.children if c is not heading]
                texts = []
                for c in parts:
                    if isinstance(c, str):
                        if c.strip():
                            texts.append(c.strip())
                    else:
                        t = c.stripped_text("\n")
                        if t:
                            texts.append(t)
                return collapse("\n".join(texts))
            return collapse(body.stripped_text("\n"))
    return ""


def flat_page_fields(html: str | None) -> dict:
    """Raw fields of a first-page-board offer page."""
    page = Page(html)
    h1 = page.first(tag_is("h1"))
    h1_link = h1.find(tag_is("a")) if h1 is not None else None
    salary_span = page.first(lambda n: n.tag == "span" and "font-weight-500" in (n.attrs.get("class") or "")
                             and ("font-17-em" in n.attrs["class"] or "h3" in n.attrs["class"]))
    if salary_span is None:
        salary_span = page.first(lambda n: n.tag == "span" and len(n.children) == 1
                                 and isinstance(n.children[0], str) and "PLN" in n.children[0])
    blocks = page.all(class_has("offer-details-requirements"))
    badge = None
    if blocks:
        block = blocks[0]
        badges = block.find_all(lambda n: n.tag == "div" and n.attrs.get("class") == "badge badge-light")
        signal = [b for b in badges if b.find(lambda n: n.tag == "i" and "fa-signal-bars" in (n.attrs.get("class") or ""))]
        for b in signal[:1] + badges:
            text = collapse(b.text())
            if _SENIORITY_WORD.search(text):
                badge = text
                break
    requirements = page.all(_named("offer-details-requirements"))
    skills = [collapse(s.text()) for b in requirements for s in b.find_all(tag_is("span"))]
    return {
        "h1": collapse(h1.text()) if h1 is not None else None,
        "h1_link": collapse(h1_link.text()) if h1_link is not None else None,
        "company": _icon_span(page, "fa-buildings"),
        "location": _icon_span(page, "fa-location-dot"),
        "category": _icon_span(page, "fa-layer-group"),
        "salary": collapse(salary_span.text()) if salary_span is not None else None,
        "seniority": badge,
        "has_requirements": bool(requirements),
        "skills": skills,
        "must_have": _flat_section(page, FLAT_SECTIONS["must_have"]) or None,
        "responsibilities": _flat_section(page, FLAT_SECTIONS["responsibilities"]) or None,
    }


FLAT_SCHEMA = ("h1 STRING, h1_link STRING, company STRING, location STRING, category STRING, salary STRING, "
               "seniority STRING, has_requirements BOOLEAN, skills ARRAY<STRING>, must_have STRING, "
               "responsibilities STRING")


# ----------------------------------------------------------------------------- second page board

NESTED_LISTS = {
    "expected": "section-requirements-expected",
    "optional": "section-requirements-optional",
    "responsibilities": "section-responsibilities",
    "offered": "section-offered",
    "benefits": "section-benefits",
}


SALARY_PARTS = ("text-contractSalary", "text-contractUnits", "text-contractTimeUnits")
# A skill group follows its heading; the first group is required, the second one welcome.
TECH_GROUPS = ("tech_required", "tech_nice_to_have")


class Outline:
    """Where each kind of element begins and ends on a page, noted in one walk.

    Elements are numbered in document order, so everything inside an
    element has the numbers that follow its own.  ``spans`` has the
    elements of each tag and of each ``data-test`` label (written ``#label``).
    """

    def __init__(self, page: Page):
        self.nodes = page.elements
        number = {id(node): at for at, node in enumerate(self.nodes)}
        ends = list(range(1, len(self.nodes) + 1))
        for at in range(len(self.nodes) - 1, -1, -1):
            above = number.get(id(self.nodes[at].parent))
            if above is not None:
                ends[above] = max(ends[above], ends[at])
        self.spans: dict[str, list[tuple[int, int]]] = {}
        for at, (node, end) in enumerate(zip(self.nodes, ends)):
            for kind in (node.tag, f"#{node.get('data-test')}"):
                self.spans.setdefault(kind, []).append((at, end))

    def within(self, kind: str, span: tuple[int, int]) -> list[tuple[int, int]]:
        """Elements of a kind that begin after ``span`` does and before it ends."""
        found = self.spans.get(kind, [])
        return found[bisect_left(found, (span[0] + 1,)):bisect_left(found, (span[1],))]

    def text(self, span: tuple[int, int], separator: str = "") -> str:
        return self.nodes[span[0]].stripped_text(separator)

    def labelled(self, *labels: str) -> tuple[int, int] | None:
        """The first element with the first of these labels that the page has."""
        return next((self.spans[f"#{label}"][0] for label in labels if f"#{label}" in self.spans), None)


def _list_fields(outline: Outline) -> dict[str, list[str]]:
    """The non-empty list items of every labelled section."""
    sections = {field: outline.labelled(label) for field, label in NESTED_LISTS.items()}
    return {field: list(filter(None, map(outline.text, outline.within("li", span)))) if span else []
            for field, span in sections.items()}


def _skill_fields(outline: Outline) -> dict[str, list[str]]:
    """Skill chips by group: a chip belongs to the box that comes next after a heading."""
    boxes, whole = outline.spans.get("div", []), []
    for heading, _ in outline.spans.get("h3", []):
        for box in boxes[bisect_left(boxes, (heading + 1,)):][:1]:
            chips = outline.within("#chip-technology", box)
            named = [outline.nodes[chip[0]].get("title", "").strip() or outline.text(chip) for chip in chips]
            whole.append([name for name in named if name])
    filled = [group for group in whole if group]
    return dict(zip(TECH_GROUPS, filled + [[], []]))


def _salary_field(outline: Outline) -> str | None:
    """The salary box as one text: a secondary box whole, any other by its known parts."""
    box = outline.labelled("text-salary-value")
    if box is None:
        return None
    if outline.nodes[box[0]].get("data-is-secondary") == "true":
        return outline.text(box)
    known = [outline.within(f"#{label}", box)[:1] for label in SALARY_PARTS]
    return " ".join(outline.text(part, " ") for found in known for part in found) if any(known) else None


def nested_page_fields(html: str | None) -> dict:
    """Raw fields of a second-page-board offer page."""
    outline = Outline(Page(html))
    employer = outline.labelled("text-offerEmployer")
    company = None
    if employer is not None:
        # The employer's box begins with a caption in a span of its own.
        caption = [outline.nodes[at] for at, _ in outline.within("span", employer)[:1]]
        texts = _texts_without(outline.nodes[employer[0]], caption[0] if caption else None)
        company = "".join(text.strip() for text in texts)
    single = {"title": outline.spans.get("h1", [None])[0],
              "location": outline.labelled("text-primaryLocation", "text-currentLocation1"),
              "level": outline.labelled("content-positionLevels")}
    return {
        **{field: outline.text(span) if span else None for field, span in single.items()},
        "company": company,
        "salary": _salary_field(outline),
        **_skill_fields(outline),
        **_list_fields(outline),
    }


def _texts_without(node, skip):
    stack = [node]
    while stack:
        n = stack.pop()
        if n is skip:
            continue
        if isinstance(n, str):
            yield n
        else:
            stack.extend(reversed(n.children))


NESTED_SCHEMA = ("title STRING, company STRING, location STRING, level STRING, salary STRING, "
                 "tech_required ARRAY<STRING>, tech_nice_to_have ARRAY<STRING>, expected ARRAY<STRING>, "
                 "optional ARRAY<STRING>, responsibilities ARRAY<STRING>, offered ARRAY<STRING>, "
                 "benefits ARRAY<STRING>")


# ----------------------------------------------------------------------------- listing board

def _selector(spec: str):
    """A predicate for a comma group of simple selectors: tag, .class, [attr='v']."""
    preds = []
    for part in spec.split(","):
        part = part.strip()
        m = re.fullmatch(r"\[([\w-]+)=['\"]([^'\"]*)['\"]\]", part)
        if m:
            preds.append(attr_is(m.group(1), m.group(2)))
        elif part.startswith("."):
            preds.append(class_token(part[1:]))
        else:
            preds.append(tag_is(part))
    return any_of(*preds)


# Selector groups and section headings of the listing board's offer pages.
LISTING_FIELDS = {
    "title": "h1,[data-cy='posting-title-position'],.posting-title__position",
    "company": ".company-name,[data-cy='company-name']",
    "location": ".posting-info__location,[data-cy='posting-location']",
    "salary": ".salary,.posting-salary__value,[data-cy='salary-range']",
}
LISTING_SKILL_SECTIONS = ("must-have", "nice-to-have")
LISTING_SECTIONS = {
    "must_have": ["Obowiązkowe", "Must have", "Requirements"],
    "nice_to_have": ["Mile widziane", "Nice to have"],
    "responsibilities": ["Zakres obowiązków", "Responsibilities"],
    "offer_description": ["Opis oferty", "Offer description", "About the role"],
}


HEADING_RANKS = {"h2": 0, "h3": 1, "h4": 2}


def _headed_texts(page: Page) -> list[tuple[int, int, str, str]]:
    """Rank, position, lower-case heading and text after it, of every heading that text follows."""
    found = []
    for position, node in enumerate(page.elements):
        following = node.next_sibling_element() if node.tag in HEADING_RANKS else None
        body = following.stripped_text("\n").strip() if following is not None else ""
        if body:
            found.append((HEADING_RANKS[node.tag], position, node.stripped_text(" ").lower(), body))
    return found


def _section_text(headed: list[tuple[int, int, str, str]], labels) -> str | None:
    """The text under the best heading: by order of the labels, then rank, then position."""
    matches = [(choice, rank, position, body) for choice, label in enumerate(labels)
               for rank, position, heading, body in headed if label.lower() in heading]
    return min(matches)[-1] if matches else None


def listing_page_fields(html: str | None) -> dict:
    """Raw fields of a listing-board offer page."""
    page = Page(html)
    out = {}
    for name, spec in LISTING_FIELDS.items():
        el = page.first(_selector(spec))
        out[name] = collapse(el.stripped_text(" ")) if el is not None else None
    skill_items = []
    for n in page.elements:
        if n.tag == "li":
            p = n.parent
            while p is not None and p.tag != "#document":
                if p.attrs.get("data-cy") in LISTING_SKILL_SECTIONS:
                    skill_items.append(collapse(n.stripped_text(" ")))
                    break
                p = p.parent
    out["skills"] = skill_items
    headed = _headed_texts(page)
    return out | {name: _section_text(headed, labels) for name, labels in LISTING_SECTIONS.items()}


LISTING_SCHEMA = ("title STRING, company STRING, location STRING, salary STRING, skills ARRAY<STRING>, "
                  "must_have STRING, nice_to_have STRING, responsibilities STRING, offer_description STRING")


def listing_cards(html: str | None, base_url: str) -> list[dict]:
    """Cards (``a`` with class ``posting-list-item``) and their resolved links."""
    page = Page(html)
    out = []
    for pos, card in enumerate(page.all(lambda n: n.tag == "a" and "posting-list-item" in n.classes())):
        href = card.attrs.get("href")
        if href is None or not href.strip():
            continue
        try:
            out.append({"position": pos, "link": urljoin(base_url, href.strip())})
        except ValueError:  # not an address, such as one with an open bracket
            continue
    return out


# ----------------------------------------------------------------------------- Spark wrapper

def _struct(ddl: str) -> StructType:
    t = _parse_datatype_string(ddl)
    assert isinstance(t, StructType)
    return t


def extract_fields(pages: DataFrame, parse, fields_ddl: str, inputs=("html",),
                   keep=("url", "site", "fetched_at")) -> DataFrame:
    """Run ``parse(*inputs) -> dict`` once per page and append its fields.

    Pass-through columns travel as Arrow arrays untouched; only the input
    columns are handed to Python.
    """
    ship_package(pages.sparkSession)
    keep = [c for c in keep if c in pages.columns]
    fields = _struct(fields_ddl)
    out_schema = StructType([pages.schema[c] for c in keep] + list(fields.fields))
    arrow_fields = to_arrow_schema(fields)

    def run(batches):
        for batch in batches:
            values = zip(*[batch.column(c).to_pylist() for c in inputs])
            rows = [parse(*v) for v in values]
            cols = [batch.column(c) for c in keep]
            for f in arrow_fields:
                cols.append(pa.array([r.get(f.name) for r in rows], type=f.type))
            yield pa.RecordBatch.from_arrays(cols, schema=pa.schema(
                [batch.schema.field(c) for c in keep] + list(arrow_fields)))

    return pages.select(*dict.fromkeys([*keep, *inputs])).mapInArrow(run, out_schema)


def extract_cards(pages: DataFrame, base_url: str) -> DataFrame:
    """One row per listing card with a non-empty link, resolved against ``base_url``."""
    ship_package(pages.sparkSession)
    out_schema = _struct("page_url STRING, level STRING, fetched_at TIMESTAMP, position INT, link STRING")
    arrow = to_arrow_schema(out_schema)

    def run(batches):
        for batch in batches:
            urls, levels = batch.column("url").to_pylist(), batch.column("level").to_pylist()
            fetched = batch.column("fetched_at")
            idx, positions, links = [], [], []
            for i, h in enumerate(batch.column("html").to_pylist()):
                for card in listing_cards(h, base_url):
                    idx.append(i)
                    positions.append(card["position"])
                    links.append(card["link"])
            take = pa.array(idx, type=pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([urls[i] for i in idx], pa.string()), pa.array([levels[i] for i in idx], pa.string()),
                 fetched.take(take).cast(arrow.field("fetched_at").type),
                 pa.array(positions, pa.int32()), pa.array(links, pa.string())], schema=arrow)

    return pages.select("url", "level", "fetched_at", "html").mapInArrow(run, out_schema)


def extract_with(pages: DataFrame, fn, fields_ddl: str, html: str = "html", url: str = "url",
                 keep=("url", "site", "fetched_at")) -> DataFrame:
    """Apply a caller's ``fn(html, url) -> dict`` to every page, one row out per row in.

    Empty html gives ``title=''`` and ``error='no_html'``; an exception
    gives ``title=''`` and its message as ``error``.  The returned fields
    follow ``fields_ddl``, plus ``error``; ``title`` is added when absent.
    """
    fields = _struct(fields_ddl)
    names = [f.name for f in fields.fields]
    ddl = fields_ddl + ("" if "title" in names else ", title STRING") + ", error STRING"
    keep = [c for c in keep if c in pages.columns]

    def safe(h, u):
        if not h:
            return {"title": "", "error": "no_html"}
        try:
            out = dict(fn(h, u))
            out.setdefault("error", None)
            return out
        except Exception as exc:
            return {"title": "", "error": str(exc) or type(exc).__name__}

    return extract_fields(pages, safe, ddl, inputs=(html, url), keep=keep)
