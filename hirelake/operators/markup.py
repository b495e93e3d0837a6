"""Markers of a page's template: what extraction rules hold on to."""

from __future__ import annotations

import re
from html.parser import HTMLParser

MARKING = ("data-test", "data-cy", "sectiontitle")


class _Markers(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found = set()

    def handle_starttag(self, tag, attrs):
        values = {name: value or "" for name, value in reversed(attrs)}  # of a repeated attribute the first counts
        self.found.update(f"{tag}.{name}" for name in re.split(r"[ \t\n\f\r]+", values.get("class", "")) if name)
        self.found.update(f"{tag}[{name}={values[name]}]" for name in MARKING if name in values)


def page_markers(html: str) -> dict:
    """A page's start tags with each class (``div.badge``) and each marking attribute (``h1[data-cy=x]``)."""
    parser = _Markers()
    parser.feed(html)
    parser.close()
    return {"markers": sorted(parser.found)}
