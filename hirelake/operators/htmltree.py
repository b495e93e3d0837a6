"""A small HTML tree for reading fields out of fetched offer pages.

Built on the standard library's ``html.parser``; it repairs markup only
as far as the page profiles need (void elements, unclosed ``p`` and
``li``, stray end tags).  Script and style text stays raw, so a script
holding ``</p>`` does not end a paragraph.  This runs inside Spark tasks,
one page at a time.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that close an open paragraph.
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
                     "header hr main nav ol p pre section table ul li".split())


class Node:
    """An element: tag name, attributes, and children (elements or text)."""

    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """This element and all descendant elements in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def texts(self):
        """Descendant text nodes in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            else:
                stack.extend(reversed(node.children))

    def text(self) -> str:
        """All descendant text joined untouched."""
        return "".join(self.texts())

    def stripped_text(self, sep: str = "") -> str:
        """Each text node stripped of white space, empty ones dropped, joined by ``sep``."""
        return sep.join(t for t in (s.strip() for s in self.texts()) if t)

    def find(self, pred):
        for n in self.iter():
            if n is not self and pred(n):
                return n
        return None

    def find_all(self, pred):
        return [n for n in self.iter() if n is not self and pred(n)]

    def next_sibling_element(self):
        if self.parent is None:
            return None
        sibs = self.parent.children
        i = next(k for k, c in enumerate(sibs) if c is self)
        for c in sibs[i + 1:]:
            if isinstance(c, Node):
                return c
        return None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _close_to(self, tag: str) -> bool:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return True
        return False

    def handle_starttag(self, tag, attrs):
        top = self.stack[-1]
        if top.tag == "p" and tag in CLOSES_P:
            self.stack.pop()
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "li":
                    del self.stack[i:]
                    break
                if t in ("ul", "ol"):
                    break
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        parent = self.stack[-1]
        parent.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent))

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._close_to(tag)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str | None) -> Node:
    """Parse a page into a tree; broken markup never raises."""
    b = _Builder()
    if html:
        try:
            b.feed(html)
            b.close()
        except Exception:
            pass
    return b.root


class Page:
    """A parsed page with its elements in document order for ordered searches."""

    def __init__(self, html: str | None):
        self.root = parse_html(html)
        self.elements = [n for n in self.root.iter() if n is not self.root]
        self._index = {id(n): i for i, n in enumerate(self.elements)}

    def first(self, pred):
        for n in self.elements:
            if pred(n):
                return n
        return None

    def all(self, pred):
        return [n for n in self.elements if pred(n)]

    def next_after(self, node: Node, pred):
        """The next element after ``node`` in document order (its descendants first)."""
        for n in self.elements[self._index[id(node)] + 1:]:
            if pred(n):
                return n
        return None


# ----------------------------------------------------------------------------- predicates

def tag_is(name: str):
    return lambda n: n.tag == name


def attr_is(name: str, value: str):
    return lambda n: n.attrs.get(name) == value


def class_has(fragment: str):
    """Class attribute contains ``fragment`` as a substring."""
    return lambda n: fragment in (n.attrs.get("class") or "")


def class_token(token: str):
    """Class attribute has ``token`` as one of its space-separated names."""
    return lambda n: token in n.classes()


def any_of(*preds):
    return lambda n: any(p(n) for p in preds)
