"""Reading fetched HTML pages: the per-page part of extraction, run on the executors.

The standard library's tolerant ``html.parser`` turns a page into a light tree (tags, attributes
and merged text nodes, entities decoded). Small readers then take what each page kind holds:
the cells of a roster table, the first cell of an index, the rows of a vote menu, and the
label/vote pairs of a vote page. Malformed markup yields fewer values, never an error.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                       "param", "source", "track", "wbr"})
# Characters that may precede a vote label and are not part of it.
LABEL_LEAD = "\r\n "


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "closed")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent
        # Whether the element's own end tag was read.
        self.closed = False

    def text(self) -> str:
        """All text inside this element. Kept on a stack, as unclosed tags may nest thousands deep."""
        parts, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self):
        """This element and its descendant elements in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root
        self.events: list[tuple] = []

    def _add_text(self, data: str) -> None:
        kids = self.current.children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(el)
        self.events.append(("start", el))
        if tag not in VOID_TAGS:
            self.current = el
        else:
            self.events.append(("end", el))

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(el)
        self.events.append(("start", el))
        self.events.append(("end", el))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is None or node.parent is None:
            return
        # Close every element left open inside the one that ends.
        open_node = self.current
        while open_node is not node:
            self.events.append(("end", open_node))
            open_node = open_node.parent
        self.events.append(("end", node))
        node.closed = True
        self.current = node.parent

    def handle_data(self, data):
        self._add_text(data)
        if self.events and self.events[-1][0] == "text":
            self.events[-1] = ("text", self.events[-1][1] + data)
        else:
            self.events.append(("text", data))


def parse(body: str | None) -> _TreeBuilder:
    builder = _TreeBuilder()
    if body:
        try:
            builder.feed(body)
            builder.close()
        except Exception:
            pass
    return builder


def _first(root: Element, tag: str) -> Element | None:
    return next((el for el in root.iter() if el.tag == tag), None)


def single_text(cell: Element) -> str | None:
    """A cell's value: its text when it holds exactly one node (a text node, or one element
    whose content is one text node); otherwise None."""
    kids = cell.children
    if len(kids) != 1:
        return None
    only = kids[0]
    if isinstance(only, str):
        return only
    if len(only.children) == 1 and isinstance(only.children[0], str):
        return only.children[0]
    return None


def roster_cells(body: str | None, whole: bool = False) -> list[str | None] | None:
    """Values of the td cells of the first tbody in document order; None without a tbody and, with
    ``whole``, also when the page was cut off before the tbody's end tag."""
    tbody = _first(parse(body).root, "tbody")
    if tbody is None or whole and not tbody.closed:
        return None
    return [single_text(td) for td in tbody.iter() if td.tag == "td"]


def first_cell_text(body: str | None) -> str | None:
    """Full text of the first td element in the document, or None."""
    td = _first(parse(body).root, "td")
    return td.text() if td is not None else None


def menu_rows(body: str | None) -> list[dict]:
    """Rows after the first tr: each with the full text of its td cells and the href of the
    first link in cell 0 (None when cell 0 has no link)."""
    rows = [el for el in parse(body).root.iter() if el.tag == "tr"][1:]
    out = []
    for tr in rows:
        cells = _row_cells(tr)
        href = None
        if cells:
            link = next((a for a in cells[0].iter() if a.tag == "a" and "href" in a.attrs), None)
            href = link.attrs["href"] if link is not None else None
        out.append({"cells": [c.text() for c in cells], "href": href})
    return out


def _row_cells(tr: Element) -> list[Element]:
    """The td cells of a row in document order, including cells left unclosed (which nest),
    but not the cells of rows nested inside it."""
    cells, stack = [], list(reversed([c for c in tr.children if isinstance(c, Element)]))
    while stack:
        node = stack.pop()
        if node.tag == "tr":
            continue
        if node.tag == "td":
            cells.append(node)
        stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))
    return cells


def vote_pairs(body: str | None, limit: int = 100) -> list[dict]:
    """Label and vote pairs after the opening tag of the first span with class contenttext.

    The pattern is a text node holding the label up to its first comma, an element whose text
    is the vote, then filler (line breaks, br). It stops after ``limit`` pairs or where the
    pattern ends.
    """
    events = parse(body).events
    start = next((i for i, (kind, el) in enumerate(events)
                  if kind == "start" and el.tag == "span"
                  and "contenttext" in el.attrs.get("class", "").split()), None)
    if start is None:
        return []
    pairs: list[dict] = []
    label = None
    i = start + 1
    while i < len(events) and len(pairs) < limit:
        kind, item = events[i]
        if label is None:
            if kind == "text":
                stripped = item.lstrip(LABEL_LEAD)
                if stripped:
                    label = stripped.split(",", 1)[0]
            elif kind == "start" and item.tag == "br":
                pass
            elif kind == "end" and item.tag == "br":
                pass
            else:
                break
            i += 1
            continue
        if kind == "text" and not item.strip(LABEL_LEAD):
            i += 1
            continue
        if kind != "start" or item.tag in VOID_TAGS:
            break
        pairs.append({"label": label, "vote": item.text()})
        label = None
        # Skip past the vote element's end.
        i += 1
        while i < len(events) and not (events[i][0] == "end" and events[i][1] is item):
            i += 1
        i += 1
    return pairs
