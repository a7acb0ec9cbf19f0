"""Extraction from fetched pages: rosters, roll-call indexes, roll-call XML, Senate vote menus and
vote pages, each as rows that keep their page_id.

Pages are told apart by URL. XML is read with JVM regular expressions, element by element, so a
truncated document still gives the complete elements before the cut. HTML goes through one
``mapInPandas`` pass per page kind (functions.markup), after the pages are filtered to that kind,
and returns flat arrays that Spark expressions turn into records.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclink.functions import markup

# Menu links are relative to this site root.
SENATE_ROOT = "https://senate.example.org/"
# Pairs read from one Senate vote page: one per senator.
VOTE_PAIR_LIMIT = 100
ROLL_XML_URL = r"/roll([0-9]+)\.xml"
NBSP = "\u00a0"

KIND_ROSTER, KIND_INDEX, KIND_XML = "roster", "index", "roll_xml"
KIND_MENU, KIND_VOTE_PAGE = "vote_menu", "vote_page"


def page_kind(url: Column) -> Column:
    """Which extractor a page needs, from its URL; null for pages no extractor reads."""
    return (F.when(url.contains("/member_info/"), KIND_ROSTER)
            .when(url.endswith("/index.asp"), KIND_INDEX)
            .when(url.rlike(ROLL_XML_URL), KIND_XML)
            .when(url.contains("/vote_menu_"), KIND_MENU)
            .when(url.rlike(r"/vote_[0-9]+\.htm$"), KIND_VOTE_PAGE))


def latest_successful(pages: DataFrame) -> DataFrame:
    """Status-200 pages, only the latest fetch of each url (ties: higher page_id)."""
    ok = pages.where(F.col("status") == 200)
    latest = ok.groupBy("url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return ok.join(latest.select("page_id"), "page_id", "left_semi")


# ---------------------------------------------------------------------------------------------
# XML, read with JVM regular expressions


#: The entities that XML predefines.
XML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def xml_unescape(text: Column) -> Column:
    """Decode character references (&#233; and &#xE9;) and predefined entities, each once.

    The text is cut into references and the runs between them, so what one reference gives is never
    read as part of another: '&#38;lt;' becomes '&lt;'. References to code points that do not exist
    stay as written.
    """
    pieces = F.regexp_extract_all(text, F.lit(r"(&#[xX][0-9a-fA-F]+;|&#[0-9]+;|&(?:lt|gt|quot|apos|amp);|[^&]+|&)"), F.lit(1))

    def piece(p: Column) -> Column:
        hexadecimal = F.regexp_extract(p, r"^&#[xX]0*([0-9a-fA-F]{1,6});\z", 1)
        decimal = F.regexp_extract(p, r"^&#0*([0-9]{1,7});\z", 1)
        value = F.when(hexadecimal != "", F.conv(hexadecimal, 16, 10)).otherwise(decimal).try_cast("long")
        char = F.decode(F.unhex(F.lpad(F.hex(value), 8, "0")), "UTF-32")
        out = F.when((value <= 0x10FFFF) & ~value.between(0xD800, 0xDFFF), char)
        for entity, plain in XML_ENTITIES.items():
            out = out.when(p == entity, F.lit(plain))
        return out.otherwise(p)

    return F.when(text.contains("&"), F.array_join(F.transform(pieces, piece), "")).otherwise(text)


def _element_pattern(tag: str) -> str:
    return rf"(?s)<{tag}(?:\s[^>]*?)?(?:/>|>(.*?)</{tag}\s*>)"


def xml_text(inner: Column) -> Column:
    """Text content of XML markup: tags dropped, CDATA sections kept as written, and entities
    and character references decoded in the text between them."""
    pieces = F.regexp_extract_all(inner, F.lit(r"(?s)(<!\[CDATA\[.*?\]\]>|<[^>]*>|[^<]+)"), F.lit(1))

    def piece(p: Column) -> Column:
        return (F.when(p.startswith("<![CDATA["), F.substring(p, F.lit(10), F.length(p) - 12))
                .when(p.startswith("<"), F.lit(""))
                .otherwise(xml_unescape(p)))

    return F.array_join(F.transform(pieces, piece), "")


def xml_element_text(xml: Column, tag: str) -> Column:
    """Text of the first complete ``tag`` element: '' when empty or self-closing, null when no
    complete element occurs. Child markup is dropped, CDATA kept and entities decoded; nothing
    is trimmed."""
    pattern = _element_pattern(tag)
    return F.when(xml.rlike(pattern), xml_text(F.regexp_extract(xml, pattern, 1)))


def xml_attribute(xml: Column, tag: str, name: str) -> Column:
    """An attribute of the first ``tag`` element that has it, entities decoded; null when there is none."""
    pattern = rf"""<{tag}(?:\s+[\w:.-]+\s*=\s*(?:"[^"]*"|'[^']*'))*?\s+{name}\s*=\s*(?:"([^"]*)"|'([^']*)')"""
    value = F.concat(F.regexp_extract(xml, pattern, 1), F.regexp_extract(xml, pattern, 2))
    return F.when(xml.rlike(pattern), xml_unescape(value))


def xml_elements(xml: Column, tag: str) -> Column:
    """Inner markup of every ``tag`` element with a start and an end tag, in document order."""
    return F.regexp_extract_all(xml, F.lit(rf"(?s)<{tag}(?:\s[^>]*)?(?<!/)>(.*?)</{tag}\s*>"), F.lit(1))


def xml_root_closed(xml: Column) -> Column:
    """True when the body closes its root element (the first element after any declaration,
    processing instruction or comment)."""
    root = F.regexp_extract(xml, r"(?s)^\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*|<!DOCTYPE[^>]*>\s*)*<([A-Za-z_][\w.:-]*)", 1)
    return (root != "") & xml.contains(F.concat(F.lit("</"), root))


def roll_xml_pages(pages: DataFrame) -> DataFrame:
    """Status-200 roll-call XML pages with the id digits of their url."""
    return (pages.where((F.col("status") == 200) & F.col("url").rlike(ROLL_XML_URL))
            .withColumn("roll_call_id", F.regexp_extract("url", ROLL_XML_URL, 1)))


def xml_headers(pages: DataFrame) -> DataFrame:
    """(page_id, roll_call_id, vote_date, vote_description, question) per roll-call XML page."""
    body = F.col("body")
    return roll_xml_pages(pages).select(
        "page_id", "roll_call_id",
        xml_element_text(body, "action-date").alias("vote_date"),
        xml_element_text(body, "vote-desc").alias("vote_description"),
        xml_element_text(body, "vote-question").alias("question"))


def xml_recorded_votes(pages: DataFrame) -> DataFrame:
    """One row per complete recorded-vote element: page_id, url, roll_call_id, position,
    short_name, party (an attribute of the legislator), vote."""
    rows = roll_xml_pages(pages).select(
        "page_id", "url", "roll_call_id",
        F.posexplode(xml_elements(F.col("body"), "recorded-vote")).alias("position", "inner"))
    inner = F.col("inner")
    return rows.select("page_id", "url", "roll_call_id", F.col("position").cast("long"),
                       xml_element_text(inner, "legislator").alias("short_name"),
                       xml_attribute(inner, "legislator", "party").alias("party"),
                       xml_element_text(inner, "vote").alias("vote"))


# ---------------------------------------------------------------------------------------------
# HTML, one executor-side pass per page kind


def _roster_batches(batches, whole):
    for pdf in batches:
        cells = [markup.roster_cells(b, whole) for b in pdf["body"]]
        yield pd.DataFrame({"page_id": pdf["page_id"], "cells": cells})


def roster_cell_arrays(pages: DataFrame, whole: bool = False) -> DataFrame:
    """(page_id, cells): td values of the first tbody; cells is null for pages without one and, with
    ``whole``, for those cut off within it."""
    return pages.select("page_id", "body").mapInPandas(
        lambda batches: _roster_batches(batches, whole), "page_id long, cells array<string>")


def roster_groups(pages: DataFrame, whole: bool = False) -> DataFrame:
    """Cells cut into complete groups of three: page_id, cell_group, full_name, state,
    district. Groups whose first value is null are dropped; ``whole`` leaves out pages that were cut off."""
    arrays = roster_cell_arrays(pages, whole).where(F.col("cells").isNotNull())
    groups = F.floor(F.size("cells") / 3).cast("int")
    rows = arrays.select("page_id", "cells", F.explode(
        F.when(groups > 0, F.sequence(F.lit(0), groups - 1)).otherwise(F.array().cast("array<int>"))
    ).alias("g"))
    def cell(k: int) -> Column:
        return F.get(F.col("cells"), F.col("g") * 3 + k)

    return (rows.select("page_id", F.col("g").cast("long").alias("cell_group"),
                        cell(0).alias("full_name"), cell(1).alias("state"), cell(2).alias("district"))
            .where(F.col("full_name").isNotNull()))


def layout_pairs(body: Column) -> Column:
    """A page's layout: the sorted distinct pairs of neighbouring tags, like 'td a', whatever lies between.

    Null for pages without tags and for pages whose last tag is not the end tag of their first, as
    those were cut off.
    """
    tags = F.transform(F.regexp_extract_all(body, F.lit(r"<(/?[A-Za-z][^\s/>]*)"), F.lit(1)), lambda t: F.lower(t))
    pairs = F.zip_with(F.slice(tags, F.lit(1), F.size(tags) - 1), F.slice(tags, F.lit(2), F.size(tags) - 1), lambda a, b: F.concat_ws(" ", a, b))
    whole = F.try_element_at(tags, F.lit(-1)) == F.concat(F.lit("/"), F.try_element_at(tags, F.lit(1)))
    return F.when(whole, F.array_sort(F.array_distinct(pairs)))


def _index_batches(batches):
    for pdf in batches:
        yield pd.DataFrame({"page_id": pdf["page_id"], "url": pdf["url"],
                            "first_cell": [markup.first_cell_text(b) for b in pdf["body"]]})


def index_latest(pages: DataFrame) -> DataFrame:
    """(page_id, url, latest_id): the first td's trimmed text as a 32-bit integer, else null."""
    index = pages.where(F.col("url").endswith("/index.asp")).select("page_id", "url", "body")
    cells = index.mapInPandas(_index_batches, "page_id long, url string, first_cell string")
    return cells.select("page_id", "url", cell_number(F.col("first_cell")).alias("latest_id"))


def cell_number(cell: Column) -> Column:
    """A cell's trimmed text as a 32-bit integer, else null."""
    text = F.regexp_replace(cell, r"(?U)^\s+|\s+$", "")
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


# Roll-call ids expanded from one row at a time.
MANIFEST_CHUNK = 10_000


def roll_call_id_text(i: Column) -> Column:
    """A roll-call number padded with zeros to at least three digits."""
    s = i.cast("string")
    return F.when(F.length(s) < 3, F.lpad(s, 3, "0")).otherwise(s)


def manifest(index: DataFrame) -> DataFrame:
    """Expand (page_id, url, latest_id) into (index_page_id, index_url, roll_call_id, url) for
    ids 1..latest_id, in chunks, so that no latest_id makes an array too large for a row."""
    last = F.col("latest_id").cast("long")
    chunks = index.where(last >= 1).select(
        F.col("page_id").alias("index_page_id"), F.col("url").alias("index_url"), last.alias("last"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((last - 1) / MANIFEST_CHUNK))).alias("chunk"))
    first = F.col("chunk") * MANIFEST_CHUNK + 1
    rows = chunks.select("index_page_id", "index_url",
                         F.explode(F.sequence(first, F.least("last", first + MANIFEST_CHUNK - 1))).alias("i"))
    rid = roll_call_id_text(F.col("i"))
    folder = F.expr("substring(index_url, 1, length(index_url) - length('index.asp'))")
    return rows.select("index_page_id", "index_url", rid.alias("roll_call_id"),
                       F.concat(folder, F.lit("roll"), rid, F.lit(".xml")).alias("url"))


def _menu_batches(batches):
    for pdf in batches:
        ids, rows, cells, hrefs = [], [], [], []
        for page_id, body in zip(pdf["page_id"], pdf["body"]):
            for n, row in enumerate(markup.menu_rows(body)):
                ids.append(page_id)
                rows.append(n)
                cells.append(row["cells"])
                hrefs.append(row["href"])
        yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"), "tr": pd.Series(rows, dtype="int64"),
                            "cells": cells, "href": pd.Series(hrefs, dtype="object")})


def menu_rows(pages: DataFrame) -> DataFrame:
    """Senate vote-menu rows with at least five cells: page_id, row, roll_call_id, vote_date,
    title, question, href."""
    menus = pages.where(F.col("url").contains("/vote_menu_")).select("page_id", "body")
    raw = (menus.mapInPandas(_menu_batches, "page_id long, tr long, cells array<string>, href string")
           .where(F.size("cells") >= 5))
    def cell(k: int) -> Column:
        return F.get(F.col("cells"), k)

    text2 = cell(2)
    has_colon = F.instr(text2, ":") > 0
    question = F.regexp_replace(F.split_part(text2, F.lit(":"), F.lit(2)), r"(?U)^\s+|\s+$", "")
    order = Window.partitionBy("page_id").orderBy("tr")
    return raw.select(
        "page_id", (F.row_number().over(order) - 1).cast("long").alias("row"),
        F.split_part(F.translate(cell(0), NBSP, " "), F.lit(" "), F.lit(1)).alias("roll_call_id"),
        F.translate(cell(4), NBSP, " ").alias("vote_date"),
        F.split_part(text2, F.lit(":"), F.lit(1)).alias("title"),
        F.when(has_colon, question).alias("question"),
        "href")


def _pair_batches(batches, limit):
    for pdf in batches:
        ids, pos, labels, votes = [], [], [], []
        for page_id, body in zip(pdf["page_id"], pdf["body"]):
            for n, pair in enumerate(markup.vote_pairs(body, limit)):
                ids.append(page_id)
                pos.append(n)
                labels.append(pair["label"])
                votes.append(pair["vote"])
        yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"), "position": pd.Series(pos, dtype="int64"),
                            "label": pd.Series(labels, dtype="object"), "vote": pd.Series(votes, dtype="object")})


def vote_page_pairs(pages: DataFrame, limit: int = VOTE_PAIR_LIMIT) -> DataFrame:
    """(page_id, position, label, vote) for the pages given."""
    return pages.select("page_id", "body").mapInPandas(
        lambda it: _pair_batches(it, limit), "page_id long, position long, label string, vote string")


def _has_rows(kind: str, body: str) -> bool:
    if kind == KIND_ROSTER:
        cells = markup.roster_cells(body, False) or []
        return any(name is not None for name in cells[:len(cells) // 3 * 3:3])
    if kind == KIND_MENU:
        return any(len(row["cells"]) >= 5 for row in markup.menu_rows(body))
    return any(True for _ in markup.vote_pairs(body, 1))


def _content_batches(batches):
    for pdf in batches:
        pages = list(zip(pdf["kind"], pdf["html"]))
        yield pd.DataFrame({
            "page_id": pdf["page_id"], "closed": pdf["closed"],
            "found": [votes if html is None else kind != KIND_INDEX and _has_rows(kind, html) for (kind, html), votes in zip(pages, pdf["votes"])],
            "first_cell": pd.Series([markup.first_cell_text(html) if html is not None and kind == KIND_INDEX else None for kind, html in pages], dtype="object")})


def page_content(pages: DataFrame) -> DataFrame:
    """(page_id, content, closed) of every status-200 page of a known kind, in one pass over the bodies.

    ``content`` tells whether the reader for the page's kind finds a row, ``closed`` whether an XML page
    closes its root element (null for other kinds). XML never leaves the JVM.
    """
    kind, body, xml = page_kind(F.col("url")), F.col("body"), F.col("kind") == KIND_XML
    known = pages.where(F.col("status") == 200).withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "page_id", "kind", F.when(~xml, F.coalesce(body, F.lit(""))).alias("html"), F.when(xml, F.size(xml_elements(F.coalesce(body, F.lit("")), "recorded-vote")) > 0).alias("votes"),
        F.when(xml, xml_root_closed(body)).alias("closed"))
    read = known.mapInPandas(_content_batches, "page_id long, closed boolean, found boolean, first_cell string")
    return read.select("page_id", (F.col("found") | cell_number(F.col("first_cell")).isNotNull()).alias("content"), "closed")


def vote_links(menu: DataFrame, pages: DataFrame) -> DataFrame:
    """Menu rows with a link: menu_page_id, roll_call_id, url, vote_page_id (the latest
    status-200 fetch of that url, or null)."""
    linked = menu.where(F.col("href").isNotNull()).select(
        F.col("page_id").alias("menu_page_id"), "roll_call_id",
        F.concat(F.lit(SENATE_ROOT), F.col("href")).alias("url"))
    targets = latest_successful(pages).select("url", F.col("page_id").alias("vote_page_id"))
    return linked.join(targets, "url", "left").select("menu_page_id", "roll_call_id", "url", "vote_page_id")
