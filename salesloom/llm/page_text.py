"""The visible text of HTML pages, laid out as a browser would: blocks, lists and tables.

A page is read once.  Elements open and close as HTML prescribes where their tags are
missing, so an element's end is known when it comes, and its text is laid out then.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*\Z)|<[!?][^>]*+>?|</([a-zA-Z][^\s/>]*+)[^>]*+>?
    |<([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>?|[^<]++|<""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
SHOWING = re.compile(r"(?:^|[;\s])(display|visibility)\s*:\s*([a-z-]+)", re.IGNORECASE)
STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
STYLE_RULE = re.compile(r"([^{}]*+)\{([^{}]*+)(\}|\{|\Z)")
SIMPLE_SELECTOR = re.compile(r"[a-z][a-z0-9]*|[a-z0-9]*[.#][\w-]+", re.IGNORECASE)

#: Elements without content, elements whose content is not markup, and elements that are never shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript title iframe noembed noframes datalist audio video canvas".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements on lines of their own, and those with a blank line around them.
BLOCK = frozenset(
    "address article aside body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol option p pre search section summary table tr ul blockquote caption".split()
)
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: What an opening tag ends, and the elements that such an end does not reach beyond.
ENDS = {
    "li": ("li", "ol ul menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "optgroup": ("option optgroup", "select"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
    "tbody": ("thead tbody tfoot caption", "table"), "thead": ("thead tbody tfoot caption", "table"),
    "tfoot": ("thead tbody tfoot caption", "table"),
}
ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in ENDS.items()}
ENDS_PARAGRAPH = BLOCK - {"body", "html", "option", "tr", "caption"}
SCOPE = frozenset("td th table caption html button".split())

#: Lists nested deeper are indented no further, and longer cells do not widen their column.
DEEPEST_INDENT, WIDEST_COLUMN = 8, 40


#: Text of a table cell, and how many columns and rows it covers.
Cell = tuple[str, int, int]


class Element:
    """An open element; ``parts`` takes text, line breaks (1, or 2 with a blank line) and finished blocks.

    Nothing in an ``unseen`` element is shown.  The text of a ``veiled`` one is not, but elements in it may be.
    """

    __slots__ = ("across", "cells", "down", "number", "parts", "rows", "tag", "unseen", "veiled")

    def __init__(self, tag: str, parts: list, unseen: bool, veiled: bool) -> None:
        self.tag, self.parts, self.unseen, self.veiled = tag, parts, unseen, veiled
        self.rows: list[list[Cell] | None] = []
        self.cells: list[Cell] = []
        self.number = self.across = self.down = 1


def laid_out(parts: list) -> str:
    """Text with white space collapsed and line breaks merged; finished blocks (tuples) stay as they are."""
    lines: list[str] = []
    inline: list[str] = []
    pause = 0

    def finish() -> None:
        nonlocal pause
        text = " ".join("".join(inline).split())
        inline.clear()
        if text:
            if lines and pause == 2:
                lines.append("")
            lines.append(text)
            pause = 0

    for part in parts:
        if isinstance(part, str):
            inline.append(part)
        elif isinstance(part, int):
            finish()
            pause = max(pause, part)
        else:
            finish()
            if lines and pause == 2:
                lines.append("")
            lines.append(part[0])
            pause = 0
    finish()
    return "\n".join(lines)


def on_grid(rows: list[list[Cell] | None]) -> list[list[str]]:
    """Each row's text by column, empty where a cell reaches over from the left or from above.

    A ``None`` between rows ends a section of the table, beyond which no cell reaches.
    """
    grid: list[list[str]] = []
    covered: list[int] = []
    for row in rows:
        if row is None:
            covered.clear()
            continue
        line: list[str] = []

        def skip(line: list[str] = line) -> None:
            while len(line) < len(covered) and covered[len(line)]:
                covered[len(line)] -= 1
                line.append("")

        for text, across, down in row:
            skip()
            covered.extend([0] * (len(line) + across - len(covered)))
            covered[len(line) : len(line) + across] = [down - 1] * across
            line += [text, *[""] * (across - 1)]
        for i in range(len(line), len(covered)):
            covered[i] = max(covered[i] - 1, 0)
        grid.append(line)
    return grid


def aligned(rows: list[list[Cell] | None]) -> str:
    """A table's rows with their columns lined up.

    A row that holds a page's layout rather than data, with paragraphs or long lines in a
    cell of several lines, has its cells one below the other instead.
    """
    grid = [[cell.split("\n") for cell in row] for row in on_grid(rows) if any(row)]
    pages = [
        any(len(cell) > 1 and ("" in cell or len(max(cell, key=len)) > WIDEST_COLUMN) for cell in row) for row in grid
    ]
    widths: list[int] = []
    for row, page in zip(grid, pages, strict=True):
        widths.extend([0] * (len(row) - len(widths)))
        for i, cell in enumerate(row if not page else []):
            widths[i] = max([widths[i], *(len(line) for line in cell if len(line) <= WIDEST_COLUMN)])
    lines: list[str] = []
    for i, (row, page) in enumerate(zip(grid, pages, strict=True)):
        if i and (page or pages[i - 1]):
            lines.append("")
        if page:
            lines.append("\n\n".join("\n".join(cell) for cell in row if any(cell)))
        else:
            for level in range(max(map(len, row))):
                texts = [cell[level] if level < len(cell) else "" for cell in row]
                lines.append("  ".join(map(str.ljust, texts, widths)).rstrip())
    return "\n".join(lines)


def _showing(style: str) -> dict[str, str]:
    return {name.lower(): value.lower() for name, value in SHOWING.findall(style)}


def _span(name: str, attributes: str, most: int) -> int:
    found = re.search(name + r"\s*=\s*[\"']?(\d{1,5})", attributes, re.IGNORECASE)
    return min(max(int(found[1]), 1), most) if found else 1


class Page:
    """Reads one page into its text.

    As in browsers, text that is not white space ends an open head, and cell tags outside a table count for nothing.
    Of style sheets, rules for a tag, a class or an id apply from where they stand on; those for special media do not.
    """

    def __init__(self) -> None:
        self.stack = [Element("", [], False, False)]
        self.rules: dict[str, dict[str, str]] = {}
        self.open: dict[str, int] = {}
        self.lists = 0

    def read_style(self, sheet: str) -> None:
        """Note which elements a style sheet hides or shows."""
        sheet, at = STYLE_COMMENT.sub("", sheet), 0
        while rule := STYLE_RULE.match(sheet, at):
            selectors, style, end = rule.groups()
            at = rule.end()
            if end == "{":
                depth = 2
                while depth and (brace := re.compile("[{}]").search(sheet, at)):
                    depth += 1 if brace[0] == "{" else -1
                    at = brace.end()
                if depth:
                    return
            elif showing := _showing(style):
                for selector in selectors.rpartition(";")[2].split(","):
                    if SIMPLE_SELECTOR.fullmatch(selector.strip()):
                        self.rules.setdefault(selector.strip(), {}).update(showing)
            at += sheet.startswith("}", at)

    def showing(self, tag: str, attributes: str) -> dict[str, str]:
        """``display`` and ``visibility`` of an element, where its attributes or a style sheet set them."""
        if not self.rules and not re.search("hidden|style", attributes, re.IGNORECASE):
            return {}
        found = {k.lower(): html.unescape((v or "").strip("\"'")) for k, v in ATTRIBUTE.findall(attributes)}
        shown = {"display": "none"} if "hidden" in found else {}
        if self.rules:
            names = [f".{name}" for name in found.get("class", "").split()] + [f"#{found.get('id', '')}"]
            for selector in [tag, *(prefix + name for name in names for prefix in ("", tag))]:
                shown |= self.rules.get(selector, {})
        return shown | _showing(found.get("style", ""))

    def close_last(self) -> None:
        done = self.stack.pop()
        tag, into = done.tag, self.stack[-1]
        self.open[tag] -= 1
        if tag in ("ol", "ul", "menu"):
            self.lists -= 1
        if done.unseen:
            return
        if tag == "li":
            text = laid_out(done.parts)
            holder = next((e for e in reversed(self.stack) if e.tag in ("ol", "ul", "menu")), None)
            mark = "- "
            if holder is not None and holder.tag == "ol":
                mark, holder.number = f"{holder.number}. ", holder.number + 1
            if text:
                indent = "  " if self.lists <= DEEPEST_INDENT else ""
                lines = [indent + line if line else line for line in text.split("\n")]
                into.parts += [1, (mark + "\n".join(lines)[len(indent) :],), 1]
        elif tag in ("td", "th"):
            row = next((e for e in reversed(self.stack) if e.tag in ("tr", "table")), into)
            row.cells.append((laid_out(done.parts), done.across, done.down))
        elif tag in ("thead", "tbody", "tfoot"):
            into.rows.append(None)
        elif tag in ("tr", "table"):
            table = done if tag == "table" else next((e for e in reversed(self.stack) if e.tag == "table"), None)
            if table is not None and (done.cells or tag == "tr"):
                table.rows.append(done.cells)
            elif done.cells:
                into.parts += [1, (aligned([done.cells]),), 1]
            if tag == "table" and done.rows and (text := aligned(done.rows)):
                into.parts += [2, (text,), 2]
        elif tag == "pre":
            text = "".join(p if isinstance(p, str) else p[0] if isinstance(p, tuple) else "\n" for p in done.parts)
            if text.strip():
                into.parts += [2, (text.strip("\n").rstrip(),), 2]
        elif tag in BLOCK:
            done.parts.append(2 if tag in SPACED else 1)

    def text(self, text: str) -> None:
        top = self.stack[-1]
        if not top.unseen and not top.veiled:
            top.parts.append(html.unescape(text) if "&" in text else text)

    def close(self, tags: frozenset[str], scope: frozenset[str]) -> None:
        """Close the innermost of ``tags`` and all within it, unless one of ``scope`` lies between."""
        if not any(self.open.get(t) for t in tags):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                while len(self.stack) > i:
                    self.close_last()
                return
            if self.stack[i].tag in scope:
                return

    def start(self, tag: str, attributes: str) -> None:
        if self.stack[-1].tag == "head" and tag not in IN_HEAD:
            self.close_last()
        if tag in ("td", "th") and not self.open.get("table") and not self.open.get("tr"):
            return
        if tag in ENDS:
            self.close(*ENDS[tag])
        if tag in ENDS_PARAGRAPH:
            self.close(frozenset(("p",)), SCOPE)
        top = self.stack[-1]
        if tag in VOID:
            if tag in ("br", "hr") and not top.unseen:
                top.parts.append(1)
            return
        showing = self.showing(tag, attributes)
        unseen = top.unseen or tag in UNSEEN or showing.get("display") == "none"
        veiled = showing["visibility"] in ("hidden", "collapse") if "visibility" in showing else top.veiled
        made = Element(tag, [] if tag in ("li", "td", "th", "pre") else top.parts, unseen, veiled)
        if tag in BLOCK and made.parts is top.parts and not unseen:
            top.parts.append(2 if tag in SPACED else 1)
        if tag in ("td", "th"):
            made.across, made.down = _span("colspan", attributes, 1000), _span("rowspan", attributes, 65534)
        if tag == "ol" and (first := re.search(r"\bstart\s*=\s*[\"']?(\d{1,9})", attributes, re.IGNORECASE)):
            made.number = int(first[1])
        self.stack.append(made)
        self.open[tag] = self.open.get(tag, 0) + 1
        self.lists += tag in ("ol", "ul", "menu")


def visible_text(page: str | None) -> str | None:
    """All visible text of a page, or null for a null page."""
    if page is None:
        return None
    reader = Page()
    at, size = 0, len(page)
    lower = None
    while at < size:
        token = TOKEN.match(page, at)
        at = token.end()
        ended, started, attributes = token.groups()
        if started:
            tag = started.lower()
            reader.start(tag, attributes)
            if tag in RAW:
                lower = page.lower() if lower is None and len(page.lower()) == size else lower
                end = lower.find("</" + tag, at) if lower is not None else page.find("</" + started, at)
                end = size if end < 0 else end
                if tag == "style":
                    reader.read_style(page[at:end])
                reader.text(page[at:end])
                at = end
        elif ended:
            tag = ended.lower()
            reader.close(frozenset((tag,)), frozenset() if tag in ("table", "body", "html") else frozenset(("table",)) - {tag})
        elif not token[0].startswith(("<!", "<?")):
            text = token[0]
            if reader.stack[-1].tag == "head" and text.strip():
                reader.close_last()
            reader.text(text)
    while len(reader.stack) > 1:
        reader.close_last()
    return laid_out(reader.stack[0].parts)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, text)`` for every row of ``pages``, which has ``page_id`` (long) and ``html``.

    An empty page gives an empty text and a null page a null.  Other columns are
    ignored, repeated rows are each returned.
    """

    def extract(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                part = batch.slice(a, 1000)
                texts = pa.array([visible_text(page) for page in part["html"].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part["page_id"], texts], ["page_id", "text"])

    return pages.select("page_id", "html").mapInArrow(extract, "page_id long, text string")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The text of every page of the whole ``pages`` table."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
