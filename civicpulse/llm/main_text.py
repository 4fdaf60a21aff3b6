"""The article text of web pages, without menus, adverts, comments and markup."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from civicpulse.llm.block_labeller import Block, BlockLabeller, trained_labeller
from civicpulse.llm.storage import extended, slices

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?][^>]*>""",
                  re.DOTALL)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME = re.compile(r"[A-Za-z]+")

# Elements whose content is no text of the page; parsers read it up to the matching end tag.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select"}
# Elements within a line of text; all others begin and end a block.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
              "s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Blocks that don't hold others: a new block ends them, whether or not they were closed.
_LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote figcaption legend caption".split())


def parse_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space
    collapsed. Unclosed and stray tags are tolerated."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    leaf = ""
    pieces: list[str] = []
    linked = depth = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            path = [name for _, names in stack for name in names]
            blocks.append(Block((*path, leaf) if leaf else tuple(path), text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    # Tags that nothing closes are text. Without a limit, each of them would be read to the page's end.
    closed = html.rfind(">") + 1
    hidden = html.find("<!--", closed)
    at, end = 0, len(html) if hidden < 0 else hidden
    while at < end:
        tag = _TAG.search(html, at, closed)
        text = html[at:tag.start() if tag else end]
        pieces.append(text)
        linked += len(text) if depth else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            if html.startswith("<!--", tag.start()) and not html.endswith("-->", tag.start(), at):
                at = end
            continue
        if name in _RAW:
            if not tag[1] and not (name == "svg" and tag[3].endswith("/")):
                stop = re.compile(f"</{re.escape(name)}\\s*>", re.IGNORECASE).search(html, at)
                at = stop.end() if stop else end
        elif name in _INLINE:
            depth = max(0, depth + (-1 if tag[1] else 1)) if name == "a" else depth
            if name == "br":
                pieces.append(" ")
        else:
            close()
            depth = 0
            if name in _LEAVES:
                leaf = "" if tag[1] else name
            elif tag[1]:
                leaf = ""
                if any(name == open_name for open_name, _ in stack):
                    while stack.pop()[0] != name:
                        pass
            elif name not in _VOID:
                leaf = ""
                marks = " ".join("".join(m) for m in _MARKS.findall(tag[3])) if tag[3] else ""
                stack.append((name, (name, *("." + n.lower() for n in _NAME.findall(marks)))))
    close()
    return blocks


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    parsed = [parse_blocks(html or "") for html in pages]
    return ["\n".join(b.text for b, keep in zip(blocks, kept) if keep)
            for blocks, kept in zip(parsed, labeller.label(parsed))]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace `html` by `text`: the article's blocks in page order, one per line.

    Each block has its character references decoded and white space turned into single spaces. A page
    that is null, empty or without an article has an empty text. Every row and every other column is
    kept; a column already named `text` is replaced.
    """
    keep = [c for c in pages.columns if c not in ("html", "text")]
    labeller = trained_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            texts = main_texts(batch.column("html").to_pylist(), labeller)
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(texts, pa.string())],
                                             [*keep, "text"])

    return pages.select(*keep, "html").mapInArrow(run, extended(pages.select(*keep), "text string"))
