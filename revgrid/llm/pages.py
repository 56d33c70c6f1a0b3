"""Main text of web pages by the distribution of text over lines.

Markup is stripped into lines, one for each block. Text lengths are summed over a sliding window of lines; the
article runs from the surge to the dive between which windows exceed a share of the typical one by most in total.
So a thin stretch ends the article only if too little text follows to make up for it. Menus, notices and other
page furniture count as lines without text, and so does all outside a named article that holds most of the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgrid.llm.common import table

SPAN = 3
DIVE = 0.1
FULL = 200  # characters from which a line counts as full, so that one long block does not set the scale
_NOT_TEXT = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
# A quote opens a value only after an equals sign.
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_FURNITURE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "iframe", "menu", "dialog"}
_FURNITURE_NAMES = re.compile(
    r"(?:^|(?<!\bno)(?<!\bhas)(?<!\bwith)[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|navigation|nav|navbar|menu|breadcrumbs?|sidebar|footer|header|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|respond|contentinfo)(?:$|[_-])", re.I)
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements of running text: one furniture word among other class names doesn't make them furniture.
_PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dd td figure figcaption section".split())
#: Start tags that end an open element whose own end tag may be left out.
_ENDED_BY = {
    "p": set("address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "header hgroup hr main menu nav ol p pre search section table ul".split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option", "optgroup"},
    "optgroup": {"optgroup"},
    "thead": {"tbody", "tfoot"},
    "tbody": {"tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
}
_IN_HEAD = set("title base link meta style script noscript template".split())


def _ends(open_name: str, tag: str) -> bool:
    """Whether start tag `tag` ends the innermost open element without an end tag."""
    return tag not in _IN_HEAD if open_name == "head" else tag in _ENDED_BY.get(open_name, ())


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in ("html", "body", "article", "main"):
        return False
    if name in _FURNITURE_TAGS and not (name == "header" and in_article):
        return True
    names = " ".join(g for found in _NAMED.findall(attributes) for g in found).split()
    marked = [bool(_FURNITURE_NAMES.search(n)) for n in names]
    return all(marked) and bool(marked) if name in _PROSE else any(marked)


def _lines(page: str) -> list[tuple[str, bool, bool]]:
    """(text, furniture, in the named article) for each block of the page that has text."""
    page = _NOT_TEXT.sub(" ", page)
    out, parts, at = [], [], 0
    # Open elements with what holds inside them: (name, furniture, in the named article).
    inside = [("", False, False)]
    opened = Counter()

    def close():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((text, *inside[-1][1:]))

    for m in _TAG.finditer(page, 0, page.rfind(">") + 1):
        parts.append(page[at : m.start()])
        at = m.end()
        ends, name, attributes = m.group(1), (m.group(2) or "").lower(), m.group(3) or ""
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        _, skip, article = inside[-1]
        inline = name in _INLINE
        if inline and (ends or name in _VOID or skip or not _is_furniture(name, attributes, article)) and not opened[name]:
            continue
        close()
        if ends:
            while opened[name]:
                last = inside.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
            continue
        while _ends(inside[-1][0], name):
            opened[inside.pop()[0]] -= 1
        if name not in _VOID:
            _, skip, article = inside[-1]
            skip = skip or _is_furniture(name, attributes, article)
            inside.append((name, skip, article or (name in ("article", "main") and not skip)))
            opened[name] += 1
    parts.append(page[at:])
    close()
    return out


def main_text(page: str | None) -> str:
    """The article's blocks, joined by an empty line; null, empty and text-free pages give an empty text."""
    lines = _lines(page or "")
    length = np.array([0 if furniture else len(text) for text, furniture, _ in lines])
    if not length.any():
        return ""
    named = np.array([inside for _, _, inside in lines])
    named &= 2 * length[named].sum() > length.sum()
    if named.any():
        length[~named] = 0
    filled = np.minimum(length, FULL)
    window = np.convolve(filled, np.ones(SPAN))[SPAN // 2 :][: len(length)]
    excess = window - DIVE * np.average(window, weights=filled)
    # Short lines of a named article belong to it, and furniture inside does not end it.
    excess[named] = np.maximum(excess[named], length[named] > 0)
    total = np.r_[0, excess.cumsum()]
    dive = int((total[1:] - np.minimum.accumulate(total[:-1])).argmax())
    surge = int(total[: dive + 1].argmin())
    return "\n\n".join(lines[i][0] for i in range(surge, dive + 1) if length[i])


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        texts = [main_text(h) for h in b["html"]]
        yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts, "n_chars": [len(t) for t in texts]})


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars for each row of pages (page_id, url, html)."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInPandas(_extract, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in the pages table."""
    return extract_text(table(spark, folder, "pages"))
