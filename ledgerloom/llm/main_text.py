"""Main text of web pages by the maximum-scoring subsequence of words and tags.

Words score above zero and tags below, by weights that come from labelled pages.
After parts that say by themselves what they are (menus, adverts, scripts ...) have
been left out, one linear scan finds the run of words and tags with the highest
total: the main text, as prose has many words and few tags.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Key of the weight of a word; tags have their names as keys.
WORD = "#word"
#: Stands for a part that has been left out: it ends a block and costs nothing.
GAP = "#gap"
#: Cost of tags without a weight, and the largest cost of any.
UNSEEN_TAG, LARGEST_COST = 1.0, 6.0

#: Elements that never hold main text.
LEFT_OUT = set(
    "head script style noscript template iframe object svg math canvas nav footer aside form dialog menu button "
    "select textarea".split()
)
#: Parts of class names, ids and roles that mark other content.
MARKS = set(
    "ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion sidebar "
    "menu nav navbar navigation breadcrumb breadcrumbs footer cookie cookies consent gdpr notice notices alert comment "
    "comments respond reply replies disqus discussion share sharing social recommended newsletter subscribe "
    "subscription signup login popup modal overlay widget toolbar pagination pager masthead complementary contentinfo "
    "search dialog".split()
)
#: What a related part must hold to be a list of other pages; a section on related work is text.
RELATED = set("articles posts stories links items content news pages topics reading".split())
#: A form or plain container with paragraphs and more than this share of the page's words is its layout, whatever it is called.
LAYOUT_SHARE = 0.9
CONTAINERS = set("form div section table tbody tr td center".split())
#: Headers are left out unless they belong to an article.
HEADERS = {"header"}
ARTICLES = {"article", "main"}

#: Elements that run on within a line; all others begin a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open paragraph when they begin.
ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header main nav ol p pre "
    "section table ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that are as likely inside main text as in half of all pages, whatever the labelled pages show.
PROSE_TAGS = INLINE | set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre div section figure figcaption table tr td th tbody".split())
#: Weights where no page is labelled.
DEFAULT_WEIGHTS = {WORD: 0.7} | dict.fromkeys(sorted(PROSE_TAGS), 0.2)

_RAW = "script|style|noscript|template|textarea|title|iframe|svg"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<about>(?:[^<>"']|"[^"]*"|'[^']*')*+|[^<>]*)>|<[!?][^<>]*>""",
    re.IGNORECASE | re.DOTALL,
)
_ABOUT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names like ``has-sidebar`` or ``no-menu`` tell how a page is laid out, not what the element is.
_STATE = re.compile(r"(?<!\S)(?:has|no|with|without|is|not)[-_]\S+", re.IGNORECASE)


def tokens(page: str) -> list[tuple[str, str, str]]:
    """Text and tags of a page in order: ``("", text, "")`` or ``(tag, "" or "/", attributes)``."""
    found, at = [], 0
    for match in _MARKUP.finditer(page):
        if match.start() > at:
            found.append(("", page[at : match.start()], ""))
        at = match.end()
        if match["name"]:
            found.append((match["name"].lower(), match["end"], match["about"] or ""))
    if at < len(page):
        found.append(("", page[at:], ""))
    return found


def _element_ends(found: list[tuple[str, str, str]]) -> dict[int, int]:
    """Where the elements that begin at a token end; those never closed are missing."""
    ends, open_tags = {}, {}
    for i, (name, end, _) in enumerate(found):
        if not name or name in VOID:
            continue
        if not end:
            if name in ENDS_PARAGRAPH and open_tags.get("p"):
                ends[open_tags["p"].pop()] = i - 1
            open_tags.setdefault(name, []).append(i)
        elif open_tags.get(name):
            ends[open_tags[name].pop()] = i
    return ends


def _marked(about: str) -> set[str]:
    values = " ".join("".join(groups) for groups in _ABOUT.findall(about))
    parts = {part.lower() for part in _PARTS.findall(_STATE.sub("", values))}
    return parts | {"sidebar"} if "related" in parts and (len(parts) == 1 or parts & RELATED) else parts


def _main_article(found: list[tuple[str, str, str]], ends: Mapping[int, int]) -> int:
    """Where the article with the most words of its own begins, or the main element if no article has any; else -1."""
    words: dict[int, int] = {}
    around: list[int] = []
    for i, (name, value, _) in enumerate(found):
        while around and ends.get(around[-1], i) < i:
            around.pop()
        if name in ARTICLES and not value:
            around.append(i)
            words[i] = 0
        elif not name and around:
            words[around[-1]] += len(value.split())
    return max(words, key=lambda i: (words[i] > 0 and found[i][0] == "article", words[i]), default=-1)


def content_tokens(page: str) -> list[tuple[str, str, str]]:
    """The page's tokens without elements that are marked as something else than main text.

    Classes, ids and roles of the elements around the main article speak of the
    page's layout (``has-sidebar``) and don't count. Smaller articles may be
    comments or teasers, so the elements around them are judged like any other,
    unless they hold nearly all of the page.
    """
    found = tokens(page)
    ends, kept, i, article_end = _element_ends(found), [], 0, -1
    main_article = _main_article(found, ends)
    words = list(accumulate((0 if name else len(value.split()) for name, value, _ in found), initial=0))
    paragraphs = list(accumulate((name == "p" and not end for name, end, _ in found), initial=0))
    while i < len(found):
        name, end, about = found[i]
        if name and not end:
            last = ends.get(i, -1)
            layout = i < main_article < last or (
                name in CONTAINERS and paragraphs[last + 1] > paragraphs[i]
                and words[last + 1] - words[i] > LAYOUT_SHARE * words[-1]
            )
            parts = _marked(about) if "=" in about and not layout else set()
            inside = i < article_end
            other = (name in LEFT_OUT and not layout) or parts & MARKS or (about and _HIDDEN.search(about))
            if not inside and (name in HEADERS or parts & HEADERS):
                other = True
            if other and name not in ("html", "body", *ARTICLES) and i in ends:
                kept.append((GAP, "", ""))
                i = ends[i] + 1
                continue
            if name in ARTICLES:
                article_end = max(article_end, ends.get(i, len(found)))
        kept.append(found[i])
        i += 1
    return kept


def main_text(page: str | None, weights: Mapping[str, float]) -> str:
    """The blocks of the best-scoring run of words and tags, joined by newlines; empty for a page without words."""
    if not page:
        return ""
    found = content_tokens(page)
    word, best, total, start, span = weights[WORD], 0.0, 0.0, 0, (0, 0)
    texts = {}
    for i, (name, value, _) in enumerate(found):
        if name:
            total -= 0 if name == GAP else weights.get(name, UNSEEN_TAG)
        else:
            texts[i] = html.unescape(value)
            total += word * len(texts[i].split())
            if total > best:
                best, span = total, (start, i + 1)
        if total <= 0:
            total, start = 0.0, i + 1
    blocks, line = [], []
    for i in range(*span):
        name = found[i][0]
        if not name:
            line.append(texts[i])
        elif name == "br":
            line.append(" ")
        elif name not in INLINE:
            blocks.append("".join(line))
            line = []
    blocks.append("".join(line))
    return "\n".join(" ".join(block.split()) for block in blocks if block.strip())


def count_labelled(page: str | None) -> Counter:
    """Words and tags of a labelled page, inside and outside its main text: ``(inside, key)``.

    The label is the page's only article or main element; other pages count nothing.
    """
    found = tokens(page or "")
    ends = _element_ends(found)
    articles = [i for i, (name, end, _) in enumerate(found) if name in ARTICLES and not end and i in ends]
    counts: Counter = Counter()
    if len(articles) != 1:
        return counts
    first, last = articles[0], ends[articles[0]]
    for i, (name, value, _) in enumerate(found):
        counts[first < i < last, name or WORD] += 1 if name else len(html.unescape(value).split())
    counts[True, ""] = 1
    return counts


def fitted_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample_pages: int = 500) -> dict[str, float]:
    """Weights from up to ``sample_pages`` pages that mark their main text by one article or main element.

    A key's weight is the logarithm of how much more often it stands on one side of
    the mark than on the other; words never score below, tags never above zero. The
    pages are drawn by a hash of their ids. Without labelled pages the defaults hold.
    """
    labelled = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]")).select(F.col(id_col).alias("page_id"))
    drawn = [r.page_id for r in labelled.distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages).collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                counts.update(count_labelled(page.as_py()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.bool_()), pa.array([k[1] for k in counts], pa.string()),
             pa.array(list(counts.values()), pa.int64())],
            ["inside", "key", "n"],
        )

    sample = pages.where(F.col(id_col).isin(drawn)).select(html_col)
    counts = {
        (r.inside, r.key): r.n
        for r in sample.mapInArrow(run, "inside boolean, key string, n long").groupBy("inside", "key").agg(F.sum("n").alias("n")).collect()
    }
    n_pages = counts.get((True, ""), 0)
    if not n_pages:
        return dict(DEFAULT_WEIGHTS)
    inside, outside = counts.get((True, WORD), 0) + 1, counts.get((False, WORD), 0) + 1
    weights = {WORD: min(1.0, max(0.3, math.log(inside / outside)))}
    for key in {key for _, key in counts} - {"", WORD}:
        prior = n_pages / 2 if key in PROSE_TAGS else 1
        ratio = math.log((counts.get((False, key), 0) + 1) / (counts.get((True, key), 0) + prior))
        weights[key] = min(LARGEST_COST, max(0.01, ratio))
    return weights


def main_texts(
    pages: DataFrame,
    weights: Mapping[str, float] | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """``page_id, url, text, n_chars`` for every input row; other columns are ignored.

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and comments, its blocks joined by newlines. Character
    references are decoded and white space inside a block is one space. A null or
    empty page, or one without words, has an empty text. ``weights`` are fitted on
    the pages themselves if none are given.
    """
    weights = dict(weights or fitted_weights(pages, id_col, html_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.col(html_col).alias("html"),
    ).mapInArrow(run, "page_id long, url string, text string, n_chars long")
