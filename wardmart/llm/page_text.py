"""Extraction of the main text of web pages by deducing each site's template.

Pages of one host come from few templates. A token is a container element at its path, or a block of
text in it. Tokens that occur equally often in exactly the same pages of a host form an equivalence
class; classes of several tokens in most of the host's pages are the template. They nest, as a block
stands only where its container does. Articles copied to several addresses fill fewer pages. What
remains are the slots. The main slot of a host is the article or main element around nearly all its
slot text, else the smallest container that holds all of it, and the text of a page is what stands
there. The template's blocks are left out where their container holds no varying text on any page, and
before and after a page's own text. Headings above that text and all blocks within it belong to the
article, however many pages repeat them. A host whose pages vary in less than a fifth of their text,
as copies of one article do, shows no template.

Occurrence vectors are compared as sums of hashes, so a host with a large part of all pages is
aggregated like any other; only one path and the template's hashes per host are left at the end.

Within the main slot, menus, asides, forms, notices, adverts and comments are known by their elements
and names; a form or name around most of a page's text, or around its only article, is a wrapper. A page that lacks its host's main slot, or whose host shows no varying text, is read from
its own article or main element, else from its whole body.

Defined results for odd input: a null or empty page, or one without text, gives the empty string;
pages without a URL share one host; repeated pages each give their text; an empty table gives an
empty table; other columns may have any name.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.llm.staging import staged
from wardmart.session import broadcast_if_small

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strong strike sub sup time tt u var wbr".split())
CONTAINERS = set("body div section article main nav header footer aside form ul ol dl table figure details dialog fieldset".split())
ARTICLE = {"article", "main"}
IN_ARTICLE = re.compile(r"/(?:article|main)(?=[./]|$)")
#: Elements that never hold the article's text; a header does when it stands in the article.
SIDE_ELEMENTS = {"nav", "aside", "footer", "dialog"}
#: Elements that hold input fields, or a whole page with its fields.
FORMS = {"form", "fieldset"}
#: Marks of a side area: by what it is, or only by its name or fields.
FIRM, LOOSE = 2, 1
#: Words in a class, id or role that mark what surrounds an article.
SIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice alert sidebar "
    "comment comments disqus respond menu nav navbar navigation breadcrumb breadcrumbs footer related recommended share sharing social "
    "newsletter subscribe signup login search popup modal overlay widget complementary contentinfo".split()
)
OUTER_NAMES = {"header", "masthead"}
MAIN_SHARE = 0.8
LEAST_PAGES = 3
#: The share of its text that a host has beside the template, unless its pages are copies.
LEAST_OWN = 0.2


class Block(NamedTuple):
    """A block of text, the path of its containers, and whether the page's own article holds it."""

    path: str
    text: str
    article: bool
    heading: bool


class Container(NamedTuple):
    parent: int
    name: str
    path: str


def blocks(page: str) -> list[Block]:
    """The blocks of a page outside of menus, notices and the like."""
    containers, marks = [Container(0, "", "")], [0]
    at, text, found, heading, headings = 0, [], [], False, []

    def finish() -> None:
        if text:
            whole = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if whole:
                found.append((at, whole))
                headings.append(heading)

    for token in TOKEN.finditer(page):
        if token["text"]:
            text.append(token["text"])
            continue
        name = (token["name"] or "").lower()
        if not name or name in INLINE:
            continue
        finish()
        heading = name in HEADINGS and not token["end"]
        if name not in CONTAINERS:
            continue
        if token["end"]:
            up = at
            while up and containers[up].name != name:
                up = containers[up].parent
            at = containers[up].parent if up else at
        elif not token["rest"].endswith("/"):
            named = " ".join(a or b or c for _, a, b, c in ATTRIBUTE.findall(token["rest"])).lower()
            words = set(re.split(r"[^a-z]+", named))
            path = containers[at].path
            mark = 0
            if name in SIDE_ELEMENTS:
                mark = FIRM
            elif name not in ARTICLE | {"body"}:
                outer = not IN_ARTICLE.search(path) and (name == "header" or bool(words & OUTER_NAMES))
                mark = LOOSE if outer or name in FORMS or words & SIDE_NAMES else 0
            label = name + "".join(f".{w}" for w in re.sub(r"\d+", "0", named).replace("/", "-").split())
            containers.append(Container(at, name, f"{path}/{label}"))
            marks.append(mark)
            at = len(containers) - 1
    finish()
    side, article = judged(containers, marks, found)
    return [Block(containers[n].path or "/", whole, article[n], h) for (n, whole), h in zip(found, headings) if not side[n]]


def judged(containers: list[Container], marks: list[int], found: list[tuple[int, str]]) -> tuple[list[bool], list[bool]]:
    """Which containers are side areas, and which belong to the page's own article.

    A name or a form only suggests a side area. It is none when it holds most of the page's text, as a
    wrapper does, and an article inside is still the page's article when there is no other.
    """
    numbers = range(1, len(containers))
    direct = [0] * len(containers)
    for n, whole in found:
        direct[n] += len(whole)

    def marked() -> list[int]:
        """The number of marks around and on each container."""
        out = [0] * len(containers)
        for n in numbers:
            out[n] = out[containers[n].parent] + (marks[n] > 0)
        return out

    def beside(n: int) -> bool:
        """Whether an article with fewer marks stands elsewhere than around a container."""
        around, marks_here = set(), depth[n]
        while n:
            around.add(n)
            n = containers[n].parent
        return any(a not in around and depth[a] < marks_here for a in articles)

    size, depth = direct[:], marked()
    for n in reversed(numbers):
        size[containers[n].parent] += size[n]
    plain = sum(x for x, d in zip(direct, depth) if not d)
    firm = [False] * len(containers)
    for n in numbers:
        firm[n] = firm[containers[n].parent] or marks[n] == FIRM
    articles = [n for n in numbers if containers[n].name in ARTICLE and size[n] and not firm[n]]
    # Text that no mark separates from the container, from the innermost containers outwards.
    near = direct[:]
    for n in reversed(numbers):
        if marks[n] == LOOSE and 2 * size[n] > size[0] and near[n] > plain and not beside(n):
            marks[n] = 0
        if not marks[n]:
            near[containers[n].parent] += near[n]

    depth = marked()
    inside = max((near[n] for n in articles if not depth[n]), default=0)
    held = [n for n in articles if depth[n] and near[n] > inside and "comment" not in containers[n].path.rsplit("/", 1)[1] and not beside(n)]
    least = min((depth[n] for n in held), default=0)
    again = {n for n in held if depth[n] == least}
    # Where more text stands outside, an article in a marked container is not all there is to the page.
    whole = sum(near[n] for n in again) > plain
    side, article = [False] * len(containers), [False] * len(containers)
    for n in numbers:
        up = containers[n].parent
        side[n] = n not in again and (side[up] or marks[n] > 0)
        article[n] = article[up] or (whole if n in again else containers[n].name in ARTICLE and not side[n])
    return side, article


def token_of(path: str, text: str) -> int:
    """A hash of 64 bits that stands for a block of text, or for a container where the text is empty."""
    return int.from_bytes(blake2b(f"{path}\0{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def around(path: str) -> list[str]:
    """A container and all that hold it."""
    steps = path.split("/")
    return ["/".join(steps[:n]) for n in range(2, len(steps) + 1)]


def own_blocks(found: list[Block], template: Collection[int]) -> list[Block]:
    """The blocks of a page's slot without what the template puts around its text.

    ``template`` holds the tokens of repeated blocks, and of containers without varying text on any page of the host.
    """
    own = [token_of(b.path, b.text) not in template for b in found]
    places = [i for i, x in enumerate(own) if x]
    filled = {path for i in places for path in around(found[i].path)}

    def belongs(i: int, block: Block) -> bool:
        if token_of(block.path, "") in template:
            return False
        if block.path not in filled:  # its container holds other text elsewhere: this page is a copy
            return True
        return i < places[-1] and (block.heading or i > places[0])

    return [b for i, b in enumerate(found) if own[i] or belongs(i, b)]


def main_text(page: str | None, slot: str | None, template: Collection[int] = ()) -> str:
    """The text of a page in its host's main slot, or else in its own article, without what the template puts around it."""
    found = blocks(page or "")
    inside = [b for b in found if slot and f"{b.path}/".startswith(f"{slot}/")] or [b for b in found if b.article] or found
    return " ".join(b.text for b in own_blocks(inside, template))


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^/]*//([^/?#]*)", 1), F.lit("")))


def main_slots(pages: DataFrame) -> DataFrame:
    """The main ``slot`` and the ``template`` blocks of each ``host`` that has any, from pages with ``host`` and ``html``."""

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page, number in zip(batch["host"], batch["html"], batch["page"]):
                found = Counter((b.path, b.text) for b in blocks(page or ""))
                found.update({(path, ""): 1 for path, _ in list(found)})
                found["", ""] = 1  # the page itself
                rows += [(host, number, path, len(text), token_of(path, text), n) for (path, text), n in found.items()]
            yield pd.DataFrame(rows, columns=["host", "page", "path", "chars", "token", "n"])

    found = pages.select("host", "html", F.xxhash64("url", "html").alias("page")).mapInPandas(tokens, "host string, page long, path string, chars int, token long, n int")
    found = found.withColumn("mark", F.xxhash64("page", "n").cast("decimal(38,0)"))
    vectors = found.groupBy("host", "path", "token", "chars").agg(F.sum("mark").alias("vector"), F.count("*").alias("pages"), F.sum("n").alias("times"))
    vectors = staged(vectors, "page-tokens")
    sizes = broadcast_if_small(vectors.where("path = ''").select("host", F.col("pages").alias("size")))
    classes = vectors.groupBy("host", "vector").agg(F.count("*").alias("members"), F.max("pages").alias("pages")).where((F.col("members") > 1) & (F.col("pages") >= LEAST_PAGES))
    fixed = classes.join(sizes, "host").where(2 * F.col("pages") > F.col("size")).select("host", "vector", F.lit(True).alias("fixed"))
    tokens_found = vectors.where("path != ''").join(fixed, ["host", "vector"], "left").withColumn("fixed", F.coalesce("fixed", F.lit(False)))
    length = F.col("chars") * F.col("times")
    by_path = tokens_found.groupBy("host", "path").agg(F.sum(F.when(~F.col("fixed"), length).otherwise(0)).alias("chars"), F.sum(length).alias("text"), F.max(F.when(F.col("chars") == 0, F.col("token"))).alias("container"))
    steps = F.split("path", "/")
    prefixes = F.transform(F.sequence(F.lit(2), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    held = by_path.where("path != '/'").select("host", "chars", F.explode(prefixes).alias("slot")).groupBy("host", "slot").agg(F.sum("chars").alias("chars"))
    total = by_path.groupBy("host").agg(F.sum("chars").alias("total"), F.sum("text").alias("text")).where(F.col("total") >= LEAST_OWN * F.col("text"))
    still = by_path.join(held.where("chars = 0").select("host", F.col("slot").alias("path")), ["host", "path"]).select("host", F.col("container").alias("token"))
    repeated = tokens_found.where("fixed and chars > 0").select("host", "token").union(still)
    # Each of these blocks stands in most pages of its host, so a host has few more of them than a page has blocks.
    templates = repeated.join(total, "host", "left_semi").groupBy("host").agg(F.collect_list("token").alias("template"))
    enough = held.join(total, "host").where((F.col("chars") > 0) & (F.col("chars") >= MAIN_SHARE * F.col("total")))
    inner = F.struct(F.size(F.split("slot", "/")), "chars", "slot")
    found = enough.groupBy("host").agg(F.max_by("slot", inner).alias("most"), F.max_by("slot", F.when(F.col("chars") == F.col("total"), inner)).alias("all"))
    article = F.regexp_extract("most", r"^(.*?/(?:article|main)(?:\.[^/]*)?)(?:/|$)", 1)
    slots = found.select("host", F.when(article != "", article).otherwise(F.col("all")).alias("slot")).where("slot is not null")
    return slots.join(templates, "host", "full")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and the main ``text`` of every page."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(F.col(url_col)).alias("host"))

    @F.pandas_udf("string")
    def read(html: pd.Series, slot: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, s, () if t is None else set(t.tolist())) for h, s, t in zip(html, slot, template)], dtype=object)

    slots = broadcast_if_small(staged(main_slots(rows), "main-slots"))
    return rows.join(slots, "host", "left").select("id", "url", read("html", "slot", "template").alias("text"))
