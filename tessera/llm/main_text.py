"""Extract the main text of web pages with a site style tree.

Pages of one host share templates.  Merging their document trees gives a site
style tree (Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for
Data Mining", 2003): a node for every path of block elements, with the
contents and the child layouts that the host's pages show there.  A node's
importance is the entropy of both.  Text that a host repeats on page after page
has almost none, and its branch is removed from each page.  Pages with the same
text and layout count once, so an article with many addresses stays.

Two more rules cover hosts with too few pages for statistics, and parts whose
text changes from page to page.  Elements that say what they are (menus,
adverts, forms, comments and so on) have no importance.  A class name or id says
so only of parts beside the article: a wrapper named after its layout, such as
``has-sidebar``, holds the article too.  Where a page marks its
article, that whole branch is important and nothing else is.

Spark adds up the trees, so a host may have any number of pages.  Only the
paths of unimportant nodes travel back to the pages.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.sources.tables import read_table

from .scan import free_name, text_slices, with_text_results
from .staging import staged

#: Importance (0 to 1) that a node needs on hosts with at least MIN_PAGES pages.
MIN_IMPORTANCE = 0.25
MIN_PAGES = 8
CONTENT_SHARE = 0.8
#: Up to so many unimportant nodes are broadcast; more are joined by host.
BROADCAST_NODES = 200_000

BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a new element of the same group ends.
SELF_CLOSING = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

#: Elements, ARIA roles, and words in class names or ids of parts that do not belong to an article.
NOISE_TAGS = set("""aside button canvas dialog footer head iframe menu nav noscript object script select style svg template
textarea""".split())
NOISE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
NOISE_NAMES = set("""ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
copyright disclaimer discussion disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pager
pagination popup promo promoted recommended related replies respond search share sharing sidebar signup social sponsor
sponsored subscribe subscription toolbar widget widgets""".split())

#: What may stand in a head; anything else ends one that is still open.
HEAD_TAGS = set("base head link meta noscript script style template title".split())
#: Names that would leave less than this share of a page's text say nothing on that page.
MIN_NAMED_REST = 0.2

_NAME_PARTS = re.compile(r"[^a-z]+|(?<=[a-z])(?=[A-Z])")


class PageBlocks(HTMLParser):
    """The blocks of text of a page: ``(path, text, in article)``, and the child layout of every path."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, int, int]] = []  # tag, path, noise, article, named part
        # Articles and parts with a noise name are numbered from 1; each has the part around it.
        self.articles: list[tuple[str, int]] = [("", 0)]
        self.parts: list[int] = [0]
        self.found: list[tuple[str, str, int, int]] = []  # path, text, article, named part
        self.children: list[tuple[str, str, int]] = []  # path, tag, named part
        self.buffer: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        noise = self._noise_parts()
        self.blocks = [(path, text, article > 0) for path, text, article, part in self.found if not noise[part]]
        self.layout: dict[str, list[str]] = {}
        for path, tag, part in self.children:
            if not noise[part]:
                self.layout.setdefault(path, []).append(tag)

    def _noise_parts(self) -> list[bool]:
        """Whether each named part is noise: not if it holds a main element, the longest article or, without these, most of the text.

        Forms count as named parts, because some sites put the whole page into one.
        """
        holds = [True] + [False] * (len(self.parts) - 1)
        if len(holds) == 1:
            return [False]
        sizes, lengths = [0] * len(self.parts), [0] * len(self.articles)
        for _, text, article, part in self.found:
            sizes[part] += len(text)
            lengths[article] += len(text)
        for part in range(len(self.parts) - 1, 0, -1):
            sizes[self.parts[part]] += sizes[part]
        if any(lengths[1:]):
            longest = max(range(1, len(lengths)), key=lengths.__getitem__)
            inside = [part for k, (tag, part) in enumerate(self.articles) if k == longest or tag == "main"]
        else:
            inside = [part for part in range(1, len(sizes)) if 2 * sizes[part] > sizes[0]]
        for part in inside:
            while not holds[part]:
                holds[part] = True
                part = self.parts[part]
        noise = [False] * len(holds)
        for part in range(1, len(holds)):
            noise[part] = noise[self.parts[part]] or not holds[part]
        rest = sum(len(text) for _, text, _, part in self.found if not noise[part])
        return [False] * len(noise) if rest < MIN_NAMED_REST * sizes[0] and not any(lengths[1:]) else noise

    def _top(self):
        return self.open[-1] if self.open else ("", "", False, 0, 0)

    def _end_block(self):
        if self.buffer:
            words = "".join(self.buffer).split()
            self.buffer.clear()
            _, path, _, article, part = self._top()
            if words:
                self.found.append((path, " ".join(words), article, part))

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS or tag == "br":
            self._end_block()
        if tag in VOID:
            return
        if tag not in HEAD_TAGS:
            for k, around in enumerate(self.open):
                if around[0] == "head":
                    del self.open[k:]
                    break
        ends = SELF_CLOSING.get(tag, "").split()
        if ends:
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] in ends:
                    del self.open[k:]
                    break
                if self.open[k][0] in BLOCKS:
                    break
        _, path, noise, article, part = self._top()
        known = dict(attrs)
        names = {n.lower() for v in (known.get("class"), known.get("id")) if v for n in _NAME_PARTS.split(v)}
        noise = (noise or tag in NOISE_TAGS or (tag == "header" and not article) or known.get("role") in NOISE_ROLES
                 or "hidden" in known)
        if not noise and (tag == "form" or tag in BLOCKS and tag not in ("html", "body", "main") and not names.isdisjoint(NOISE_NAMES)):
            self.parts.append(part)
            part = len(self.parts) - 1
        if not noise and tag in ("article", "main"):
            self.articles.append((tag, part))
            article = len(self.articles) - 1
        if tag in BLOCKS:
            if not noise:
                self.children.append((path, tag, part))
            # Numbers, and the classes of the whole page, differ between pages of one layout.
            style = re.sub(r"\d+", "", known.get("class") or "") if tag not in ("html", "body") else ""
            path = f"{path}/{tag}" + (f".{style}" if style else "")
        self.open.append((tag, path, noise, article, part))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return

    def handle_data(self, data):
        if not self._top()[2]:
            self.buffer.append(data)


def main_text(html: str, unimportant: frozenset[str] = frozenset()) -> str:
    """Text of the important blocks in page order, joined by one space."""
    blocks = PageBlocks(html).blocks
    marked = any(article for _, _, article in blocks)
    return " ".join(text for path, text, article in blocks if (article if marked else path not in unimportant))


def _host(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url}`").cast("string"), F.lit("")), r"^[^/?#]*//(?:[^/?#@]*@)?([^/:?#]*)", 1))


def unimportant_nodes(pages: DataFrame, html: str = "html", url: str = "url", min_importance: float = MIN_IMPORTANCE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``(host, path)`` of the nodes of each host's style tree whose importance is too low."""

    node_type = pa.list_(pa.struct([(name, pa.string()) for name in ("path", "content", "layout")]))

    def nodes(batches):
        for batch in batches:
            pages_found = []
            for _, part in text_slices(batch.column(1)):
                for i in range(len(part)):
                    page = PageBlocks(part.text(i).decode("utf-8", "replace"))
                    content: dict[str, list[str]] = {}
                    for path, text, _ in page.blocks:
                        content.setdefault(path, []).append(text)
                    pages_found.append([{"path": path, "content": "\n".join(texts), "layout": " ".join(page.layout.get(path, ()))}
                                        for path, texts in content.items()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pages_found, node_type)], names=["host", "nodes"])

    seen = (pages.select(_host(url).alias("host"), F.col(f"`{html}`").cast("string").alias("html"))
            .mapInArrow(nodes, "host string, nodes array<struct<path: string, content: string, layout: string>>")
            .select("host", F.xxhash64("nodes").alias("page"), F.transform("nodes", lambda node: F.struct(
                node["path"].alias("path"), F.xxhash64(node["content"]).alias("content"), F.xxhash64(node["layout"]).alias("layout"))).alias("nodes"))
            .dropDuplicates(["host", "page"])
            .select("host", F.inline("nodes"))
            .select("host", "path", F.explode(F.array(
                F.struct(F.lit(True).alias("is_content"), F.col("content").alias("value")),
                F.struct(F.lit(False).alias("is_content"), F.col("layout").alias("value")))).alias("shown"))
            .select("host", "path", "shown.*"))
    counted = seen.groupBy("host", "path", "is_content", "value").agg(F.count("*").alias("n"))
    n = F.sum("n")
    entropy = F.when(n > 1, (F.log(n) - F.sum(F.col("n") * F.log("n")) / n) / F.log(n)).otherwise(1.0)
    share = F.when(F.col("is_content"), CONTENT_SHARE).otherwise(1 - CONTENT_SHARE)
    return (counted.groupBy("host", "path", "is_content").agg(entropy.alias("entropy"), n.alias("pages"))
            .groupBy("host", "path").agg(F.sum(F.col("entropy") * share).alias("importance"), F.max("pages").alias("pages"))
            .where((F.col("pages") >= min_pages) & (F.col("importance") < min_importance)).select("host", "path"))


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Adds ``text``, the main text of each page, to the kept columns.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space.  Null, empty and textless pages
    give an empty text.  Pages without a host share one tree.  A carried column
    named ``text`` is replaced.
    """
    host, unimportant_paths = free_name(pages, "_host"), free_name(pages, "_unimportant")
    nodes = staged(unimportant_nodes(pages, html, url))
    trees = nodes.groupBy(F.col("host").alias(host)).agg(F.collect_set("path").alias(unimportant_paths))
    if nodes.count() <= BROADCAST_NODES:
        trees = F.broadcast(trees)
    joined = pages.withColumn(host, _host(url)).join(trees, host, "left")

    def scan_all():
        def scan(part, unimportant):
            return [[main_text(part.text(i).decode("utf-8", "replace"), frozenset(paths or ()))
                     for i, paths in enumerate(unimportant.to_pylist())]]

        return scan

    return with_text_results(joined, html, StructType([StructField("text", StringType())]), scan_all,
                             keep or pages.columns, inputs=(unimportant_paths,))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without anything around it."""
    found = extract_main_text(read_table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
