"""Extract the main text of web pages by removing template content shared across a host or site section.

The first pass hashes every page's element subtrees, and Spark counts how many of the host's pages contain each one.
The second pass removes the frequent subtrees. Frequency cannot detect boilerplate that varies between pages, such as
ads and comments, or any boilerplate on a single-page host, so elements the markup marks as boilerplate are removed too.
"""

import re
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from barforge.llm.documents import with_small_arrow_batches
from barforge.llm.markup import INLINE_TAGS, Page, Subtree
from barforge.llm.texts import lengths_to_offsets
from barforge.operators import skew
from barforge.operators.matrices import chunks
from barforge.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Tags and class/id/role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer form masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Class and id values on these tags describe the page or the element's own text, not its role.
_NON_BOILERPLATE_TAGS = frozenset("html body main h1 h2 h3 h4 h5 h6".split())
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)
_MAIN_ROLE_PATTERN = re.compile(r"""\srole\s*=\s*["']?main\b""", re.IGNORECASE)
_MENU_LINK_SHARE = 0.8
# Sentinel digest emitted for every page, so its count is the total number of pages.
_WHOLE_PAGE = 0
_PAGES_PER_CHUNK = 500
_HASHED_PAGES_SCHEMA = """page bigint, host string, section string, content bigint, is_marked boolean, has_article boolean,
    in_text bigint, digests array<bigint>"""


@dataclass(frozen=True)
class TemplateThresholds:
    """Frequency thresholds for classifying a subtree as template content.

    A subtree must occur on at least ``min_pages`` pages (or both pages of a two-page host) and on ``min_share`` of
    the host's pages. Inside an element marked as the article, it must reach ``min_share_in_article``, which preserves
    passages quoted by many articles. Pages with the same main text are counted once.

    A host may use many templates, none of which reaches that share. A subtree therefore also qualifies within a
    section (the first directory of the URL path) if it occurs on ``min_pages`` and ``min_share_in_section`` of the
    section's pages. Inside an ``article`` element, the minimum is ``min_section_pages_in_article``. On pages without
    one, occurring on ``many_pages`` of the host's pages is sufficient, regardless of share or path.
    """

    min_pages: int = 3
    min_share: float = 0.2
    min_share_in_article: float = 0.8
    min_share_in_section: float = 0.8
    min_section_pages_in_article: int = 20
    many_pages: int = 1000


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text``: the article's blocks, decoded and joined by single spaces.

    Null or empty ``html`` yields empty text. Template detection is skipped if ``url`` is null or has no host.
    An ``article`` element made up entirely of template content is kept, since it is a duplicate, not boilerplate.
    Duplicate rows and rows with null ids each produce an output row.
    """
    keyed_pages = (
        with_small_arrow_batches(pages)
        .select(
            "page_id",
            "url",
            _extract_host(F.col("url")).alias("host"),
            _extract_section(F.col("url")).alias("section"),
            "html",
        )
        .withColumn("page", F.xxhash64("host", "section", "html"))
    )
    templates = (
        find_template_subtrees(keyed_pages, thresholds)
        .groupBy("page")
        .agg(F.collect_set("digest").alias("template"))
    )
    templates, (digest_count,) = materialize_with_metrics(
        templates, F.sum(F.size("template"))
    )

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, digests: pa.Array) -> pa.Array:
        texts = []
        for html, template in zip(htmls, digests):
            layout = _PageLayout(Page(html.as_py() or ""))
            text = layout.text(set(template.as_py() or ()))
            texts.append(layout.text() if layout.has_article and not text else text)
        return pa.array(texts, pa.string())

    if (digest_count or 0) <= skew.BROADCAST_ROWS:
        joined = keyed_pages.join(F.broadcast(templates), "page", "left")
    else:
        joined = skew.salted_left_join(
            keyed_pages, templates, "page", F.struct("page_id", "url")
        )
    return joined.select(
        "page_id", "url", extract_text("html", "template").alias("text")
    )


def find_template_subtrees(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the ``digest`` of each subtree to remove from each ``page``, given its ``host``, ``section`` and ``html``."""
    hashed = (
        pages.select("page", "host", "section", "html")
        .dropna()
        .mapInArrow(_hash_subtrees, _HASHED_PAGES_SCHEMA)
    )
    subtrees = (
        materialize(hashed)
        .select("*", F.posexplode("digests").alias("place", "digest"))
        .drop("digests")
    )
    repeated = _with_page_counts(subtrees, ["host"], "host")
    with_counts = _with_page_counts(
        repeated, ["host", "section"], "section", how="left"
    )

    host_pages, section_pages, has_article = map(
        F.col, ("host_pages", "section_pages", "has_article")
    )
    min_host_share = F.when(
        F.col("is_marked"), thresholds.min_share_in_article
    ).otherwise(0.0)
    min_section_pages = F.when(
        has_article, thresholds.min_section_pages_in_article
    ).otherwise(thresholds.min_pages)
    is_host_template = (
        host_pages >= F.least(F.lit(thresholds.min_pages), "host_total")
    ) & (
        host_pages / F.col("host_total")
        >= F.greatest(min_host_share, F.lit(thresholds.min_share))
    )
    is_section_template = (section_pages >= min_section_pages) & (
        section_pages / F.col("section_total") >= thresholds.min_share_in_section
    )
    is_template = (
        is_host_template
        | is_section_template
        | (~has_article & (host_pages >= thresholds.many_pages))
    )
    return (
        with_counts.filter(F.col("place") < F.col("in_text"))
        .filter(is_template)
        .select("page", "digest")
    )


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each page's subtree ``digests``. The first ``in_text`` contain text that passes markup-based filtering."""
    for batch in chunks(batches, _PAGES_PER_CHUNK):
        columns = defaultdict(list)
        digests = []
        counts = []
        for page in map(Page, batch["html"].to_pylist()):
            layout = _PageLayout(page)
            kept_offsets = lengths_to_offsets(layout.kept).tolist()
            blocks = [
                subtree for subtree in page.subtrees if subtree.tag not in INLINE_TAGS
            ]
            text_digests = {
                block.digest
                for block in blocks
                if kept_offsets[block.end] > kept_offsets[block.start]
            }
            all_digests = {_WHOLE_PAGE, *[block.digest for block in blocks]}
            columns["content"].append(xxh3_64_intdigest(layout.text().encode()) >> 1)
            columns["is_marked"].append(bool(layout.marked))
            columns["has_article"].append(layout.has_article)
            columns["in_text"].append(len(text_digests))
            digests += [*text_digests, *(all_digests - text_digests)]
            counts.append(len(all_digests))
        digests = pa.ListArray.from_arrays(
            lengths_to_offsets(np.array(counts)), pa.array(digests, pa.int64())
        )
        keys = {name: batch[name] for name in ("page", "host", "section")}
        yield pa.record_batch({**keys, **columns, "digests": digests})


def _with_page_counts(
    subtrees: DataFrame, group_cols: list[str], prefix: str, how: str = "inner"
) -> DataFrame:
    """Join the subtree's page count and the group's total page count for subtrees on multiple pages of a group."""
    page_count = F.count_distinct("content").alias(f"{prefix}_pages")
    counts, num_rows = materialize_with_count(
        subtrees.groupBy(*group_cols, "digest")
        .agg(page_count)
        .filter(f"{prefix}_pages > 1")
    )
    totals = counts.filter(F.col("digest") == _WHOLE_PAGE).select(
        *group_cols, F.col(f"{prefix}_pages").alias(f"{prefix}_total")
    )
    frequencies = materialize(
        counts.join(skew.broadcast_if_small(totals, num_rows), group_cols)
    )
    return subtrees.join(
        skew.broadcast_if_small(frequencies, num_rows), [*group_cols, "digest"], how
    )


class _PageLayout:
    """Identifies the text runs of a page that may belong to its article, based on markup alone."""

    def __init__(self, page: Page) -> None:
        self.page = page
        articles = [subtree for subtree in page.subtrees if subtree.tag == "article"]
        mains = [
            subtree
            for subtree in page.subtrees
            if subtree.tag == "main" or _MAIN_ROLE_PATTERN.search(subtree.attributes)
        ]
        in_content = self._runs_of(articles or mains)
        in_code = self._runs_of(
            subtree for subtree in page.subtrees if subtree.tag in ("pre", "code")
        )
        article_start = next(
            (article.start for article in articles if article.has_title), -1
        )
        self.kept = ~self._runs_of(
            subtree
            for subtree in page.subtrees
            if _is_boilerplate(subtree, in_content[subtree.start])
            and not (
                in_code[subtree.start]
                or _wraps_content(subtree, article_start, page.root.chars)
            )
        )
        articles = [
            article
            for article in articles
            if self.kept[article.start : article.end].any()
        ]
        self.has_article = bool(articles)
        self.marked = (
            [article for article in articles if article.has_title] or articles or mains
        )
        if self.marked:
            self.kept &= self._runs_of(self.marked)
        else:
            self.kept &= ~self._runs_of(filter(_is_menu, page.subtrees))

    def text(self, template_digests: Container[int] = ()) -> str:
        """Return the article text, excluding subtrees whose digests are in ``template_digests``."""
        keep_mask = self.kept & ~self._runs_of(
            subtree
            for subtree in self.page.subtrees
            if subtree.digest in template_digests
        )
        # Keep the spaces around a removed block so that the adjacent text does not run together.
        runs = compress(
            self.page.runs,
            (
                is_kept or run == " "
                for is_kept, run in zip(keep_mask.tolist(), self.page.runs)
            ),
        )
        return " ".join("".join(runs).split())

    def _runs_of(self, subtrees: Iterable[Subtree]) -> np.ndarray:
        mask = np.zeros(len(self.page.runs), bool)
        for subtree in subtrees:
            mask[subtree.start : subtree.end] = True
        return mask


def _is_boilerplate(subtree: Subtree, is_in_content: bool) -> bool:
    words = {subtree.tag}
    if subtree.attributes and subtree.tag not in _NON_BOILERPLATE_TAGS:
        words.update(
            map(
                str.lower,
                _NAME_WORD_PATTERN.findall(
                    " ".join(_NAME_ATTRIBUTE_PATTERN.findall(subtree.attributes))
                ),
            )
        )
        if (
            "hidden" in subtree.attributes or "none" in subtree.attributes
        ) and _HIDDEN_PATTERN.search(subtree.attributes):
            return True
    # A header inside the article is kept because it contains the title.
    is_page_header = "header" in words and not is_in_content
    return (
        is_page_header
        or subtree.tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_WORDS)
    )


def _wraps_content(subtree: Subtree, article_start: int, page_chars: int) -> bool:
    """Return whether an apparent boilerplate element, such as a form or a "with-sidebar" block, contains the article."""
    if (
        not subtree.has_title
        or subtree.tag in _BOILERPLATE_TAGS
        or subtree.tag == "header"
    ):
        return subtree.has_main
    return (
        subtree.has_main
        or subtree.start <= article_start < subtree.end
        or 2 * subtree.chars > page_chars
    )


def _is_menu(subtree: Subtree) -> bool:
    is_title = subtree.has_title or subtree.tag in _NON_BOILERPLATE_TAGS
    return (
        subtree.link_chars >= _MENU_LINK_SHARE * subtree.chars
        and subtree.tag not in INLINE_TAGS
        and not is_title
    )


def _extract_host(url: Column) -> Column:
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#\s]+)", 1)
        ),
        F.lit(""),
    )


def _extract_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string if there is none."""
    return F.regexp_extract(url, r"^[^/]*//[^/?#]*/([^/?#]+)/", 1)
