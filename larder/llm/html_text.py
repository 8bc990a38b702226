"""Extract the main text of web pages from the main content slot of their host's template."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, struct, xxhash64

from larder.llm.html_pages import HEADINGS, Block, Element, Page
from larder.llm.html_templates import TOKENS_TYPE, infer_templates
from larder.llm.rows import stored, unused_name
from larder.llm.tasks import make_batched_udf, map_texts, text_or_empty
from larder.llm.urls import url_host
from larder.operators.joins import salted_join

_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
# Stop descending once an element's direct child paragraphs make up this fraction of its prose.
_MIN_DIRECT_PROSE_RATIO = 0.15


def extract_main_text(
    pages: DataFrame, min_pages: int = 5, min_support: float = 0.3
) -> DataFrame:
    """Add each page's main content as ``text`` and its length in code points as ``n_chars``.

    The host's template identifies the static text to remove and the slot that holds most of the
    host's prose. Elements marked up as menus, ads, comments or similar boilerplate are also
    removed, since they can vary as much as the article does. A host with fewer than ``min_pages``
    distinct pages has no template, so each of its pages is scored independently.

    Character references are decoded, ASCII whitespace within a block is collapsed to one space,
    and blocks are separated by a blank line. Null or empty ``html`` yields an empty string. Pages
    without a host share one template. Duplicate pages count once during template inference, but
    text is extracted for all of them.
    """
    host_hash = xxhash64(url_host("url"))
    sources = pages.select(host_hash.alias("host"), text_or_empty("html").alias("text"))
    tokenized = map_texts(
        sources, _tokenize, f"host long, page long, tokens {TOKENS_TYPE}"
    )
    distinct_pages = stored(tokenized.dropDuplicates(["host", "page"]))
    templates = stored(infer_templates(distinct_pages, min_pages, min_support))

    keyed_pages = pages.select(host_hash.alias("host"), struct("*").alias("page"))
    template = struct("texts", "elements", "prose")
    text = make_batched_udf(_extract_batch_texts, "string")(
        text_or_empty("page.html"), "host", template
    )
    temp_col = unused_name(pages)
    extracted = salted_join(keyed_pages, templates, ["host"]).select(
        "page.*", text.alias(temp_col)
    )
    output_cols = {"text": col(temp_col), "n_chars": length(temp_col).cast("long")}
    return extracted.withColumns(output_cols).drop(temp_col)


def _tokenize(batch: pa.RecordBatch) -> dict:
    content_hashes, token_lists = [], []
    for html, host in zip(batch["text"].to_pylist(), batch["host"].to_pylist()):
        page = Page(html, host)
        blocks = _non_boilerplate_blocks(page)
        prose_lengths = _subtree_prose_lengths(page, blocks)
        tokens = [
            (
                e.token,
                e.parent and e.parent.token,
                False,
                e.count,
                e.position,
                prose_lengths[e],
            )
            for e in page.elements
        ]
        token_counts = Counter(block.token for block in blocks)
        for block in blocks:
            if n := token_counts.pop(block.token, 0):
                parent = block.element.token
                tokens.append(
                    (block.token, parent, True, n, block.position, n * block.prose)
                )
        content = "\n".join(block.text for block in blocks)
        content_hashes.append(xxhash.xxh3_64_intdigest(content.encode()) - 2**63)
        token_lists.append(tokens)
    return {"host": batch["host"], "page": content_hashes, "tokens": token_lists}


def _extract_batch_texts(
    htmls: pa.Array, hosts: pa.Array, templates: pa.Array
) -> pa.Array:
    template_cache, texts = {}, []
    for row, (html, host) in enumerate(zip(htmls.to_pylist(), hosts.to_pylist())):
        if host not in template_cache:
            static_texts, elements, mean_prose = (
                field or () for field in templates[row].as_py().values()
            )
            template_cache[host] = set(static_texts), dict(zip(elements, mean_prose))
        texts.append(_extract_page_text(Page(html, host), *template_cache[host]))
    return pa.array(texts, pa.string())


def _extract_page_text(
    page: Page, static_texts: set[int], mean_prose: Mapping[int, float]
) -> str:
    blocks = [
        block
        for block in _non_boilerplate_blocks(page)
        if block.token not in static_texts
    ]
    article_subtree = _with_descendants(
        page, [_find_article_element(page, blocks, mean_prose)]
    )
    return "\n\n".join(
        block.text
        for block in blocks
        if block.element in article_subtree
        and (block.prose or block.element.in_article or block.element.tag in HEADINGS)
    )


def _find_article_element(
    page: Page, blocks: list[Block], mean_prose: Mapping[int, float]
) -> Element:
    """Find the article by repeatedly descending into the container with most of the prose.

    Template elements are weighted by their mean prose length across the host's pages, so a short
    article is still found next to a long teaser. Other elements use their length on this page.
    """
    prose_lengths = _subtree_prose_lengths(page, blocks)

    def weight(element: Element) -> float:
        return mean_prose.get(element.token, prose_lengths[element])

    articles = [e for e in page.elements if e.tag == "article" and prose_lengths[e]]
    main_elements = [e for e in page.elements if e.tag == "main" and prose_lengths[e]]
    h1_ancestors = _with_ancestors(
        block.element for block in blocks if block.element.tag == "h1"
    )
    candidates = [
        e for e in articles if e in h1_ancestors or 2 * weight(e) > weight(page.root)
    ] or main_elements
    current = max(candidates, key=weight, default=page.root)
    while current.tag != "article":
        children = [
            child
            for child in current.children.values()
            if prose_lengths[child] or child in h1_ancestors
        ]
        best = max(
            (child for child in children if child.tag in _CONTAINER_TAGS),
            key=weight,
            default=None,
        )
        if best is None or 2 * weight(best) <= weight(current):
            break
        paragraph_weight = sum(weight(child) for child in children if child.tag == "p")
        if paragraph_weight >= _MIN_DIRECT_PROSE_RATIO * weight(current):
            break
        if (
            current is not page.root
            and current in h1_ancestors
            and best not in h1_ancestors
        ):
            break
        current = best
    return current


def _non_boilerplate_blocks(page: Page) -> list[Block]:
    """Return the blocks outside boilerplate, ignoring markers on wrappers of the whole article."""
    prose_lengths = _subtree_prose_lengths(page, page.blocks)
    content_ancestors = _with_ancestors(
        e for e in page.elements if e.tag in ("h1", "main")
    )
    boilerplate_roots = (
        element
        for element in page.elements
        if element.marked
        and not (
            element in content_ancestors
            and 2 * prose_lengths[element] > prose_lengths[page.root]
        )
    )
    boilerplate = _with_descendants(page, boilerplate_roots)
    return [block for block in page.blocks if block.element not in boilerplate]


def _subtree_prose_lengths(page: Page, blocks: list[Block]) -> dict[Element, int]:
    lengths = dict.fromkeys(page.elements, 0)
    for block in blocks:
        lengths[block.element] += block.prose
    for element in page.elements[:0:-1]:
        lengths[element.parent] += lengths[element]
    return lengths


def _with_descendants(page: Page, elements: Iterable[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    result = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result
