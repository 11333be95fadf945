"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, SIGMOD 2003).

A token is a tag or text block together with its position in the DOM tree. Tokens with equal occurrence
counts on every page of a host form an equivalence class, and only templates produce large, frequent
classes. The consistently ordered, properly nested classes make up the template. The gaps between their
tokens are its slots, and the article is the slot that contains most of the host's variable text.

Pages are never grouped by host. Each occurrence vector is aggregated as a sum of per-page hashes, so all
of a host's pages contribute regardless of how many there are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import materialise_stage
from tillroll.llm.markup import CONTAINER_TAGS, Outline
from tillroll.llm.slots import ContentStats, Page, nest_classes
from tillroll.llm.urls import extract_host
from tillroll.llm.workers import map_chunks
from tillroll.scale.joins import lookup_join

Parsed = TypeVar("Parsed")

# A valid class has the same order and nests properly on at least this share of its pages. The rest may be malformed.
MIN_VALID_SHARE = 0.9


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return page_id, url and the article `text` for every row of `pages` (page_id, url, html).

    The text consists of the main slot's blocks in page order, joined by two newlines, with character
    references decoded and whitespace collapsed. Template text and menus are removed, as are elements
    marked up as navigation, adverts, forms, comments and similar boilerplate.
    `templates` is the output of `infer_templates` and is inferred from `pages` by default. If a host has
    no template, extraction falls back to each page's own content statistics.

    Null or empty html yields an empty text, and html of any length or depth is parsed in full. A URL
    without a host has no template. Null and duplicate ids pass through, and duplicate pages keep their
    article text.
    """

    def parse_template(
        template: list | None,
    ) -> tuple[set[int], dict[int, ContentStats]]:
        entries = [tuple(entry.values()) for entry in template or ()]
        mean_stats = {
            token: ContentStats(*stats)
            for token, is_text, *stats in entries
            if not is_text
        }
        return {token for token, is_text, *_ in entries if is_text}, mean_stats

    def extract_chunk(chunk: pa.RecordBatch) -> list:
        texts = [
            Page(outline, fixed_tokens).main_text(mean_stats)
            for _, outline, (fixed_tokens, mean_stats) in _read(chunk, parse_template)
        ]
        return [chunk["page_id"], chunk["url"], texts]

    templates = infer_templates(pages) if templates is None else templates
    entry = F.struct("token", F.col("kind") == "text", *ContentStats._fields)
    host_templates = (
        templates.filter("kind != 'tag'")
        .groupBy("host")
        .agg(F.collect_list(entry).alias("known"))
    )
    pages_with_host = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        extract_host(F.col("url")).alias("host"),
    )
    with_templates = lookup_join(
        pages_with_host, materialise_stage(host_templates), "host"
    )
    return map_chunks(
        with_templates, extract_chunk, "page_id long, url string, text string", "html"
    )


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.2
) -> DataFrame:
    """Infer each host's template and return one row per token.

    Each row has the `host`, the `class_id`, the enclosing class's `parent_id`, the `token`, its `kind`
    (text, tag, or container for a container's start tag) and, for containers, the mean `ContentStats`.
    A class must occur on at least `min_pages` pages and `min_share` of the host's pages, which limits a
    template to a few times the size of a page. It must also contain a tag, since shared text alone
    indicates a quotation or duplicate content.
    """
    pages_with_host = pages.select(
        extract_host(F.col("url")).alias("host"), "html"
    ).filter("host != ''")
    classes = materialise_stage(
        _find_equivalence_classes(pages_with_host, min_pages, min_share)
    )
    host_classes = classes.groupBy("host").agg(F.collect_list("tokens").alias("known"))

    schema = "host string, class_id long, parent_id long, order long, token long, kind string, sums array<long>"
    placements = map_chunks(
        lookup_join(pages_with_host, materialise_stage(host_classes), "host"),
        _place_classes,
        schema,
        "html",
    )
    page_count = F.sum(F.col("sums")[0])
    orderings = placements.groupBy("host", "class_id", "order", "token", "kind").agg(
        page_count.alias("agreeing"),
        F.max_by("parent_id", F.struct(F.col("sums")[0], "parent_id")).alias(
            "parent_id"
        ),
        *(
            F.ceil(F.sum(F.col("sums")[n]) / page_count).alias(name)
            for n, name in enumerate(ContentStats._fields, 1)
        ),
    )
    support = classes.select("host", F.array_min("tokens").alias("class_id"), "pages")
    valid = orderings.join(support, ["host", "class_id"]).filter(
        F.col("agreeing") >= MIN_VALID_SHARE * F.col("pages")
    )
    return valid.select(
        "host", "class_id", "parent_id", "token", "kind", *ContentStats._fields
    )


def _find_equivalence_classes(
    pages_with_host: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the `host`, page count (`pages`) and `tokens` of each frequent equivalence class that contains a tag."""

    def count_tokens(chunk: pa.RecordBatch) -> list:
        counts = [Counter(Outline(html).tokens) for html in chunk["html"].to_pylist()]
        return [
            chunk["host"],
            chunk["page"],
            [list(counter) for counter in counts],
            [list(counter.values()) for counter in counts],
        ]

    schema = "host string, page long, tokens array<long>, counts array<int>"
    token_counts = map_chunks(
        pages_with_host.withColumn("page", F.xxhash64("html")),
        count_tokens,
        schema,
        "html",
    )
    occurrences = token_counts.select(
        "host",
        "page",
        F.inline(F.arrays_zip("tokens", "counts")).alias("token", "count"),
    )
    vectors = occurrences.groupBy("host", "token").agg(
        F.count("*").alias("pages"),
        F.sum(F.xxhash64("page", "count").cast("decimal(19,0)")).alias("vector"),
    )
    host_sizes = materialise_stage(
        pages_with_host.groupBy("host")
        .agg(F.count("*").alias("host_pages"))
        .filter(F.col("host_pages") >= min_pages)
    )
    recurring = lookup_join(
        materialise_stage(vectors.filter(F.col("pages") >= min_pages)),
        host_sizes,
        "host",
    )
    frequent = recurring.filter(F.col("pages") >= min_share * F.col("host_pages"))
    classes = frequent.groupBy("host", "vector", "pages").agg(
        F.collect_list("token").alias("tokens")
    )
    # End tags are the only negative tokens, and each always shares a class with its start tag.
    return classes.filter(F.array_min("tokens") < 0).drop("vector")


def _place_classes(chunk: pa.RecordBatch) -> list:
    """For each token and class ordering, count the chunk's pages where it is valid and sum their content statistics."""
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for host, outline, token_to_class in _read(chunk, _get_class_ids):
        container_stats = defaultdict(list)
        for element, stats in zip(
            outline.elements, Page(outline, token_to_class).contents
        ):
            if element.tag in CONTAINER_TAGS:
                container_stats[element.role].append(stats)
        text_tokens = {block.token for block in outline.blocks}
        for class_id, (order, parent_id) in nest_classes(
            outline.tokens, token_to_class
        ).items():
            placement = (host, class_id, parent_id, hash(order))
            for token in order:
                kind = (
                    "container"
                    if token in container_stats
                    else "text" if token in text_tokens else "tag"
                )
                sums = totals[*placement, token, kind]
                sums[0] += 1
                for varying, fixed, linked in container_stats.get(token, ()):
                    sums[1:] = sums[1] + varying, sums[2] + fixed, sums[3] + linked
    return [*([key[n] for key in totals] for n in range(6)), list(totals.values())]


def _get_class_ids(classes: list[list[int]] | None) -> dict[int, int]:
    """Map each token to its class id, which is the smallest token in the class."""
    return {
        token: class_id
        for tokens in classes or ()
        for class_id in [min(tokens)]
        for token in tokens
    }


def _read(
    chunk: pa.RecordBatch, parse: Callable[[list | None], Parsed]
) -> Iterator[tuple[str, Outline, Parsed]]:
    """Yield each page's host, outline and parsed `known` column, which is parsed once per host and cached."""
    host_cache = {}
    for row, (host, html) in enumerate(
        zip(chunk["host"].to_pylist(), chunk["html"].to_pylist())
    ):
        if host not in host_cache:
            host_cache[host] = parse(chunk["known"][row].as_py())
        yield host, Outline(html), host_cache[host]
