"""Extract article text from web pages by removing boilerplate that repeats across pages of the same host.

The first pass hashes every subtree and counts, per host, the pages that contain it. The second pass removes
the recurring subtrees. A template must appear on a minimum fraction of its host's pages, so the template list stays
small regardless of page count. The aggregation is keyed by subtree, so large hosts do not cause skew.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from runlens.functions.sql import exprs
from runlens.llm.arrays import slice_batches
from runlens.llm.html_tree import fingerprint
from runlens.llm.page_layout import extract_article_text, extract_content_text, parse
from runlens.llm.words import sanitize_utf8
from runlens.operators.salting import join_lookup_table
from runlens.sources.workspace import stage

_HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_SUBTREE_SCHEMA = pa.schema(
    {"host": pa.string(), "content": pa.int64(), "subtrees": pa.list_(pa.int64())}
)
_ARTICLE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_template_blocks": pa.int64(),
    }
)


def find_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.01
) -> DataFrame:
    """Return the subtrees that appear on at least ``min_pages`` and at least ``min_share`` of a host's pages.

    The output columns are ``host``, ``subtree`` (its hash), ``n_pages`` and ``host_pages``. Pages are deduplicated
    by their non-boilerplate text, so an article that was crawled many times is not mistaken for a template.
    Pages whose ``url`` has no host are excluded.
    """

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            content_hashes, subtree_hashes = [], []
            for page in map(parse, batch["html"].to_pylist()):
                content_hashes.append(fingerprint(extract_content_text(page)))
                subtree_hashes.append(
                    list({element.digest for element in page.elements})
                )
            yield pa.record_batch(
                [batch["host"], content_hashes, subtree_hashes], schema=_SUBTREE_SCHEMA
            )

    pages_with_host = _with_host(pages).where("host != ''").select("host", "html")
    page_hashes = stage(
        pages_with_host.mapInArrow(hash_subtrees, from_arrow_schema(_SUBTREE_SCHEMA))
    )
    host_counts = stage(
        page_hashes.groupBy("host").agg(F.count_distinct("content").alias("host_pages"))
    )
    subtree_counts = (
        page_hashes.selectExpr("host", "content", "explode(subtrees) AS subtree")
        .groupBy("host", "subtree")
        .agg(F.count_distinct("content").alias("n_pages"))
    )
    candidates = join_lookup_table(
        subtree_counts.where(F.col("n_pages") >= min_pages),
        host_counts,
        ["host"],
        "subtree",
    )
    return candidates.where(F.col("n_pages") >= min_share * F.col("host_pages"))


def extract_articles(
    pages: DataFrame, templates: DataFrame, site_wide_share: float = 0.8
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_template_blocks`` for every row of ``pages``.

    ``templates`` is the output of ``find_templates`` for these pages or an earlier crawl. Templates are removed
    around the article, and also inside it if they appear on ``site_wide_share`` of the host's pages. Elements marked
    as menus, headers, footers, sidebars, notices, ads, forms or comments are also removed. Character references
    are decoded, whitespace within a block is collapsed to one space, and blocks are joined with newlines.

    A null ``html`` or a page without an article yields empty text. A page with a null ``url`` matches no templates.
    Duplicate rows are preserved, ids may be null, and other columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            template_cache, articles = {}, []
            for i, (host, html) in enumerate(
                zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True)
            ):
                if host not in template_cache:
                    template_cache[host] = _as_set(batch["recurring"][i]), _as_set(
                        batch["site_wide"][i]
                    )
                articles.append(
                    extract_article_text(parse(html), *template_cache[host])
                )
            texts, removed_counts = map(list, zip(*articles, strict=True))
            yield pa.record_batch(
                [batch["page_id"], batch["url"], texts, removed_counts],
                schema=_ARTICLE_SCHEMA,
            )

    # Smooth the page count by one so that a subtree shared by three pages by chance is not treated as site-wide.
    is_site_wide = f"n_pages >= {float(site_wide_share)}D * (host_pages + 1)"
    templates_by_host = templates.groupBy("host").agg(
        *exprs(
            "collect_list(subtree) AS recurring",
            f"collect_list(subtree) FILTER (WHERE {is_site_wide}) AS site_wide",
        )
    )
    pages_with_templates = join_lookup_table(
        _with_host(pages), stage(templates_by_host), ["host"], "page_id, url", "left"
    )
    return pages_with_templates.mapInArrow(
        extract_batches, from_arrow_schema(_ARTICLE_SCHEMA)
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(sanitize_utf8("url"), _HOST, 1))
    return pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        host.alias("host"),
        sanitize_utf8("html").alias("html"),
    )


def _as_set(subtrees: pa.ListScalar) -> frozenset[int]:
    return frozenset(subtrees.values.to_numpy().tolist() if subtrees.is_valid else ())
