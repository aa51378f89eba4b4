"""Extract articles by inferring each site's template (based on Arasu and Garcia-Molina, 2003).

A *token* is an element or text block at a given location in the DOM tree. Its *occurrence vector*
holds its count on each page of the host. Tokens emitted by the same template fragment share a
vector, so frequent tokens are grouped by vector into equivalence classes. A class is valid if it
includes markup, is consistently ordered, and nests with the other classes. The valid classes form
the template, and the remaining gaps are its content slots.

Vectors are compared using a hash that is additive over pages, so no task needs all of a host's
pages. No task needs all of a large template either: each page is joined only to its own tokens.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickfold.llm.article import ContentSlots, Template
from tickfold.llm.html_tree import Page, parse_page
from tickfold.llm.steps import broadcast_if_small, staged
from tickfold.llm.text import sanitize_text
from tickfold.llm.urls import host

_KEY_FIELDS = [("host", pa.int64()), ("token", pa.int64())]
_OCCURRENCE_SCHEMA = pa.schema(
    _KEY_FIELDS + [(n, pa.int64()) for n in ("pages", "vector", "place", "markup")]
)
_FIT_SCHEMA = pa.schema(
    _KEY_FIELDS + [(n, pa.int64()) for n in ("misfits", "weight", "nested")]
)
_ENTRY_COLUMNS = ("class_id", "place", "token", "weight", "nested")
_PARTIAL_AGG_ROWS = 200_000
_ENTRY_BYTES = 64
_WHOLE_ENTRIES = 2_000
"""Up to this many entries, joining the full template to each page is cheaper than token lookups."""


def infer_templates(
    pages: DataFrame, min_pages: int = 3, max_violation_rate: float = 0.1
) -> DataFrame:
    """Infer each host's template from all its pages and return one row per template token.

    A class must occur on at least ``min_pages`` pages, regardless of the host's page count, so each
    layout gets its own classes. ``max_violation_rate`` is the fraction of a class's pages on which
    it may be out of order or incorrectly nested.
    """
    keyed_pages = _with_host_key(pages).dropna(subset="host")
    tokens = staged(
        _sum_by_host_and_token(
            keyed_pages, _extract_token_occurrences, _OCCURRENCE_SCHEMA
        ).filter(col("pages") >= min_pages)
    )
    frequent = tokens.withColumn("class_id", xxhash64("pages", "vector"))
    markup_classes = frequent.filter(col("markup") > 0).select("host", "class_id")
    classes = staged(frequent.join(markup_classes, ["host", "class_id"], "left_semi"))

    means = {name: col(name) / col("pages") for name in ("weight", "nested")}
    with_candidates = _with_templates(
        keyed_pages, classes.withColumns(dict.fromkeys(means, lit(0.0)))
    )
    valid = (
        classes.join(
            _sum_by_host_and_token(with_candidates, _measure_template_fit, _FIT_SCHEMA),
            ["host", "token"],
        )
        .filter(col("misfits") <= max_violation_rate * col("pages"))
        .withColumns(means)
    )
    return staged(valid.select("host", *_ENTRY_COLUMNS))


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one block per line) for each input row.

    By default, ``templates`` is inferred from ``pages``. If a page has no template because its host
    has too few pages or its URL is null, extraction uses only its own markup and text. Null or
    empty pages and pages without an article produce empty text. Pages are parsed in full regardless
    of length or malformed markup. Duplicate rows each produce the same text. Ties between slots go
    to the first. Extra columns are ignored, and empty input produces an empty result.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                ContentSlots(page, template).article()
                for _, page, template in _parse_pages(batch)
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, "string")
            )

    templates = infer_templates(pages) if templates is None else templates
    pages_with_templates = _with_templates(_with_host_key(pages), templates)
    return pages_with_templates.mapInArrow(
        extract, "page_id long, url string, text string"
    )


def _with_host_key(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    return pages.select(
        col("page_id").cast("long"),
        url,
        when(isnotnull(host(url)), xxhash64(host(url))).alias("host"),
        F.hash("page_id", url, "html").alias("mark"),
        sanitize_text("html").alias("html"),
    )


def _with_templates(keyed_pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``template`` column containing at least the entries that match each page's tokens."""
    size = col("count")
    sizes = entries.groupBy("host").count()
    is_large = size > _WHOLE_ENTRIES
    totals = dict(sizes.groupBy(is_large).agg(F.sum(size) * _ENTRY_BYTES).collect())
    small_bytes = totals.get(False, 0)
    large_bytes = totals.get(True, 0)
    template = sort_array(collect_list(struct(*_ENTRY_COLUMNS))).alias("template")

    def join_by_host(pages: DataFrame, host_entries: DataFrame) -> DataFrame:
        host_templates = staged(host_entries.groupBy("host").agg(template))
        return pages.join(
            broadcast_if_small(host_templates, small_bytes), "host", "left"
        )

    def join_by_page(pages: DataFrame, host_entries: DataFrame) -> DataFrame:
        pages = pages.withColumn("page", unhex(sha2("html", 256)))
        distinct = pages.dropDuplicates(["host", "page"])
        tokens = distinct.select(
            "host", "page", explode(_distinct_tokens()).alias("token")
        )
        matched = tokens.join(
            broadcast_if_small(host_entries, large_bytes), ["host", "token"]
        )
        page_templates = matched.groupBy("host", "page").agg(template)
        return pages.join(page_templates, ["host", "page"], "left").drop("page")

    if not large_bytes:
        return join_by_host(keyed_pages, entries)
    large_hosts = broadcast_if_small(
        staged(sizes.filter(is_large)), large_bytes // _WHOLE_ENTRIES
    )
    small_joined = join_by_host(
        *(df.join(large_hosts, "host", "left_anti") for df in (keyed_pages, entries))
    )
    large_joined = join_by_page(
        *(df.join(large_hosts, "host", "left_semi") for df in (keyed_pages, entries))
    )
    return small_joined.unionByName(large_joined)


def _distinct_tokens() -> Column:
    @arrow_udf("array<long>")
    def distinct_tokens_udf(html_pages: pa.Array) -> pa.Array:
        token_lists = [
            list(set(parse_page(html.as_py()).tokens)) for html in html_pages
        ]
        return pa.array(token_lists, pa.list_(pa.int64()))

    return distinct_tokens_udf("html")


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[int, Page, Template]]:
    cache: dict[int, tuple[pa.Scalar, Template]] = {}
    for host_key, html, entries in zip(
        batch["host"].to_pylist(), batch["html"], batch["template"]
    ):
        if host_key not in cache or not entries.equals(cache[host_key][0]):
            cache[host_key] = entries, Template(entries.as_py() or ())
        yield host_key, parse_page(html.as_py()), cache[host_key][1]


def _extract_token_occurrences(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each token's occurrence-vector hash contribution and first-occurrence rank per page."""
    host_keys = batch["host"].to_pylist()
    page_hashes = batch["mark"].to_pylist()
    for host_key, page_hash, html in zip(host_keys, page_hashes, batch["html"]):
        page = parse_page(html.as_py())
        roles = {element.role for element in page.elements}
        for rank, (token, count) in enumerate(Counter(page.tokens).items()):
            yield host_key, token, 1, count * page_hash, rank, int(token in roles)


def _measure_template_fit(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield a class violation flag and slot text weights for each template token on each page."""
    for host_key, page, template in _parse_pages(batch):
        invalid_classes = template.misfits(page)
        slots = ContentSlots(page, template)
        weights, nested_weights = Counter(), Counter()
        for element, weight in slots.weights().items():
            weights[element.role] = round(weight)
            if element.parent:
                nested_weights[element.parent.role] += weight / 2
        for token in template.class_of.keys() & page.tokens:
            is_invalid = template.class_of[token] in invalid_classes
            yield host_key, token, int(is_invalid), weights[token], round(
                nested_weights[token]
            )


def _sum_by_host_and_token(
    pages: DataFrame,
    extract_rows: Callable[[pa.RecordBatch], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Sum the output of ``extract_rows`` by host and token, with map-side partial aggregation."""
    keys = schema.names[: len(_KEY_FIELDS)]
    measures = schema.names[len(_KEY_FIELDS) :]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(extract_rows, batches))
        while chunk := list(islice(rows, _PARTIAL_AGG_ROWS)):
            groups = pa.table(list(zip(*chunk)), schema=schema).group_by(
                keys, use_threads=False
            )
            sums = groups.aggregate([(name, "sum") for name in measures])
            yield from sums.rename_columns(schema.names).to_batches()

    partial_sums = pages.mapInArrow(pre_aggregate, from_arrow_schema(schema))
    return partial_sums.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
