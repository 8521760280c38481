"""Main-text extraction from web pages, using wrappers inferred from all pages of each host.

Pages are read twice. The first pass pre-aggregates each batch by host and shape, so only the small resulting wrappers
are shuffled. These are merged per shape, then per bucket of a layout's shapes, and finally per layout, so even a skewed
host with a third of all pages is spread over many tasks. Evidence for terms shared by a host's layouts is then pooled
term by term, so rare layouts benefit from the site-wide template without any wrapper holding the whole site. The second
pass aligns each page with the wrapper for its host and layout.
"""

import pickle
from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from holdfast.functions.nulls import named
from holdfast.llm.article import main_text
from holdfast.llm.frames import broadcast_if_small, lookup, unique_column_name, utf8
from holdfast.llm.urls import url_host
from holdfast.llm.workers import map_batches, prepare_workers
from holdfast.llm.wrappers import (
    Term,
    adopt,
    generalise,
    prune_discarded,
    layout_hash,
    page_wrapper,
    iter_path_hashes,
)
from holdfast.sources.scratch import materialize_parquet

_FAN_IN = 256
_WRAPPER_BATCH_SIZE = 64
# `part` is either the hash of one of a host's layouts or the path hash of a term within them.
_PARTIAL_WRAPPER_SCHEMA = "host string, part long, shape long, wrapper string"
_WRAPPER_SCHEMA = "host string, layout long, wrapper string"


def _host(url: str) -> Column:
    return make_valid_utf8(url_host(named(url)))


def _build_page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        wrappers_by_key: dict[tuple[str, int, int], Term] = {}
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            wrapper = prune_discarded(page_wrapper(page))
            key = (
                host,
                layout_hash(wrapper),
                xxhash.xxh3_64_intdigest(wrapper.expression(constants=False).encode())
                >> 1,
            )
            wrappers_by_key[key] = (
                generalise(wrappers_by_key[key], wrapper)
                if key in wrappers_by_key
                else wrapper
            )
        yield from (
            (*key, wrapper.to_json()) for key, wrapper in wrappers_by_key.items()
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _merge_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for (host, part, _), group in groupby(
        _rows(batches), itemgetter("host", "part", "lane")
    ):
        first_row = next(group)
        merged = Term.from_json(first_row["wrapper"])
        for row in group:
            generalise(merged, Term.from_json(row["wrapper"]))
        yield host, part, first_row["shape"], merged.to_json()


def _merge_parts(partial_df: DataFrame, *initial_salts: Column) -> DataFrame:
    """Merge partial wrappers into one row per host and part using multi-stage salted aggregation."""
    for salt in (*initial_salts, col("shape") % _FAN_IN, lit(0)):
        salted_df = partial_df.withColumn("lane", salt).repartition(
            "host", "part", "lane"
        )
        sorted_df = salted_df.sortWithinPartitions(
            "host", "part", "lane", "shape", "wrapper"
        )
        partial_df = map_batches(
            sorted_df, _merge_lanes, _PARTIAL_WRAPPER_SCHEMA, _WRAPPER_BATCH_SIZE
        )
    return partial_df.drop("shape")


def _explode_term_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for row in _rows(batches):
        for path_hash, term in iter_path_hashes(Term.from_json(row["wrapper"])):
            yield row["host"], path_hash, row["layout"], replace(
                term, children=[]
            ).to_json()


def _apply_pooled_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for row in _rows(batches):
        wrapper = Term.from_json(row["wrapper"])
        pooled = {entry["part"]: entry["wrapper"] for entry in row["pooled"]}
        for path_hash, term in iter_path_hashes(wrapper):
            adopt(term, Term.from_json(pooled[path_hash]))
        yield row["host"], row["layout"], wrapper.to_json()


def _pool_evidence(layouts_df: DataFrame) -> DataFrame:
    """Update each layout's wrapper with evidence for the terms it shares with other layouts of the same host."""
    terms_df = map_batches(layouts_df, _explode_term_paths, _PARTIAL_WRAPPER_SCHEMA)
    joined_df = lookup(
        terms_df.select("host", "part", col("shape").alias("layout")),
        _merge_parts(terms_df),
        ["host", "part"],
    )
    pooled_df = joined_df.groupBy("host", "layout").agg(
        collect_list(struct("part", "wrapper")).alias("pooled")
    )
    return map_batches(
        lookup(layouts_df, pooled_df, ["host", "layout"]),
        _apply_pooled_evidence,
        _WRAPPER_SCHEMA,
        _WRAPPER_BATCH_SIZE,
    )


def infer_wrappers(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Infer a `wrapper` per `host` and `layout`, as JSON for `Term.from_json`. It can be saved for later crawls."""
    partial_df = map_batches(
        pages.select(_host(url).alias("host"), utf8(html).alias("html")),
        _build_page_wrappers,
        _PARTIAL_WRAPPER_SCHEMA,
    )
    shape_salt = xxhash64("shape", pmod(xxhash64("wrapper"), lit(_FAN_IN)))
    return materialize_parquet(
        _pool_evidence(
            materialize_parquet(
                _merge_parts(partial_df, shape_salt).withColumnRenamed("part", "layout")
            )
        )
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    """Return each page's layout hash and pickled terms, to avoid reparsing it after the wrapper join."""
    layouts, terms = [], []
    for html in pages.to_pylist():
        page = page_wrapper(html, keep_texts=True)
        layouts.append(layout_hash(page))
        terms.append(pickle.dumps(page))
    columns = pa.array(layouts, pa.int64()), pa.array(terms, pa.binary())
    return pa.StructArray.from_arrays(columns, ["layout", "terms"])


def _extract_texts(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    encoded_wrappers = wrappers.dictionary_encode()
    parsed_wrappers = [
        Term.from_json(wrapper) for wrapper in encoded_wrappers.dictionary.to_pylist()
    ]
    texts = []
    for page, index in zip(
        map(pickle.loads, pages.to_pylist()), encoded_wrappers.indices.to_pylist()
    ):
        texts.append(main_text(page, page if index is None else parsed_wrappers[index]))
    return pa.array(texts, pa.string())


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    url: str = "url",
    html: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's article, as blocks in page order separated by blank lines.

    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments and markup are removed. Character
    references are decoded and whitespace within a block is collapsed to a single space. Pages are never truncated.

    Null or empty pages, and pages without an article, produce an empty string. Pages without a host are treated as one
    site. A page with no wrapper for its host and layout falls back to single-page extraction. Duplicate pages do not
    count as evidence of a template. The output has one row per input row, so empty input gives empty output. Pages are
    shuffled only if the wrapper table is too large to broadcast.
    """
    prepare_workers(pages.sparkSession)
    wrappers = (
        infer_wrappers(pages, url=url, html=html) if wrappers is None else wrappers
    )
    host_col, layout_col, wrapper_col, page_col = (
        unique_column_name(pages, prefix)
        for prefix in ("host", "layout", "wrapper", "page")
    )
    lookup_df = broadcast_if_small(
        wrappers.select("host", "layout", "wrapper").toDF(
            host_col, layout_col, wrapper_col
        )
    )
    parsed_df = pages.withColumn(
        page_col, arrow_udf(_parse_pages, "layout long, terms binary")(utf8(html))
    )
    joined_df = lookup(
        parsed_df.withColumns(
            {host_col: _host(url), layout_col: col(page_col)["layout"]}
        ),
        lookup_df,
        [host_col, layout_col],
    )
    text = arrow_udf(_extract_texts, "string")(col(page_col)["terms"], col(wrapper_col))
    return joined_df.withColumn("text", text).drop(
        host_col, layout_col, wrapper_col, page_col
    )
