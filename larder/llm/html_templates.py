"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

A token is an element or a text block, identified by its path. Its occurrence vector holds its
count on each page of the host. Tokens generated by the same part of a template have equal vectors
and form an equivalence class. A class is valid if it is frequent, contains markup, has a consistent
order across pages and is nested in another valid class. The valid classes make up the template,
and all other tokens are slot content.

Each vector is represented as an XOR of hashes, which allows partial aggregation. A host's pages
are therefore never collected into a single task; only the few frequent tokens are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
    xxhash64,
)

from larder.llm.rows import stored
from larder.llm.tasks import map_groups
from larder.operators.joins import salted_join

TOKENS_TYPE = (
    "array<struct<token: long, parent: long, is_text: boolean, times: int, position: int, "
    "prose: long>>"
)
# Minimum fraction of a class's pages on which its tokens must appear in their most common order.
_MIN_ORDER_CONSISTENCY = 0.9


def infer_templates(pages: DataFrame, min_pages: int, min_support: float) -> DataFrame:
    """Return each ``host``'s template: static ``texts``, ``elements`` and their mean ``prose``.

    ``pages`` must be materialized, with one row of ``tokens`` per ``host`` and distinct ``page``.
    A class is frequent if it appears on at least ``min_pages`` pages and on at least a
    ``min_support`` fraction of the host's pages.
    """
    occurrences = pages.select("host", "page", inline("tokens"))
    occurrence_hash = xxhash64("page", "times")
    tokens = occurrences.groupBy("host", "token", "parent", "is_text").agg(
        bit_xor(occurrence_hash).alias("vector"),
        count("*").alias("support"),
        F.sum("prose").alias("prose"),
    )
    frequent_tokens = stored(tokens.filter(col("support") >= min_pages))
    page_counts = frequent_tokens.filter("parent IS NULL").select(
        "host", col("support").alias("pages")
    )
    has_markup = bool_or(~col("is_text")).over(Window.partitionBy("host", "vector"))
    candidates = stored(
        salted_join(frequent_tokens, page_counts, ["host"], "inner")
        .filter(col("support") >= min_support * col("pages"))
        .withColumn("has_markup", has_markup)
        .filter("has_markup")
    )
    valid_tokens = candidates.join(
        _ordered_classes(occurrences, candidates), ["host", "vector"], "left_semi"
    )
    schema = "host long, texts array<long>, elements array<long>, prose array<double>"
    return map_groups(valid_tokens, ["host"], _build_templates, schema)


def _ordered_classes(occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
    members = candidates.select("token", "host", "vector")
    positions = occurrences.select("page", "token", "position")
    member_positions = salted_join(positions, members, ["token"], "inner")
    order_hash = xxhash64(
        sort_array(collect_list(struct("position", "token")))["token"]
    )
    return (
        member_positions.groupBy("host", "vector", "page")
        .agg(order_hash.alias("order"))
        .groupBy("host", "vector", "order")
        .count()
        .groupBy("host", "vector")
        .agg(
            (F.max("count") >= _MIN_ORDER_CONSISTENCY * F.sum("count")).alias("orderly")
        )
        .filter("orderly")
    )


def _build_templates(tokens: pa.RecordBatch) -> Iterator[dict]:
    templates = [
        {"host": host, **_build_host_template(list(rows))}
        for host, rows in groupby(tokens.to_pylist(), itemgetter("host"))
    ]
    yield {name: [template[name] for template in templates] for name in templates[0]}


def _build_host_template(tokens: list[dict]) -> dict:
    """Build one host's template top-down, dropping tokens that are unreachable from the root."""
    children_by_parent = defaultdict(list)
    for token in tokens:
        children_by_parent[token["parent"]].append(token)
    reachable = list(children_by_parent[None])
    for token in reachable:
        reachable += children_by_parent[token["token"]]

    static_prose = defaultdict(int)
    for token in reversed(reachable):
        subtree_prose = (
            token["prose"] if token["is_text"] else static_prose[token["token"]]
        )
        static_prose[token["parent"]] += subtree_prose
    elements = [token for token in reachable if not token["is_text"]]
    return {
        "texts": [token["token"] for token in reachable if token["is_text"]],
        "elements": [token["token"] for token in elements],
        "prose": [
            (e["prose"] - static_prose[e["token"]]) / e["support"] for e in elements
        ],
    }
