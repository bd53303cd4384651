"""Landed extract pages: one JSON envelope per row of ``raw_pages``.

An envelope holds the item array under the entity's name (in any casing),
optional ``included`` sideloads keyed by id, and ``meta.page``. Bodies are
parsed with explicit schemas, never inferred: the envelope as a map of member
name to raw JSON text, the item array as an array of raw JSON texts, and each
item as a VARIANT for field access. A page is bounded by the source's page
size, so parsing works row by row inside the scan's tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arrival order of items: batch, page, file (a retried page lands again under another name), position.
ARRIVAL = ("batch_id", "page", "file_path", "position")


def envelope(body: Column) -> Column:
    """The page body as member name → raw JSON text; NULL when the body is not one valid JSON object.

    A JSON reader stops at the end of the first value, so the body is read as the only
    element of an array, which fails when anything follows it.
    """
    read = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>")
    # Within the lambda the parsed body has a name, so that testing and taking it parse it only once.
    return F.element_at(F.transform(F.array(read), lambda found: F.when(F.size(found) == 1, found[0])), 1)


def json_array_texts(text: Column) -> Column:
    """A JSON array's elements as raw JSON texts."""
    return F.from_json(text, "array<string>")


def is_json_array(text: Column) -> Column:
    return F.substring(F.ltrim(text), 1, 1) == "["


def read_landed_items(raw_pages: DataFrame, entity: str | None, extract: str | None = "full") -> DataFrame:
    """One row per element of the entity's item array per page, repeats across pages kept.

    The array member is the one named after the page's entity, ignoring case
    (``projectcategories`` and ``projectCategories`` are one). ``entity`` and
    ``extract`` select pages; ``None`` takes every page. A body that is not
    valid JSON yields no rows. Columns: file_path, batch_id, entity, extract,
    page, landed_at, position, item (JSON text) and ``v`` (the item as VARIANT).
    """
    pages = raw_pages
    if entity is not None:
        pages = pages.filter(F.col("entity") == entity)
    if extract is not None:
        pages = pages.filter(F.col("extract") == extract)
    members = pages.select("file_path", "batch_id", "entity", "extract", "page", "landed_at",
                           F.explode(envelope(F.col("body"))).alias("member", "text"))
    arrays = members.filter(F.lower(F.col("member")) == F.lower(F.col("entity")))
    items = arrays.select("file_path", "batch_id", "entity", "extract", "page", "landed_at",
                          F.posexplode(json_array_texts(F.col("text"))).alias("position", "item"))
    return items.select("*", F.try_parse_json(F.col("item")).alias("v")).withColumn(
        "position", F.col("position").cast("bigint"))


def landed_item_rows(raw_pages: DataFrame, entity: str) -> DataFrame:
    """The public shape of :func:`read_landed_items`: file_path, batch_id, page, position, item."""
    return read_landed_items(raw_pages, entity, None).select("file_path", "batch_id", "page", "position", "item")


def page_meta_count(raw_pages: DataFrame) -> DataFrame:
    """Each page's ``meta.page.count`` (the source's own total for the request)."""
    meta = F.from_json(envelope(F.col("body"))["meta"], "struct<page:struct<count:bigint,hasMore:boolean>>")
    return raw_pages.select("file_path", "batch_id", "entity", "extract", "page",
                            meta["page"]["count"].alias("count"), meta["page"]["hasMore"].alias("has_more"))


def merge_sideloads(raw_pages: DataFrame, kind: str) -> DataFrame:
    """Merge one kind of ``included`` block across pages into one row per sideloaded object.

    An object-shaped block contributes one entry per key; a list-shaped block
    one per element, keyed by the element's id. When a key appears on several
    pages the latest page in arrival order wins. Columns: kind, id, value
    (JSON text), plus the winning page's batch_id.
    """
    inc = raw_pages.select("batch_id", "page", "file_path",
                           F.from_json(envelope(F.col("body"))["included"], "map<string,string>")[kind].alias("block"))
    inc = inc.filter(F.col("block").isNotNull())
    as_map = F.from_json(F.col("block"), "map<string,string>")
    as_list = json_array_texts(F.col("block"))
    from_obj = inc.filter(~is_json_array(F.col("block"))).select(
        "batch_id", "page", "file_path", F.explode(as_map).alias("k", "value"))
    from_obj = from_obj.select("batch_id", "page", "file_path", F.col("k").try_cast("bigint").alias("id"), "value")
    from_arr = inc.filter(is_json_array(F.col("block"))).select(
        "batch_id", "page", "file_path", F.explode(as_list).alias("value"))
    from_arr = from_arr.select("batch_id", "page", "file_path",
                               F.try_variant_get(F.try_parse_json("value"), "$.id", "bigint").alias("id"), "value")
    entries = from_obj.unionByName(from_arr).filter(F.col("id").isNotNull())
    order = F.struct("batch_id", "page", "file_path")
    merged = entries.groupBy("id").agg(F.max_by(F.struct("value", "batch_id"), order).alias("w"))
    return merged.select(F.lit(kind).alias("kind"), "id", F.col("w.value").alias("value"),
                         F.col("w.batch_id").alias("batch_id"))


def sideload_presence(raw_pages: DataFrame, kind: str) -> DataFrame:
    """Per page: whether its envelope carries the ``included`` block of this kind (even empty)."""
    inc = F.from_json(envelope(F.col("body"))["included"], "map<string,string>")
    return raw_pages.select("file_path", "batch_id", "page",
                            F.coalesce(F.map_contains_key(inc, F.lit(kind)), F.lit(False)).alias("has_block"))
