"""The landing lake: scanning, date selection, root merging and key parsing.

The lake stores one pretty-printed JSON payload per object under
``{root}{endpoint}/city={slug}/year=YYYY/month=MM/day=DD/hour=HH/{file}.json``.
Early dates were partly landed under legacy roots, so a payload can exist
under more than one root. The operators take an object inventory
(``object_key``, ``body`` and optionally ``modified_at``) — from a table, or
read from storage with ``pluvio.sources.lake`` — and never need a listing of
the whole lake on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.config import parse_date
from pluvio.functions.jsonprobe import top_level_keys

# Lake roots in order of preference: the canonical root, then two legacy ones.
ROOTS = ["data/raw/owm/", "data/raw/raw/owm/", "data/owm/"]
CANONICAL_ROOT = ROOTS[0]
ENDPOINTS = ["current", "forecast"]


def _segment_int(key: Column, name: str) -> Column:
    found = F.regexp_extract(key, rf"(?:^|/){name}=(\d+)(?:/|$)", 1)
    return F.when(found != "", found.cast("int"))


def segment_value(key: Column, name: str) -> Column:
    """Value of the ``name=`` path segment, NULL when the key has none."""
    pattern = rf"(?:^|/){name}=([^/]*)(?:/|$)"
    return F.when(key.rlike(pattern), F.regexp_extract(key, pattern, 1))


def matched_root(key: Column, endpoint: Column | str) -> Column:
    """The lake root the key lives under for that endpoint (longest match)."""
    endpoint = F.lit(endpoint) if isinstance(endpoint, str) else endpoint
    expr = None
    for root in sorted(ROOTS, key=len, reverse=True):
        cond = key.startswith(F.concat(F.lit(root), endpoint, F.lit("/")))
        expr = F.when(cond, F.lit(root)) if expr is None else expr.when(cond, F.lit(root))
    return expr


def root_priority(root: Column) -> Column:
    expr = None
    for rank, root_value in enumerate(ROOTS):
        expr = (F.when(root == root_value, rank) if expr is None
                else expr.when(root == root_value, rank))
    return expr


def scan(objects: DataFrame, endpoints: list[str] | None = None) -> DataFrame:
    """JSON payload objects of the given endpoints with their partition values.

    Keeps keys under a known root and endpoint ending in ``.json`` (so
    ``.json.tmp`` leftovers and stray files are skipped), at any depth.
    """
    endpoints = endpoints or ENDPOINTS
    key = F.col("object_key")
    endpoint = None
    for name in endpoints:
        cond = matched_root(key, name).isNotNull()
        endpoint = F.when(cond, F.lit(name)) if endpoint is None else endpoint.when(cond, name)
    tagged = objects.where(key.endswith(".json")).withColumn("endpoint", endpoint)
    tagged = tagged.where(F.col("endpoint").isNotNull())
    return tagged.select(
        "object_key", "endpoint",
        matched_root(key, F.col("endpoint")).alias("root"),
        segment_value(key, "city").alias("city"),
        _segment_int(key, "year").alias("year"), _segment_int(key, "month").alias("month"),
        _segment_int(key, "day").alias("day"), _segment_int(key, "hour").alias("hour"),
        "body",
    )


def lake_scan(objects: DataFrame, endpoint: str = "current") -> DataFrame:
    """Every payload object under one endpoint, across all roots."""
    return scan(objects, [endpoint]).drop("endpoint")


def landing_date(year: Column, month: Column, day: Column) -> Column:
    """Calendar date from path parts; NULL when a part is missing or invalid."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(),
                  F.try_to_date(text, "yyyy-MM-dd"))


def landed_on(key: Column) -> Column:
    """Landing date by the ``year=``, ``month=`` and ``day=`` segments of a key, as :func:`landing_date`."""
    return landing_date(*(_segment_int(key, name) for name in ("year", "month", "day")))


def with_landing_date(scanned: DataFrame) -> DataFrame:
    return scanned.withColumn("landing_date",
                              landing_date(F.col("year"), F.col("month"), F.col("day")))


def lake_scan_date(objects: DataFrame, date=None) -> DataFrame:
    """Objects of both endpoints landed on ``date``, by the key's date parts.

    On a lake stored with these partition folders the same predicate prunes
    whole directories before any file is opened.
    """
    day = parse_date(date)
    scanned = scan(objects)
    return (scanned.where((F.col("year") == day.year) & (F.col("month") == day.month)
                          & (F.col("day") == day.day))
            .select("object_key", "endpoint", "root", "city", "hour", "body"))


def file_name(key: Column) -> Column:
    return F.element_at(F.split(key, "/"), -1)


def merge_roots(scanned: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One object per (endpoint, file name), preferring the canonical root.

    Within the preferred root the smallest key wins. ``copies`` counts the
    scanned objects sharing the endpoint and file name. Only keys and the
    ``carry`` columns travel through the shuffle, and the aggregate is
    combined map-side.
    """
    carry = carry or []
    pick = F.min(F.struct(root_priority(F.col("root")).alias("priority"),
                          F.col("object_key"), F.col("root"), *[F.col(c) for c in carry]))
    merged = (scanned.withColumn("file_name", file_name(F.col("object_key")))
              .groupBy("endpoint", "file_name")
              .agg(pick.alias("kept"), F.count(F.lit(1)).alias("copies")))
    return merged.select("endpoint", "file_name", "kept.object_key", "kept.root",
                         *[F.col(f"kept.{c}") for c in carry], "copies")


def lake_merge_roots(objects: DataFrame) -> DataFrame:
    return merge_roots(scan(objects).drop("body"))


def chosen_objects(objects: DataFrame, date=None, endpoints: list[str] | None = None) -> DataFrame:
    """Payload objects chosen by the root merge, optionally landed on one date.

    The merge runs on keys only; bodies are then fetched by a semi join of
    the chosen keys, restricted to the date's partition when one is given.
    """
    scanned = with_landing_date(scan(objects, endpoints))
    chosen = merge_roots(scanned.drop("body"), carry=["landing_date"])
    if date is not None:
        day = parse_date(date)
        chosen = chosen.where(F.col("landing_date") == F.lit(day))
        scanned = scanned.where(F.col("landing_date") == F.lit(day))
    return scanned.join(chosen.select("object_key"), "object_key", "left_semi")


def audit_copy(sources: DataFrame, copy: DataFrame) -> DataFrame:
    """Compare lake objects with a compacted copy of them, per landing date and endpoint.

    ``sources`` comes from :func:`chosen_objects`; ``copy`` has source_key, endpoint, landing_date, city
    and payload. Payloads are compared as parsed JSON, so white space and the order of keys don't
    matter. Bodies that are no JSON object are not expected in the copy.
    """
    group = ["landing_date", "endpoint"]
    whole = F.to_json(F.try_parse_json(F.col("body")))
    wanted = sources.select("object_key", *group, top_level_keys(F.col("body")).isNotNull().alias("parsable"),
                            F.xxhash64(whole).alias("content"), F.length(whole).alias("length"))
    found = F.to_json(F.try_parse_json(F.col("payload")))
    copied = copy.groupBy(F.col("source_key").alias("object_key")).agg(
        F.min(F.xxhash64(found)).alias("least"), F.max(F.xxhash64(found)).alias("most"),
        F.max(F.length(found)).alias("copied_length"))
    same = ((F.col("content") == F.col("least")) & (F.col("content") == F.col("most"))
            & (F.col("length") == F.col("copied_length")))
    here = F.col("copied_length").isNotNull()
    checked = wanted.join(copied, "object_key", "left").groupBy(*group).agg(
        F.count(F.lit(1)).alias("source_files"),
        F.count_if(~F.col("parsable")).alias("unparsable"),
        F.count_if(F.col("parsable") & ~here).alias("lost"),
        F.count_if(F.col("parsable") & here & ~same).alias("changed"))
    held = copy.groupBy(*group).agg(F.count(F.lit(1)).alias("compacted"),
                                    F.array_sort(F.collect_set("city")).alias("cities"))
    match = (checked["landing_date"].eqNullSafe(held["landing_date"])
             & (checked["endpoint"] == held["endpoint"]))
    return checked.join(held, match, "left").select(
        checked["landing_date"], checked["endpoint"], "source_files", "unparsable",
        F.coalesce("compacted", F.lit(0)).cast("bigint").alias("compacted"), "lost", "changed",
        F.coalesce("cities", F.array().cast("array<string>")).alias("cities"),
        ((F.col("lost") == 0) & (F.col("changed") == 0)).alias("complete"))


def _first_match(key: Column, pattern: str) -> Column:
    found = F.regexp_extract(key, pattern, 1)
    return F.when(found != "", found)


def key_landing_date(key: Column) -> Column:
    """Landing date from the first 'year=', 'month=' and 'day=' parts of a key.

    NULL when a part is missing or the digits form no calendar date.
    """
    year = _first_match(key, r"year=(\d{4})")
    month = _first_match(key, r"month=(\d{2})")
    day = _first_match(key, r"day=(\d{2})")
    date = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(), date)


def parse_partitions(objects: DataFrame) -> DataFrame:
    """Landing date and city slug of each '.json' key; incomplete keys dropped."""
    key = F.col("object_key")
    city = _first_match(key, r"city=([^/]+)")
    root_alt = "|".join(ROOTS)
    endpoint = F.regexp_extract(key, rf"^(?:{root_alt})(current|forecast)/", 1)
    parsed = objects.where(key.endswith(".json")).select(
        "object_key",
        F.when(endpoint != "", endpoint).alias("endpoint"),
        city.alias("city_slug"),
        key_landing_date(key).alias("landing_date"),
    )
    return parsed.where(F.col("city_slug").isNotNull() & F.col("landing_date").isNotNull())
