"""Fetched API pages: validity, quarantine and typed request rows.

A page is good when its HTTP status is 200 and its body is one complete JSON
array of objects.  Bodies are parsed with a fixed all-string schema (never
inferred); a body cut off mid-object fails to parse and is quarantined, never
silently skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions import columns as C
from civicflow.schema import COORDINATE_FIELDS, RAW_COLUMNS, TIME_FIELDS, WIRE_SCHEMA

WIRE_ARRAY = T.ArrayType(WIRE_SCHEMA)

# Column order of parsed page rows.
PARSED_FIELDS = (
    "unique_key", "created_date", "closed_date", "due_date", "complaint_type", "descriptor",
    "descriptor_2", "location_type", "status", "agency", "borough", "resolution_description",
    "incident_zip", "community_board", "council_district", "police_precinct", "city",
    "latitude", "longitude",
)


def with_page_checks(pages: DataFrame) -> DataFrame:
    """Add ``_objects`` (parsed array), ``good`` and ``reason`` to every page.

    Spark's JSON functions stop at the end of the first value, so text after it
    would go unnoticed.  Wrapped as the only element of an array, a body counts as
    one value only if nothing but white space follows it; wrapped as the only value
    of an object, it must leave that object with one key.  The parsed array must
    then hold as many objects as the body has elements.
    """
    body = F.col("body")
    single = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    alone = F.size(F.json_object_keys(F.concat(F.lit('{"p":'), body, F.lit("}")))) == 1
    # Generators are evaluated once, so filters on the array don't parse the body again.
    parsed = pages.withColumn("_length", F.when(single & alone, F.json_array_length(body))).withColumn(
        "_objects", F.explode(F.array(F.from_json(body, WIRE_ARRAY, {"mode": "PERMISSIVE"})))
    )
    well_formed = (
        F.col("_length").isNotNull()
        & F.col("_objects").isNotNull()
        & (F.size("_objects") == F.col("_length"))
        & F.forall("_objects", lambda o: o.isNotNull())
    )
    ok_status = F.col("http_status") == 200
    good = F.coalesce(ok_status & well_formed, F.lit(False))
    reason = F.when(~F.coalesce(ok_status, F.lit(False)), "http_error").when(~good, "malformed")
    return parsed.withColumns({"good": good, "reason": reason})


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot be loaded, with the reason and body length."""
    checked = with_page_checks(pages)
    return checked.where(~F.col("good")).select(
        "page_id", "run_id", "http_status", "reason", F.length("body").cast("bigint").alias("body_chars")
    )


def typed_fields(struct_col: str) -> list[Column]:
    """Wire strings to typed request fields (timestamps, coordinates)."""
    out = []
    for name in PARSED_FIELDS:
        c = F.col(f"{struct_col}.{name}")
        if name in TIME_FIELDS:
            c = C.parse_wire_timestamp(c)
        elif name in COORDINATE_FIELDS:
            c = C.parse_wire_number(c)
        out.append(c.alias(name))
    return out


def page_objects(pages: DataFrame, keep: tuple = ("page_id", "run_id")) -> DataFrame:
    """One row per object of every good page, raw text, with ``object_index``."""
    good = with_page_checks(pages).where(F.col("good"))
    return good.select(*keep, F.posexplode("_objects").alias("object_index", "_o")).withColumn(
        "object_index", F.col("object_index").cast("bigint")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Typed request rows of every good page; bad pages contribute nothing."""
    return page_objects(pages).select("page_id", "run_id", "object_index", *typed_fields("_o"))


def page_object_counts(pages: DataFrame) -> DataFrame:
    """Per page: good flag, object count (NULL when bad) and the run."""
    checked = with_page_checks(pages)
    return checked.select(
        "page_id",
        "run_id",
        "page_offset",
        "good",
        F.when(F.col("good"), F.size("_objects")).cast("bigint").alias("objects"),
    )


def as_raw_rows(parsed: DataFrame, year: Column, month: Column) -> DataFrame:
    """Parsed objects in the raw table's column order, with the load's month."""
    return parsed.withColumns({"year": year.cast("bigint"), "month": month.cast("bigint")}).select(*RAW_COLUMNS)



# --- cross-check SQL (DuckDB dialect) -------------------------------------------

# CASE, not AND, so the body is only parsed once it is known to be valid JSON.
GOOD_PAGE_SQL = """CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    THEN COALESCE(list_bool_and(list_transform(from_json(body, '["json"]'),
                                               lambda x: COALESCE(json_type(x) = 'OBJECT', false))), true)
    ELSE false END"""
_WIRE_TIME_SQL = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$'"
_DECIMAL_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def wire_field_sql(name: str) -> str:
    """SQL of one typed field read from a parsed object ``o``."""
    text = f"json_extract_string(o, '$.{name}')"
    if name in TIME_FIELDS:
        return f"CASE WHEN regexp_matches({text}, {_WIRE_TIME_SQL}) THEN TRY_CAST({text} AS TIMESTAMP) END AS {name}"
    if name in COORDINATE_FIELDS:
        return f"CASE WHEN regexp_matches({text}, {_DECIMAL_SQL}) THEN TRY_CAST({text} AS DOUBLE) END AS {name}"
    return f"{text} AS {name}"


QUARANTINE_BAD_PAGES_SQL = f"""
SELECT page_id, run_id, http_status,
  CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'malformed' END AS reason,
  CAST(length(body) AS BIGINT) AS body_chars
FROM request_pages
WHERE NOT COALESCE({GOOD_PAGE_SQL}, false)"""

PARSE_PAGES_SQL = f"""
WITH good AS (SELECT page_id, run_id, from_json(body, '["json"]') AS arr FROM request_pages WHERE {GOOD_PAGE_SQL}),
objects AS (
  SELECT page_id, run_id, CAST(generate_subscripts(arr, 1) - 1 AS BIGINT) AS object_index, unnest(arr) AS o FROM good
)
SELECT page_id, run_id, object_index,
  {", ".join(wire_field_sql(f) for f in PARSED_FIELDS)}
FROM objects"""
