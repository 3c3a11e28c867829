"""Declared schemas of every layer; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 request fields, in the order the source publishes them in the lake.
REQUEST_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "due_date",
    "complaint_type",
    "descriptor",
    "descriptor_2",
    "resolution_description",
    "location_type",
    "status",
    "agency",
    "borough",
    "incident_zip",
    "community_board",
    "council_district",
    "police_precinct",
    "city",
    "latitude",
    "longitude",
)
TIME_FIELDS = ("created_date", "closed_date", "due_date")
COORDINATE_FIELDS = ("latitude", "longitude")
PARTITION_FIELDS = ("year", "month")
RAW_COLUMNS = REQUEST_FIELDS + PARTITION_FIELDS


def _field_type(name: str) -> T.DataType:
    if name in TIME_FIELDS:
        return T.TimestampNTZType()
    if name in COORDINATE_FIELDS:
        return T.DoubleType()
    if name in PARTITION_FIELDS:
        return T.LongType()
    return T.StringType()


RAW_SCHEMA = T.StructType([T.StructField(c, _field_type(c), True) for c in RAW_COLUMNS])

# Wire form: each fetched object is a flat map of strings.
WIRE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REQUEST_FIELDS])

STAGED_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.LongType() if f.name in ("council_district", "police_precinct") else f.dataType, True)
        for f in RAW_SCHEMA.fields
    ]
)

REQUEST_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("page_offset", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

LOAD_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("slice_id", T.LongType(), True),
        T.StructField("year", T.LongType(), True),
        T.StructField("month", T.LongType(), True),
        T.StructField("started_at", T.TimestampNTZType(), True),
        T.StructField("finished_at", T.TimestampNTZType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("page_limit", T.LongType(), True),
        T.StructField("rows_fetched", T.LongType(), True),
    ]
)

STATUS_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("unique_key", T.StringType(), True),
        T.StructField("observed_at", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("closed_date", T.TimestampNTZType(), True),
        T.StructField("resolution_description", T.StringType(), True),
    ]
)

ZIP_AREAS_SCHEMA = T.StructType(
    [
        T.StructField("incident_zip", T.StringType(), True),
        T.StructField("borough", T.StringType(), True),
        T.StructField("population", T.LongType(), True),
        T.StructField("land_area_km2", T.DoubleType(), True),
        T.StructField("center_latitude", T.DoubleType(), True),
        T.StructField("center_longitude", T.DoubleType(), True),
    ]
)

API_ANSWERS_SCHEMA = T.StructType(
    [
        T.StructField("answer_id", T.LongType(), True),
        T.StructField("source_id", T.LongType(), True),
        T.StructField("year", T.LongType(), True),
        T.StructField("month", T.LongType(), True),
        T.StructField("page_offset", T.LongType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "raw_requests": RAW_SCHEMA,
    "request_pages": REQUEST_PAGES_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
    "status_updates": STATUS_UPDATES_SCHEMA,
    "zip_areas": ZIP_AREAS_SCHEMA,
    "api_answers": API_ANSWERS_SCHEMA,
}
