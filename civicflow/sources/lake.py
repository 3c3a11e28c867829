"""The request lake: Parquet files under ``year=YYYY/month=MM`` folders.

Writes always use dynamic partition overwrite, so a load replaces exactly the
months present in the written data and leaves every other month untouched.
Months are written zero-padded (``month=01``) and read back as bigint from
the folder name; they are never recomputed from ``created_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.schema import RAW_COLUMNS, RAW_SCHEMA, REQUEST_FIELDS, TIME_FIELDS


def with_folder_labels(df: DataFrame) -> DataFrame:
    """Replace year/month by their folder labels (``2020``, ``01``)."""
    return df.withColumns(
        {
            "year": F.col("year").cast("bigint").cast("string"),
            "month": F.lpad(F.col("month").cast("bigint").cast("string"), 2, "0"),
        }
    )


def write_months(df: DataFrame, root: str) -> None:
    """Write rows into their month folders, replacing only those months.

    An empty DataFrame writes nothing and therefore changes nothing.  The
    ``rebalance`` hint clusters rows by month, so a task writes few month
    folders, while adaptive execution splits a large month into
    advisory-size chunks (and merges small ones): a month is never written
    by a single task, and files stay near the advisory size.
    """
    labelled = with_folder_labels(df.select(*RAW_COLUMNS))
    (
        labelled.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(root)
    )


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """The lake as one raw table; year and month come from the folder names."""
    return spark.read.schema(RAW_SCHEMA).option("basePath", root).parquet(root).select(*RAW_COLUMNS)


def read_lake_month(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """One month of the lake; the folder filter prunes every other partition."""
    return read_lake(spark, root).where((F.col("year") == year) & (F.col("month") == month))


def register_lake_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Register ``name`` as an external table over the lake folder.

    The schema is declared, not inferred.  Partitions are discovered from the
    folder names (a metadata-only listing) and added with numeric values, each
    pointing at its zero-padded folder.  Dropping the table never removes
    lake files.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (year, month) LOCATION '{root}'")
    months = month_bytes(spark, root).select("year", "month").orderBy("year", "month").collect()
    if months:
        specs = " ".join(
            f"PARTITION (year={r.year}, month={r.month}) LOCATION '{root}/year={r.year}/month={r.month:02d}'"
            for r in months
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    return spark.table(name).select(*RAW_COLUMNS)


def import_into_lake(raw: DataFrame, root: str) -> None:
    """Lay an existing raw request table out as a lake (one pass, all months)."""
    write_months(raw, root)


NANOSECONDS_AS_NUMBERS = "spark.sql.legacy.parquet.nanosAsLong"


def adopt_lake(spark: SparkSession, old_root: str, root: str) -> DataFrame:
    """Write a lake of single-machine files as one that the other jobs can use; return it.

    Such files keep times in nanoseconds, which Spark doesn't read as times.  They may
    lack fields that had no value in their month, and order them differently.  The old
    files stay as they are.  Each month must have as many rows as before, or the call fails.
    """
    fields = [T.StructField(f.name, T.LongType() if f.name in TIME_FIELDS else f.dataType) for f in RAW_SCHEMA]
    # Counting in microseconds from a zone-free start keeps the clock reading in every session time zone.
    seconds = lambda c: (F.col(c).cast("decimal(20, 0)") / 1_000_000_000).cast("decimal(18, 6)")
    moment = lambda c: F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds(c))
    before = spark.conf.get(NANOSECONDS_AS_NUMBERS, "false")
    spark.conf.set(NANOSECONDS_AS_NUMBERS, "true")
    try:
        old = spark.read.schema(T.StructType(fields)).option("basePath", old_root).parquet(old_root)
        write_months(old.withColumns({c: moment(c) for c in TIME_FIELDS}), root)
        rows = old.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
        adopted = read_lake(spark, root)
        differing = rows.exceptAll(adopted.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))).collect()
    finally:
        spark.conf.set(NANOSECONDS_AS_NUMBERS, before)
    if differing:
        raise RuntimeError(f"months with other row counts than before: {[(r.year, r.month) for r in differing]}")
    return adopted


def missing_fields_by_month(lake: DataFrame) -> DataFrame:
    """Request fields that are NULL in every row of a lake month.

    One aggregation pass counts the non-NULL values of all 19 fields per month;
    NaN and empty strings count as values.
    """
    counts = lake.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(c)).alias(f"_n_{c}") for c in REQUEST_FIELDS],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("_present")) for c in REQUEST_FIELDS]
    )
    return (
        counts.select("year", "month", "rows", F.inline(pairs))
        .where(F.col("_present") == 0)
        .select("year", "month", "column_name", "rows")
    )


def month_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Stored Parquet bytes per lake month, from file metadata only.

    The binary-file source lists files with their length; the content column
    is never selected, so no data is read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
    pattern = r"/year=([0-9]+)/month=([0-9]+)/[^/]+$"
    return (
        files.select(
            F.regexp_extract("path", pattern, 1).alias("_y"),
            F.regexp_extract("path", pattern, 2).alias("_m"),
            "length",
        )
        .where((F.col("_y") != "") & (F.col("_m") != ""))
        .select(F.col("_y").cast("bigint").alias("year"), F.col("_m").cast("bigint").alias("month"), "length")
        .groupBy("year", "month")
        .agg(F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files"))
    )


def _write_slots(df: DataFrame, sizes: DataFrame, target: str) -> None:
    """Write months as ``_slots`` files each, replacing only the months in ``df``."""
    slot = F.pmod(F.xxhash64(*RAW_COLUMNS), F.col("_slots"))
    slotted = df.join(F.broadcast(sizes), ["year", "month"]).withColumn("_slot", slot)
    (
        with_folder_labels(slotted.repartition("year", "month", "_slot").drop("_slots", "_slot"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(target)
    )


WHOLE_FILES = {
    # Each file is read by one task, since a second one would exceed what a task may read.
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    # Such a task writes a single month, for which its rows need no sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "1",
}


def _copy_files(spark: SparkSession, source: str, target: str) -> None:
    """Write the months at ``source`` to ``target``, file by file and without a shuffle."""
    before = {name: spark.conf.get(name) for name in WHOLE_FILES}
    try:
        for name, value in WHOLE_FILES.items():
            spark.conf.set(name, value)
        months = with_folder_labels(read_lake(spark, source)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        months.partitionBy("year", "month").parquet(target)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _point_table(spark: SparkSession, table: str, months: list, root: str) -> None:
    for r in months:
        folder = f"{root}/year={r.year}/month={r.month:02d}"
        spark.sql(f"ALTER TABLE {table} PARTITION (year={r.year}, month={r.month}) SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def compact_lake(
    spark: SparkSession,
    root: str,
    table: str,
    version: str,
    target_bytes: int = 256 * 1024 * 1024,
    months: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Rewrite every month of the lake at ``root`` into few files.

    Each month gets ``ceil(bytes / target)`` output slots; rows go to a slot by
    a hash of the whole row, and rows are shuffled on (year, month, slot), so
    each slot is one task writing one file.  The new files are first written as a
    complete copy beside the lake, which then goes over file by file.  ``table``, which is registered over the lake,
    reads that copy while the months in the lake itself are replaced, and then
    the lake again.  So its readers never see a month twice or empty, and loads,
    compaction and readers all work on the same folders.  ``months`` limits a run
    to some months, so a large lake can be compacted incrementally.
    """
    root = root.rstrip("/")
    sizes = month_bytes(spark, root)
    current = read_lake(spark, root)
    if months is not None:
        wanted = F.lit(False)
        for y, m in months:
            wanted = wanted | ((F.col("year") == y) & (F.col("month") == m))
        sizes, current = sizes.where(wanted), current.where(wanted)
    slots = F.greatest(F.ceil(F.col("bytes") / F.lit(target_bytes)), F.lit(1)).cast("int")
    # One row a month, fixed before the lake's files change.
    chosen = sizes.select("year", "month", slots.alias("_slots")).collect()
    if chosen:
        sizes = spark.createDataFrame(chosen, "year bigint, month bigint, _slots int")
        copy = f"{root}/_compacted/{version}"
        _write_slots(current, sizes, copy)
        _point_table(spark, table, chosen, copy)
        _copy_files(spark, copy, root)
        _point_table(spark, table, chosen, root)
    return spark.table(table).select(*RAW_COLUMNS)
