"""Ingestion jobs over the object store and the notification stream.

Every job publishes into its own catalog folder and namespace prefix, under
the session's checkpoint root, so repeated runs in one session never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvtide.functions import names as nm
from csvtide.operators import csvfiles as cf
from csvtide.operators import publish as pub
from csvtide.operators import reconcile
from csvtide.operators.staging import write_copies
from csvtide.plans import ingest
from csvtide.session import new_work_dir, run_tag
from csvtide.sources import tables
from csvtide.streaming.ingest import IngestStream
from csvtide.streaming.sources import notification_stream

STAGING_ROW_GROUP = 100_000


def fresh_catalog(spark: SparkSession, purpose: str) -> tuple[pub.Catalog, str]:
    work = new_work_dir(spark, purpose)
    return pub.Catalog(root=f"{work}/catalog", prefix=f"r{run_tag()}_"), work


def run_ingest_stream(spark: SparkSession, tables_dir: str, folder_version: bool = False) -> IngestStream:
    """Run the ingestion stream over all notifications, then once more on the same
    checkpoint to show that a restart adds nothing."""
    catalog, work = fresh_catalog(spark, "stream-ingest")
    objects = tables.store_objects(spark, tables_dir)
    stream = IngestStream(spark, catalog, objects, work, folder_version=folder_version)
    stream.run(notification_stream(spark, tables_dir))
    stream.run(notification_stream(spark, tables_dir))
    return stream


def stream_ingest_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every delivery after streaming all notifications into published tables."""
    return run_ingest_stream(spark, tables_dir).outcomes()


def stream_ingest_folder_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the ingestion stream, with each table's version taken from its upload folder."""
    return run_ingest_stream(spark, tables_dir, folder_version=True).outcomes()


def recover_missed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all notifications, then load the stored objects that none of them named; one row per such version."""
    catalog, work = fresh_catalog(spark, "recover")
    objects, inbox = tables.store_objects(spark, tables_dir), f"{work}/inbox"
    tables.notifications(spark, tables_dir).write.parquet(inbox)
    stream = IngestStream(spark, catalog, objects, f"{work}/stream", folder_version=True)
    stream.run(notification_stream(spark, inbox, glob="*.parquet"))
    return replay_missed(spark, stream, objects, inbox)


def replay_missed(spark: SparkSession, stream: IngestStream, objects: DataFrame, inbox: str) -> DataFrame:
    """Send a notification to ``inbox`` for every stored CSV version that the stream's log lacks, and load them.

    The messages follow upload order and have delivery numbers above all
    earlier ones.  Their outcomes join the log, so a second call finds nothing.
    """
    log, key = stream.outcomes(), ["bucket", "object_key", "etag"]
    seen = log.select(*[F.col(c).alias(f"_{c}") for c in key]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    missed = cf.csv_objects(objects, exact_case=True).select("version_id", "last_modified", *key).dropDuplicates(["version_id"]).join(
        seen, same, "left_anti")
    last = log.agg(F.max("delivery_id")).first()[0] or 0
    message = reconcile.notification_message(F.col("bucket"), F.col("object_key"), F.col("etag"), F.col("last_modified"))
    path = f"{new_work_dir(spark, 'replays')}/sent"
    reconcile.as_deliveries(missed.withColumn("message", message), last).write.parquet(path)
    sent = spark.read.parquet(path)
    sent.select(*tables.NOTIFICATION_SCHEMA.names).write.mode("append").parquet(inbox)
    stream.run(notification_stream(spark, inbox, glob="*.parquet"))
    target = F.when(F.col("status") != ingest.STATUS_REJECTED, F.col("target_table"))
    return sent.select("version_id", "delivery_id", *key).join(
        stream.outcomes().select("delivery_id", target.alias("target_table"), "status", "row_count"), "delivery_id").drop("delivery_id")


def table_published_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notice per table the ingestion stream published, written after its commit."""
    return run_ingest_stream(spark, tables_dir).notices()


def load_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, tables and rows per dataset and outcome of the ingestion stream."""
    outcomes = run_ingest_stream(spark, tables_dir).outcomes()
    dataset = F.when(F.col("target_table").isNotNull(), F.substring_index("target_table", ".", 1))
    return outcomes.groupBy(dataset.alias("dataset"), "status").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.lower("target_table")).alias("tables"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows"),
    )


def backfill_ingest_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of loading every stored CSV version in upload order."""
    catalog, work = fresh_catalog(spark, "backfill")
    outcomes = ingest.backfill(spark, catalog, tables.store_objects(spark, tables_dir), work_dir=work)
    return outcomes.select(
        "version_id", "bucket", "object_key", "etag", "target_table", "status",
        F.when(F.col("status") == ingest.STATUS_PUBLISHED, F.col("row_count")).cast("bigint").alias("row_count"),
    )


def published_schema_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema of every table a backfill publishes, written as an export table."""
    work = new_work_dir(spark, "schema-export")
    objects = tables.store_objects(spark, tables_dir)
    requests, sources = ingest.version_requests(spark, objects, work)
    planned = ingest.plan_outcomes(requests, ["last_modified", "version_id"], skip_any_repeat=True)
    export = ingest.published_columns(planned, sources)
    export.write.mode("errorifexists").parquet(f"{work}/export")
    return spark.read.parquet(f"{work}/export")


def replace_table_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target table refreshed to its most recent loadable upload."""
    catalog, work = fresh_catalog(spark, "replace")
    return ingest.replace_latest(spark, catalog, tables.store_objects(spark, tables_dir), work_dir=work)


def csv_to_parquet_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every stored CSV version as typed Snappy Parquet with 100,000-row groups.

    Each version is parsed, typed and written by one task, in one job for all
    of them.  Files with a header but no records get an empty table.
    """
    work = new_work_dir(spark, "staging")
    objects = cf.csv_objects(tables.store_objects(spark, tables_dir))
    typed = cf.with_column_types(cf.parse_objects(objects), only_readable=False)
    root = f"{work}/staged"
    kind = F.when(F.col("malformed_reason").isNull(), F.lit("")).otherwise(F.lit("failed/"))
    folder = F.concat(kind, F.lit(f"{pub.LOAD_COLUMN}="), F.coalesce(F.url_encode("version_id"), F.lit("")))
    files = typed.select("version_id", folder.alias("folder"), "malformed_reason", "rows", "columns")
    write_copies(files, pub.uri(spark, root), STAGING_ROW_GROUP).write.mode("errorifexists").parquet(f"{work}/log")
    return spark.read.parquet(f"{work}/log").select(
        "version_id",
        F.when(F.col("version_id").isNotNull(), F.concat(F.lit(f"{root}/"), "folder")).alias("staging_path"),
        F.when(F.col("row_count").isNotNull(), F.lit("staged")).otherwise(F.lit("failed")).alias("status"),
        "row_count",
    )


def current_files(spark: SparkSession, tables_dir: str, exact_case: bool = False) -> DataFrame:
    """Current version of every stored CSV key with its header names and readability.

    Files are parsed where they are read; only these small per-file columns
    reach the aggregate that picks each key's current version.
    """
    parsed = cf.with_column_names(cf.parse_objects(cf.csv_objects(tables.store_objects(spark, tables_dir),
                                                                  exact_case=exact_case)))
    small = parsed.select(
        "bucket", "object_key", "version_id", "last_modified", "column_names",
        F.col("malformed_reason").isNull().alias("readable"),
    )
    return small.groupBy("bucket", "object_key").agg(
        F.max_by(F.struct("version_id", "last_modified", "column_names", "readable"),
                 F.struct("last_modified", "version_id")).alias("c")
    ).select("bucket", "object_key", "c.*")


def latest_readable_key(spark: SparkSession, tables_dir: str) -> str:
    """Key of the most recently uploaded object whose current version is readable."""
    row = current_files(spark, tables_dir).filter("readable").orderBy(
        F.col("last_modified").desc(), F.col("version_id").desc()).select("object_key").first()
    return row["object_key"]


def ingest_on_demand(spark: SparkSession, tables_dir: str, object_key: str | None = None,
                     dataset: str | None = None, run_id: str | None = None) -> DataFrame:
    """Load the latest version of one object into a new snapshot table ``ingest.{dataset}_{run}``.

    Without an ``object_key`` the most recently uploaded readable CSV object
    is taken; without a ``run_id`` the id is derived from the version loaded.
    """
    objects = tables.store_objects(spark, tables_dir)
    if object_key is None:
        object_key = latest_readable_key(spark, tables_dir)
    source = objects.filter(F.col("object_key") == object_key).orderBy(
        F.col("last_modified").desc(), F.col("version_id").desc()).limit(1).select("version_id")
    version_id = source.first()["version_id"]
    folder = object_key.rsplit("/", 1)[0] if "/" in object_key else ""
    dataset = dataset or nm.normalize_name_py(folder) or "none"
    run_id = run_id or version_id[:12]
    target_table = f"ingest.{dataset}_{run_id}"
    target_path = f"working/ingest/{dataset}/{run_id}"
    catalog, work = fresh_catalog(spark, "on-demand")
    sources = ingest.parse_sources(spark, objects, source.select(F.col("version_id").alias("source_version_id")),
                                   f"{work}/sources")
    info = sources.select("malformed_reason", "columns").first()
    if info["malformed_reason"] is not None:
        raise ValueError(f"object {object_key!r} is malformed: {info['malformed_reason']}")
    columns = [(c["final_name"], c["data_type"]) for c in info["columns"]]
    rows = ingest.source_rows(objects, source.select(F.col("version_id").alias("source_version_id"))).select("fields")
    pub.create_table(spark, catalog, pub.typed_frame(rows, columns), target_table, target_path, version_id)
    published = spark.table(catalog.identifier(target_table))
    counts = published.select(*[F.count(F.col(f"`{name}`")).alias(f"c{i}") for i, (name, _) in enumerate(columns)]).first()
    out = [(target_table, i + 1, name, t, int(counts[f"c{i}"])) for i, (name, t) in enumerate(columns)]
    return spark.createDataFrame(out, "target_table string, position int, column_name string, data_type string, non_null bigint")


def consistent_folder(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """The (bucket, folder) with the most current readable CSV files that all share one header."""
    files = current_files(spark, tables_dir, exact_case=True)
    folder = F.regexp_extract("object_key", r"(?s)^(.*)/[^/]*\z", 1)
    per_folder = files.groupBy("bucket", folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.transform("column_names", F.lower)).alias("headers"),
        F.bool_and("readable").alias("all_readable"),
    )
    row = per_folder.filter((F.col("headers") == 1) & F.col("all_readable")).orderBy(
        F.col("n").desc(), "bucket", "folder").first()
    return row["bucket"], row["folder"]


def folder_refresh(spark: SparkSession, tables_dir: str, bucket: str | None = None, folder: str | None = None) -> DataFrame:
    """Rebuild one table from every current CSV file of a folder.

    All files must share one normalised header, else nothing is published
    and no rows are returned.  Types are inferred over all files together;
    the table is named after the folder's top segment, normalised, and is
    replaced only after the new rows are written.  Without a folder, the
    largest consistent one is refreshed.
    """
    if bucket is None or folder is None:
        bucket, folder = consistent_folder(spark, tables_dir)
    objects = cf.csv_objects(tables.store_objects(spark, tables_dir), exact_case=True)
    key_folder = F.regexp_extract("object_key", r"(?s)^(.*)/[^/]*\z", 1)
    in_folder = objects.filter((F.col("bucket") == bucket) & (key_folder == folder))
    latest = in_folder.groupBy("object_key").agg(
        F.max_by("version_id", F.struct("last_modified", "version_id")).alias("version_id"))
    files = in_folder.join(latest, ["object_key", "version_id"], "left_semi")
    catalog, work = fresh_catalog(spark, "folder-refresh")
    parsed = cf.with_column_types(cf.parse_objects(files), only_readable=False)
    parsed.write.mode("errorifexists").parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    headers = parsed.select(F.transform("column_names", F.lower).alias("h"), "malformed_reason").distinct().collect()
    empty = spark.createDataFrame([], "target_table string, position int, column_name string, data_type string, non_null bigint")
    if len(headers) != 1 or headers[0]["malformed_reason"] is not None:
        return empty
    per_file = parsed.select("version_id", F.explode("columns").alias("c")).select("version_id", "c.*")
    combined = cf.combine_flags(per_file.withColumn("_folder", F.lit(folder)), ["_folder"]).orderBy("position").collect()
    columns = [(r["final_name"], r["data_type"]) for r in combined]
    name = nm.normalize_name_py(folder.split("/", 1)[0]) or "none"
    target_table = f"working.{name}"
    rows = parsed.select(F.explode("rows").alias("fields"))
    refresh_id = run_tag()
    pub.replace_table(spark, catalog, pub.typed_frame(rows, columns), target_table, f"working/{name}", refresh_id)
    out = [(target_table, r["position"], r["final_name"], r["data_type"], int(r["n"])) for r in combined]
    return spark.createDataFrame(out, "target_table string, position int, column_name string, data_type string, non_null bigint")
