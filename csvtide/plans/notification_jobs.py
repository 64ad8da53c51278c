"""Jobs over the notification stream, run as batch over the whole table.

Each job reads ``notifications`` (and the other tables it names) from
``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvtide.operators import events as ev_ops
from csvtide.operators import reports, routing
from csvtide.sources import tables
from csvtide.session import new_work_dir


def events_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat event fields of every delivery, with why it cannot be loaded."""
    return ev_ops.decoded_events(tables.notifications(spark, tables_dir))


def events_filter_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted CSV uploads and rejects, the rejects kept with their reason."""
    return ev_ops.filter_csv(ev_ops.decode(tables.notifications(spark, tables_dir)))


def events_path_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory, file and head-path parts of each admitted upload."""
    return ev_ops.path_parts(ev_ops.decode(tables.notifications(spark, tables_dir)))


def events_decode_all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every notification, not only the first."""
    return ev_ops.all_records(tables.notifications(spark, tables_dir))


def events_full_decode_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object keys decoded fully from URL encoding, checked against ``Key``."""
    return ev_ops.full_decode_keys(tables.notifications(spark, tables_dir))


def _admitted_routes(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    decoded = ev_ops.admitted(ev_ops.decode(tables.notifications(spark, tables_dir)))
    return routing.with_targets(decoded, **kwargs)


def route_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset, target table and location of each admitted upload (per-dataset layout)."""
    return _admitted_routes(spark, tables_dir).select(
        "delivery_id", "dataset", "table_name", "target_table", "target_path", "namespace_path"
    )


def route_targets_shared_layout(spark: SparkSession, tables_dir: str, append_id: bool = False) -> DataFrame:
    """Targets in the shared ``working`` area, optionally suffixed with the load id."""
    return _admitted_routes(spark, tables_dir, layout="shared", append_id=append_id).select(
        "delivery_id", "dataset", "target_table", "target_path", "namespace_path"
    )


def route_folder_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets whose version comes from the folders between dataset and file."""
    decoded = ev_ops.admitted(ev_ops.decode(tables.notifications(spark, tables_dir)))
    return routing.with_folder_version_targets(decoded).select("delivery_id", "version", "target_table", "target_path")


def route_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay-stable load id and private staging names of each admitted load."""
    return routing.with_staging(_admitted_routes(spark, tables_dir)).select(
        "delivery_id", "load_id", "staging_table", "staging_path"
    )


def route_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission of each delivery after the path and identifier checks."""
    return routing.routed_and_validated(tables.notifications(spark, tables_dir)).select(
        "delivery_id", "target_table", "admitted", "reject_reason"
    )


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected deliveries per top folder and reason."""
    checked = routing.routed_and_validated(tables.notifications(spark, tables_dir)).filter(~F.col("admitted"))
    folder = F.when(F.col("src_file_path").contains("/"), F.substring_index("src_file_path", "/", 1))
    return checked.groupBy(folder.alias("folder"), F.col("reject_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("src_file_path").alias("distinct_keys")
    )


def table_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target tables that several different uploads route to."""
    ok = routing.routed_and_validated(tables.notifications(spark, tables_dir)).filter(F.col("admitted"))
    return (
        ok.groupBy(F.lower("target_table").alias("target_table"))
        .agg(
            F.count_distinct("bucket", "src_file_path", "etag").alias("n_sources"),
            F.count_distinct("bucket", "src_file_path").alias("n_keys"),
            F.min("delivery_id").alias("first_delivery"),
        )
        .filter(F.col("n_sources") > 1)
    )


def notifications_schema_check(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Deliveries that deviate from the notification schema, written to a quarantine table.

    The failing messages, bodies included, are written as Parquet to
    ``quarantine_dir`` (a fresh folder under the checkpoint root by
    default); the returned frame reads that quarantine back.
    """
    target = quarantine_dir or new_work_dir(spark, "quarantine")
    ev_ops.schema_problems(tables.notifications(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("delivery_id", "problem")


def upload_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads and bytes per dataset and hour of event time, copies counted once."""
    return reports.upload_counts_hourly(reports.admitted_uploads(tables.notifications(spark, tables_dir), True))


def uploads_by_principal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload activity per uploader, copies counted once."""
    return reports.uploads_by_principal(reports.admitted_uploads(tables.notifications(spark, tables_dir), True))


def dataset_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily uploads, objects, contents and bytes per dataset."""
    return reports.dataset_daily_volume(reports.admitted_uploads(tables.notifications(spark, tables_dir), True))


def upload_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each uploader's activity sessions, split by 30 minutes of silence."""
    return reports.upload_sessions(reports.admitted_uploads(tables.notifications(spark, tables_dir), True))


def arrival_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker arrival lag per dataset and event day."""
    return reports.arrival_lag_stats(reports.arrival_lags(tables.notifications(spark, tables_dir)))


def arrival_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lag percentiles per dataset."""
    return reports.arrival_lag_quantiles(reports.arrival_lags(tables.notifications(spark, tables_dir)))


def distinct_etags_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct eTags per dataset and day."""
    return reports.distinct_etags_approx(reports.admitted_uploads(tables.notifications(spark, tables_dir), False))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that arrive more than an hour behind the event-time frontier."""
    return reports.late_arrivals(tables.notifications(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: deliveries, flagged redeliveries and extra copies."""
    return reports.redelivery_report(tables.notifications(spark, tables_dir))


def hot_keys_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten routing keys with the most deliveries."""
    return reports.hot_keys_topk(tables.notifications(spark, tables_dir))


def delete_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletions announced on the stream, per object."""
    return reports.delete_events_report(tables.notifications(spark, tables_dir))


def notifications_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message body, batch form."""
    return reports.notifications_dedup(tables.notifications(spark, tables_dir))


# Reference SQL (DuckDB, tables as views) for the queries above that SQL can state.

HOT_KEYS_TOPK_SQL = """
WITH c AS (SELECT routing_key, count(*) AS deliveries FROM notifications GROUP BY routing_key),
     t AS (SELECT count(*) AS total FROM notifications),
     r AS (SELECT CAST(row_number() OVER (ORDER BY deliveries DESC, routing_key ASC) AS INTEGER) AS rank,
                  routing_key, deliveries, deliveries / total AS share
           FROM c, t)
SELECT rank, routing_key, deliveries, share FROM r WHERE rank <= 10
"""

REDELIVERY_REPORT_SQL = """
WITH n AS (SELECT delivery_id, CAST(received_at AS DATE) AS day, redelivered,
                  min(delivery_id) OVER (PARTITION BY body) AS first_id
           FROM notifications)
SELECT day, count(*) AS deliveries,
       count(*) FILTER (WHERE redelivered) AS flagged,
       count(*) FILTER (WHERE delivery_id > first_id) AS extra_copies
FROM n GROUP BY day
"""

# Reference statements in DuckDB's dialect over the same tables, each stating
# what its job returns.  They share one decoding of the first record.
DECODED_CTES = r"""
v AS (SELECT delivery_id, received_at, body, CASE WHEN json_valid(body) THEN body END AS jb FROM notifications),
f AS (SELECT delivery_id, received_at, body, coalesce(json_type(jb) = 'OBJECT', false) AS ok,
             CASE WHEN json_type(jb, '$.Records') = 'ARRAY' THEN json_array_length(jb, '$.Records') END AS n,
             json_extract_string(jb, '$.Records[0].userIdentity.principalId') AS "user",
             json_extract_string(jb, '$.Records[0].s3.bucket.name') AS bucket,
             json_extract_string(jb, '$.Records[0].s3.object.eTag') AS etag,
             replace(json_extract_string(jb, '$.Records[0].s3.object.key'), '%2F', '/') AS src_file_path,
             json_extract_string(jb, '$.Key') AS full_file_path,
             TRY_CAST(json_extract_string(jb, '$.Records[0].eventTime') AS TIMESTAMP) AS event_time,
             TRY_CAST(json_extract(jb, '$.Records[0].s3.object.size') AS BIGINT) AS size
      FROM v),
d AS (SELECT *, CASE WHEN NOT ok THEN 'bad_json'
                     WHEN n IS NULL OR n = 0 THEN 'no_records'
                     WHEN "user" IS NULL OR bucket IS NULL OR etag IS NULL OR src_file_path IS NULL
                          OR full_file_path IS NULL THEN 'missing_field'
                     WHEN NOT suffix(src_file_path, '.csv') THEN 'not_csv' END AS reject_reason
      FROM f),
a AS (SELECT *, replace(src_file_path, '.csv', '') AS file_name,
             split_part(src_file_path, '/', 1) AS dir_name,
             CASE WHEN strpos(full_file_path, '/') = 0 THEN '' ELSE regexp_replace(full_file_path, '/[^/]*$', '') END
               AS head_path,
             split_part(regexp_extract(full_file_path, '[^/]*$'), '.', 1) AS filename
      FROM d WHERE reject_reason IS NULL),
r AS (SELECT *, CASE WHEN dir_name = '' THEN 'none' ELSE lower(dir_name) END AS dataset, filename AS table_name,
             (CASE WHEN dir_name = '' THEN 'none' ELSE lower(dir_name) END) || '.' || filename || '_20' AS target_table,
             (CASE WHEN dir_name = '' THEN 'none' ELSE lower(dir_name) END) || '/20/' || filename AS target_path
      FROM a),
once AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY body ORDER BY delivery_id) = 1),
val AS (SELECT d.delivery_id, d.src_file_path, r.target_table,
               coalesce(d.reject_reason,
                 CASE WHEN NOT regexp_full_match(CASE WHEN strpos(d.src_file_path, '/') = 0 THEN ''
                                                      ELSE regexp_replace(d.src_file_path, '/[^/]*$', '') END,
                                                 '[A-Za-z0-9_-]+(/[A-Za-z0-9_-]+)*') THEN 'bad_source_path'
                      WHEN NOT regexp_full_match(r.target_path, '[A-Za-z0-9_-]+(/[A-Za-z0-9_-]+)*') THEN 'bad_target_path'
                      WHEN NOT regexp_full_match(r.target_table,
                                                 '[A-Za-z]([A-Za-z0-9_]*[A-Za-z0-9])?(\.[A-Za-z]([A-Za-z0-9_]*[A-Za-z0-9])?)*')
                        THEN 'bad_identifier' END) AS reject_reason
        FROM d LEFT JOIN r ON d.delivery_id = r.delivery_id)
"""

EVENTS_DECODE_SQL = "WITH" + DECODED_CTES + """
SELECT delivery_id, "user", bucket, etag, src_file_path, full_file_path, reject_reason FROM d
"""

EVENTS_FILTER_CSV_SQL = "WITH" + DECODED_CTES + """
SELECT delivery_id, reject_reason IS NULL AS admitted, reject_reason AS reason FROM d
"""

EVENTS_PATH_PARTS_SQL = "WITH" + DECODED_CTES + """
SELECT delivery_id, file_name, dir_name, head_path, filename FROM a
"""

ROUTE_TARGETS_SQL = "WITH" + DECODED_CTES + """
SELECT delivery_id, dataset, table_name, target_table, target_path, dataset AS namespace_path FROM r
"""

ROUTE_VALIDATE_SQL = "WITH" + DECODED_CTES + """
SELECT delivery_id, target_table, reject_reason IS NULL AS admitted, reject_reason FROM val
"""

REJECTION_SUMMARY_SQL = "WITH" + DECODED_CTES + """
SELECT CASE WHEN strpos(src_file_path, '/') > 0 THEN split_part(src_file_path, '/', 1) END AS folder,
       reject_reason AS reason, count(*) AS deliveries, count(DISTINCT src_file_path) AS distinct_keys
FROM val WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

TABLE_COLLISIONS_SQL = "WITH" + DECODED_CTES + """
SELECT lower(r.target_table) AS target_table, count(DISTINCT (r.bucket, r.src_file_path, r.etag)) AS n_sources,
       count(DISTINCT (r.bucket, r.src_file_path)) AS n_keys, min(r.delivery_id) AS first_delivery
FROM r JOIN val USING (delivery_id) WHERE val.reject_reason IS NULL
GROUP BY 1 HAVING count(DISTINCT (r.bucket, r.src_file_path, r.etag)) > 1
"""

UPLOADS_BY_PRINCIPAL_SQL = "WITH" + DECODED_CTES + """
SELECT "user", count(*) AS uploads, sum(size) AS bytes, count(DISTINCT (bucket, src_file_path)) AS distinct_keys,
       min(event_time) AS first_upload, max(event_time) AS last_upload
FROM once GROUP BY "user"
"""

DATASET_DAILY_VOLUME_SQL = "WITH" + DECODED_CTES + """
SELECT dataset, CAST(event_time AS DATE) AS day, count(*) AS uploads,
       count(DISTINCT (bucket, src_file_path)) AS objects, count(DISTINCT etag) AS etags, sum(size) AS bytes
FROM once GROUP BY ALL
"""

UPLOAD_COUNTS_HOURLY_SQL = "WITH" + DECODED_CTES + """
SELECT dataset, date_trunc('hour', event_time) AS window_start, count(*) AS uploads, sum(size) AS bytes
FROM once WHERE event_time IS NOT NULL GROUP BY ALL
"""

UPLOAD_SESSIONS_SQL = "WITH" + DECODED_CTES + """,
g AS (SELECT "user", event_time, src_file_path,
             CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
      FROM once WHERE event_time IS NOT NULL WINDOW w AS (PARTITION BY "user" ORDER BY event_time)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY "user" ORDER BY event_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT "user", min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS uploads,
       count(DISTINCT src_file_path) AS keys
FROM s GROUP BY "user", session_no
"""

ARRIVAL_LAG_STATS_SQL = "WITH" + DECODED_CTES + """,
l AS (SELECT dataset, event_time, epoch_us(received_at) - epoch_us(event_time) AS us FROM r
      WHERE received_at IS NOT NULL AND event_time IS NOT NULL),
m AS (SELECT dataset, event_time, (us - us % 1000) // 1000 AS lag_ms FROM l)
SELECT dataset, CAST(event_time AS DATE) AS event_date, count(*) AS deliveries,
       count(*) FILTER (WHERE lag_ms > 3600000) AS late, max(lag_ms) AS max_lag_ms, avg(lag_ms) AS avg_lag_ms
FROM m GROUP BY ALL
"""

DELETE_EVENTS_REPORT_SQL = "WITH" + DECODED_CTES + """
SELECT bucket, src_file_path AS object_key, count(*) AS deletes, max(event_time) AS last_delete
FROM f WHERE json_valid(body)
  AND starts_with(json_extract_string(body, '$.Records[0].eventName'), 's3:ObjectRemoved:')
GROUP BY ALL
"""



def register_growth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New eTags the register gains per day of uploads, with its running size."""
    return reports.register_growth_daily(tables.notifications(spark, tables_dir), tables.register(spark, tables_dir))


def uploader_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected deliveries per uploader and reason, with their share of the uploader's deliveries."""
    return reports.uploader_rejections(tables.notifications(spark, tables_dir))

ROUTE_TARGETS_SHARED_LAYOUT_SQL = "WITH" + DECODED_CTES + """
SELECT delivery_id, dataset, target_table, 'working/' || target_path AS target_path, 'working' AS namespace_path
FROM r
"""

ROUTE_FOLDER_VERSION_SQL = "WITH" + DECODED_CTES + r""",
fv AS (SELECT delivery_id, dataset, filename,
              array_to_string(string_split(src_file_path, '/')[2:-2], '_') AS version FROM r)
SELECT delivery_id, version,
       CASE WHEN version = '' THEN dataset || '.' || filename ELSE dataset || '.' || filename || '_' || version END
         AS target_table,
       CASE WHEN version = '' THEN dataset || '/' || filename ELSE dataset || '/' || version || '/' || filename END
         AS target_path
FROM fv
"""

ROUTE_STAGING_SQL = "WITH" + DECODED_CTES + r""",
s AS (SELECT delivery_id, dataset, sha1(concat_ws(chr(0), bucket, src_file_path, etag)) AS load_id,
             regexp_replace(regexp_extract(src_file_path, '[^/]*$'), '\.[^.]*$', '') AS stem FROM r)
SELECT delivery_id, load_id, dataset || '_' || load_id AS staging_table,
       'loading/ingest/' || dataset || '/' || load_id || '/' || stem || '.parquet' AS staging_path
FROM s
"""

LATE_ARRIVALS_SQL = "WITH" + DECODED_CTES + """,
t AS (SELECT f.delivery_id, f.event_time, n.routing_key,
             max(f.event_time) OVER (ORDER BY f.delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS frontier
      FROM f JOIN notifications n USING (delivery_id) WHERE f.ok AND f.event_time IS NOT NULL),
b AS (SELECT *, epoch_us(frontier) - epoch_us(event_time) AS us FROM t)
SELECT delivery_id, event_time, routing_key, (us - us % 1000) // 1000 AS behind_ms FROM b
WHERE (us - us % 1000) // 1000 > 3600000
"""

EVENTS_DECODE_ALL_RECORDS_SQL = """
WITH v AS (SELECT delivery_id, body FROM notifications
           WHERE json_valid(body) AND json_type(body, '$.Records') = 'ARRAY'),
e AS (SELECT delivery_id, body, unnest(range(CAST(json_array_length(body, '$.Records') AS BIGINT))) AS i FROM v),
x AS (SELECT delivery_id, CAST(i AS INTEGER) AS record_no, json_extract(body, '$.Records[' || i || ']') AS rec FROM e),
y AS (SELECT delivery_id, record_no,
             json_extract_string(rec, '$.userIdentity.principalId') AS "user",
             json_extract_string(rec, '$.s3.bucket.name') AS bucket,
             json_extract_string(rec, '$.s3.object.eTag') AS etag,
             replace(json_extract_string(rec, '$.s3.object.key'), '%2F', '/') AS src_file_path
      FROM x)
SELECT delivery_id, record_no, "user", bucket, etag, src_file_path, bucket || '/' || src_file_path AS full_file_path,
       CASE WHEN "user" IS NULL OR bucket IS NULL OR etag IS NULL OR src_file_path IS NULL THEN 'missing_field'
            WHEN NOT suffix(src_file_path, '.csv') THEN 'not_csv' END AS reject_reason
FROM y
"""

NOTIFICATIONS_SCHEMA_CHECK_SQL = r"""
WITH v AS (SELECT delivery_id,
                  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS jb FROM notifications),
p AS (SELECT delivery_id, jb,
             json_type(jb, '$.Records') AS records_type,
             CASE WHEN json_type(jb, '$.Records') = 'ARRAY' THEN json_array_length(jb, '$.Records') END AS n,
             json_extract_string(jb, '$.Event') AS event,
             json_extract_string(jb, '$.Records[0].eventTime') AS event_time,
             json_extract_string(jb, '$.Records[0].s3.object.size') AS size,
             json_extract_string(jb, '$.Records[0].s3.object.eTag') AS etag,
             json_extract_string(jb, '$.Records[0].s3.bucket.name') || '/'
               || replace(json_extract_string(jb, '$.Records[0].s3.object.key'), '%2F', '/') AS rebuilt,
             json_extract_string(jb, '$.Key') AS k
      FROM v),
c AS (SELECT delivery_id,
             CASE WHEN jb IS NULL THEN 'bad_json'
                  WHEN records_type IS DISTINCT FROM 'ARRAY' AND event IS NOT NULL THEN 'test_event'
                  WHEN n IS NULL OR n = 0 THEN 'no_records'
                  WHEN NOT coalesce(regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z'), false)
                    THEN 'bad_event_time'
                  WHEN NOT coalesce(regexp_full_match(size, '[0-9]+'), false) THEN 'bad_size'
                  WHEN etag IS NULL OR etag = '' THEN 'no_etag'
                  WHEN NOT coalesce(k = rebuilt, false) THEN 'key_mismatch' END AS problem
      FROM p)
SELECT delivery_id, problem FROM c WHERE problem IS NOT NULL
"""
