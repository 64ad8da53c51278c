"""Publish typed tables into the session catalog.

Targets are named ``{dataset}.{table}``; each dataset is a namespace whose
location is a folder under the catalog root, and each load's files have a
folder of their own below the table's path.  Publishing creates a table once and fails if it already
exists; replacing writes the new rows to a fresh folder, registers them as a
version of their own and makes the table a view of it in one statement, so
readers always find the table and never see it half-written.  Every table records
the load that produced it as a table property, which lets a replayed load
recognise its own finished work.

Many small tables each need their own write; independent writes are
submitted from a small thread pool so that they share the cluster.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvtide.functions import csvtext as ct
from csvtide.functions import typerules as tr

LOAD_ID_PROPERTY = "csvtide.load_id"
VERSION_PROPERTY, PREVIOUS_PROPERTY = "csvtide.version", "csvtide.previous_version"
# Partition column of written loads; no column name made from a header starts with "_".
LOAD_COLUMN = "_load"
PUBLISH_THREADS = 8


@dataclass
class Catalog:
    """Where tables are published.

    root    folder that holds dataset folders (buckets become folders)
    prefix  prepended to every namespace, to keep separate runs apart
    fmt     table format understood by the session catalog
    """

    root: str
    prefix: str = ""
    fmt: str = "parquet"
    created: set = field(default_factory=set)

    def namespace(self, target_table: str) -> str:
        return self.prefix + target_table.split(".", 1)[0].lower()

    def identifier(self, target_table: str) -> str:
        namespace, table = target_table.split(".", 1)
        return f"`{self.prefix + namespace.lower()}`.`{table.lower()}`"

    def location(self, target_path: str) -> str:
        return f"{self.root.rstrip('/')}/{target_path}"

    def new_location(self, target_path: str, load_id: str) -> str:
        """A folder for one attempt of one load, below the table's path."""
        return f"{self.location(target_path)}/{load_id}-{uuid.uuid4().hex[:8]}"

    def ensure_namespace(self, spark: SparkSession, namespace: str, location: str) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")

    def exists(self, spark: SparkSession, target_table: str) -> bool:
        namespace, table = target_table.split(".", 1)
        return spark.catalog.tableExists(f"`{self.prefix + namespace.lower()}`.`{table.lower()}`")

    def properties(self, spark: SparkSession, target_table: str) -> dict[str, str]:
        return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {self.identifier(target_table)}").collect()}

    def load_id_of(self, spark: SparkSession, target_table: str) -> str | None:
        return self.properties(spark, target_table).get(LOAD_ID_PROPERTY)


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def qualified(spark: SparkSession, path: str) -> str:
    """The full form of a path, in which two names of one folder are equal."""
    p, fs = hadoop_path(spark, path)
    return fs.makeQualified(p).toString()


def uri(spark: SparkSession, path: str) -> str:
    """The full form of a path with special characters escaped, as other file system libraries take it."""
    p, fs = hadoop_path(spark, path)
    return fs.makeQualified(p).toUri().toString()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created during the same run (staging, replaced data)."""
    p, fs = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def typed_columns(columns: list[tuple[str, str]]) -> list:
    """Typed column expressions over a ``fields`` array of raw CSV tokens, by (name, type)."""
    return [tr.typed_value(t, ct.unquote(F.get(F.col("fields"), i))).alias(name) for i, (name, t) in enumerate(columns)]


def typed_frame(staged_rows: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Typed table from staged text rows (``fields`` array) and (name, type) pairs."""
    return staged_rows.select(*typed_columns(columns))


def create_table(spark: SparkSession, catalog: Catalog, df: DataFrame, target_table: str, target_path: str,
                 load_id: str) -> None:
    """Create ``target_table`` at its location from ``df``; fails if the table exists
    or its folder is not empty."""
    namespace = catalog.namespace(target_table)
    catalog.ensure_namespace(spark, namespace, catalog.location(target_path.split("/", 1)[0]))
    view = f"_csvtide_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"CREATE TABLE {catalog.identifier(target_table)} USING {catalog.fmt} "
            f"LOCATION '{catalog.location(target_path)}' "
            f"TBLPROPERTIES ('{LOAD_ID_PROPERTY}' = '{load_id}') AS SELECT * FROM `{view}`"
        )
    finally:
        spark.catalog.dropTempView(view)


def table_location(spark: SparkSession, ident: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").filter("col_name = 'Location'").first()["data_type"]


def switch_table(spark: SparkSession, catalog: Catalog, target_table: str, target_path: str, location: str,
                 columns: list[tuple[str, str]], load_id: str) -> None:
    """Make ``target_table`` show the finished files at ``location``, with the given (name, type) columns.

    The files become a table of their own, and the target a view of it, which
    is switched in one statement also when columns change.  The version before
    stays until the next switch, for readers that have begun with it; then its
    files are removed if this catalog wrote them during the same run, and left to
    their owner otherwise.  A target that was published as a plain table is
    dropped first, so only its first replacement leaves a moment without it.
    """
    namespace, name = target_table.split(".", 1)
    version = f"{namespace}._{name}_{uuid.uuid4().hex[:8]}"
    register_table(spark, catalog, version, target_path, location, columns, load_id)
    catalog.created.add(qualified(spark, location))
    known = catalog.properties(spark, target_table) if catalog.exists(spark, target_table) else {VERSION_PROPERTY: ""}
    if VERSION_PROPERTY not in known:  # the table's files stay: its location was given explicitly
        spark.sql(f"DROP TABLE {catalog.identifier(target_table)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {catalog.identifier(target_table)} TBLPROPERTIES ('{LOAD_ID_PROPERTY}' = '{load_id}', "
        f"'{VERSION_PROPERTY}' = '{version}', '{PREVIOUS_PROPERTY}' = '{known.get(VERSION_PROPERTY, '')}') AS SELECT * FROM {catalog.identifier(version)}")
    outdated = known.get(PREVIOUS_PROPERTY)
    if outdated:
        folder = table_location(spark, catalog.identifier(outdated))
        spark.sql(f"DROP TABLE {catalog.identifier(outdated)}")
        if qualified(spark, folder) in catalog.created:
            remove_own_folder(spark, folder)


def replace_table(spark: SparkSession, catalog: Catalog, df: DataFrame, target_table: str, target_path: str,
                  load_id: str) -> None:
    """Create or replace ``target_table`` with the rows of ``df``.

    The rows are written to a folder of their own first, so readers see the
    old rows until the switch.
    """
    if catalog.exists(spark, target_table) and catalog.load_id_of(spark, target_table) == load_id:
        return
    location = catalog.new_location(target_path, load_id)
    df.write.format(catalog.fmt).mode("errorifexists").save(location)
    columns = [(f.name, f.dataType.simpleString()) for f in df.schema]
    switch_table(spark, catalog, target_table, target_path, location, columns, load_id)


def rename_into_place(spark: SparkSession, source: str, destination: str) -> None:
    """Move a finished folder to its final location, creating parent folders;
    without a source folder (no rows were written) an empty folder is made."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    src, fs = hadoop_path(spark, source)
    dst = jvm_path(destination)
    fs.mkdirs(dst.getParent())
    if fs.exists(src):
        if not fs.rename(src, dst):
            raise OSError(f"could not move {source} to {destination}")
    else:
        fs.mkdirs(dst)


def register_table(spark: SparkSession, catalog: Catalog, target_table: str, target_path: str, location: str,
                   columns: list[tuple[str, str]], load_id: str) -> None:
    """Create the catalog entry of a table whose files already sit at ``location``."""
    namespace = catalog.namespace(target_table)
    catalog.ensure_namespace(spark, namespace, catalog.location(target_path.split("/", 1)[0]))
    ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
    spark.sql(
        f"CREATE TABLE {catalog.identifier(target_table)} ({ddl}) USING {catalog.fmt} "
        f"LOCATION '{location}' TBLPROPERTIES ('{LOAD_ID_PROPERTY}' = '{load_id}')"
    )


def publish_many(spark: SparkSession, catalog: Catalog, staged: DataFrame, manifest: list[dict],
                 incoming: str, replace: bool = False) -> dict[str, str | None]:
    """Publish many tables from staged text rows with few Spark jobs.

    ``staged`` holds ``load_id``, ``fields`` and ``schema_id`` (a partition
    column); each manifest entry names a ``load_id``, ``schema_id``,
    ``target_table``, ``target_path`` and its ``columns`` as (name, type)
    pairs.  Tables of equal schema are typed and written by one job,
    partitioned by load, under ``incoming``; each finished folder is then
    moved below its table's path and registered, which costs no Spark job.
    Every attempt has folders of its own, so one that was stopped half-way
    never mixes with the next.  With ``replace`` an existing table is
    switched to the new rows.  A load that fails does not stop the others:
    returns an error text, or None, per load id.
    """
    def taken(entry: dict):
        def run():
            if replace or not catalog.exists(spark, entry["target_table"]):
                return False
            return "same" if catalog.load_id_of(spark, entry["target_table"]) == entry["load_id"] else "other"
        return run

    errors: dict[str, str | None] = {}
    groups: dict[str, list[dict]] = {}
    for entry, found in zip(manifest, run_parallel([taken(e) for e in manifest])):
        if found:
            errors[entry["load_id"]] = None if found == "same" else "target_exists"
        else:
            groups.setdefault(entry["schema_id"], []).append(entry)

    def write(schema_id: str, columns: list[tuple[str, str]]):
        def run():
            try:
                rows = staged.filter(F.col("schema_id") == schema_id)
                rows.select(F.col("load_id").alias(LOAD_COLUMN), *typed_columns(columns)).write.partitionBy(
                    LOAD_COLUMN).mode("errorifexists").format(catalog.fmt).save(f"{incoming}/{schema_id}")
            except Exception as exc:
                return f"publish_failed:{exc}"
        return run

    def place(e: dict):
        def run():
            try:
                location = catalog.new_location(e["target_path"], e["load_id"])
                rename_into_place(spark, f"{incoming}/{e['schema_id']}/{LOAD_COLUMN}={e['load_id']}", location)
                publish = switch_table if replace else register_table
                publish(spark, catalog, e["target_table"], e["target_path"], location, e["columns"], e["load_id"])
            except Exception as exc:
                return f"publish_failed:{exc}"
        return run

    written = run_parallel([write(schema_id, entries[0]["columns"]) for schema_id, entries in groups.items()])
    ready = []
    for entries, error in zip(groups.values(), written):
        if error:
            errors |= {e["load_id"]: error for e in entries}
        else:
            ready += entries
    errors |= {e["load_id"]: error for e, error in zip(ready, run_parallel([place(e) for e in ready]))}
    remove_own_folder(spark, incoming)
    return errors


def run_parallel(tasks, threads: int = PUBLISH_THREADS) -> list:
    """Run independent Spark writes concurrently; results keep the task order."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(lambda task: task(), tasks))
