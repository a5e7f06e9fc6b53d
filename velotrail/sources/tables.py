"""The customers catalog table: create, load and read by name.

The statements are plain Spark SQL against a catalog: the session catalog
with Parquet tables by default, or any configured catalog (an Iceberg REST
catalog, say) with its table format.  Tables are managed, so dropping one
removes its data and a reload never doubles the rows.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email"]
CUSTOMER_DDL = "customer_id BIGINT, first_name STRING, last_name STRING, email STRING"


def qualified(namespace: str, table: str, catalog: str | None = None) -> str:
    return ".".join(p for p in (catalog, namespace, table) if p)


def create_namespace(spark: SparkSession, namespace: str = "db", catalog: str | None = None,
                     location: str | None = None) -> None:
    """``CREATE NAMESPACE IF NOT EXISTS``; an existing namespace is kept as is."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {qualified(namespace, '', catalog).rstrip('.')}{loc}")


@contextmanager
def using_namespace(spark: SparkSession, namespace: str = "db", catalog: str | None = None):
    """``USE`` a namespace for the block, then restore the previous one."""
    prev_catalog, prev_db = spark.catalog.currentCatalog(), spark.catalog.currentDatabase()
    if catalog:
        spark.catalog.setCurrentCatalog(catalog)
    spark.sql(f"USE {namespace}")
    try:
        yield
    finally:
        spark.catalog.setCurrentCatalog(prev_catalog)
        spark.catalog.setCurrentDatabase(prev_db)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_customers(spark: SparkSession, name: str, table_format: str = "parquet") -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the typed customer columns.

    A Parquet table's rows go to a folder of their own from the start.  Its default folder
    stays empty, so the table can be dropped and created again after ``replace_rows``.
    """
    if table_format == "parquet" and not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({CUSTOMER_DDL}) USING {table_format}")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_new_folder(spark, name)}'")
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({CUSTOMER_DDL}) USING {table_format}")


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds the table's rows now."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def _new_folder(spark: SparkSession, name: str) -> str:
    """A path for rows of the table, beside its present folder."""
    beside = table_location(spark, name).rstrip("/").rsplit("/", 1)[0]
    return f"{beside}/{name.split('.')[-1]}-{uuid.uuid4().hex[:12]}"


def insert_customers(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """``INSERT INTO name (columns) SELECT ...``: append by column list."""
    view = f"customer_rows_{uuid.uuid4().hex[:12]}"
    rows.select(*CUSTOMER_COLUMNS).createOrReplaceTempView(view)
    try:
        cols = ", ".join(CUSTOMER_COLUMNS)
        spark.sql(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """``SELECT * FROM name``."""
    return spark.table(name)


def reload_customers(spark: SparkSession, rows: DataFrame, namespace: str = "db", table: str = "customers",
                     catalog: str | None = None, table_format: str = "parquet",
                     insert: bool = True) -> None:
    """Drop, create and (unless ``insert`` is false) load the table.

    Dropping first makes the load repeatable: however often it runs, the
    table holds one copy of the rows.
    """
    name = qualified(namespace, table, catalog)
    drop_table(spark, name)
    create_customers(spark, name, table_format)
    if insert:
        insert_customers(spark, name, rows)


def replace_rows(spark: SparkSession, name: str, rows: DataFrame) -> str:
    """Put ``rows`` in place of all rows of a Parquet table of the session catalog; returns the folder of the old ones.

    The new rows are written to a folder of their own beside the old one, and then
    one change in the catalog points the table to it.  So a reader gets all old rows or
    all new ones, ``rows`` may come from the table itself, and a run that stops
    early leaves the table as it was.  Readers that have begun still need the old folder;
    delete it when they are done.  Only one writer may change the table at a time.
    """
    old, new = table_location(spark, name), _new_folder(spark, name)
    typed = [rows[f.name].cast(f.dataType).alias(f.name) for f in spark.table(name).schema]
    rows.select(*typed).write.parquet(new)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new}'")
    return old


def run_customers_script(spark: SparkSession, rows: DataFrame, namespace: str = "db",
                         table: str = "customers", catalog: str | None = None,
                         table_format: str = "parquet", location: str | None = None) -> DataFrame:
    """The whole script: create the namespace, use it, recreate and load the
    table, then select everything from it by its bare name."""
    create_namespace(spark, namespace, catalog, location)
    with using_namespace(spark, namespace, catalog):
        drop_table(spark, table)
        create_customers(spark, table, table_format)
        insert_customers(spark, table, rows)
        result = scan_table(spark, table)
        result.schema  # resolve while the namespace is current
    return result


def iceberg_rest_catalog_conf(name: str, uri: str, warehouse: str, s3_endpoint: str | None = None,
                              credential: str | None = None) -> dict[str, str]:
    """Session settings for an Iceberg REST catalog on S3-compatible storage.

    Needs the Iceberg Spark runtime and AWS bundle on the classpath.
    """
    conf = {
        f"spark.sql.catalog.{name}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{name}.type": "rest",
        f"spark.sql.catalog.{name}.uri": uri,
        f"spark.sql.catalog.{name}.warehouse": warehouse,
        f"spark.sql.catalog.{name}.io-impl": "org.apache.iceberg.aws.s3.S3FileIO",
    }
    if s3_endpoint:
        conf[f"spark.sql.catalog.{name}.s3.endpoint"] = s3_endpoint
        conf[f"spark.sql.catalog.{name}.s3.path-style-access"] = "true"
    if credential:
        conf[f"spark.sql.catalog.{name}.credential"] = credential
    return conf
