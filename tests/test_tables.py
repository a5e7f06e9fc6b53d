"""The customers catalog statements on small made-up rows."""

from __future__ import annotations

import tempfile
import threading

from velotrail.operators import customers
from velotrail.sources import tables

# Made-up customers: a repeated row, a reused id, nulls, padding and case.
ROWS = [(1, "Ann", "Lee", "ann@example.com"), (1, "Ann", "Lee", "ann@example.com"),
        (1, "Bo", None, " BO@EXAMPLE.TEST "), (None, None, "", None), (2, "Żaneta", "Kim-Lee-Park", "z@example.org")]
DDL = "customer_id bigint, first_name string, last_name string, email string"


def _rows(spark):
    return spark.createDataFrame(ROWS, DDL)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_script_is_repeatable_and_keeps_rows(spark):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ns"
    first = _sorted(tables.run_customers_script(spark, _rows(spark), namespace="shop", location=location))
    again = _sorted(tables.run_customers_script(spark, _rows(spark), namespace="shop", location=location))
    assert first == again == sorted(ROWS, key=repr)
    with tables.using_namespace(spark, "shop"):
        bare = _sorted(tables.scan_table(spark, "customers"))
    assert bare == _sorted(tables.scan_table(spark, "shop.customers")) == first
    assert spark.catalog.currentDatabase() == "default"


def test_append_by_column_list_never_merges(spark):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ns"
    tables.create_namespace(spark, "shop2", location=location)
    tables.reload_customers(spark, _rows(spark), namespace="shop2", insert=False)
    # Columns in another order still land by name.
    shuffled = _rows(spark).select("email", "last_name", "customer_id", "first_name")
    tables.insert_customers(spark, "shop2.customers", shuffled)
    tables.insert_customers(spark, "shop2.customers", _rows(spark))
    assert _sorted(tables.scan_table(spark, "shop2.customers")) == sorted(ROWS + ROWS, key=repr)


def test_iceberg_catalog_settings():
    conf = tables.iceberg_rest_catalog_conf("lake", "http://catalog:8181/api/catalog", "warehouse",
                                            s3_endpoint="http://storage:9000")
    assert conf["spark.sql.catalog.lake"] == "org.apache.iceberg.spark.SparkCatalog"
    assert conf["spark.sql.catalog.lake.type"] == "rest"
    assert conf["spark.sql.catalog.lake.s3.path-style-access"] == "true"


def test_readers_see_all_old_or_all_new_rows_during_replacements(spark):
    tables.create_namespace(spark, "shop3", location=tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ns")
    tables.create_customers(spark, "shop3.customers")
    versions = [spark.range(100 * n).selectExpr("id AS customer_id", f"'{n}' AS first_name", "'a' AS last_name", "'b' AS email") for n in range(1, 7)]
    tables.replace_rows(spark, "shop3.customers", versions[0])
    seen, done = [], threading.Event()

    def read():
        other = spark.newSession()
        while not done.is_set():
            seen.append(tuple(other.sql("SELECT count(*), min(first_name), max(first_name) FROM shop3.customers").first()))

    reader = threading.Thread(target=read)
    reader.start()
    for rows in versions[1:]:
        tables.replace_rows(spark, "shop3.customers", rows)
    done.set()
    reader.join()
    assert seen and set(seen) <= {(100 * n, str(n), str(n)) for n in range(1, 7)}
    assert spark.table("shop3.customers").count() == 600


def test_cleaning_twice_changes_nothing_and_lists_shared_ids(spark):
    tables.create_namespace(spark, "shop4", location=tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ns")
    tables.reload_customers(spark, _rows(spark), namespace="shop4")
    # White space of several kinds, a no-break space that stays, and a long run inside.
    tables.insert_customers(spark, "shop4.customers", spark.createDataFrame(
        [(3, "\t\u2003Al\n", "\u00a0X ", " \n"), (3, "Al", "\u00a0X", None), (4, "a" + " " * 200_000 + "b ", None, None), (None, " ", "", "\r")], DDL))
    want = sorted([(1, "Ann", "Lee", "ann@example.com"), (1, "Bo", None, "bo@example.test"), (None, None, None, None),
                   (2, "Żaneta", "Kim-Lee-Park", "z@example.org"), (3, "Al", "\u00a0X", None), (4, "a" + " " * 200_000 + "b", None, None)], key=repr)
    for _ in range(2):
        customers.clean_customers_table(spark, "shop4.customers", "shop4.shared")
        assert _sorted(spark.table("shop4.customers")) == want
        assert _sorted(spark.table("shop4.shared")) == [r for r in want if r[0] == 1]
    tables.insert_customers(spark, "shop4.customers", _rows(spark))  # the table still takes rows
    assert spark.table("shop4.customers").count() == len(want) + len(ROWS)
