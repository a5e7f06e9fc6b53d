"""Tidy customers: no repeated rows, no stray white space, and a list of ids that several customers share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail.functions import without_outer_whitespace
from velotrail.sources import tables


def tidy_customers(customers: DataFrame) -> DataFrame:
    """Each customer once, with trimmed texts and a lower-case email; texts that are then empty are null.

    Case in names, inner spaces and accents stay.  Tidy rows come back unchanged.
    """
    texts = {name: without_outer_whitespace(F.col(name)) for name in ("first_name", "last_name", "email")}
    texts["email"] = F.lower(texts["email"])
    return customers.select("customer_id", *(F.nullif(text, F.lit("")).alias(name) for name, text in texts.items())).distinct()


def customers_sharing_an_id(customers: DataFrame) -> DataFrame:
    """The rows whose customer_id another row has too; null ids are never shared."""
    shared = customers.where("customer_id IS NOT NULL").groupBy("customer_id").count().where("count > 1")
    return customers.join(shared, "customer_id", "left_semi")


def clean_customers_table(spark: SparkSession, name: str, shared_ids: str) -> None:
    """Tidy the table ``name`` while others read it, and list customers that share an id in the table ``shared_ids``.

    Both tables change in one step each (see ``tables.replace_rows``).
    """
    tables.replace_rows(spark, name, tidy_customers(spark.table(name)))
    tables.create_customers(spark, shared_ids)
    tables.replace_rows(spark, shared_ids, customers_sharing_an_id(spark.table(name)))
