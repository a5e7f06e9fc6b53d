"""One typed table of all trips, to which trip files are added as they come in.

A file's rows are typed once and kept in a folder of their own, so loading never
rewrites what is there, and a file that comes again is skipped.  The same trip can
be in several files.  Which of its rows counts is decided when the table is read: the
first in file order.  So the files may come in any order.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail.functions import decimal_literal_value, is_blank, is_decimal_literal, without_outer_whitespace
from velotrail.operators.bikes import accepted_time

TRIP_TYPE = ("source_file string, row_no long, trip_id string, start_time timestamp, end_time timestamp, bikeid string, "
             "duration_seconds double, from_station_id string, from_station_name string, to_station_id string, "
             "to_station_name string, usertype string, gender string, birthyear int")
TRIP_COLUMNS = [column.split()[0] for column in TRIP_TYPE.split(", ")]


def _duration_seconds(text: Column) -> Column:
    plain = F.regexp_replace(text, ",", "")
    return F.when(is_decimal_literal(plain), decimal_literal_value(plain))


def typed_rows(rows: DataFrame) -> DataFrame:
    """Every CSV row with typed columns, and the ``reason`` why it is no trip, with its ``cells`` as they were; both null for a trip."""
    year = without_outer_whitespace(F.col("birthyear"))
    typed = {"start_time": accepted_time(F.col("start_time")), "end_time": accepted_time(F.col("end_time")),
             "duration_seconds": _duration_seconds(F.col("tripduration")),
             "birthyear": F.when(year.rlike(r"^[0-9]{4}\z"), year.cast("int"))}
    is_header = (F.col("start_time") == "start_time") & (F.col("end_time") == "end_time")
    reason = (F.when(is_header, "header").when(typed["start_time"].isNull(), "bad_start_time").when(typed["end_time"].isNull(), "bad_end_time"))
    return rows.select(*(typed.get(name, F.col(name)).alias(name) for name in TRIP_COLUMNS), reason.alias("reason"),
                       F.when(reason.isNotNull(), F.struct(*rows.columns)).alias("cells"))


def first_rows(trips: DataFrame) -> DataFrame:
    """One row per trip: of rows with the same trip_id the first in file order; a blank trip_id matches no other.

    The aggregate combines before the shuffle, so a trip that is repeated very often costs one row per task.
    """
    alone = is_blank(F.col("trip_id"))
    trip = (F.when(~alone, F.col("trip_id")).alias("trip"), F.when(alone, F.col("source_file")).alias("file"),
            F.when(alone, F.col("row_no")).alias("row"))
    return trips.groupBy(*trip).agg(F.min(F.struct(*TRIP_COLUMNS)).alias("first")).select("first.*")


def distinct_trips(rows: DataFrame) -> DataFrame:
    """The typed trips among CSV rows, each once."""
    return first_rows(typed_rows(rows).where("reason IS NULL").select(*TRIP_COLUMNS))


def _is_complete(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def add_trip_file(spark: SparkSession, rows: DataFrame, source_file: str, folder: str) -> bool:
    """Add one file's ``rows`` to the table in ``folder``; false if the file is there already.

    Rows that are no trips go to a side table, with the reason.  After a run that stopped
    early the file is loaded again; rows that are then there twice are read once.
    """
    part = f"file={hashlib.sha256(source_file.encode()).hexdigest()[:32]}"
    if _is_complete(spark, f"{folder}/trips/{part}"):
        return False
    typed = typed_rows(rows)
    typed.where("reason IS NOT NULL").select("cells.*", "reason").write.mode("append").parquet(f"{folder}/no_trips/{part}")
    typed.where("reason IS NULL").select(*TRIP_COLUMNS).write.mode("append").parquet(f"{folder}/trips/{part}")
    return True


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The table in ``folder``: one row per trip of all files added so far."""
    return first_rows(spark.read.schema(TRIP_TYPE).parquet(f"{folder}/trips"))


def read_rows_that_are_no_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The side table: rows as they were in their files, with the reason."""
    return spark.read.parquet(f"{folder}/no_trips").drop("file").distinct()
