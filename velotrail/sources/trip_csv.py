"""Trip CSV files: every column read as text, rows numbered within each file.

The CSV dialect is standard: a header line, commas, double quotes with
doubled quotes inside, UTF-8.  Cells keep their text exactly -- no trimming,
no type inference.  A quoted empty cell (``""``) reads as the empty string;
an unquoted empty cell or a cell missing from a short line reads as null,
which is also how Spark's CSV writer writes the two.  A cell that holds a quote must be quoted.

Quoted cells may hold line breaks, and Spark's own reader then takes each file
in one task.  Here files are read as lines, in as many splits as they have.  A line
begins a record exactly when the number of quotes before it in its file is even: a
small table with the quotes in each split tells how each one starts.  The lines of
a record are put together, also across splits, and Spark parses the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The twelve columns of a trip CSV file, in file order.
CSV_COLUMNS = [
    "trip_id", "start_time", "end_time", "bikeid", "tripduration",
    "from_station_id", "from_station_name", "to_station_id", "to_station_name",
    "usertype", "gender", "birthyear",
]

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


# Spark reads both kinds of empty cell as null when the null marker is the
# empty string; a quoted empty cell is read as this marker instead and then
# turned back into "".
QUOTED_EMPTY = "\u0000"


def restore_empty_cells(df: DataFrame) -> DataFrame:
    """Turn the quoted-empty marker back into the empty string."""
    return df.select(*[
        F.when(F.col(c) == F.lit(QUOTED_EMPTY), F.lit("")).otherwise(F.col(c)).alias(c)
        if c in CSV_COLUMNS else F.col(c) for c in df.columns])


# What places a line: its file and split, and the name of the file.
LINE_PLACE = {"_path": "_metadata.file_path", "_split": "_metadata.file_block_start", "source_file": "_metadata.file_name"}


def placed_lines(lines: DataFrame) -> DataFrame:
    """The lines of text files (``value``) with the file and split that each comes from."""
    return lines.select("value", *(F.col(source).alias(name) for name, source in LINE_PLACE.items()))


def records_of_lines(lines: DataFrame) -> DataFrame:
    """(source_file, row_no, record): the CSV records that ``lines`` (see :func:`placed_lines`) make up, without headers.

    ``row_no`` counts a file's records from 1.  Empty lines between records are skipped.  All lines
    are shuffled once, by split, so no task gets more than a split of a file, however large it is.
    """
    split = ["_path", "_split"]
    value = F.regexp_replace("value", "\r$", "")
    lines = lines.select(*split, "source_file", "value", F.monotonically_increasing_id().alias("_line"),
                         (F.regexp_count("value", F.lit('"')) % 2).alias("_odd"), (value == "").alias("_blank"))
    in_file = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # One row per split.
    starts = lines.groupBy(*split).agg(F.sum("_odd").alias("_n")).select(*split, F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_before"))
    in_split = Window.partitionBy(*split).orderBy("_line")
    quotes = F.col("_before") + F.sum("_odd").over(in_split.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_odd")
    lines = lines.join(starts, split).withColumn("_inside", quotes % 2 == 1).where("_inside OR NOT _blank")
    # The record that each line belongs to, counted within the split; 0 if it began in an earlier one.
    lines = lines.withColumn("_record", F.sum((~F.col("_inside")).cast("long")).over(in_split.rowsBetween(Window.unboundedPreceding, 0)))
    counts = lines.groupBy(*split).agg(F.max("_record").alias("_n"))
    begun = F.last(F.when(F.col("_n") > 0, F.struct("_split", F.col("_n").alias("record"))), ignorenulls=True).over(in_file)
    counts = counts.select(*split, F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_first"), begun.alias("_begun"))
    whole = "NOT _inside AND _odd = 0"
    single = lines.where(whole).join(counts, split).select("source_file", (F.col("_first") + F.col("_record")).alias("_place"), value.alias("record"))
    # Records that began earlier are the last ones of the splits before, which is what _first counts.
    parts = lines.where(f"NOT ({whole})").join(counts, split).select(
        "_path", "source_file", (F.col("_first") + F.col("_record")).alias("_place"), F.struct("_split", "_line", "value").alias("_part"))
    text = F.array_join(F.transform(F.sort_array(F.collect_list("_part")), lambda part: part["value"]), "\n")
    joined = parts.groupBy("_path", "source_file", "_place").agg(F.regexp_replace(text, "\r$", "").alias("record")).drop("_path")
    return single.unionByName(joined).where("_place > 1").select("source_file", (F.col("_place") - 1).alias("row_no"), "record")


def parsed_rows(records: DataFrame) -> DataFrame:
    """The cells of CSV ``record`` texts as columns."""
    cells = F.from_csv("record", ", ".join(f"{c} STRING" for c in CSV_COLUMNS), {**CSV_OPTIONS, "header": "false", "emptyValue": QUOTED_EMPTY})
    return restore_empty_cells(records.withColumn("_cells", cells).select("source_file", "row_no", "_cells.*"))


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read trip CSV files (a file, folder or glob) as numbered text rows.

    Fails when the path does not exist.  Copies of the header line inside a
    file and repeated lines stay ordinary rows.
    """
    return parsed_rows(records_of_lines(placed_lines(spark.read.option("lineSep", "\n").text(path))))


def write_trip_csv(rows: DataFrame, path: str) -> None:
    """Write rows as CSV in the same dialect, one folder per ``source_file``.

    Each file's rows are written by one task in ``row_no`` order with a header.
    """
    (rows.repartition("source_file").sortWithinPartitions("source_file", "row_no")
     .select("source_file", *CSV_COLUMNS)
     .write.options(**CSV_OPTIONS).option("emptyValue", '""').option("maxRecordsPerFile", 0).partitionBy("source_file").csv(path))
