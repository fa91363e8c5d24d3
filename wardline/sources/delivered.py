"""Parsing of delivered extract files (CSV, JSON or XML) into all-text staging rows.

A delivered file arrives whole: one row holding its name, format and body,
either from the ``extract_files`` table or read from storage with
``wholetext``.  Each file is parsed by one task with built-in functions
(``from_csv``, ``from_json``, ``from_xml``); scale comes from the number of
files, which Spark spreads over the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import blank_to_null
from wardline.schemas import EMPLOYEE_COLUMNS, TIMESHEET_COLUMNS

SUPPORTED_FORMATS = ("csv", "json", "xml")

# Feed name -> (staging columns, XML list element, XML record element).
FEEDS = {
    "employees": (EMPLOYEE_COLUMNS, "EmployeeList", "Employee"),
    "timesheets": (TIMESHEET_COLUMNS, "TimesheetList", "Timesheet"),
}

# A quoted CSV field, with "" as an escaped quote inside.  Possessive repeats keep
# long fields off the stack of the pattern matcher.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


class UnknownFormat(ValueError):
    """Raised for a delivered file whose format is not csv, json or xml."""


def check_formats(files: DataFrame) -> None:
    """Raise when any delivered file has a format other than csv, json or xml."""
    bad = (
        files.where(~F.lower(F.col("file_format")).isin(*SUPPORTED_FORMATS) | F.col("file_format").isNull())
        .select("filename", "file_format")
        .limit(5)
        .collect()
    )
    if bad:
        raise UnknownFormat(f"unknown file format: {[(r.filename, r.file_format) for r in bad]}")


def _csv_field_count(line):
    """Number of fields in a CSV line, commas inside quoted fields not counting."""
    return F.size(F.split(F.regexp_replace(line, QUOTED_FIELD, "q"), ",", -1))


def csv_lines(files: DataFrame, kept: list[str]) -> DataFrame:
    """Data lines of CSV bodies with their header, position and field counts, next to the ``kept`` columns.

    Line ends (\\r\\n or \\n) are not part of values; a final newline adds no line.
    """
    arr = files.where(F.lower("file_format") == "csv").select(
        *kept, F.split(F.regexp_replace("body", r"\r?\n$", ""), r"\r?\n", -1).alias("lines")
    )
    exploded = arr.select(
        *kept,
        F.col("lines")[0].alias("header"),
        F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))).alias("pos", "line"),
    )
    return exploded.select(
        *kept,
        (F.col("pos") + 2).alias("line_number"),
        "line",
        F.split("header", ",", -1).alias("header_names"),
        _csv_field_count(F.col("line")).alias("n_fields"),
        _csv_field_count(F.col("header")).alias("n_header"),
    )


def _stage_csv(files: DataFrame, columns, kept: list[str]) -> tuple[DataFrame, DataFrame]:
    lines = csv_lines(files, kept)
    good = lines.where(F.col("n_fields") == F.col("n_header"))
    width = good.agg(F.max("n_header")).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = good.select(
        *kept, "header_names",
        F.from_csv("line", schema, {"escape": '"', "mode": "PERMISSIVE"}).alias("r"),
    )
    values = F.array(*[F.col(f"r.c{i}") for i in range(width)])
    rows = parsed.select(
        *[F.get(values, F.array_position("header_names", F.lit(c)) - 1).alias(c) for c in columns],
        *kept,
    )
    quarantined = lines.where(F.col("n_fields") != F.col("n_header")).select(
        "filename", "line_number", "line", F.lit("wrong_field_count").alias("reason")
    )
    return rows, quarantined


def _unreadable(files: DataFrame) -> DataFrame:
    """Quarantine rows for whole files that do not parse."""
    return files.select(
        "filename", F.lit(None).cast("int").alias("line_number"), F.col("body").alias("line"), F.lit("unreadable_file").alias("reason"))


def _stage_json(files: DataFrame, columns, kept: list[str]) -> tuple[DataFrame, DataFrame]:
    parsed = files.where(F.lower("file_format") == "json").select(
        *kept, "body", F.from_json("body", "array<map<string,string>>").alias("records")
    )
    records = parsed.select(*kept, F.explode("records").alias("m"))
    return records.select(*[F.col("m")[c].alias(c) for c in columns], *kept), _unreadable(parsed.where("records is null"))


def _stage_xml(files: DataFrame, columns, kept: list[str], record_tag: str) -> tuple[DataFrame, DataFrame]:
    fields = ", ".join(f"{c}: string" for c in columns)
    schema = f"{record_tag} array<struct<{fields}>>, _corrupt_record string"
    parsed = files.where(F.lower("file_format") == "xml").select(
        *kept, "body", F.from_xml("body", schema, {"ignoreSurroundingSpaces": "false"}).alias("file")
    )
    is_bad = F.col("file").isNull() | F.col("file._corrupt_record").isNotNull()
    records = parsed.where(~is_bad).select(*kept, F.explode(F.col("file").getField(record_tag)).alias("r"))
    return records.select(*[F.col(f"r.{c}").alias(c) for c in columns], *kept), _unreadable(parsed.where(is_bad))


def stage_delivered_files(files: DataFrame, feed: str, check: bool = True) -> tuple[DataFrame, DataFrame]:
    """Parse one feed's delivered files into staging rows and a quarantine.

    ``files`` has filename, feed, file_format and body, and may have received_at.
    Returns (rows, quarantine): rows hold the feed's columns as text, with '' as
    NULL, plus filename and, if given, received_at; quarantine holds CSV lines whose field count differs
    from their header's, and the whole text of JSON and XML files that do not
    parse, such as truncated ones.  JSON and XML fields bind by name, CSV fields by
    the header's positions.
    """
    columns, _, record_tag = FEEDS[feed]
    mine = files.where(F.col("feed") == F.lit(feed))
    if check:
        check_formats(mine)
    kept = [c for c in ("filename", "received_at") if c in files.columns]
    staged = [_stage_csv(mine, columns, kept), _stage_json(mine, columns, kept), _stage_xml(mine, columns, kept, record_tag)]
    rows, quarantined = (reduce(DataFrame.unionByName, parts) for parts in zip(*staged))
    rows = rows.select(*[blank_to_null(F.col(c)).alias(c) for c in columns], *kept)
    return rows, quarantined


def read_delivered_files(spark: SparkSession, paths: list[str], feed: str) -> DataFrame:
    """Read delivered files from storage, one row per whole file.

    The format comes from the file extension; the name is the file's own,
    decoded from its path.
    """
    raw = spark.read.text(paths, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("path")
    )
    name = F.url_decode(F.regexp_replace(F.regexp_extract("path", r"([^/]+)$", 1), r"\+", "%2B"))
    return raw.select(
        name.alias("filename"),
        F.lit(feed).alias("feed"),
        F.lower(F.regexp_extract(name, r"\.([A-Za-z0-9]+)$", 1)).alias("file_format"),
        "body",
    )


def _file_name(path_col):
    """The delivered file name from a file path: last segment, URL-decoded, '+' kept."""
    last = F.regexp_extract(path_col, r"([^/]+)$", 1)
    return F.url_decode(F.regexp_replace(last, r"\+", "%2B"))


def read_feed(spark: SparkSession, paths: list[str], file_format: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """Read one feed's files of one format with Spark's own readers.

    CSV is read with its header and split across tasks like any text file;
    JSON arrays are read with ``multiLine``; XML with the feed's record tag.
    Fields bind by name.  Returns (rows, quarantine): rows hold the feed's
    columns as text plus filename, '' as NULL; CSV lines the parser marks as
    malformed (a wrong field count) go to the quarantine.  Any other format
    raises ``UnknownFormat``.
    """
    columns, _, record_tag = FEEDS[feed]
    fmt = (file_format or "").lower()
    if fmt not in SUPPORTED_FORMATS:
        raise UnknownFormat(f"unknown file format: {file_format!r}")
    text = ", ".join(f"`{c}` string" for c in columns)
    if fmt == "csv":
        raw = (
            spark.read.schema(f"{text}, _corrupt_record string")
            .options(header=True, enforceSchema=False, mode="PERMISSIVE", escape='"',
                     columnNameOfCorruptRecord="_corrupt_record")
            .csv(paths)
        )
    elif fmt == "json":
        raw = spark.read.schema(text).options(multiLine=True).json(paths)
    else:
        raw = spark.read.schema(text).options(rowTag=record_tag).format("xml").load(paths)
    named = raw.select("*", _file_name(F.col("_metadata.file_path")).alias("filename"))
    if fmt == "csv":
        # Both branches reference every column, so the parser always reads
        # whole lines: with only some columns selected a short line could pass
        # unnoticed, and the corrupt-record column may not be read alone.
        whole = F.concat_ws("\u0001", *[F.col(c) for c in columns])
        named = named.select("*", F.coalesce(F.col("_corrupt_record"), F.when(F.length(whole) < 0, whole)).alias("_bad"))
        bad = named.where(F.col("_bad").isNotNull())
        quarantined = bad.select("filename", F.lit(None).cast("long").alias("line_number"),
                                 F.col("_bad").alias("line"), F.lit("wrong_field_count").alias("reason"))
        named = named.where(F.col("_bad").isNull())
    else:
        quarantined = spark.createDataFrame([], "filename string, line_number long, line string, reason string")
    rows = named.select(*[blank_to_null(F.col(c)).alias(c) for c in columns], "filename")
    return rows, quarantined
