"""From delivered text lines to the typed log.

Lines are split on every comma with empty fields kept, and no quoting,
escaping or trimming: a quoted comma in a title shifts the later fields, as it
does for every consumer of these files.  Lines with fewer than 85 fields are
dropped (and can be quarantined); fields past the 85th are ignored; header
lines are kept as data.  Numbers are coerced with the JDK's rules, so no stored
value is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numbers import is_java_double, is_java_int, java_double, java_int
from adpulse.functions.times import event_time
from adpulse.schema import FIELD_COUNT, HEADER_LINE, LOG_FIELDS, NUMERIC_COLUMNS

LOG_SEPARATOR = ","
DICTIONARY_SEPARATOR = "\t"


def field_count(value: Column, sep: str = LOG_SEPARATOR) -> Column:
    """Number of fields of a line: one more than its separators (an empty line has 1).

    Counted from lengths, without building the array of fields.
    """
    return (F.length(value) - F.length(F.replace(value, F.lit(sep), F.lit(""))) + 1).cast("int")


def split_records(lines: DataFrame, sep: str = LOG_SEPARATOR, column: str = "value") -> DataFrame:
    """Add ``fields``: the line split on every ``sep``, trailing empty fields kept."""
    return lines.withColumn("fields", F.split(F.col(column), _literal_pattern(sep), -1))


def _literal_pattern(sep: str) -> str:
    # split() takes a regular expression; escape the separator so it is literal.
    return "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep


def drop_short_records(lines: DataFrame, n: int = FIELD_COUNT, sep: str = LOG_SEPARATOR,
                       column: str = "value") -> DataFrame:
    """Keep lines with at least ``n`` fields; longer lines stay."""
    return lines.where(field_count(F.col(column), sep) >= n)


def short_records(lines: DataFrame, n: int = FIELD_COUNT, sep: str = LOG_SEPARATOR,
                  column: str = "value") -> DataFrame:
    """Lines with fewer than ``n`` fields, with their field count in ``fields``."""
    return lines.withColumn("fields", field_count(F.col(column), sep)).where(F.col("fields") < n)


def coerce_int_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turn text columns into ints; text the JDK would reject becomes 0."""
    return df.withColumns({c: java_int(F.col(c)) for c in cols})


def coerce_double_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turn text columns into doubles; text the JDK would reject becomes 0.0."""
    return df.withColumns({c: java_double(F.col(c)) for c in cols})


def typed_fields(fields: Column) -> list[Column]:
    """The 85 typed log columns taken from an array of text fields."""
    out = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        raw = F.get(fields, i)
        if kind == "i":
            out.append(java_int(raw).alias(name))
        elif kind == "d":
            out.append(java_double(raw).alias(name))
        else:
            out.append(F.coalesce(raw, F.lit("")).alias(name))
    return out


def parse_log(lines: DataFrame, column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Delivered lines to the typed 85-column log, dropping lines that are too short.

    One scan, one filter and one projection, no shuffle.  A line is kept when
    something is left from its 84th comma on; testing the number of split
    fields instead would make Spark split every line twice.  ``keep`` names
    input columns (such as ``file_name``) to carry along after the log columns.
    """
    keep = list(keep or [])
    before_last = F.substring_index(F.col(column), LOG_SEPARATOR, FIELD_COUNT - 1)
    kept = lines.where(F.octet_length(before_last) < F.octet_length(F.col(column)))
    split = kept.select(*keep, F.split(F.col(column), LOG_SEPARATOR, -1).alias("_fields"))
    return split.select(*typed_fields(F.col("_fields")), *keep)


def coercion_report(lines: DataFrame, column: str = "value") -> DataFrame:
    """Per numeric column: how many kept fields are empty and how many do not parse.

    One aggregation over the kept lines computes all 74 counts, then the single
    result row is unpivoted to one row per column, in field order.
    """
    split = lines.select(F.split(F.col(column), LOG_SEPARATOR, -1).alias("f")).where(
        F.size("f") >= F.lit(FIELD_COUNT)
    )
    aggs = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        if kind not in ("i", "d"):
            continue
        raw = F.get(F.col("f"), i)
        ok = is_java_int(raw) if kind == "i" else is_java_double(raw)
        aggs.append(F.count_if(raw == F.lit("")).alias(f"e_{name}"))
        aggs.append(F.count_if((raw != F.lit("")) & ~ok).alias(f"b_{name}"))
    totals = split.agg(*aggs)
    stack = ", ".join(f"'{c}', `e_{c}`, `b_{c}`" for c in NUMERIC_COLUMNS)
    return totals.selectExpr(
        f"stack({len(NUMERIC_COLUMNS)}, {stack}) AS (column_name, empty, bad)"
    ).select("column_name", F.col("empty").cast("bigint"), F.col("bad").cast("bigint"))


def file_summary(lines: DataFrame, column: str = "value") -> DataFrame:
    """Per delivered file: lines, kept, too short, too long and header lines."""
    n = field_count(F.col(column))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(n >= FIELD_COUNT).alias("kept"),
        F.count_if(n < FIELD_COUNT).alias("short"),
        F.count_if(n > FIELD_COUNT).alias("long"),
        F.count_if(F.col(column) == F.lit(HEADER_LINE)).alias("headers"),
    )


def rejected_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """The lines ingest drops for having too few fields, with their field count."""
    return short_records(lines, FIELD_COUNT, LOG_SEPARATOR, column)


# Delivered files are named for the hour they cover: ..._yyyy-MM-dd_HH.log...
FILE_HOUR_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})\.log"


def file_hour(file_name: Column) -> Column:
    """Start of the hour a delivered file covers, from its name; null when the name has none."""
    day = F.regexp_extract(file_name, FILE_HOUR_PATTERN, 1)
    hour = F.regexp_extract(file_name, FILE_HOUR_PATTERN, 2)
    return F.when(day != F.lit(""), F.try_to_timestamp(F.concat(day, F.lit(" "), hour), F.lit("yyyy-MM-dd HH")))


def late_lines(lines: DataFrame, allowance_hours: float = 1.0) -> DataFrame:
    """Per delivered file: kept lines, lines with a readable time, and lines older than the file.

    A kept line is late when its request time lies more than
    ``allowance_hours`` before the start of the hour its file covers;
    ``max_late_hours`` is the largest such gap.
    """
    kept = drop_short_records(lines)
    f = F.split(F.col("value"), LOG_SEPARATOR, -1)
    times = kept.select(
        "file_name",
        event_time(F.get(f, 11)).alias("t"),
        file_hour(F.col("file_name")).alias("h"),
    )
    gap = (F.unix_timestamp("h") - F.unix_timestamp("t")) / F.lit(3600.0)
    late = F.col("t").isNotNull() & F.col("h").isNotNull() & (gap > F.lit(allowance_hours))
    return times.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count("t").alias("timed"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, gap)).alias("max_late_hours"),
    )
