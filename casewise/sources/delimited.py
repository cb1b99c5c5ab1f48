"""Delimited-text sources and sinks.

Case files and climate normals are often delivered as comma- or
semicolon-separated text.  Text is read as strings first, missing-value
tokens become null, and only then are columns cast to the declared types;
that keeps one stray token from changing or breaking a column type.
Climate files published with month headers such as ``1.00``/``ANN``,
``1``/``ANN`` or ``1-M``/``ANNUAL-A`` are renamed to the wide station
layout (``m01``..``m12``, ``annual``; ``morning_mNN``, ``afternoon_mNN``).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as missing: empty cells and the usual not-available spellings.
NA_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "-NaN", "-nan")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   sep: str = ",", na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Read delimited text with a header; NA tokens become null, then columns
    are cast to ``schema`` (by name) when it is given.  A cell that does not
    parse as its declared type becomes null."""
    raw = (spark.read.option("header", True).option("sep", sep)
           .option("inferSchema", False).option("nullValue", None)
           .option("emptyValue", "").option("quote", '"').option("escape", '"')
           .option("multiLine", True).csv(path))
    cleaned = raw.select(*[
        F.when(~F.coalesce(F.trim(F.col(f"`{c}`")).isin(*na_tokens), F.lit(False)),
               F.col(f"`{c}`")).alias(c)
        for c in raw.columns])
    if schema is None:
        return cleaned
    return cleaned.select(*[
        (F.trim(F.col(f"`{f.name}`")).try_cast(f.dataType)
         if not isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")).alias(f.name)
        for f in schema.fields])


# Written for a null cell.  Text cells have their backslashes doubled, so none reads as this.
NULL_TOKEN = "\\N"
# Cells are kept as they are, outer white space included; quotes are doubled.
_EXACT = {"header": True, "nullValue": NULL_TOKEN, "quote": '"', "escape": '"',
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _on_one_line(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _as_it_was(text: Column) -> Column:
    """The inverse of ``_on_one_line``: doubled backslashes are set aside first."""
    parts = F.transform(F.split(text, r"\\\\", -1), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def _text_columns(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema])


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    r"""Write delimited text with a header, nulls as ``\N`` and empty strings as
    quoted empty fields.

    Line breaks and backslashes within text are written as ``\n``, ``\r`` and
    ``\\``.  So each row is one line, and large files can be read in parts."""
    (_text_columns(df, _on_one_line).write.mode("overwrite").options(**_EXACT)
     .option("sep", sep).option("emptyValue", '""').csv(path))


def read_written(spark: SparkSession, path: str, schema: T.StructType,
                 sep: str = ",") -> DataFrame:
    """Read back exactly what ``write_delimited`` wrote, with a declared schema."""
    return _text_columns(spark.read.schema(schema).options(**_EXACT).option("sep", sep).csv(path), _as_it_was)


_MONTH = re.compile(r"^(\d{1,2})(?:\.0+)?(?:-([MA]))?$")
_ANNUAL = re.compile(r"^(?:ANN|ANNUAL)(?:-([MA]))?$")


def station_column_name(header: str) -> str | None:
    """Wide station name for a published header: '1.00' or '1' -> 'm01',
    '1-M' -> 'morning_m01', '12-A' -> 'afternoon_m12', 'ANN' -> 'annual',
    'ANNUAL-M' -> 'morning_annual'; None for headers that are not months."""
    h = header.strip()
    prefix = {"M": "morning_", "A": "afternoon_", None: ""}
    m = _MONTH.match(h)
    if m and 1 <= int(m.group(1)) <= 12:
        return f"{prefix[m.group(2)]}m{int(m.group(1)):02d}"
    a = _ANNUAL.match(h)
    if a:
        return f"{prefix[a.group(1)]}annual"
    return None


def read_station_normals(spark: SparkSession, path: str, sep: str = ";",
                         keys: Sequence[str] = ("STATION", "STATE")) -> DataFrame:
    """A published climate-normal file as the wide station layout: key columns
    as text, month and annual columns renamed and cast to double."""
    raw = read_delimited(spark, path, sep=sep)
    cols = [F.col(f"`{k}`").alias(k) for k in keys if k in raw.columns]
    for c in raw.columns:
        name = station_column_name(c)
        if name is not None:
            cols.append(F.trim(F.col(f"`{c}`")).try_cast("double").alias(name))
    return raw.select(*cols)


# Read for a quoted empty cell, to keep it apart from a null one, which has no quotes.
# From the private range of letters, which no published text uses.
_QUOTED_EMPTY = "\ue000\ue001\ue000"
_PUBLISHED = {"header": True, "quote": '"', "escape": '"', "nullValue": "",
              "emptyValue": _QUOTED_EMPTY, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def import_published(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                     line_end: str = "\n") -> DataFrame:
    """A published delimited text with a header as a typed table, no value changed.

    Text keeps its outer white space, line breaks, quotes, and words such as ``NA``;
    an empty cell is null without quotes and empty text with them.  Columns get
    ``schema``'s names, order and types; month headers such as ``1-M`` find their
    column.  A missing column or a cell that does not parse as its type is an error.
    """
    # A line with an odd number of quotes opens or closes a cell of several lines.  Without
    # such cells each row is a line, so that many tasks can share a large file.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    several = not spark.read.option("lineSep", line_end).text(path).filter(quotes % 2 == 1).isEmpty()
    text = (spark.read.options(**_PUBLISHED).option("multiLine", several).option("sep", sep).option("lineSep", line_end)
            .csv(path))
    places = {name if name in schema.names else station_column_name(name): name for name in text.columns}
    missing = [name for name in schema.names if name not in places]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    cells = {name: F.col(f"`{places[name]}`") for name in schema.names}
    return text.select(*[F.when(cells[f.name] == _QUOTED_EMPTY, "").otherwise(cells[f.name]).cast(f.dataType).alias(f.name)
                         for f in schema])
