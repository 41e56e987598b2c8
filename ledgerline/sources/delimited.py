"""Tab-separated table dumps (the text format of database bulk loads).

One line per row, no header and no quoting; NULL is ``\\N``; booleans are ``t``/``f``;
dates ``yyyy-MM-dd``; decimals in plain notation; inside text a backslash, tab, carriage
return and line feed are written ``\\\\``, ``\\t``, ``\\r`` and ``\\n``.  Both directions
are column expressions (split, replace, cast), so a dump loads in parallel like any text file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

NULL_TOKEN = "\\N"
_ESCAPES = [("\t", "\\t"), ("\r", "\\r"), ("\n", "\\n")]


def _escape(c: Column) -> Column:
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in _ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def _unescape(c: Column) -> Column:
    """Undo the text escapes: split on escaped backslashes, decode each piece, join with '\\'."""
    def piece(p):
        for raw, esc in _ESCAPES:
            p = F.replace(p, F.lit(esc), F.lit(raw))
        return p
    return F.array_join(F.transform(F.split(c, r"\\\\", -1), piece), "\\")


def _field_text(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("t")).when(~c, F.lit("f"))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.StringType):
        text = _escape(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def dump_lines(df: DataFrame) -> DataFrame:
    """One ``value`` text line per row."""
    return df.select(F.concat_ws("\t", *[_field_text(f.name, f.dataType) for f in df.schema.fields]).alias("value"))


def write_delimited(df: DataFrame, path: str) -> None:
    dump_lines(df).write.mode("errorifexists").option("lineSep", "\n").text(path)


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Dump lines (a ``value`` column) -> typed rows plus a ``_ok`` flag (right number of fields)."""
    parts = lines.select(F.split(F.col("value"), "\t", -1).alias("_f"))
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        value = F.when(raw != F.lit(NULL_TOKEN), raw)
        if isinstance(f.dataType, T.StringType):
            typed = _unescape(value)
        elif isinstance(f.dataType, T.BooleanType):
            typed = F.when(value == "t", F.lit(True)).when(value == "f", F.lit(False))
        else:
            typed = value.cast(f.dataType)
        cols.append(typed.alias(f.name))
    return parts.select(*cols, (F.size("_f") == len(schema.fields)).alias("_ok"))


def read_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parsed dump lines with a ``loaded`` flag (false for lines with the wrong field count)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return parse_lines(lines, schema).withColumnRenamed("_ok", "loaded")


def load_delimited(spark: SparkSession, path: str, schema: T.StructType):
    """Load a dump folder; returns ``(rows, malformed)`` -- malformed lines have the wrong field count."""
    parsed = read_dump(spark, path, schema)
    return parsed.filter("loaded").drop("loaded"), parsed.filter(~F.col("loaded")).drop("loaded")


def read_evolved(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files written under older layouts with the current ``schema``.

    Columns missing from older files read as NULL, so one scan covers every layout.
    """
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
