"""Nine-column returns files: scan, validate, type, and write.

A returns file holds a header line and one comma-separated line per
trading day::

    Date,High,Low,Open,Close,Volume,Adj Close,Symbol,Pct_Change

``Pct_Change`` is the percent change of ``Close`` from the previous line
(1.5 means 1.5%).  Files are not quoted, may repeat lines when copied,
and may end each line with a carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbands.functions.scalars import computed_once, strip_blank
from riskbands.operators.materialize import lookup_join, materialize

# Header line of a returns file, in file order.
RETURNS_HEADER = ["Date", "High", "Low", "Open", "Close", "Volume", "Adj Close", "Symbol", "Pct_Change"]

# Typed column names, in the same order as RETURNS_HEADER.
RETURNS_COLUMNS = ["date", "high", "low", "open", "close", "volume", "adj_close", "symbol", "pct_change"]

RETURNS_TYPES = {
    "date": "date",
    "high": "double",
    "low": "double",
    "open": "double",
    "close": "double",
    "volume": "bigint",
    "adj_close": "double",
    "symbol": "string",
    "pct_change": "double",
}

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Prices may also be written as NaN or infinity; percent changes may not.
_PRICE = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i)nan|(?i)[+-]?inf(inity)?)$"
_INTEGER = r"^[+-]?[0-9]+$"


def _typed(raw: Column, kind: str) -> Column:
    return raw if kind == "string" else F.when(raw != "", raw).try_cast(kind)


def _line_problem(raw: dict[str, Column], typed: dict[str, Column], n_fields: Column) -> Column:
    """What is wrong with a data line, given its fields as text and typed; null when nothing."""
    checks: list[tuple[Column, str]] = [
        (n_fields != len(RETURNS_COLUMNS), "expected 9 comma-separated fields"),
        (~raw["date"].rlike(_DATE) | typed["date"].isNull(), "date is not yyyy-MM-dd"),
    ]
    for name in ("high", "low", "open", "close", "adj_close"):
        checks.append(((raw[name] != "") & (~raw[name].rlike(_PRICE) | typed[name].isNull()),
                       f"{name} is not a number"))
    checks.append(((raw["volume"] != "") & (~raw["volume"].rlike(_INTEGER) | typed["volume"].isNull()),
                   "volume is not an integer"))
    checks.append((raw["symbol"] == "", "symbol is blank"))
    checks.append((~raw["pct_change"].rlike(_NUMBER) | typed["pct_change"].isNull()
                   | F.isnan(typed["pct_change"])
                   | (F.abs(typed["pct_change"]) == F.lit(float("inf"))),
                   "pct_change is blank, not a number or not finite"))
    problem: Column = F.lit(None).cast("string")
    for bad, message in reversed(checks):
        problem = F.when(bad, F.lit(message)).otherwise(problem)
    return problem


def is_header_line(line: Column | str) -> Column:
    """A line whose first field, trimmed, is ``Date``."""
    line = F.col(line) if isinstance(line, str) else line
    return strip_blank(F.split(line, ",", 2).getItem(0)) == "Date"


def parse_return_lines(
    lines: DataFrame, path: str = "path", line_no: str = "line_no", line: str = "line"
) -> DataFrame:
    """Typed rows of the data lines of returns files.

    ``lines`` holds one row per text line: ``path``, ``line_no`` and the
    ``line`` text.  Header lines are dropped; each other line must have
    nine fields, each trimmed of white space.  Blank price, volume or
    adj_close fields become null.  A data line with a wrong field count, a
    field that does not parse as its type, a blank date or symbol, or a
    blank, NaN or infinite pct_change fails the job with an error naming
    the path and line number.

    Every line is split, typed and checked once, also when a later step only
    counts rows or keeps other columns, and before any filter on its fields.
    """
    split = (lines.where(~is_header_line(line))
             .select(F.col(path).alias("path"), F.col(line_no).cast("bigint").alias("line_no"),
                     computed_once(F.split(F.col(line), ",", -1)).alias("_fields")))
    raw = {name: strip_blank(F.get("_fields", F.lit(i))) for i, name in enumerate(RETURNS_COLUMNS)}
    read = split.select("path", "line_no", computed_once(F.struct(
        F.size("_fields").alias("n"), F.struct(*[text.alias(name) for name, text in raw.items()]).alias("raw"),
        F.struct(*[_typed(raw[name], kind).alias(name) for name, kind in RETURNS_TYPES.items()]).alias("typed"))).alias("_line"))
    problem = _line_problem({name: F.col(f"_line.raw.{name}") for name in RETURNS_COLUMNS},
                            {name: F.col(f"_line.typed.{name}") for name in RETURNS_COLUMNS}, F.col("_line.n"))
    found = read.select("path", "line_no", computed_once(F.struct(problem.alias("problem"), F.col("_line.typed").alias("typed"))).alias("_found"))
    error = F.raise_error(F.concat(
        F.lit("malformed returns line "), F.col("path"), F.lit(":"),
        F.col("line_no").cast("string"), F.lit(": "), F.col("_found.problem")))
    sound = F.when(F.col("_found.problem").isNull(), F.lit(True)).otherwise(error.cast("boolean"))
    return found.where(sound).select("path", "line_no", *[F.col(f"_found.typed.{name}").alias(name) for name in RETURNS_COLUMNS])


def classify_return_lines(lines: DataFrame) -> DataFrame:
    """Every data line of returns files of unknown quality, with its fault if it has one.

    ``fault`` is null for a well-formed line, ``fields`` for one without
    exactly nine fields, and otherwise the name of its leftmost bad field.
    Unlike ``parse_return_lines``, which takes files of a known writer, this
    accepts no price that isn't a finite number and no sign in a volume.
    A line with a fault has nulls in the nine typed columns.

    Columns: path, line_no, line, fault, and the typed columns.
    """
    parts = F.split("line", ",", -1)
    split = (lines.where(~is_header_line("line"))
             .select("path", "line_no", "line", F.size(parts).alias("_n"),
                     *[strip_blank(F.get(parts, i)).alias(f"_raw_{name}") for i, name in enumerate(RETURNS_COLUMNS)]))
    forms = {"date": _DATE, "symbol": ".", "volume": "^[0-9]+$"}
    fault: Column = F.lit(None).cast("string")
    typed = {}
    for name, kind in reversed(RETURNS_TYPES.items()):
        raw = F.col(f"_raw_{name}")
        typed[name] = F.when(raw != "", raw).try_cast(kind)
        bad = ~raw.rlike(forms.get(name, _NUMBER)) | typed[name].isNull()
        if kind == "double":
            bad = bad | (F.abs(typed[name]) == F.lit(float("inf")))
        if name not in ("date", "symbol", "pct_change"):
            bad = (raw != "") & bad
        fault = F.when(bad, F.lit(name)).otherwise(fault)
    fault = F.when(F.col("_n") != len(RETURNS_COLUMNS), F.lit("fields")).otherwise(fault)
    return (split.withColumn("fault", fault)
            .select("path", "line_no", "line", "fault",
                    *[F.when(F.col("fault").isNull(), typed[name]).alias(name) for name in RETURNS_COLUMNS]))


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan text files by path or glob into ``(path, line_no, line)``.

    Line numbers start at 1 within each file and are exact even when a
    large file is split across tasks: each split's rows are numbered
    within the split, and each split is offset by the line counts of the
    earlier splits of its file.  Only the small per-split table is
    windowed; the lines themselves are never gathered per file.
    """
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("row_id"),
                   F.col("value").alias("line")))
    per_file = Window.partitionBy("path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = (raw.groupBy("path", "block_start")
              .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("lines"))
              .withColumn("offset", F.coalesce(F.sum("lines").over(per_file), F.lit(0)))
              .drop("lines"))
    return (lookup_join(raw, materialize(splits), ["path", "block_start"], salts=1)
            .select("path",
                    (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
                    "line"))


def read_returns_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan returns files by path or glob into typed, validated rows."""
    return parse_return_lines(read_text_lines(spark, path))


def write_returns_csv(returns: DataFrame, out_dir: str) -> None:
    """Write one nine-column CSV output per symbol into a new folder.

    Each symbol gets its own ``symbol_key=<SYMBOL>`` folder; the Symbol
    column stays inside the files, every file starts with the header line
    and dates ascend within and across the files of a symbol (part files
    in name order).  Rows are range-partitioned on (symbol, date), so a
    symbol with a very long history is split across tasks rather than
    written by one; its folder then holds several files, each with a header.
    Fails if ``out_dir`` exists.
    """
    renamed = returns.select(
        *[F.col(c).alias(h) for c, h in zip(RETURNS_COLUMNS, RETURNS_HEADER)],
        F.col("symbol").alias("symbol_key"))
    (renamed.repartitionByRange("symbol_key", "Date")
     .sortWithinPartitions("symbol_key", "Date")  # the order that the partitioned write asks for, kept with the dates
     .write.mode("errorifexists")
     .partitionBy("symbol_key")
     .option("header", True)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(out_dir))
