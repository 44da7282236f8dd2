"""The fourteen-column text layout of stored profiles, both ways.

A stored profile has one line per field: FieldName, DataType, Min, Max,
Mean, StdDev, Median, Mode, NumValues, NumNulls, NumUnique, AutoCorr, FFT and
Distrib. Statistics that do not apply are 'NA', an undefined
autocorrelation or period is empty, an infinite period is 'inf', and the
distribution is dictionary text like ``{0: 0.99, -9: 0.01}`` or
``{'0': 0.98, '_': 0.02}``, with ``nan`` for the NULL category and ``{}``
when there is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import NUMERIC_PATTERN

PROFILE_TEXT_COLUMNS = ("field_name", "data_type", "min", "max", "mean", "std_dev", "median", "mode",
                        "num_values", "num_nulls", "num_unique", "auto_corr", "fft", "distrib")
# Header of a stored profile file: an unnamed index column, then the fourteen columns.
PROFILE_HEADER = ",FieldName,DataType,Min,Max,Mean,StdDev,Median,Mode,NumValues,NumNulls,NumUnique,AutoCorr,FFT,Distrib"

DISTRIB_TYPE = "array<struct<value:double,text:string,prob:double>>"
# One dictionary entry: a quoted or bare key, a colon, and the share. Nothing is given back once matched, so that keys can be
# of any length.
_KEY = r"""('(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^:,{}\s]++)"""
_ENTRY = _KEY + r"\s*+:\s*+([^,}\s]++)"
_INF = ("inf", "+inf", "infinity", "+infinity")
_NEG_INF = ("-inf", "-infinity")


def parse_number(text: Column) -> Column:
    """A written number: decimal forms and 'inf'; anything else is NULL."""
    t = F.trim(text)
    low = F.lower(t)
    return (F.when(low.isin(*_INF), F.lit(float("inf")))
            .when(low.isin(*_NEG_INF), F.lit(float("-inf")))
            .when(t.rlike(NUMERIC_PATTERN), t.try_cast("double")))


def parse_count(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("long"))


def parse_distribution(text: Column) -> Column:
    """Entries in written order: quoted keys give text, bare numbers a value, nan the NULL category."""
    t = F.trim(text)
    keys = F.regexp_extract_all(t, F.lit(_ENTRY), 1)
    probs = F.regexp_extract_all(t, F.lit(_ENTRY), 2)

    def entry(z):
        k = z["k"]
        quoted = k.startswith("'") | k.startswith('"')
        inner = F.regexp_replace(F.substring(k, F.lit(2), F.length(k) - 2), r"\\(.)", "$1")
        number = F.when(~quoted & (F.lower(k) != "nan"), parse_number(k))
        return F.struct(number.alias("value"), F.when(quoted, inner).alias("text"),
                        parse_number(z["p"]).alias("prob"))

    empty = t.isNull() | (t == "") | (t == "{}") | (F.upper(t) == "NA")
    zipped = F.arrays_zip(keys.alias("k"), probs.alias("p"))
    return F.when(~empty, F.transform(zipped, entry)).cast(DISTRIB_TYPE)


def read_profile(stored: DataFrame, *keep: str) -> DataFrame:
    """Typed profile rows from stored profile text, one per stored line, after the columns to ``keep``."""
    s = stored.dropDuplicates(["path", "line_no"])
    numeric = F.col("data_type").isin("int64", "float64")
    name = F.substring_index(F.col("path"), "/", -1)
    folder = r"^archive/([0-9]{4})/([0-9]{2})/analysis/"

    def num(c):
        return F.when(numeric, parse_number(F.col(c)))

    def txt(c):
        return F.when(~numeric, F.col(c))

    return s.select(
        *keep, F.nullif(F.regexp_extract(name, r"^analysis_(.*)\.csv$", 1), F.lit("")).alias("dataset"),
        F.regexp_extract("path", folder, 1).try_cast("int").alias("year"),
        F.regexp_extract("path", folder, 2).try_cast("int").alias("month"),
        F.col("field_name").alias("field"), F.col("line_no").cast("int").alias("field_pos"), "data_type",
        num("min").alias("min"), num("max").alias("max"), num("mean").alias("mean"),
        num("std_dev").alias("stddev"), num("median").alias("median"), num("mode").alias("mode"),
        txt("min").alias("min_text"), txt("max").alias("max_text"), txt("mode").alias("mode_text"),
        parse_count(F.col("num_values")).alias("num_values"), parse_count(F.col("num_nulls")).alias("num_nulls"),
        parse_count(F.col("num_unique")).alias("num_unique"),
        parse_number(F.col("auto_corr")).alias("autocorr"), parse_number(F.col("fft")).alias("period_hours"),
        parse_distribution(F.col("distrib")).alias("distrib"))


def number_text(v: Column) -> Column:
    """A double as text that parses back to the same double; 'inf' for +Infinity."""
    return (F.when(v == F.lit(float("inf")), F.lit("inf"))
            .when(v == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(v.cast("string")))


def _quote_key(t: Column) -> Column:
    return F.concat(F.lit("'"), F.regexp_replace(F.regexp_replace(t, r"\\", r"\\\\"), "'", r"\\'"), F.lit("'"))


def distribution_text(d: Column) -> Column:
    items = F.transform(d, lambda e: F.concat(
        F.when(e["text"].isNotNull(), _quote_key(e["text"]))
        .when(e["value"].isNotNull(), number_text(e["value"])).otherwise(F.lit("nan")),
        F.lit(": "), number_text(e["prob"])))
    return F.when(d.isNull(), F.lit("{}")).otherwise(F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}")))


def format_profile(profile: DataFrame, *keep: str) -> DataFrame:
    """The text columns of each profile row, keyed by dataset, after the columns to ``keep``."""
    text = F.col("data_type") == "object"

    def stat(num_col, text_col=None):
        if text_col is None:
            return F.when(text, F.lit("NA")).otherwise(F.coalesce(number_text(F.col(num_col)), F.lit("")))
        return F.when(text, F.coalesce(F.col(text_col), F.lit(""))).otherwise(
            F.coalesce(number_text(F.col(num_col)), F.lit("")))

    def count(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    return profile.select(
        *keep, "dataset", "year", "month", "field_pos", F.col("field").alias("field_name"), "data_type",
        stat("min", "min_text").alias("min"), stat("max", "max_text").alias("max"),
        stat("mean").alias("mean"), stat("stddev").alias("std_dev"), stat("median").alias("median"),
        stat("mode", "mode_text").alias("mode"),
        count("num_values").alias("num_values"), count("num_nulls").alias("num_nulls"),
        count("num_unique").alias("num_unique"), stat("autocorr").alias("auto_corr"),
        stat("period_hours").alias("fft"), distribution_text(F.col("distrib")).alias("distrib"))


def csv_cell(c: Column) -> Column:
    """A cell quoted when it holds a comma, a double quote or a line break."""
    needs = c.contains(",") | c.contains('"') | c.contains("\n") | c.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))).otherwise(c)


def profile_line(formatted: DataFrame) -> Column:
    """One line of a stored profile file: the index (field name), then the fourteen columns."""
    cells = [csv_cell(F.coalesce(F.col(c), F.lit(""))) for c in ("field_name", *PROFILE_TEXT_COLUMNS)]
    return F.concat_ws(",", *cells)


def as_stored_profiles(formatted: DataFrame, *keep: str) -> DataFrame:
    """Formatted profile rows (with dataset, year, month, field_pos) in the stored-profile table layout.

    Columns to ``keep`` take the place of the path made from dataset, year and month.
    """
    path = F.concat(F.lit("archive/"), F.col("year").cast("string"), F.lit("/"),
                    F.lpad(F.col("month").cast("string"), 2, "0"), F.lit("/analysis/analysis_"),
                    F.col("dataset"), F.lit(".csv"))
    return formatted.select(*(keep or [path.alias("path")]), F.col("field_pos").cast("int").alias("line_no"),
                            *PROFILE_TEXT_COLUMNS)
