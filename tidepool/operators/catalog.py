"""Field catalogs of nested sensor containers and the long tables flattened from them.

A container is one row: a shared ``time`` axis, root variables, and
payload > sensor > variable arrays. Its catalog is the ordered list of
qualified variable paths: a made-up 'base0.base1.datetime' first, then root
variables, then sensor variables. Each entry is named '<variable>.<n>', n
counting earlier entries of the same variable.

Catalogs and the numbering are computed inside each container row with
higher-order array functions, so neither the names nor the value arrays are
shuffled; flattening generates each field's rows from its own entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import last_path_segment
from tidepool.functions.time import datetime_text

DATETIME_PATH = "base0.base1.datetime"
ROOT_PREFIX = "base0.base1."
# Time fields written as epoch seconds and added when a container lacks them.
EPOCH_FIELDS = ("time.1", "time_wpm_20.1")
# Root variables that are time axes rather than scalars.
TIME_ROOT_VARIABLES = ("time", "time_wpm_20")

_ENTRY = "struct<kind:string,path:string,values:array<string>>"


def _entries(c: Column) -> Column:
    """Ordered catalog entries of a container (kind, path, values)."""
    dt = F.array(F.struct(F.lit("datetime").alias("kind"), F.lit(DATETIME_PATH).alias("path"),
                          F.lit(None).cast("array<string>").alias("values")))
    root = F.transform(c["root"], lambda r: F.struct(
        F.lit("root").alias("kind"), F.concat(F.lit(ROOT_PREFIX), r["name"]).alias("path"),
        r["values"].alias("values")))
    empty = F.array().cast(f"array<{_ENTRY}>")

    def of_sensor(p: Column, s: Column) -> Column:
        found = F.transform(s["variables"], lambda v: F.struct(
            F.lit("sensor").alias("kind"),
            F.concat(p["name"], F.lit("."), s["name"], F.lit("."), v["name"]).alias("path"),
            v["values"].alias("values")))
        return F.coalesce(found.cast(f"array<{_ENTRY}>"), empty)

    # A missing list at any level is an empty one; flatten would drop its neighbours too.
    sensors = F.flatten(F.transform(c["payloads"], lambda p: F.coalesce(
        F.flatten(F.transform(p["sensors"], lambda s: of_sensor(p, s))), empty)))
    return F.concat(dt.cast(f"array<{_ENTRY}>"), F.coalesce(root.cast(f"array<{_ENTRY}>"), empty),
                    F.coalesce(sensors.cast(f"array<{_ENTRY}>"), empty))


def _numbered(variables: Column) -> Column:
    """'<variable>.<n>' for each element, n = 1 + earlier elements equal to it."""
    return F.transform(variables, lambda v, i: F.concat(
        v, F.lit("."),
        (F.size(F.filter(F.slice(variables, 1, i), lambda x: x == v)) + 1).cast("string")))


def catalog_entries(containers: DataFrame) -> DataFrame:
    """One row per catalog entry: dataset, field_pos, path, variable, field, kind,
    values, time and the sizes of both (a NULL array has size 0)."""
    entries = containers.select(
        "dataset", "time", _entries(F.struct(*[F.col(c) for c in ("root", "payloads")])).alias("_e"))
    entries = entries.select(
        "dataset", "time", "_e",
        _numbered(F.transform("_e", lambda e: last_path_segment(e["path"]))).alias("_f"))
    rows = entries.select("dataset", "time", F.posexplode(F.arrays_zip("_e", "_f")).alias("_i", "_z"))
    return rows.select(
        "dataset", (F.col("_i") + 1).cast("int").alias("field_pos"),
        F.col("_z._e.path").alias("path"), last_path_segment(F.col("_z._e.path")).alias("variable"),
        F.col("_z._f").alias("field"), F.col("_z._e.kind").alias("kind"),
        F.col("_z._e.values").alias("values"), "time",
        F.coalesce(F.size("_z._e.values"), F.lit(0)).alias("n_values"),
        F.coalesce(F.size("time"), F.lit(0)).alias("n_time"))


def field_catalog(containers: DataFrame) -> DataFrame:
    """Qualified variable paths of each container in declaration order, with numbered names."""
    return catalog_entries(containers).select("dataset", "field_pos", "path", "variable", "field")


def standard_lists(standards: DataFrame) -> DataFrame:
    """Standard field lists: (standard, field_pos, path, variable, field), position being the
    1-based rank by field_pos; repeated rows count once."""
    s = standards.dropDuplicates(["standard", "field_pos"])
    s = s.withColumn("variable", last_path_segment(F.col("path")))
    n = F.row_number().over(Window.partitionBy("standard", "variable").orderBy("field_pos"))
    pos = F.row_number().over(Window.partitionBy("standard").orderBy("field_pos"))
    return s.select("standard", pos.cast("int").alias("position"), "field_pos", "path", "variable",
                    F.concat("variable", F.lit("."), n.cast("string")).alias("field"))


def number_repeated_fields(containers: DataFrame, standards: DataFrame) -> DataFrame:
    """Numbered names for container catalogs and standard lists alike."""
    c = field_catalog(containers).select(F.lit("container").alias("source"), F.col("dataset").alias("owner"),
                                         "field_pos", "path", "field")
    s = standard_lists(standards).select(F.lit("standard").alias("source"), F.col("standard").alias("owner"),
                                         F.col("field_pos").cast("int"), "path", "field")
    return c.unionByName(s)


def variable_multiplicity(containers: DataFrame) -> DataFrame:
    """How often each base variable occurs in each container."""
    return (field_catalog(containers).groupBy("dataset", "variable")
            .agg(F.count(F.lit(1)).alias("n")))


def validate_containers(containers: DataFrame) -> DataFrame:
    """Variables that cannot be aligned with the time axis: sensor variables of another
    length, and root variables without elements."""
    e = catalog_entries(containers)
    bad_sensor = (F.col("kind") == "sensor") & (F.col("n_values") != F.col("n_time"))
    bad_root = (F.col("kind") == "root") & (F.col("n_values") == 0)
    return e.filter(bad_sensor | bad_root).select(
        "dataset", "path", "field",
        F.when(F.col("kind") == "root", F.lit(1)).otherwise(F.col("n_time")).cast("long").alias("expected"),
        F.col("n_values").cast("long").alias("actual"))


def _first_or(values: Column, fill) -> Column:
    return F.when(F.coalesce(F.size(values), F.lit(0)) > 0, F.element_at(values, 1)).otherwise(
        F.lit(fill).cast("string"))


def _field_rows(e: DataFrame, raw_per_time: Column) -> DataFrame:
    """Expand entry rows into one row per time element; NULL instants give no row.

    ``first_ts`` is the container's first instant.
    """
    rows = e.select("dataset", "field", "field_pos", F.timestamp_seconds(F.array_min("time")).alias("first_ts"),
                    F.inline(F.arrays_zip(F.col("time").alias("t"), raw_per_time.alias("raw"))))
    return rows.filter(F.col("t").isNotNull()).select(
        "dataset", "field", "field_pos", F.timestamp_seconds("t").alias("ts"), "raw", "first_ts")


def aligned_fields(containers: DataFrame, fill: str = "0") -> DataFrame:
    """Each container's columns and its ``fields`` (field, cells): a cell of text for every element of ``time``.

    Fields come in catalog order; 'time.1' and 'time_wpm_20.1' are appended where a container lacks them. All of it
    is worked out inside the container's row.
    """
    n = F.coalesce(F.size("time"), F.lit(0))
    named = containers.select(
        *containers.columns, _entries(F.struct("root", "payloads")).alias("_e"),
        F.transform("time", lambda t: t.cast("string")).alias("_epoch"),
        F.transform("time", lambda t: datetime_text(F.timestamp_seconds(t))).alias("_text"))
    named = named.withColumn("_f", _numbered(F.transform("_e", lambda e: last_path_segment(e["path"]))))

    def cells(z: Column) -> Column:
        entry = z["_e"]
        return (F.when(entry["kind"] == "datetime", F.col("_text"))
                .when(z["_f"].isin(*EPOCH_FIELDS), F.col("_epoch"))
                .when(entry["kind"] == "root", F.array_repeat(_first_or(entry["values"], fill), n))
                .when(F.size(entry["values"]) == n, entry["values"])
                .otherwise(F.array_repeat(F.lit(fill), n)))
    own = F.transform(F.arrays_zip("_e", "_f"), lambda z: F.struct(z["_f"].alias("field"), cells(z).alias("cells")))
    lacking = F.filter(F.array(*[F.lit(f) for f in EPOCH_FIELDS]), lambda f: ~F.array_contains("_f", f))
    added = F.transform(lacking, lambda f: F.struct(f.alias("field"), F.col("_epoch").alias("cells")))
    return named.select(*containers.columns, F.concat(own, added).alias("fields"))


def flatten_nested(containers: DataFrame, fill: str = "0", keep_first: bool = False) -> DataFrame:
    """The long, time-aligned table of every container field.

    'datetime.1' holds the UTC text of each instant; 'time.1' and
    'time_wpm_20.1' hold epoch seconds and are appended when missing; other
    root variables repeat their first element; aligned sensor variables
    give element i at instant i, misaligned ones ``fill`` everywhere.
    With ``keep_first``, ``first_ts`` holds the first instant of the row's container.
    """
    fields = aligned_fields(containers.where(F.size("time") > 0), fill) \
        .select("dataset", "time", F.posexplode("fields").alias("_i", "_f"))
    entries = fields.select("dataset", "time", F.col("_f.field").alias("field"), (F.col("_i") + 1).cast("int").alias("field_pos"),
                            F.col("_f.cells").alias("cells"))
    rows = _field_rows(entries, F.col("cells"))
    return rows if keep_first else rows.drop("first_ts")


def broadcast_root_fields(containers: DataFrame, fill: str = "0") -> DataFrame:
    """Scalar root variables spread over every instant of their container."""
    e = catalog_entries(containers).filter(
        (F.col("kind") == "root") & ~F.col("variable").isin(*TIME_ROOT_VARIABLES) & (F.col("n_time") > 0))
    rows = _field_rows(e, F.array_repeat(_first_or(F.col("values"), fill), F.size("time")))
    return rows.select("dataset", "field", "ts", "raw")


def add_time_fields(containers: DataFrame) -> DataFrame:
    """Text timestamp and epoch-second fields of every instant of each container."""
    t = containers.select("dataset", F.explode("time").alias("t")).filter(F.col("t").isNotNull())
    ts = F.timestamp_seconds("t")
    return t.select("dataset", ts.alias("ts"), datetime_text(ts).alias("datetime_text"),
                    F.col("t").cast("long").alias("time_epoch"), F.col("t").cast("long").alias("time_wpm_20_epoch"))
