"""Secret scanning with multipart credential linking, in Spark SQL expressions only.

Three kinds of findings stand on their own: ``assign`` (values given to names
such as ``password``), ``access`` (access identifiers) and ``hex`` (long
hexadecimal strings). Two kinds are too weak alone: ``key`` (a bare
40-character token) and ``endpoint`` (a URL or service host). They are reported
only with their complements in the same scope, which reaches ``SCOPE`` code points
from start to start: a key beside an access identifier, an endpoint beside an
access identifier and a secret.

The parts of a text are joined on their intervals inside its row. They come
sorted by start, and only a fixed number of them can start within a scope, so
each part looks at that many neighbours. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE = 300
KINDS = ["assign", "access", "hex", "key", "endpoint"]
ASSIGN, ACCESS, HEX, KEY, ENDPOINT = range(5)
PATTERNS = {
    ASSIGN: r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"AKIA[A-Z0-9]{16,}",
    HEX: r"[0-9a-f]{24,}",
    KEY: r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    ENDPOINT: r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?|\b[a-z0-9-][a-z0-9.-]{0,252}\.(?:amazonaws\.com|internal)\b",
}
SHORTEST_VALUE = 6
# Matches of one kind have at least 9 characters and do not overlap, which bounds the parts starting within a scope.
NEIGHBOURS = len(KINDS) * (SCOPE // 9 + 1)
BLOCK = 64
SPANS = "array<struct<start:long,kind:int,end:long>>"
MASK = "[removed]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often a lambda inside refers to it."""
    return F.transform(F.array(value), use)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def running_totals(numbers: Column) -> Column:
    """Cumulative sums of an array of longs, by way of sums of blocks."""
    def within(values: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
        sums = F.transform(blocks, lambda b: _total(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))
        bases = F.aggregate(sums, F.array(F.lit(0).cast("long")),
                            lambda done, s: F.concat(done, F.array(F.element_at(done, -1) + s)))
        return _let(bases, lambda base: F.transform(values, lambda _, i: F.get(base, F.floor(i / BLOCK).cast("int")) + _total(
            F.slice(values, F.floor(i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK + 1))))
    return _let(numbers, within)


def _spans(text: Column, kind: int) -> Column:
    """(start, kind, end) of each match, in code points; what lies between matches gives their places."""
    pattern = PATTERNS[kind]

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap).cast("long"))
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: gap + F.length(match))
        spans = F.zip_with(running_totals(steps), found, lambda end, match: F.struct(
            (end - F.length(match)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match.alias("match")))
        if kind == ASSIGN:
            spans = F.filter(spans, lambda s: F.length(
                F.regexp_extract(s["match"], pattern, 2)) >= SHORTEST_VALUE)
        return F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), _let(found, placed)).otherwise(F.array()).cast(SPANS)


def _linked(parts: Column) -> Column:
    """The parts but for weak ones without their complements in scope."""
    def with_complements(part: Column, i: Column) -> Column:
        first = F.greatest(i - NEIGHBOURS, F.lit(0))
        near = F.slice(parts, first + 1, F.lit(2 * NEIGHBOURS + 1))

        def beside(*kinds: int) -> Column:
            return F.exists(near, lambda q: q["kind"].isin(*kinds) & (F.abs(q["start"] - part["start"]) <= SCOPE))
        return F.when(part["kind"] < KEY, True).when(part["kind"] == KEY, beside(ACCESS)) \
            .otherwise(beside(ACCESS) & beside(ASSIGN, HEX, KEY))
    return F.filter(parts, with_complements)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``secret_spans``: (start, kind, end) of every finding, by start and kind.

    ``kind`` is an index into ``KINDS``; ends are exclusive. A null or empty text has
    no findings. Every row comes back, repeated ones included; a column named
    ``secret_spans`` is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    strong = F.concat(*(_spans(content, kind) for kind in (ASSIGN, ACCESS, HEX)))
    weak = F.concat(_spans(content, KEY), _spans(content, ENDPOINT))
    # Every weak kind needs an access identifier, so other texts are not searched for them.
    parts = F.when(content.rlike(PATTERNS[ACCESS]),
                   _let(F.array_sort(F.concat(strong, weak)), _linked)).otherwise(F.array_sort(strong))
    return docs.withColumn("secret_spans", parts)


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``MASK`` and ``n_chars`` brought up to date."""
    text, spans = F.col("text"), F.col("secret_spans")

    def step(done: Column, span: Column) -> Column:
        clear = F.substr(text, (done["end"] + 1).cast("int"), (span["start"] - done["end"]).cast("int"))
        piece = F.when(span["start"] >= done["end"], F.concat(clear, F.lit(MASK))).otherwise("")
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"),
                        F.concat(done["pieces"], F.array(piece)).alias("pieces"))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<string>").alias("pieces"))
    masked = F.aggregate(spans, start, step, lambda done: F.concat(
        F.array_join(done["pieces"], ""), F.substr(text, (done["end"] + 1).cast("int"))))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    new = find_secrets(docs.select("text", row)).select(
        "row", F.when(F.size(spans) > 0, masked).alias("masked"))
    changed = {"text": F.coalesce("masked", "row.text"), "n_chars": F.coalesce(F.length("masked"), "row.n_chars")}
    return new.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
