"""Position-based series operators: step, lag-1 autocorrelation, gap filling, spectrum.

A series is one key (by default (dataset, field)) ordered by time. Row
position matters, not time distance. To keep one very long series from
landing in a single task, positions and neighbours come from a two-level
scan: windows over (key, time bucket) do the row work in parallel, and a
window over the per-bucket summaries, one row per bucket, carries counts and
last values across bucket edges.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The grouped pandas functions below travel to the executors by value, so
# Python workers need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_KEY = ("dataset", "field")
DAY_SECONDS = 86400
UNDATED = -(2 ** 62)
# Relative tolerance under which spectral bins count as tied with the peak.
PEAK_TOLERANCE = 1e-9


def _bucket(ts_col: str, bucket_seconds: int):
    return F.floor(F.unix_micros(F.col(ts_col).cast("timestamp")) / F.lit(bucket_seconds * 1_000_000))


def positional_scan(df: DataFrame, value: str = "value", key: Sequence[str] = SERIES_KEY,
                    order: Sequence[str] = ("ts",), bucket_seconds: int = DAY_SECONDS,
                    fill: bool = False) -> DataFrame:
    """Add ``pos`` (1-based position in the series), ``series_rows`` (its length) and
    ``prev_value`` (value one row earlier).

    With ``fill`` also ``prev_valid_pos``/``prev_valid_value`` (last non-NULL at
    or before the row) and ``next_valid_pos``/``next_valid_value`` (first
    non-NULL at or after it). The first order column must be a timestamp.
    """
    key = list(key)
    order_cols = [F.col(c) for c in order]
    v = F.col(value)
    # Rows without an instant count as a bucket before all others. It has a number of its own, since a NULL would have Spark
    # filter one side of the join below and deal the rows out twice.
    bucket = _bucket(order[0], bucket_seconds)
    rows = df.withColumn("_b", F.coalesce(bucket, F.lit(UNDATED)))
    w_local = Window.partitionBy(*key, "_b").orderBy(*order_cols)
    rows = rows.withColumn("_lpos", F.row_number().over(w_local))
    rows = rows.withColumn("_lprev", F.lag(v).over(w_local))
    valid_here = F.when(v.isNotNull(), F.struct(F.col("_lpos").alias("p"), v.alias("v")))
    if fill:
        running = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        w_desc = Window.partitionBy(*key, "_b").orderBy(*[c.desc() for c in order_cols])
        running_desc = w_desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumn("_lpv", F.last(valid_here, ignorenulls=True).over(running))
        rows = rows.withColumn("_lnv", F.last(valid_here, ignorenulls=True).over(running_desc))

    valid_pos = F.when(v.isNotNull(), F.col("_lpos"))
    summary = rows.groupBy(*key, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(v, F.col("_lpos")).alias("_last"),
        F.max(valid_pos).alias("_lvp"),
        F.max_by(v, valid_pos).alias("_lvv"),
        F.min(valid_pos).alias("_fvp"),
        F.min_by(v, valid_pos).alias("_fvv"),
    )
    w_b = Window.partitionBy(*key).orderBy("_b")
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *key, "_b", "_lvp", "_lvv", "_fvp", "_fvv",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.lag("_last").over(w_b).alias("_carry_prev"),
        F.sum("_n").over(Window.partitionBy(*key)).alias("_total"),
    )
    carried = [F.col(c) for c in (*key, "_b", "_off", "_carry_prev", "_total")]
    if fill:
        w_b_desc = Window.partitionBy(*key).orderBy(F.col("_b").desc())
        before_desc = w_b_desc.rowsBetween(Window.unboundedPreceding, -1)
        last_valid = F.when(F.col("_lvp").isNotNull(),
                            F.struct((F.col("_off") + F.col("_lvp")).alias("p"), F.col("_lvv").alias("v")))
        first_valid = F.when(F.col("_fvp").isNotNull(),
                             F.struct((F.col("_off") + F.col("_fvp")).alias("p"), F.col("_fvv").alias("v")))
        carried += [F.last(last_valid, ignorenulls=True).over(before).alias("_carry_pv"),
                    F.last(first_valid, ignorenulls=True).over(before_desc).alias("_carry_nv")]
    summary = summary.select(*carried)

    out = rows.join(summary, [*key, "_b"]).where(bucket.isNotNull())
    pos = (F.col("_off") + F.col("_lpos")).cast("int")
    out = out.withColumn("pos", pos).withColumn("series_rows", F.col("_total")).withColumn(
        "prev_value", F.when(F.col("_lpos") == 1, F.col("_carry_prev")).otherwise(F.col("_lprev")))
    if fill:
        local_pv = F.when(F.col("_lpv").isNotNull(),
                          F.struct((F.col("_off") + F.col("_lpv.p")).alias("p"), F.col("_lpv.v").alias("v")))
        local_nv = F.when(F.col("_lnv").isNotNull(),
                          F.struct((F.col("_off") + F.col("_lnv.p")).alias("p"), F.col("_lnv.v").alias("v")))
        pv = F.coalesce(local_pv, F.col("_carry_pv"))
        nv = F.coalesce(local_nv, F.col("_carry_nv"))
        out = out.select("*", pv.p.alias("prev_valid_pos"), pv.v.alias("prev_valid_value"),
                         nv.p.alias("next_valid_pos"), nv.v.alias("next_valid_value"))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def numeric_series(clean: DataFrame) -> DataFrame:
    """Rows of numeric series of a cleaned table."""
    return clean.filter(F.col("data_type") != "object")


def sampling_interval(clean: DataFrame, key: Sequence[str] = ("dataset",)) -> DataFrame:
    """Hours between the first two distinct time stamps of each dataset; NULL with one.

    The first stamps, one short row per dataset, are sent to the readings rather than all readings dealt out by dataset.
    """
    key = list(key)
    stamps = clean.select(*key, "ts")
    first = stamps.groupBy(*key).agg(F.min("ts").alias("_t1"))
    second = (stamps.join(F.broadcast(first), key).filter(F.col("ts") > F.col("_t1"))
              .groupBy(*key).agg(F.min("ts").alias("_t2")))
    step = (F.unix_micros(F.col("_t2")) - F.unix_micros(F.col("_t1"))) / F.lit(3600.0 * 1_000_000)
    return first.join(second, key, "left").select(*key, step.alias("step_hours"))


def _lag_correlation(scanned: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pearson correlation of value with prev_value per series, from scanned rows."""
    y, x = F.col("value"), F.col("prev_value")
    stats = scanned.groupBy(*key).agg(F.regr_sxy(y, x).alias("_sxy"), F.regr_sxx(y, x).alias("_sxx"),
                                      F.regr_syy(y, x).alias("_syy"))
    corr = F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))
    return stats.select(*key, corr.alias("autocorr"))


def _filled() -> Column:
    """Linear fill by position in scanned rows carrying the neighbouring valid values."""
    a, va = F.col("prev_valid_pos"), F.col("prev_valid_value")
    b, vb = F.col("next_valid_pos"), F.col("next_valid_value")
    between = va + (vb - va) * (F.col("pos") - a) / (b - a)
    return (F.when(F.col("value").isNotNull(), F.col("value"))
            .when(a.isNotNull() & b.isNotNull(), between)
            .when(a.isNotNull(), va)
            .otherwise(vb).alias("filled"))


def autocorrelation(clean: DataFrame, key: Sequence[str] = SERIES_KEY,
                    order: Sequence[str] = ("ts",)) -> DataFrame:
    """Lag-1 Pearson correlation over neighbouring rows that both hold a value.

    NULL when there is no such pair or either side has no variance.
    """
    key = list(key)
    rows = positional_scan(numeric_series(clean).select(*key, *order, "value"), key=key, order=order)
    return _lag_correlation(rows, key)


def interpolate_gaps(clean: DataFrame, key: Sequence[str] = SERIES_KEY,
                     order: Sequence[str] = ("ts",), with_length: bool = False) -> DataFrame:
    """Fill NULLs linearly by row position; leading and trailing gaps hold the nearest value.

    ``with_length`` adds ``series_rows``, which lets the spectrum skip its own length pass.
    """
    key = list(key)
    rows = positional_scan(numeric_series(clean).select(*key, *order, "value"), key=key,
                           order=order, fill=True)
    return rows.select(*key, *order, "pos", _filled(), *(["series_rows"] if with_length else []))


def filled_scan(clean: DataFrame, key: Sequence[str] = SERIES_KEY, order: Sequence[str] = ("ts",)) -> DataFrame:
    """What lag-1 autocorrelation and the spectrum need of each row: key, pos, series_rows, value, prev_value and filled."""
    key = list(key)
    rows = positional_scan(numeric_series(clean).select(*key, *order, "value"), key=key,
                           order=order, fill=True)
    return rows.select(*key, "pos", "series_rows", "value", "prev_value", _filled())


def autocorrelation_and_fill(scan: DataFrame, key: Sequence[str] = SERIES_KEY) -> tuple[DataFrame, DataFrame]:
    """Both lag-1 autocorrelation and the filled series from one ``filled_scan``, best stored, as it is read twice."""
    return _lag_correlation(scan, key), scan.select(*key, "pos", "filled", "series_rows")


def _keyed_runs(batches, keys, cols):
    """(key tuple, {col: array}) per run of equal keys in batches sorted by ``keys``.

    A run may continue into the next batch, so the last one of each batch is
    held back until its end is seen.
    """
    pending, pending_key = [], None
    for pdf in batches:
        if pdf.empty:
            continue
        kv = [pdf[k].to_numpy() for k in keys]
        change = np.zeros(len(pdf) - 1, dtype=bool)
        for a in kv:
            change |= a[1:] != a[:-1]
        starts = np.concatenate(([0], np.flatnonzero(change) + 1))
        ends = np.concatenate((starts[1:], [len(pdf)]))
        data = {c: pdf[c].to_numpy() for c in cols}
        for a, b in zip(starts, ends):
            key = tuple(v[a] for v in kv)
            if pending and key != pending_key:
                yield pending_key, {c: np.concatenate([p[c] for p in pending]) for c in cols}
                pending = []
            pending.append({c: data[c][a:b] for c in cols})
            pending_key = key
    if pending:
        yield pending_key, {c: np.concatenate([p[c] for p in pending]) for c in cols}


# The transform of n values is a convolution with a chirp, whose length may be any power of two from 2n - 1 on.
# Laid out as a matrix, that is transformed by columns, by rows, and back by rows and columns. Each step
# takes BLOCK lines at a time, so a task holds about BLOCK * sqrt(n) values whatever n is. A matrix of a single block
# goes through all steps where it is, and only its magnitudes are passed on, as a piece numbered FINISHED.
BLOCK = 64
FINISHED = -1
# Series of one length share most of the work; a task keeps it for so many lengths, 160 KB each at most.
PREPARED = 128
_PIECES = "dataset string, field string, n long, block long, piece long, data binary"
_PIECE_KEY = ["dataset", "field", "n", "block"]
_WIDTH = "shiftleft(1L, CAST(length(bin(2 * n - 2)) DIV 2 AS INT))"


def _shape(n: int) -> tuple[int, int]:
    """Height and width of the matrix for ``n`` values; ``_WIDTH`` is the same width in SQL."""
    bits = max(1, (2 * n - 2).bit_length())
    return 1 << bits - bits // 2, 1 << bits // 2


def _chirp(j: np.ndarray, n: int) -> np.ndarray:
    return np.exp(-1j * np.pi * (j * j % (2 * n)) / n)


def _lines(block: int, size: int) -> np.ndarray:
    return np.arange(block * BLOCK, min(size, (block + 1) * BLOCK))


def _frames(rows, names: list[str], held_bytes: int = 1 << 24):
    """Row tuples as data frames of about ``held_bytes`` of their last member."""
    some, held = [], 0
    for row in rows:
        some.append(row)
        held += len(row[-1])
        if held > held_bytes:
            yield pd.DataFrame(some, columns=names)
            some, held = [], 0
    if some:
        yield pd.DataFrame(some, columns=names)


def _along_rows(both: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Both transforms completed along ``rows`` of a matrix of ``size`` elements, multiplied, and taken back along them."""
    back = np.fft.ifft(np.fft.fft(both, axis=2).prod(axis=0), axis=1)
    return back * np.exp(2j * np.pi * rows * np.arange(back.shape[1]) / size)


def _along_columns(whole: np.ndarray, columns: np.ndarray, width: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The product taken back along ``columns`` too: their bins up to n // 2, ascending, and the magnitudes."""
    k = (np.arange(len(whole))[:, None] * width + columns).ravel()
    kept = k <= n // 2
    return k[kept], np.abs(np.fft.ifft(whole, axis=0)).ravel()[kept]


def _single_block(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a matrix of one block takes from its length alone: the chirp, the factors between both directions, and the chirp's transform."""
    height, width = _shape(n)
    place = np.arange(height * width).reshape(height, width)
    lag = np.minimum(place, height * width - place)
    turn = np.exp(-2j * np.pi * np.arange(height)[:, None] * np.arange(width) / (height * width))
    kernel = np.fft.fft(np.where(lag < n, _chirp(lag, n).conj(), 0), axis=0) * turn
    return _chirp(np.arange(n), n), turn, np.fft.fft(kernel, axis=1)


def _single_magnitudes(j: np.ndarray, filled: np.ndarray, chirp: np.ndarray, turn: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """All steps of a matrix of one block: the magnitudes of its bins up to n // 2."""
    values = np.zeros(turn.shape, complex)
    values.ravel()[j] = filled * chirp[j]
    back = np.fft.ifft(np.fft.fft(np.fft.fft(values, axis=0) * turn, axis=1) * kernel, axis=1) * turn.conj()
    return np.abs(np.fft.ifft(back, axis=0).ravel()[:len(chirp) // 2 + 1])


def _by_columns(batches):
    """Values times the chirp, and the chirp itself, transformed along the columns of a block."""
    prepared = {}
    for (dataset, field, n, block), d in _keyed_runs(batches, _PIECE_KEY, ["j", "filled"]):
        n, j = int(n), d["j"]
        height, width = _shape(n)
        if height <= BLOCK and width <= BLOCK:
            if n not in prepared:
                if len(prepared) == PREPARED:
                    prepared.clear()
                prepared[n] = _single_block(n)
            yield dataset, field, n, 0, FINISHED, _single_magnitudes(j, d["filled"], *prepared[n]).tobytes()
            continue
        columns, rows = _lines(block, width), np.arange(height)[:, None]
        both = np.zeros((2, height, len(columns)), complex)
        both[0, j // width, j % width - columns[0]] = d["filled"] * _chirp(j, n)
        lag = np.minimum(rows * width + columns, height * width - rows * width - columns)
        both[1] = np.where(lag < n, _chirp(lag, n).conj(), 0)
        done = np.fft.fft(both, axis=1) * np.exp(-2j * np.pi * rows * columns / (height * width))
        for part in range(0, height, BLOCK):
            yield dataset, field, n, part // BLOCK, block, done[:, part:part + BLOCK].tobytes()


def _by_rows(batches):
    """Both transforms completed along the rows of a block, multiplied, and the product taken back along the rows."""
    for (dataset, field, n, block), d in _keyed_runs(batches, _PIECE_KEY, ["piece", "data"]):
        if d["piece"][0] == FINISHED:
            yield dataset, field, n, block, FINISHED, d["data"][0]
            continue
        height, width = _shape(int(n))
        rows = _lines(block, height)[:, None]
        both = np.concatenate([np.frombuffer(p, complex).reshape(2, len(rows), -1) for p in d["data"]], axis=2)
        back = _along_rows(both, rows, height * width)
        for part in range(0, width, BLOCK):
            yield dataset, field, n, part // BLOCK, block, back[:, part:part + BLOCK].tobytes()


def _magnitudes(batches):
    """(dataset, field, n, bins, magnitudes) of each block of columns, bins ascending up to n // 2."""
    for (dataset, field, n, block), d in _keyed_runs(batches, _PIECE_KEY, ["piece", "data"]):
        if d["piece"][0] == FINISHED:
            magnitude = np.frombuffer(d["data"][0])
            yield dataset, field, n, np.arange(len(magnitude)), magnitude
            continue
        _, width = _shape(int(n))
        columns = _lines(block, width)
        whole = np.concatenate([np.frombuffer(p, complex).reshape(-1, len(columns)) for p in d["data"]])
        yield dataset, field, n, *_along_columns(whole, columns, width, n)


def _record_bins(k: np.ndarray, magnitude: np.ndarray) -> np.ndarray:
    """Places of bins near the block's peak that exceed all bins before them: the lowest bin over any bound is one."""
    before = np.concatenate(([-1.0], np.maximum.accumulate(magnitude)[:-1]))
    return np.flatnonzero((magnitude > before) & (magnitude >= (1 - PEAK_TOLERANCE) * magnitude.max(initial=0)))


def _bins(filled: DataFrame, peaks_from: int | None = None) -> DataFrame:
    """Spectrum bins (dataset, field, n, k, magnitude) of every series with values.

    With ``peaks_from`` only bins from that one on that can be a series' lowest peak.
    """
    rows = filled.filter(F.col("filled").isNotNull())
    if "series_rows" not in rows.columns:
        rows = rows.join(rows.groupBy("dataset", "field").agg(F.count(F.lit(1)).alias("series_rows")), ["dataset", "field"])
    values = rows.select("dataset", "field", F.col("series_rows").cast("long").alias("n"),
                         (F.col("pos") - 1).cast("long").alias("j"), F.col("filled").cast("double").alias("filled")) \
        .withColumn("block", F.expr(f"j % {_WIDTH} DIV {BLOCK}"))
    names = [*_PIECE_KEY, "piece", "data"]

    def gathered(pieces: DataFrame) -> DataFrame:
        return pieces.repartition("dataset", "field", "block").sortWithinPartitions(*_PIECE_KEY, "piece")

    def bins(batches):
        def rows():
            for dataset, field, n, k, magnitude in _magnitudes(batches):
                if peaks_from is not None:
                    considered = k >= min(peaks_from, n // 2)
                    k, magnitude = k[considered], magnitude[considered]
                    records = _record_bins(k, magnitude)
                    k, magnitude = k[records], magnitude[records]
                yield dataset, field, n, k, magnitude
        for frame in _frames(rows(), ["dataset", "field", "n", "k", "magnitude"], 100_000):
            sizes = frame["k"].str.len()
            yield pd.DataFrame({c: np.repeat(frame[c].to_numpy(), sizes) for c in ("dataset", "field", "n")}
                               | {c: np.concatenate(frame[c].to_list()) for c in ("k", "magnitude")})
    columns = values.repartition("dataset", "field", "block").sortWithinPartitions(*_PIECE_KEY) \
        .mapInPandas(lambda batches: _frames(_by_columns(batches), names), _PIECES)
    lines = gathered(columns).mapInPandas(lambda batches: _frames(_by_rows(batches), names), _PIECES)
    return gathered(lines).mapInPandas(bins, "dataset string, field string, n int, k int, magnitude double")


def amplitude_spectrum(filled: DataFrame, step: DataFrame) -> DataFrame:
    """Unscaled real-DFT magnitude of each filled series, bins 0..floor(n/2).

    Every length, primes included, is transformed in blocks that several tasks can share.
    """
    freq = F.col("k") / (F.col("n") * F.col("step_hours"))
    return (_bins(filled).join(step, "dataset", "left")
            .select("dataset", "field", "k", "n", freq.alias("freq_per_hour"), "magnitude"))


def dominant_period(spectrum: DataFrame, include_dc: bool = True) -> DataFrame:
    """Hours of the strongest bin: the lowest bin within 1e-9 of the peak; +Infinity for bin 0."""
    considered = spectrum if include_dc else spectrum.filter(F.col("k") >= 1)
    peak = considered.groupBy("dataset", "field").agg(F.max("magnitude").alias("_top"))
    best = (considered.join(peak, ["dataset", "field"])
            .filter(F.col("magnitude") >= F.lit(1.0 - PEAK_TOLERANCE) * F.col("_top"))
            .groupBy("dataset", "field")
            .agg(F.min("k").alias("_k"), F.min_by("freq_per_hour", "k").alias("_f"),
                 F.max("n").alias("_n")))
    series = spectrum.select("dataset", "field").distinct()
    period = (F.when(F.col("_n").isNull() | (F.col("_n") <= 1) | F.col("_f").isNull(), F.lit(None))
              .when(F.col("_k") == 0, F.lit(float("inf")))
              .otherwise(F.lit(1.0) / F.col("_f")))
    return series.join(best, ["dataset", "field"], "left").select(
        "dataset", "field", period.cast("double").alias("period_hours"))


def series_period(filled: DataFrame, step: DataFrame, include_dc: bool = True) -> DataFrame:
    """The dominant period straight from the filled series: only bins that can be the peak leave the transform."""
    peaks = _bins(filled, peaks_from=0 if include_dc else 1).groupBy("dataset", "field", "n").agg(
        F.max("magnitude").alias("_top"), F.collect_list(F.struct("k", "magnitude")).alias("_bins"))
    tied = F.filter("_bins", lambda b: b["magnitude"] >= F.lit(1.0 - PEAK_TOLERANCE) * F.col("_top"))
    k = F.array_min(F.transform(tied, lambda b: b["k"]))
    period = (F.when((F.col("n") <= 1) | F.col("step_hours").isNull(), F.lit(None))
              .when(k == 0, F.lit(float("inf")))
              .otherwise(F.col("n") * F.col("step_hours") / k))
    return peaks.join(step, "dataset", "left").select(
        "dataset", "field", period.cast("double").alias("period_hours"))


def series_gaps(clean: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Holes in each numeric series' time axis, measured against its dataset's step.

    Neighbouring rows (by position) further apart than the step form a gap;
    ``missing_instants`` counts the instants the step would have put inside
    the gaps. Columns: key, n_rows, first_ts, last_ts, step_hours, n_gaps,
    missing_instants, longest_gap_hours (NULL with a single row or no step).
    """
    key = list(key)
    rows = numeric_series(clean).select(*key, "ts", F.unix_micros("ts").cast("double").alias("epoch_us"))
    scanned = positional_scan(rows, value="epoch_us", key=key)
    step = sampling_interval(clean)
    hours = (F.col("epoch_us") - F.col("prev_value")) / F.lit(3600.0 * 1_000_000)
    pairs = scanned.join(step, "dataset", "left").withColumn("_h", hours)
    tolerance = F.lit(1e-9) * F.col("step_hours")
    gap = F.col("_h") > F.col("step_hours") + tolerance
    missing = F.when(gap, F.round(F.col("_h") / F.col("step_hours")) - 1)
    return pairs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.first("step_hours", ignorenulls=True).alias("step_hours"),
        F.count_if(gap).alias("n_gaps"),
        F.coalesce(F.sum(missing), F.lit(0.0)).cast("long").alias("missing_instants"),
        F.max("_h").alias("longest_gap_hours"))
