"""Packing: tokens round-trip, sequences are gapless, and few are used."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tidepool.llm import packing


def _documents(spark):
    rng = random.Random(3)
    texts = [None, "", "One two.", "One two.", "é ß 中文 <|endoftext|> \r\n\t  x", "w " * 3000, "word " * 1023, "a" * 5000,
             "x" + " " * 1_000_000 + "y"]
    texts += [" ".join(rng.choices(["tide", "swell", "Buoy", "7", "sea-level,"], k=rng.randrange(1, 700))) for _ in range(150)]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None)]
    return texts, spark.createDataFrame(rows, "doc_id long, text string, length string, task int").repartition(5)


def test_tokens_come_back_whole(spark):
    texts, docs = _documents(spark)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs).toPandas()
    for doc_id, rows in pieces.dropna(subset=["doc_id"]).groupby("doc_id"):
        rows = rows.sort_values("piece")
        ids = np.frombuffer(b"".join(rows.ids), "<u2").tolist()
        assert ids == [*tokenizer.encode(texts[int(doc_id)] or "", add_special_tokens=False).ids, 2]
        assert rows.start.tolist() == np.cumsum([0, *rows.length[:-1]]).tolist()
        assert (rows.length[1:] == 1024).all()
        assert rows.ids_crc32.tolist() == [zlib.crc32(np.frombuffer(i, "<u2").astype("<u4").tobytes()) for i in rows.ids]
    assert set(pieces.doc_id.dropna()) == set(range(len(texts))) and pieces.doc_id.isna().sum() == 1
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == np.cumsum([0, *rows.length[:-1]]).tolist()
        assert rows.length.sum() <= 1024
    assert pieces.sequence_id.nunique() <= 1.03 * pieces.length.sum() / 1024


def test_sequences_hold_their_pieces_in_order(spark):
    docs = _documents(spark)[1]
    pieces = packing.pack(docs).toPandas().sort_values(["sequence_id", "offset"])
    rows = packing.packed_sequences(docs).toPandas()
    assert rows.n_tokens.sum() == pieces.length.sum() == sum(map(len, rows.ids)) / 2
    assert packing.packed_sequences(docs.limit(0)).count() == 0


def test_smallest_piece_gives_way_to_two():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2
    assert packing.plan_bins(counts, 10) == [([6, 2, 2], 1), ([3], 1)]


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(4)
    for _ in range(30):
        counts = rng.integers(0, 50, 65) * (rng.random(65) < 0.4)
        counts[0] = 0
        plan, used = packing.plan_bins(counts, 64), np.zeros(65, np.int64)
        for lengths, times in plan:
            assert sum(lengths) <= 64
            np.add.at(used, lengths, times)
        assert (used == counts).all()
