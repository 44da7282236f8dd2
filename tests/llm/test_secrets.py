"""Secret findings against a plain search. All credentials here are made up for the test."""

import re

from tidepool.llm import secrets

PLAIN = [re.compile(p, flags) for p, flags in (
    (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    (r"AKIA[A-Z0-9]+", 0), (r"[0-9a-f]+", 0))]
ACCESS, KEY = "AKIA" + "Q7" * 8, "Ab3/" * 10
TEXTS = [
    None, "", "nothing here", "password=hunter2 é中𝒳 Secret: 'abcdef1234'",
    "secret=token: abcdef token==abc password=x", "AKIA" + "A" * 15 + " " + ACCESS + "AKIA",
    "𝒳" * 5 + "0123456789abcdef" * 3 + " token=" + "0f" * 20 + " deadbeef",
    f"key {KEY} alone, see https://storage.example/x", f"id {ACCESS} {KEY} https://storage.example/x",
    f"id {ACCESS} " + "x " * 400 + KEY, f"{ACCESS} https://storage.example/x",
    " ".join(f"api_key={i:08d} {i:030x}" for i in range(700)),
]


def _plain(text):
    spans = []
    for kind, pattern in enumerate(PLAIN):
        for m in pattern.finditer(text or ""):
            if len(m[2] if kind == 0 else m[0]) >= (6, 20, 24)[kind]:
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def _scanned(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, secret_spans string"))
    return {r.doc_id: [tuple(s) for s in r.secret_spans] for r in found.collect()}


def test_strong_findings_match_a_plain_search(spark):
    got = _scanned(spark)
    for i, text in enumerate(TEXTS):
        assert [s for s in got[i] if s[1] < secrets.KEY] == _plain(text), text


def test_weak_parts_need_their_complements(spark):
    weak = {i: [s[1] for s in spans if s[1] >= secrets.KEY] for i, spans in _scanned(spark).items()}
    assert {i: kinds for i, kinds in weak.items() if kinds} == {8: [secrets.KEY, secrets.ENDPOINT]}


def test_masking_keeps_everything_else(spark):
    docs = spark.createDataFrame([(i, t, None, "s", len(t or ""), [1]) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, source string, n_chars long, secret_spans array<int>")
    masked = secrets.mask_secrets(docs)
    rows = {r.doc_id: r for r in masked.collect()}
    assert rows[0].text is None and rows[2].text == TEXTS[2]
    assert rows[3].text == "[removed] é中𝒳 [removed]'" and rows[3].n_chars == len(rows[3].text)
    assert rows[8].text == "id [removed] [removed] [removed]/x"
    assert rows[6].text == "𝒳" * 5 + "[removed] [removed] deadbeef"
    assert secrets.mask_secrets(docs.limit(0)).count() == 0


def test_long_dotted_runs(spark):
    """Made-up identifier beside what looks like a host of very many labels."""
    text = "AKIA" + "Z" * 16 + " " + "a." * 200_000 + " db-1.prod.internal password=abcdefgh"
    docs = spark.createDataFrame([(text,)], "text string")
    kinds = [s.kind for s in secrets.find_secrets(docs).first().secret_spans]
    assert kinds == [secrets.ACCESS, secrets.ASSIGN]
