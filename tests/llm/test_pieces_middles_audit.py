"""Sentence pieces against their library; fill-in-the-middle and the source audit against brute force."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from seqframe.llm import middles, sentence_pieces, source_audit, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Texts made up for these tests: null, empty, runs of spaces, marks, odd characters, repeats, long words.
TEXTS = [
    None, "", " ", "  ", " " * 15, " " * 47 + "the", " \n " * 5, "a\x00b", "▁a ▁", "aaa" * 40, "漢字🙂 ½ é", "<s> <0x41>\r\n", "x" * 5000,
    "The ferry leaves at nine.", "The ferry leaves at nine.", "keep <P> and <M>", "word " * 20_000, "acgt" * 20_000,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "kept", 1, 2) for i, t in enumerate(TEXTS)] + [(3, TEXTS[13], "kept", 1, 2)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n int, _draws int").repartition(3)


def test_pieces_equal_the_library(odd):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found = sentence_pieces.encode_texts(odd, MODEL, decoded=True)
    again = sentence_pieces.decode_ids(found.withColumnRenamed("decoded", "first"), MODEL).collect()
    assert found.columns == ["doc_id", "text", "n", "_draws", "ids", "decoded"] and len(again) == len(TEXTS) + 2
    for r in again:
        want = library.encode(r.text or "", add_eos=True)
        assert r.ids == want
        assert r.first == r.decoded == library.decode(want)
    assert sentence_pieces.encode_texts(odd.limit(0), MODEL).count() == 0


def test_pieces_of_random_texts():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as file:
        model = sentence_pieces.PieceModel(file.read())
    draw = random.Random(1)
    texts = ["".join(draw.choices("abthe  \n▁字é10=-ings.🙂", k=draw.randrange(60))) for _ in range(3000)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts, add_eos=True)


def test_long_words_take_few_rounds():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        merges = token_counts.Merges(json.load(file))
    word = "".join(random.Random(2).choices("acgt", k=2000))
    long = merges.count([word * 100, word])
    assert 95 * long[1] < long[0] <= 100 * long[1]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_middles_equal_brute_force(odd):
    moved = middles.fill_in_middle(odd, "doc_id")
    assert moved.columns == ["doc_id", "text", "ids", "_draws", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = moved.withColumn("restored", middles.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(TEXTS) + 2 and {r._draws for r in rows} == {2}
    for r in rows:
        text = r.text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        h = [int(digest(f"1:{r.doc_id}")[i : i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(units), *want)
        assert r.restored == text
    assert middles.fill_in_middle(odd.limit(0), "doc_id").count() == 0


def test_linear_index_is_exact():
    steps = np.random.default_rng(1)
    values = np.cumsum(np.where(steps.random(50_000) < 0.001, 90_000, steps.integers(1, 12, 50_000)))
    index = middles.LinearIndex(values)
    assert (index[np.arange(len(values))] == values).all()
    assert len(index.starts) < len(values) / 20


def audit(rows, least=3, top=200):
    """Brute-force version of the audit, one dictionary per source."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        documents[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = [s for found, s in counts if found == lang]
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        share = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        far = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(-sum(far(share[s][t], share[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-far(share[s][t], whole[t]), t.encode(), t) for t in kept if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(ranked)]
    return sorted(out)


def test_audit_equals_brute_force(spark):
    # Texts made up for this test: long words that differ late, ties, repeated rows, groups without terms.
    draw = random.Random(3)
    words = ["a", "Été", "b" * 8, "b" * 9, "c" * 70 + "x", "c" * 70 + "y", "c" * 200, "字", "zebra", "ZEBRA", "über", "tail", "tails"]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(12))), draw.choice(["en", "de"]), draw.choice("xyz")) for _ in range(80)]
    rows += [rows[0]] * 3 + [(None, "en", None), ("12 34", "fr", "x"), ("", "fr", "y"), ("solo", None, "x"), ("a-" * 30_000, "en", "x")]
    df = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit("kept")).repartition(5)
    assert sorted(map(tuple, source_audit.audit_sources(df).collect())) == audit(rows)
    assert sorted(map(tuple, source_audit.audit_sources(df, top=2).collect())) == audit(rows, top=2)
    assert source_audit.audit_sources(df.limit(0)).count() == 0
