"""The corpus operators against brute force, the tokenizer libraries and hand-made odd rows."""

from __future__ import annotations

import base64
import os
import re
import struct
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seqframe.llm import (
    byte_pairs, decontamination, fingerprints, language_model, license_scan, line_templates, near_duplicates, quality_rules, queries, token_counts, url_rules,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Texts made up for these tests: null, empty, odd characters, repeats and one very long text.
PASSAGE = "The ferry to the outer islands leaves at nine each morning from the northern pier."
ODD = [
    None, "", " ", "\n\n", "Hello", "a\x00b c", "It's 12½ o'clock — 漢字 🙂!", "x" * 5000, "word " * 30_000,
    "All rights\nreserved. Cc by, CC-BY.", "<|endoftext|> and <|endoftext|>", PASSAGE, PASSAGE,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_tokens int").repartition(3)


@pytest.fixture(scope="module")
def nothing(odd):
    return odd.limit(0)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_language_model_counts_exactly(odd, nothing):
    learn = F.col("doc_id") % 3 != 0
    found = by_id(language_model.score_texts(odd, learn=learn))
    tokens = {i: [*spaced(t), None] for i, t in enumerate(ODD)}
    counts = Counter(t for i, words in tokens.items() if i % 3 for t in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert row.score < 0
    assert language_model.score_texts(nothing).count() == 0


def test_filter_tells_counts_within_a_level(spark):
    counts = spark.range(1, 3000).selectExpr("cast(1 as tinyint) size", "xxhash64(id) key", "id n")
    rows = counts.toPandas()
    told = language_model.build_filter(counts).counts(rows.key.to_numpy().view("uint64"))
    assert ((told / rows.n).between(0.8, 1.25)).mean() > 0.95


def test_quality_rules_learn_and_score_odd_texts(spark, odd, nothing):
    texts = [(i, ("buy $$$ now %%% " if i % 2 else "a calm walk by the river ") * (1 + i % 9)) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    found = by_id(quality_rules.score_quality(docs, labels, learn=F.col("doc_id") < 150))
    assert all((found[i].score >= 0.3) == (i % 2 == 0) for i in range(150, 200))
    assert {r.score for r in quality_rules.score_quality(odd, labels.limit(0)).collect()} == {0.5}
    assert quality_rules.score_quality(nothing, labels).count() == 0


def test_license_phrases_stand_where_brute_force_finds_them(odd, nothing):
    found = by_id(license_scan.scan_licenses(odd, license_scan.PHRASES + license_scan.NOTICES))
    for i, text in enumerate(ODD):
        words = alphanumeric(text)
        places = sorted((k, t.label) for t in license_scan.PHRASES for k in range(len(words)) if words[k : k + len(t.text.split())] == t.text.split())
        assert found[i].n_words == len(words)
        assert [(m.start, m.label) for m in found[i].licenses if m.phrase] == places
    assert license_scan.scan_licenses(nothing, license_scan.PHRASES).count() == 0


def test_quotes_of_the_benchmark(spark, odd, nothing):
    items = spark.createDataFrame([("q1", PASSAGE), ("q2", "12½ o"), ("q3", None), ("q4", "")], "item_id string, text string")
    found = by_id(decontamination.find_quotes(odd, items))
    assert [(m.item, m.start, m.length) for m in found[11].matches] == [("q1", 0, 15)] and found[11].n_hit == 15
    assert [(m.item, m.start, m.length) for m in found[6].matches] == [("q2", 2, 2)]
    assert {i for i, r in found.items() if r.n_hit} == {6, 11, 12}
    kept = decontamination.remove_contaminated(odd, items)
    assert kept.columns == odd.columns and kept.count() == len(ODD) - 3
    assert decontamination.find_quotes(odd, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert decontamination.find_quotes(nothing, items).count() == 0


def test_byte_pairs_agree_with_the_library_and_decode_to_the_text(odd, nothing):
    import tiktoken

    ranks = byte_pairs.load_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=token_counts.PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
    for i, row in by_id(byte_pairs.encode_texts(odd, ranks)).items():
        assert [x for (x,) in struct.iter_unpack("<I", row.ids)] == library.encode_ordinary(ODD[i] or "")
        assert row.decoded == (ODD[i] or "").encode()
    assert byte_pairs.encode_texts(nothing, ranks).count() == 0


@pytest.mark.parametrize("remembered", [3, 1000])
def test_byte_pairs_of_words_met_in_earlier_batches(spark, monkeypatch, remembered):
    import tiktoken

    monkeypatch.setattr(byte_pairs, "BATCH_BYTES", 40)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", remembered)
    texts = ["", "one two three", "two three four five", None, "one two three", "five six seven one", "", "seven two", "eight one"] * 3
    ranks = byte_pairs.load_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=token_counts.PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    for i, row in by_id(byte_pairs.encode_texts(docs, ranks)).items():
        assert [x for (x,) in struct.iter_unpack("<I", row.ids)] == library.encode_ordinary(texts[i] or "")
        assert row.decoded == (texts[i] or "").encode()


def test_token_counts_agree_with_the_library(odd, nothing):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    for i, row in by_id(token_counts.count_tokens(odd, path)).items():
        count = len(library.encode(ODD[i] or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((ODD[i] or "").encode()), count, count > 1024)
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_fingerprints_compare_neighbours(odd, nothing):
    found = by_id(fingerprints.compare_with_next(odd))
    assert found[11].fingerprint == found[12].fingerprint and found[12].near_next == 1
    assert found[0].n_chars == 0 and len(found) == len(ODD)
    shifted = fingerprints.fingerprints([PASSAGE * 1 + " ".join(ODD[6:7] * 5), "Something else. " + PASSAGE + " ".join(ODD[6:7] * 5)])
    assert fingerprints.likeness(*shifted) > 0.5
    assert fingerprints.compare_with_next(nothing).count() == 0


@pytest.mark.parametrize("url, expected", [
    (None, ("", "", None, "allow")), ("example.org/es/", ("", "", None, "allow")), ("http://A.Example.ORG/es/x?q", ("a.example.org", "/es/x", "example.org/es/", "block")),
    ("x://example.org/en/12", ("example.org", "/en/12", "example.org/en/1", "block")), ("x://notorg/", ("notorg", "/", None, "allow")),
    ("x://b.com/de/", ("b.com", "/de/", "com/de/", "block")), ("x://spam-farm.net#a", ("spam-farm.net", "", None, "block")),
])
def test_url_rules(spark, url, expected):
    pages = spark.createDataFrame([(url, "old")], "url string, rule string")
    row = url_rules.judge_urls(pages, url_rules.SITES + url_rules.PATTERNS).first()
    assert (row.host, row.path, row.rule, row.verdict) == expected


def test_near_duplicates_match_brute_force(spark, odd, nothing):
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(0, 60, 2)] + [" ".join(base)] * 3 + ["w1 w2", "w1 w2", "w1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd.select(F.col("doc_id") + 100, "text"))
    rows = docs.collect()
    sets = {r.doc_id: {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if (w := spaced(r.text)) else set() for r in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and root[a] != root[b] and sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(docs, size=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_recurring_sentences_go_from_all_but_the_first_document(spark, odd, nothing):
    texts = [f"Own words of text number {'abcdef'[i]} stand here before it. {PASSAGE} Right." for i in range(4)] + [f"Only {PASSAGE[4:]}"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = by_id(line_templates.drop_recurring(docs))
    assert found[0].text == texts[0] and found[4].text == texts[4]
    assert all(PASSAGE not in found[i].text and found[i].n_dropped == 15 and found[i].text.startswith("Own words") for i in (1, 2, 3))
    assert {i: r.text for i, r in by_id(line_templates.drop_recurring(odd)).items()} == dict(enumerate(ODD))
    assert line_templates.drop_recurring(nothing).count() == 0


def test_recurring_short_lines_and_runs_of_short_sentences_go(spark):
    # Made-up pages: a menu line, a footer within a line of its own words, and a line that two pages share.
    names = ["amber", "birch", "cedar", "dune"]
    texts = [f"Share this page\nA note on {n}. Call us today. We never close. Ask for Ann.\n{'Seen twice' if i < 2 else n}" for i, n in enumerate(names)]
    found = by_id(line_templates.drop_recurring(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert found[0].text == texts[0] and found[0].n_dropped == 0
    assert [found[i].text.split() for i in (1, 2, 3)] == [f"A note on {x}".split() for x in ("birch. Seen twice", "cedar. cedar", "dune. dune")]
    assert {found[i].n_dropped for i in (1, 2, 3)} == {12}


def test_long_passages_go_from_the_second_document_on(spark):
    # Made-up texts: a passage of 60 words in short and long sentences, in two texts, and its first sentence in a third.
    passage = f"{PASSAGE} It is never late. Bring a coat and something warm to drink for the crossing. {' '.join(f'word{c}' for c in 'abcdefghijklmnopqrstuvwxyz')}."
    texts = [f"The first text begins in its own way. {passage} Then it ends.", f"Another one.\n{passage} More of its own.", f"Third. {PASSAGE}"]
    found = by_id(line_templates.drop_recurring(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_documents=4))
    assert found[1].text.split() == "Another one. More of its own.".split() and found[1].n_dropped == len(passage.split())
    assert all(found[i].text == texts[i] for i in (0, 2))


def test_rows_of_figures_that_differ_stay(spark):
    # Made-up tables: rows of numbers, rows with a label and units, and a sentence around many numbers.
    row = lambda i: " ".join(str(1000 * i + k) for k in range(10))
    texts = [f"{row(i)}\nTotal {row(i)}\n{i} kg {i + 1} kg {i + 2} kg {i + 3} kg\nThe mean daily rainfall was {row(i)} millimetres at the northern station" for i in range(5)]
    posts = [f"{t}\nRead {i} comments on this post or leave your own" for i, t in enumerate(texts)]
    found = by_id(line_templates.drop_recurring(spark.createDataFrame(list(enumerate(posts)), "doc_id long, text string")))
    assert found[0].text == posts[0] and all(found[i].text == texts[i] and found[i].n_dropped == 10 for i in range(1, 5))


def test_short_license_notices_are_labelled(spark, scratch):
    # Made-up notices.
    texts = ["A small tool. Released under the MIT License.", "Available under the Apache License, Version 2.0.", "The license of MIT students", "General Public License"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = by_id(queries.document_licenses(spark, scratch))
    assert [(found[i].labels, found[i].base_labels, found[i].n_base) for i in range(4)] == [("mit", "", 0), ("apache-2.0", "", 0), ("", "", 0), ("gpl", "gpl", 1)]
    assert [found[i].score for i in range(4)] == [1, 1, 0, 1]


def test_every_pair_counts_however_rare(spark):
    # Made-up texts: both orders have the same words, but only one of them was seen, once.
    texts = [(0, "alpha beta gamma delta"), (1, "beta alpha delta gamma")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = by_id(language_model.score_texts(docs, learn=F.col("doc_id") == 0))
    assert found[0].base_score == pytest.approx(found[1].base_score) and found[0].score > found[1].score + 0.001


def test_encoding_fails_if_tokens_decode_to_another_text(spark, odd, monkeypatch):
    docs, encode = odd.filter("doc_id < 7"), byte_pairs.encode_texts
    assert corpus_pipeline.encode(spark, docs, "").select("ids").toArrow().num_rows == 7
    monkeypatch.setattr(byte_pairs, "encode_texts", lambda *a: encode(*a).withColumn("decoded", F.lit(b"Hello")))
    with pytest.raises(Exception, match="decode to the text of document"):
        corpus_pipeline.encode(spark, docs, "").collect()


def test_large_group_of_near_copies_is_one_component(spark):
    """Made-up texts: 300 that differ from a common one in a word each, and 50 that share only a passage."""
    common = [f"w{i}" for i in range(120)]
    near = [(i, " ".join(common[:60] + [f"own{i}"] + common[61:])) for i in range(300)]
    passage = " ".join(common[:20])
    others = [(1000 + i, passage + " " + " ".join(f"x{i}y{j}" for j in range(60))) for i in range(50)]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(near + others, "doc_id long, text string")).collect()}
    assert found == {i: 0 for i, _ in near} | {i: i for i, _ in others}


def test_scores_equal_the_formula_with_rare_words_and_clashing_columns(spark, monkeypatch):
    """Made-up texts; only two words and the most frequent pairs are broadcast, the rest goes through the filter."""
    monkeypatch.setattr(language_model, "COMMON_WORDS", 2)
    monkeypatch.setattr(language_model, "COMMON_PAIRS", 8)
    texts = ["a b a b a c", "a b d", "new a b", None, "e e e e f", "a b a b a c"] * 3
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], "doc_id long, text string, chunk string, _row int")
    found = by_id(language_model.score_texts(docs, learn=F.col("doc_id") % 6 != 2))
    tokens = [[*spaced(t), None] for t in texts]
    learned = [t for i, t in enumerate(tokens) if i % 6 != 2]
    words, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip([None, *t], t))
    seen = Counter(words.values())
    total, discount = sum(words.values()), seen[1] / (seen[1] + 2 * seen[2]) if seen[1] else 0.5
    for i, t in enumerate(tokens):
        row, prior = found[i], language_model.PRIOR
        alone = {w: (words[w] - discount if words[w] else discount * len(words) + 1) / (total + 1) for w in t}
        exact = sum(log10((pairs[p, w] + prior * alone[w]) / (words[p] + prior)) for p, w in zip([None, *t], t))
        assert row.score == pytest.approx(exact, abs=0.12 * len(t))
        assert row.base_score == pytest.approx(sum(log10((words[w] + 1) / (total + len(words) + 1)) for w in t))
        assert (row.n_known, row.chunk, row._row) == (sum(w in words for w in t), "kept", 7)
