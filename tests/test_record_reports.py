"""Proteins, GC windows, qualifiers and quality trimming against brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from seqframe import jobs
from seqframe.operators import reads as R
from seqframe.operators import sequences as S
from seqframe.sources import flatfile

NUCLEOTIDE = ("DNA", "RNA")


def catalog(spark, folder):
    rows = jobs.table(spark, folder, "annotated_records").collect()
    best = {}
    for r in sorted(rows, key=lambda r: (r.version, r.loaded_at, r.sequence)):
        best[r.name] = r
    return [r for r in best.values() if r.alphabet in NUCLEOTIDE]


def protein(feature, sequence):
    """Brute-force translation of one feature, or None if it isn't used."""
    kind = feature.type_term if feature.type_term not in (None, "ANY") else feature.type
    spans = feature.spans or []
    if kind != "CDS" or feature.strand_token not in ("+", "-") or not spans:
        return None
    if any(s.min is None or s.max is None or not 1 <= s.min <= s.max <= len(sequence) for s in spans):
        return None
    text = "".join(sequence[s.min - 1 : s.max] for s in sorted(spans, key=lambda s: (s.min, s.max))).lower().replace("u", "t")
    if feature.strand_token == "-":
        text = text[::-1].translate(str.maketrans("acgtrykmbvdh", "tgcayrmkvbhd"))
    stops, out = {"taa", "tag", "tga"}, ""
    acids = {"ttt": "F", "atg": "M", "tgg": "W", "gcn": "X", "ggg": "G", "aaa": "K", "cat": "H"}  # a sample; the rest is only checked for stops
    for i in range(0, len(text) - 2, 3):
        codon = text[i : i + 3]
        out += "*" if codon in stops else "X" if codon.strip("acgt") else acids.get(codon, ".")
    return out


def test_proteins(spark, data_root):
    folder = str(data_root / "odd")
    found = {(r.name, r.feature_index): r for r in jobs.translate_coding_features(spark, folder).collect()}
    wanted = {(e.name, i): protein(f, e.sequence) for e in catalog(spark, folder) for i, f in enumerate(e.features or [])}
    assert found.keys() == {k for k, p in wanted.items() if p is not None} and found
    for key, row in found.items():
        assert re.fullmatch(wanted[key].replace("*", r"\*"), row.protein) and row.n_stops == wanted[key].count("*")


def gc_windows(sequence, window, step, margin):
    text = (sequence or "").lower()
    share = lambda t: (t.count("g") + t.count("c")) / n if (n := sum(map(t.count, "acgtu"))) else None
    for start in range(0, max(1, len(text)), step):
        part = text[start : start + window]
        a, b = share(part), share(text)
        yield start, start + len(part), sum(map(part.count, "acgtu")), a, b, None if a is None or b is None else abs(a - b) > margin
        if start + window >= len(text):
            return


def test_gc_windows(spark, data_root):
    folder = str(data_root / "odd")
    rows = [("catalog", r.name, r.sequence) for r in catalog(spark, folder)]
    rows += [("reference", r.name, r.sequence) for r in jobs.table(spark, folder, "reference_sequences").collect() if r.alphabet in NUCLEOTIDE]
    wanted = {(source, name, *w) for source, name, text in rows for w in gc_windows(text, 1000, 500, 0.1)}
    assert {tuple(r) for r in jobs.gc_content_by_record(spark, folder).collect()} == wanted
    # Lengths around the window's, made up for this test.
    texts = [None, "", "n-", *["gattaca" * 9][:1], *("gc" * n + "at" for n in range(1, 14))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "name long, sequence string")
    assert {tuple(r) for r in S.gc_windows(df, 12, 4).collect()} == {(i, *w) for i, t in enumerate(texts) for w in gc_windows(t, 12, 4, 0.1)}


def qualifiers(table):
    """Brute-force reading of a feature table, line by line."""
    rows, feature, number, parts = [], -1, 0, None

    def close():
        if parts:
            key, equals, first = parts[0].partition("=")
            value = " ".join([first.strip(), *parts[1:]])
            value = value.removeprefix('"').removesuffix('"').replace('""', '"')
            rows.append((feature, number, key, ("".join(value.split()) if key == "translation" else value) if equals else None))

    for line in table.rstrip("\n").split("\n"):
        is_open = parts and sum(p.count('"') for p in parts) % 2
        if re.match(r" {5}\S", line):
            close()
            feature, number, parts = feature + 1, 0, None
        elif line.strip().startswith("/") and not is_open and feature >= 0:
            close()
            number, parts = number + 1, [line.strip()[1:]]
        elif parts:
            parts.append(line.strip())
    close()
    return rows


def test_qualifiers(spark, data_root):
    files = jobs.table(spark, str(data_root / "odd"), "seq_files")
    known = defaultdict(str)
    for fmt in ("genbank", "embl"):
        for alphabet in ("dna", "rna", "protein"):
            for r in flatfile.flatfile_records(files, fmt, alphabet).collect():
                known[r.file_id, r.record_no, r.name] = r.table
    wanted = sorted((f, n, i, q, name, k, v or "") for (f, n, name), t in known.items() for i, q, k, v in qualifiers(t))
    found = jobs.flatfile_feature_qualifiers(spark, str(data_root / "odd")).drop("feature_type").collect()
    assert sorted((*r[:-1], r.value or "") for r in found) == wanted and wanted
    # A made-up table with open quotes, marks inside them, doubled quotes and keys without a value.
    odd = """     gene            1..9
                     /gene="a"
                     /note="says ""/x"" and
                     /not=a key"
                     /pseudo
     CDS             join(1..3,
                     5..9)
                     /translation="MK
                     L V"
                     /codon_start=1
     misc            5
     tRNA            7
                     /note="never closed
                     /gene="b"""
    df = spark.createDataFrame([(1, 1, "r", odd), (1, 2, None, ""), (2, 1, "s", None)], "file_id long, record_no long, name string, table string")
    rows = [(r.feature_index, r.qualifier_no, r.key, r.value) for r in flatfile.feature_qualifiers(df).collect()]
    assert sorted(rows) == sorted(qualifiers(odd))
    assert ("note", 'says "/x" and /not=a key') in {r[2:] for r in rows}


def kept(quality, window, threshold):
    size = min(window, len(quality))
    for i in range(len(quality) - size + 1 if size else 0):
        if sum(ord(c) - 33 for c in quality[i : i + size]) < threshold * size:
            return i
    return len(quality)


def test_quality_trimming(spark, data_root):
    folder = str(data_root / "odd")
    runs = defaultdict(list)
    for r in jobs._staged(spark, folder).collect():
        usable = r.sequence is not None and r.quality_scores is not None and len(r.sequence) == len(r.quality_scores)
        runs[r.run_id].append((len(r.sequence), kept(r.quality_scores, 4, 20)) if usable else None)
    wanted = {}
    for run, reads in runs.items():
        good = [r for r in reads if r]
        before, after = zip(*good) if good else ((), ())
        ends = [f(x) if x else None for f in (min, lambda x: sum(x) / len(x), max) for x in (before, after)]
        wanted[run] = (len(good), len(reads) - len(good), sum(a < b for b, a in good), sum(a == 0 for a in after), sum(before), sum(after), *ends)
    found = {r.run_id: tuple(r)[1:] for r in jobs.reads_by_quality_window(spark, folder).collect()}
    assert found.keys() == wanted.keys()
    for run in found:
        assert found[run] == pytest.approx(wanted[run])


def test_trimmed_reads_are_cut_alike(spark):
    rows = [("ACGTACGT", "IIII!!!!"), ("ACG", "!!!"), ("ACG", "III"), ("", ""), (None, "II"), ("ACGT", "II"), ("ACGTA", "I!!!!")]
    df = spark.createDataFrame(rows, "sequence string, quality_scores string")
    found = [(r.sequence, r.quality_scores, r.usable) for r in R.trim_by_quality(df).collect()]
    assert found == [("ACG", "III", True), ("", "", True), ("ACG", "III", True), ("", "", True), (None, "II", False), ("ACGT", "II", False), ("", "", True)]
