"""The landed-file readers agree with a brute-force model of the formats."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

import brute
from compare import assert_same_rows
from seqframe import jobs

SCALES = ["sf0.001", "sf0.01", "odd"]
ALPHABETS = ["dna", "rna", "protein"]


def landed(tables_dir):
    con = duckdb.connect()
    return con.sql(
        f"SELECT file_id, file_name, format, alphabet, landed_at, content FROM read_parquet('{tables_dir}/seq_files.parquet')"
    ).fetchall()


def files_of(rows, fmt, alphabet=None):
    for fid, name, f, a, landed_at, content in rows:
        if f is None or f.lower() != fmt:
            continue
        if alphabet is not None and (a is None or a.lower() != alphabet):
            continue
        yield fid, name, bytes(content)


def expected_fasta(rows, alphabet, rich):
    out = []
    for fid, name, content in files_of(rows, "fasta", alphabet):
        status, raw = brute.decode(name, content)
        if raw is None:
            continue
        for ok, header, residues in brute.kept_prefix(brute.parse_fasta(raw, alphabet)):
            m = re.match(r"(\S*)", header)
            nm = m.group(1)
            if rich:
                rest = re.match(r"\S*\s+(.*)$", header, re.S)
                desc = rest.group(1) if rest and rest.group(1) else None
            else:
                desc = header
            seq = residues.upper() if alphabet == "protein" else residues.lower()
            out.append((nm, desc, alphabet.upper(), seq, len(residues)))
    return out


def kept_flat(rows, fmt, alphabet):
    for fid, name, content in files_of(rows, fmt, alphabet):
        status, raw = brute.decode(name, content)
        if raw is None:
            continue
        units = [brute.parse_flat_unit(t, e, fmt, alphabet) for t, e in brute.flat_units(raw)]
        for rec in brute.kept_prefix(units, ok=lambda r: r["ok"]):
            yield fid, rec


def expected_flat(rows, fmt, alphabet):
    out = []
    for _, rec in kept_flat(rows, fmt, alphabet):
        seq = rec["residues"].upper() if alphabet == "protein" else rec["residues"].lower()
        out.append((rec["name"], rec["description"], alphabet.upper(), seq, rec["count"]))
    return out


def expected_features(rows, fmt, alphabet):
    out, bad = [], False
    source = "GenBank" if fmt == "genbank" else "EMBL"
    for fid, rec in kept_flat(rows, fmt, alphabet):
        for key, loc in brute.features_of(rec["table_lines"]):
            row, flagged = brute.feature_row(rec["name"], source, key, loc)
            bad = bad or flagged
            out.append(row + (alphabet.upper(), fid))
    return out, bad


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_fasta_readers(spark, data_root, scale, alphabet):
    d = str(data_root / scale)
    rows = landed(d)
    assert_same_rows(getattr(jobs, f"read_fasta_{alphabet}")(spark, d).collect(), expected_fasta(rows, alphabet, False))
    assert_same_rows(getattr(jobs, f"read_rich_fasta_{alphabet}")(spark, d).collect(), expected_fasta(rows, alphabet, True))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("fmt", ["genbank", "embl"])
@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_flatfile_readers(spark, data_root, scale, fmt, alphabet):
    d = str(data_root / scale)
    rows = landed(d)
    got = getattr(jobs, f"read_{fmt}_{alphabet}")(spark, d).collect()
    assert_same_rows(got, expected_flat(rows, fmt, alphabet), label=f"{fmt} {alphabet}")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("fmt", ["genbank", "embl"])
@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_strict_feature_readers(spark, data_root, scale, fmt, alphabet):
    d = str(data_root / scale)
    want, bad = expected_features(landed(d), fmt, alphabet)
    df = getattr(jobs, f"read_{fmt}_{alphabet}_features")(spark, d)
    if bad:
        with pytest.raises((PySparkException, Py4JJavaError)):
            df.collect()
    else:
        assert_same_rows(df.collect(), [w[:7] for w in want])


@pytest.mark.parametrize("scale", SCALES)
def test_lenient_feature_ingest(spark, data_root, scale):
    d = str(data_root / scale)
    rows = landed(d)
    want = []
    for fmt in ("genbank", "embl"):
        for a in ALPHABETS:
            want += expected_features(rows, fmt, a)[0]
    assert_same_rows(jobs.ingest_flatfile_features(spark, d).collect(), want)


@pytest.mark.parametrize("scale", SCALES)
def test_flagship_summary(spark, data_root, scale):
    d = str(data_root / scale)
    feats, _ = expected_features(landed(d), "genbank", "dna")
    agg = {}
    for _, _, ftype, start, end, strand, *_ in feats:
        n, total = agg.get((ftype, strand), (0, 0))
        agg[(ftype, strand)] = (n + 1, total + (end - start if start is not None and end is not None else 0))
    want = [(k[0], k[1], n, t) for k, (n, t) in agg.items()]
    assert_same_rows(jobs.feature_type_strand_summary(spark, d).collect(), want)


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_read_fastq(spark, data_root, scale):
    d = str(data_root / scale)
    want, malformed = [], False
    for fid, name, content in files_of(landed(d), "fastq"):
        status, raw = brute.decode(name, content)
        recs = None if raw is None else brute.fastq_records(raw)
        if recs is None:
            malformed = True
            continue
        want += [(h.split(" ")[0], h, "DNA", s, len(s), q) for h, s, q in recs]
    assert_same_rows(jobs.read_fastq_lenient(spark, d).collect(), want)
    df = jobs.read_fastq(spark, d)
    if malformed:
        with pytest.raises((PySparkException, Py4JJavaError)):
            df.collect()
    else:
        assert_same_rows(df.collect(), want)


@pytest.mark.parametrize("scale", SCALES)
def test_read_compressed_and_sniff(spark, data_root, scale):
    d = str(data_root / scale)
    want_c, want_s = [], []
    for fid, name, fmt, a, landed_at, content in landed(d):
        status, raw = brute.decode(name, bytes(content))
        n = None if raw is None else len(raw)
        lines = None if raw is None else raw.count(b"\n") + (1 if raw and not raw.endswith(b"\n") else 0)
        want_c.append((fid, brute.codec(name), status, n, lines))
        detected = None
        if raw is not None:
            for line in raw.decode("utf-8", "replace").replace("\r", "").split("\n"):
                if line.strip():
                    detected = ("fastq" if line.startswith("@") else "fasta" if line.startswith(">")
                                else "genbank" if line.startswith("LOCUS") else "embl" if line.startswith("ID   ") else "unknown")
                    break
        want_s.append((fid, fmt.lower(), detected, None if detected is None else detected == fmt.lower()))
    assert_same_rows(jobs.read_compressed(spark, d).collect(), want_c)
    assert_same_rows(jobs.sniff_file_formats(spark, d).collect(), want_s)


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_valid_prefix_and_truncation(spark, data_root, scale):
    d = str(data_root / scale)
    want_p, want_t = [], []
    for fid, name, fmt, a, landed_at, content in landed(d):
        fmt_l, a_l = (fmt or "").lower(), (a or "").lower()
        if fmt_l not in ("fasta", "genbank", "embl") or a_l not in ALPHABETS:
            continue
        status, raw = brute.decode(name, bytes(content))
        if raw is None:
            flags = [False]
        elif fmt_l == "fasta":
            flags = [p[0] for p in brute.parse_fasta(raw, a_l)]
        else:
            flags = [brute.parse_flat_unit(t, e, fmt_l, a_l)["ok"] for t, e in brute.flat_units(raw)]
        first = next((i + 1 for i, ok in enumerate(flags) if not ok), None)
        want_p.append((fid, fmt_l, a_l, len(flags), len(flags) if first is None else first - 1, first))
    for fid, name, fmt, a, landed_at, content in landed(d):
        fmt_l = (fmt or "").lower()
        if fmt_l not in ("genbank", "embl"):
            continue
        status, raw = brute.decode(name, bytes(content))
        if raw is None:
            continue
        for i, (t, e) in enumerate(brute.flat_units(raw)):
            rec = brute.parse_flat_unit(t, e, fmt_l, None)
            if not e and not rec["has_header"]:
                continue
            if not e or (not rec["no_residues"] and rec["count"] != rec["declared"]):
                want_t.append((fid, i + 1, rec["name"], rec["declared"], rec["count"], e))
    assert_same_rows(jobs.read_valid_prefix(spark, d).collect(), want_p, label="prefix")
    assert_same_rows(jobs.truncated_flatfile_records(spark, d).collect(), want_t, label="truncated")
