"""Conversion rules and malformed-input policies on small inputs built here.

All sequences, headers and files below are made up for the tests.
"""

from __future__ import annotations

import bz2
import gzip
import zlib

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from compare import assert_same_rows
from seqframe.operators import features as FT
from seqframe.operators import reads as R
from seqframe.operators import sequences as S
from seqframe.plans import summaries as SM
from seqframe.sources import fasta, flatfile
from seqframe.sources.landing import LANDED_SCHEMA

FAILS = (PySparkException, Py4JJavaError)


def landed(spark, files):
    """files: (name, format, alphabet, bytes) -> landed-files DataFrame."""
    rows = [(i + 1, n, f, a, None, None, len(b), bytearray(b)) for i, (n, f, a, b) in enumerate(files)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def wrap(s, n=60):
    return "\n".join(s[i : i + n] for i in range(0, len(s), n))


def genbank(name, seq, locations, definition="test entry"):
    lines = [f"LOCUS       {name}  {len(seq)} bp    DNA     linear   SYN 01-JAN-2025",
             f"DEFINITION  {definition}", "FEATURES             Location/Qualifiers"]
    for key, loc in locations:
        lines.append(f"     {key:<16}{loc}")
        lines.append('                     /note="made up"')
    lines.append("ORIGIN")
    for i in range(0, len(seq), 60):
        chunk = seq[i : i + 60]
        groups = " ".join(chunk[j : j + 10] for j in range(0, len(chunk), 10))
        lines.append(f"{i + 1:>9} {groups}")
    lines.append("//")
    return ("\n".join(lines) + "\n").encode()


# Nine feature locations of the GenBank entry SCU49845, in file order.
PARITY_LOCATIONS = [
    ("source", "1..5028"), ("mRNA", "<1..>206"), ("CDS", "<1..206"), ("gene", "<687..>3158"),
    ("mRNA", "<687..>3158"), ("CDS", "687..3158"), ("gene", "complement(<3300..>4037)"),
    ("mRNA", "complement(<3300..>4037)"), ("CDS", "complement(3300..4037)"),
]


def test_genbank_parity_features(spark):
    seq = ("acgt" * 1257)[:5028]
    files = landed(spark, [("x.gbk", "genbank", "dna", genbank("SCU49845", seq, PARITY_LOCATIONS))])
    got = flatfile.read_flatfile_features(files, "genbank", "dna").collect()
    want = [
        ("SCU49845", "GenBank", "source", 0, 5028, "FORWARD", None),
        ("SCU49845", "GenBank", "mRNA", 0, 206, "FORWARD", None),
        ("SCU49845", "GenBank", "CDS", 0, 206, "FORWARD", None),
        ("SCU49845", "GenBank", "gene", 686, 3158, "FORWARD", None),
        ("SCU49845", "GenBank", "mRNA", 686, 3158, "FORWARD", None),
        ("SCU49845", "GenBank", "CDS", 686, 3158, "FORWARD", None),
        ("SCU49845", "GenBank", "gene", 3299, 4037, "REVERSE", None),
        ("SCU49845", "GenBank", "mRNA", 3299, 4037, "REVERSE", None),
        ("SCU49845", "GenBank", "CDS", 3299, 4037, "REVERSE", None),
    ]
    assert_same_rows(got, want)
    summary = SM.feature_type_strand_summary(files).collect()
    assert_same_rows(summary, [
        ("source", "FORWARD", 1, 5028), ("gene", "FORWARD", 1, 2472), ("mRNA", "FORWARD", 2, 2678),
        ("CDS", "FORWARD", 2, 2678), ("gene", "REVERSE", 1, 738), ("mRNA", "REVERSE", 1, 738),
        ("CDS", "REVERSE", 1, 738),
    ])


EMBL_SAMPLE = b"""ID   SEQ0000001; SV 1; linear; genomic DNA; STD; SYN; 12 BP.
XX
DE   small
DE   ring
XX
FH   Key             Location/Qualifiers
FT   gene            complement(<3..>9)
FT                   /gene="g1"
XX
SQ   Sequence 12 BP; 3 A; 3 C; 3 G; 3 T; 0 other;
     acgtacgtac gt                                                            12
//
"""


def test_embl_sample(spark):
    files = landed(spark, [("s.embl", "EMBL", "DNA", EMBL_SAMPLE)])
    assert_same_rows(flatfile.read_flatfile(files, "embl", "dna").collect(),
                     [("SEQ0000001", "small ring", "DNA", "acgtacgtacgt", 12)])
    assert_same_rows(flatfile.read_flatfile_features(files, "embl", "dna").collect(),
                     [("SEQ0000001", "EMBL", "gene", 2, 9, "REVERSE", None)])


def test_genbank_rna_maps_t_to_u_and_embl_agrees(spark):
    seq = "acgtacgtacgt"
    gb = genbank("E1", seq, [("gene", "complement(<3..>9)")], definition="small ring")
    files = landed(spark, [("e.gbk", "genbank", "rna", gb)])
    assert_same_rows(flatfile.read_flatfile(files, "genbank", "rna").collect(),
                     [("E1", "small ring", "RNA", "acguacguacgu", 12)])


@pytest.mark.parametrize("location,start,end,strand,bad", [
    ("join(1..4,9..12)", 0, 12, "FORWARD", True),
    ("join(1..4,5..12)", 0, 12, "FORWARD", False),
    ("complement(join(1..4,5..9))", 0, 9, "REVERSE", False),
    ("join(1..4,complement(5..9))", 0, 9, "UNKNOWN", False),
    ("5^6", 4, 6, "FORWARD", False),
    ("7", 6, 7, "FORWARD", False),
    ("join(J00194.1:5..9,2..4)", 1, 4, "FORWARD", True),
    ("order(1..3,3..6)", 0, 6, "FORWARD", False),
])
def test_locations(spark, location, start, end, strand, bad):
    files = landed(spark, [("l.gbk", "genbank", "dna", genbank("L1", "acgtacgtacgt", [("misc", location)]))])
    lenient = flatfile.read_flatfile_features(files, "genbank", "dna", stringency="lenient").collect()
    assert [(r.start, r.end, r.strand) for r in lenient] == [(start, end, strand)]
    strict = flatfile.read_flatfile_features(files, "genbank", "dna")
    if bad:
        with pytest.raises(FAILS):
            strict.collect()
    else:
        assert strict.count() == 1


def test_location_wrapped_over_lines(spark):
    text = genbank("W1", "acgt" * 30, [("CDS", "join(1..10,")]).replace(
        b"join(1..10,\n", b"join(1..10,\n                     11..20)\n")
    files = landed(spark, [("w.gbk", "genbank", "dna", text)])
    rows = flatfile.read_flatfile_features(files, "genbank", "dna").collect()
    assert [(r.start, r.end) for r in rows] == [(0, 20)]


def test_read_names(spark):
    # made-up headers: a space split, a tab kept, leading space, empty, null
    df = spark.createDataFrame(
        [("r1 x", "ac", "II"), ("r1\tx y", "ac", "II"), (" lead", "ac", "II"), ("", "ac", "II"), (None, "ac", "II"),
         (None, None, None)],
        "description string, sequence string, quality string",
    )
    got = [r.name for r in R.fastq_to_reads(df).collect()]
    assert got == ["r1", "r1\tx", "", "", None]
    with pytest.raises(FAILS):
        R.fastq_to_reads(df, stringency="strict").collect()


def test_fastq_to_reads_single_record(spark):
    df = spark.createDataFrame([("read/1", "actg", "e896")], "description string, sequence string, quality string")
    assert R.fastq_to_reads(df).collect()[0].asDict() == {
        "name": "read/1", "description": "read/1", "alphabet": "DNA", "sequence": "actg", "length": 4,
        "quality_scores": "e896"}


def test_export_headers(spark):
    reads = spark.createDataFrame(
        [("r1", "r1 x", "acgt", "IIII"), (None, "x", "acgt", "IIII"), (None, None, "acgt", "IIII"),
         ("r2", None, "acgt", "III"), ("read/1", None, "actg", "e896"), ("r3", "a\nb", "ac", "II")],
        "name string, description string, sequence string, quality_scores string",
    )
    got = R.reads_to_fastq(reads).collect()
    assert [r.description for r in got] == ["r1 r1 x", "x", "read/1"]
    lossless = R.reads_to_fastq(reads, lossless=True).collect()
    assert [r.description for r in lossless] == ["r1 x", "x", "read/1"]
    with pytest.raises(FAILS):
        R.reads_to_fastq(reads, stringency="strict").collect()


def test_type_terms_and_strand_tokens(spark):
    feats = [
        {"source": "s", "source_term": None, "type": "gene", "type_term": None, "spans": [{"min": 1, "max": 4}],
         "strand_token": "+", "name": "n1"},
        {"source": "s", "source_term": "ANY", "type": "gene", "type_term": "ANY", "spans": [{"min": 9, "max": 12}, {"min": 1, "max": 4}],
         "strand_token": "x", "name": None},
        {"source": "s", "source_term": "t", "type": "gene", "type_term": "CDS", "spans": [], "strand_token": ".", "name": None},
    ]
    df = spark.createDataFrame(
        [("e", "d", "DNA", "acgtacgtacgt", feats, 1, None), ("empty", None, "DNA", "ac", [], 1, None)],
        "name string, description string, alphabet string, sequence string, features array<struct<source:string,"
        "source_term:string,type:string,type_term:string,spans:array<struct<min:bigint,max:bigint>>,strand_token:string,"
        "name:string>>, version int, loaded_at timestamp",
    )
    got = FT.annotated_to_features(df).collect()
    assert [tuple(r) for r in got] == [
        ("e", "s", "gene", 0, 4, "FORWARD", "n1"),
        ("e", "s", "gene", 0, 12, None, None),
        ("e", "t", "CDS", None, None, "INDEPENDENT", None),
    ]
    with pytest.raises(FAILS):
        FT.annotated_to_features(df, stringency="strict").collect()


def test_alphabet_rules(spark):
    seqs = spark.createDataFrame(
        [("d", None, "DNA", "ACGTN", None), ("r", "x", "DNA", "acgu", None), ("p", "prot", "PROTEIN", "mgws*", None),
         ("u", None, "Dna", "acgt", None), ("n", None, "RNA", None, None)],
        "name string, description string, alphabet string, sequence string, length bigint",
    )
    got = S.validate_sequences(seqs).collect()
    assert [(r.name, r.alphabet, r.sequence, dict(r.annotation)) for r in got] == [
        ("d", "DNA", "acgtn", {}), ("p", "PROTEIN-TERM", "MGWS*", {"description_line": "prot"})]
    sym = {r.name: r.symbols for r in S.attach_alphabet_symbols(seqs).collect()}
    assert sym["p"] == "ABCDEFGHIJKLMNOPQRSTUVWXYZ-" and sym["u"] is None
    plain = spark.createDataFrame(
        [("DNA sequence", "DNA", "actg", None), ("RNA sequence", "RNA", "acug", {"description_line": "r"}),
         ("Protein sequence", "PROTEIN-TERM", "mgws", {}), ("odd", "weird", "x", None)],
        "name string, alphabet string, sequence string, annotation map<string,string>",
    )
    assert [(r.alphabet, r.description) for r in S.plain_to_sequences(plain).collect()] == [
        ("DNA", None), ("RNA", "r"), ("PROTEIN", None), (None, None)]
    with pytest.raises(FAILS):
        S.plain_to_sequences(plain, stringency="strict").collect()


def test_fasta_headers_and_wrapping(spark):
    text = b">s1 a>b\nacgt\nAC GT\n>s2\n\n"
    files = landed(spark, [("s.fa", "fasta", "dna", text)])
    assert_same_rows(fasta.read_fasta(files, "dna").collect(),
                     [("s1", "s1 a>b", "DNA", "acgtacgt", 8), ("s2", "s2", "DNA", "", 0)])
    assert_same_rows(fasta.read_rich_fasta(files, "dna").collect(),
                     [("s1", "a>b", "DNA", "acgtacgt", 8), ("s2", None, "DNA", "", 0)])


def test_codecs_give_the_same_rows(spark):
    text = b">a one\nacgt\nacgt\n>b two\nggcc\n"
    crlf = text.replace(b"\n", b"\r\n")
    files = landed(spark, [
        ("p.fa", "fasta", "dna", text), ("p.fa.gz", "fasta", "dna", gzip.compress(text)),
        ("p.fa.bz2", "fasta", "dna", bz2.compress(text)), ("p.fa.deflate", "fasta", "dna", zlib.compress(text)),
        ("c.fa", "fasta", "dna", crlf), ("g.fa.bgz", "fasta", "dna", gzip.compress(text)),
        ("broken.fa.gz", "fasta", "dna", b"not gzip at all"),
    ])
    rows = fasta.fasta_records(files, "dna").groupBy("file_id").count().collect()
    assert sorted((r.file_id, r["count"]) for r in rows) == [(1, 2), (2, 2), (3, 2), (4, 2), (5, 2)]


def test_malformed_policies(spark):
    text = b">g1\nacgt\n>bad\nac9t\n>g3\nacgt\n"
    files = landed(spark, [("m.fa", "fasta", "dna", text)])
    names = lambda mode: [r.name for r in fasta.read_fasta(files, "dna", on_malformed=mode).collect()]
    assert names("stop") == ["g1"]
    assert names("skip") == ["g1", "g3"]
    with pytest.raises(FAILS):
        names("fail")


def test_lead_text_and_invalid_utf8(spark):
    files = landed(spark, [
        ("j.fa", "fasta", "dna", b"junk\n>a\nac\n"),
        ("blank.fa", "fasta", "dna", b"\n  \n>a\nac\n"),
        ("latin.fa", "fasta", "dna", b">a\nac\n>b\xe9\nac\n"),
    ])
    got = sorted((r.file_id, r.name) for r in fasta.fasta_records(files, "dna").collect())
    assert got == [(2, "a"), (3, "a")]


def test_fasta_export_round_trip(spark, scratch):
    from seqframe.plans import export
    from seqframe.sources.landing import landed_files_from_paths

    seqs = spark.createDataFrame(
        [("s1", "s1 first", "DNA", "ACGT" * 40, None), ("s2", None, "DNA", "", None), ("s3", "bad\nline", "DNA", "ac", None)],
        "name string, description string, alphabet string, sequence string, length bigint",
    )
    drops = export.write_fasta(seqs, f"{scratch}/fa")
    assert drops["line break in header"] == 1
    files = landed_files_from_paths(spark, f"{scratch}/fa", "fasta", "dna", path_glob="part-*")
    dna = fasta.read_rich_fasta(files, "dna").collect()
    assert_same_rows([(r.name, r.sequence, r.length) for r in dna], [("s1", "acgt" * 40, 160), ("s2", "", 0)])
