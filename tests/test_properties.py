"""GenBank and EMBL texts of the same made-up entries read back the same way."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seqframe.sources import flatfile
from seqframe.sources.landing import LANDED_SCHEMA


def _span(draw, n):
    lo = draw(st.integers(1, n))
    hi = draw(st.integers(lo, n))
    return lo, hi


@st.composite
def entries(draw):
    out = []
    for i in range(draw(st.integers(1, 3))):
        seq = draw(st.text(alphabet="acgtn", min_size=1, max_size=150))
        n = len(seq)
        feats = []
        for _ in range(draw(st.integers(0, 4))):
            lo, hi = _span(draw, n)
            loc = f"{lo}..{hi}" if lo != hi else f"{lo}"
            if draw(st.booleans()):
                lo2, hi2 = _span(draw, n)
                loc = f"join({loc},{lo2}..{hi2})"
            if draw(st.booleans()):
                loc = f"complement({loc})"
            feats.append((draw(st.sampled_from(["gene", "CDS", "misc_feature"])), loc))
        desc = draw(st.text(alphabet="abcxyz ", min_size=1, max_size=40)).strip() or "d"
        out.append((f"E{i:05d}", desc, seq, feats))
    return out


def genbank_text(entries):
    lines = []
    for name, desc, seq, feats in entries:
        lines += [f"LOCUS       {name}  {len(seq)} bp    DNA     linear   SYN 01-JAN-2025", f"DEFINITION  {desc}",
                  "FEATURES             Location/Qualifiers"]
        for key, loc in feats:
            lines += [f"     {key:<16}{loc}", '                     /note="made up"']
        lines.append("ORIGIN")
        for i in range(0, len(seq), 60):
            chunk = seq[i : i + 60]
            lines.append(f"{i + 1:>9} " + " ".join(chunk[j : j + 10] for j in range(0, len(chunk), 10)))
        lines.append("//")
    return "\n".join(lines) + "\n"


def embl_text(entries):
    lines = []
    for name, desc, seq, feats in entries:
        lines += [f"ID   {name}; SV 1; linear; genomic DNA; STD; SYN; {len(seq)} BP.", "XX", f"DE   {desc}", "XX",
                  "FH   Key             Location/Qualifiers"]
        for key, loc in feats:
            lines += [f"FT   {key:<16}{loc}", 'FT                   /note="made up"']
        lines.append(f"SQ   Sequence {len(seq)} BP;")
        for i in range(0, len(seq), 60):
            chunk = seq[i : i + 60]
            lines.append("     " + " ".join(chunk[j : j + 10] for j in range(0, len(chunk), 10)) + f"   {min(i + 60, len(seq))}")
        lines.append("//")
    return "\n".join(lines) + "\n"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entries())
def test_genbank_and_embl_agree(spark, ents):
    rows = [(1, "a.gbk", "genbank", "dna", None, None, 0, bytearray(genbank_text(ents).encode())),
            (2, "a.embl", "embl", "dna", None, None, 0, bytearray(embl_text(ents).encode()))]
    files = spark.createDataFrame(rows, LANDED_SCHEMA)
    gb = sorted(map(tuple, flatfile.read_flatfile(files, "genbank", "dna").collect()))
    em = sorted(map(tuple, flatfile.read_flatfile(files, "embl", "dna").collect()))
    assert gb == em == sorted((n, d, "DNA", s, len(s)) for n, d, s, _ in ents)
    cols = ["reference_name", "feature_type", "start", "end", "strand"]
    gbf = sorted(map(tuple, flatfile.read_flatfile_features(files, "genbank", "dna", stringency="lenient").select(cols).collect()))
    emf = sorted(map(tuple, flatfile.read_flatfile_features(files, "embl", "dna", stringency="lenient").select(cols).collect()))
    assert gbf == emf
    assert len(gbf) == sum(len(f) for *_, f in ents)
