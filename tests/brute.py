"""Brute-force, single-machine model of the landed-file formats, for checking the readers.

Plain Python over whole files, written from the format rules and independent of the
library's Spark code. Only for small test inputs.
"""

from __future__ import annotations

import bz2
import gzip
import re
import zlib

IUPAC = set("rymkswhbvdn-")
LEGAL = {
    "dna": set("acgt") | IUPAC,
    "rna": set("acgu") | IUPAC,
    "protein": set("abcdefghijklmnopqrstuvwxyz-*"),
}


def codec(name: str) -> str:
    for suffix, c in ((".gz", "gzip"), (".bz2", "bzip2"), (".deflate", "deflate"), (".bgz", "unsupported")):
        if name.endswith(suffix):
            return c
    return "none"


def decode(name: str, content: bytes):
    """(status, decoded bytes or None)."""
    c = codec(name)
    try:
        if c == "none":
            raw = content
        elif c == "gzip":
            raw = gzip.decompress(content)
        elif c == "bzip2":
            raw = bz2.decompress(content)
        elif c == "deflate":
            raw = zlib.decompress(content)
        else:
            return "unreadable", None
    except Exception:
        return "unreadable", None
    try:
        raw.decode("utf-8")
        return "ok", raw
    except UnicodeDecodeError:
        return "not_utf8", raw


def _valid_utf8(b: bytes) -> bool:
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def _lines(raw: bytes):
    return raw.replace(b"\r", b"").split(b"\n")


def fasta_units(raw: bytes):
    """Record units as byte strings: texts starting at a '>' line, plus non-blank lead text."""
    units, cur, lead = [], None, []
    for line in _lines(raw):
        if line.startswith(b">"):
            if cur is not None:
                units.append(cur)
            cur = [line]
        elif cur is None:
            lead.append(line)
        else:
            cur.append(line)
    if cur is not None:
        units.append(cur)
    out = [b"\n".join(u) for u in units]
    lead_text = b"\n".join(lead)
    if lead_text.strip():
        out.insert(0, lead_text)
    return out


def parse_fasta(raw: bytes, alphabet: str):
    """[(ok, header, residues)] per unit."""
    out = []
    for u in fasta_units(raw):
        ok = u.startswith(b">") and _valid_utf8(u)
        text = u.decode("utf-8", "replace")
        header, _, body = text.partition("\n")
        residues = re.sub(r"\s", "", body)
        ok = ok and all(ch.lower() in LEGAL[alphabet] for ch in residues)
        out.append((ok, header[1:], residues))
    return out


def flat_units(raw: bytes):
    """[(text bytes, ended)]: texts closed by a '//' line, plus a non-blank unended tail."""
    units, cur = [], []
    for line in _lines(raw):
        if line.rstrip(b" \t") == b"//":
            units.append((b"\n".join(cur), True))
            cur = []
        else:
            cur.append(line)
    tail = b"\n".join(cur)
    if tail.strip():
        units.append((tail, False))
    return units


def _joined(pieces):
    pieces = [p.strip() for p in pieces]
    s = " ".join(p for p in pieces if p)
    return s or None


def parse_flat_unit(text: bytes, ended: bool, fmt: str, alphabet: str | None):
    """dict of the unit's fields and ``ok``."""
    s = text.decode("utf-8", "replace")
    lines = s.split("\n")
    key = "LOCUS" if fmt == "genbank" else "ID"
    start = None
    for i, line in enumerate(lines):
        if (fmt == "genbank" and line.startswith("LOCUS")) or (fmt == "embl" and re.match(r"ID[ \t]", line)):
            start = i
            break
    rec = {"ended": ended, "has_header": start is not None, "name": None, "declared": None,
           "description": None, "residues": "", "no_residues": False, "table_lines": []}
    if start is not None:
        lines = lines[start:]
        head = lines[0][len(key):]
        tok = head.split()
        if fmt == "genbank":
            rec["name"] = tok[0] if tok else None
            m = re.search(r"(\d+)\s+(?:bp|aa)\b", head)
        else:
            rec["name"] = (tok[0].replace(";", "") or None) if tok else None
            m = re.search(r"(\d+)\s+(?:BP|AA)\.", head)
        rec["declared"] = int(m.group(1)) if m else None
        if fmt == "genbank":
            desc, in_def = [], False
            for line in lines:
                if line.startswith("DEFINITION"):
                    desc, in_def = [line[len("DEFINITION"):]], True
                    continue
                if in_def:
                    if line[:1] in (" ", "\t"):
                        desc.append(line)
                        continue
                    break
            rec["description"] = _joined(desc) if desc else None
            rec["no_residues"] = any(line.startswith("CONTIG") for line in lines)
            origin = [i for i, line in enumerate(lines) if line.startswith("ORIGIN")]
            block = "\n".join(lines[origin[0]:])[len("ORIGIN"):] if origin else ""
            feats = [i for i, line in enumerate(lines) if line.startswith("FEATURES")]
            if feats:
                table = []
                for line in lines[feats[0] + 1:]:
                    if line.startswith("ORIGIN") or line.startswith("CONTIG"):
                        break
                    table.append(line)
                rec["table_lines"] = table
        else:
            rec["description"] = _joined([line[2:] for line in lines if re.match(r"DE(?:[ \t]|$)", line)])
            rec["no_residues"] = any(re.match(r"CO[ \t]", line) for line in lines)
            sq = [i for i, line in enumerate(lines) if line.startswith("SQ")]
            block = "\n".join(lines[sq[0]:])[2:] if sq else ""
            block = block.split("\n", 1)[1] if "\n" in block else ""
            rec["table_lines"] = ["  " + line[2:] for line in lines if line.startswith("FT")]
        if fmt == "genbank" and origin:
            block = block.split("\n", 1)[1] if "\n" in block else ""
        residues = "" if rec["no_residues"] else re.sub(r"[\d\s]", "", block)
        if alphabet == "rna":
            residues = residues.replace("t", "u").replace("T", "U")
        rec["residues"] = residues
    count = len(rec["residues"])
    ok = ended and start is not None and _valid_utf8(text)
    ok = ok and (rec["no_residues"] or (rec["declared"] is not None and count == rec["declared"]))
    if alphabet is not None:
        ok = ok and all(ch.lower() in LEGAL[alphabet] for ch in rec["residues"])
    rec["ok"] = ok
    rec["count"] = count
    return rec


def features_of(table_lines):
    """[(type, location text)] from GenBank-layout feature lines."""
    feats = []
    for line in table_lines:
        if re.match(r" {5}\S", line):
            key, _, rest = line[5:].partition(" ")
            feats.append([key, [rest], False])
        elif feats and not feats[-1][2]:
            if line.strip().startswith("/"):
                feats[-1][2] = True
            else:
                feats[-1][1].append(line)
    return [(k, re.sub(r"\s", "", "".join(parts).split("/")[0])) for k, parts, _ in feats]


def parse_location(loc: str):
    """(spans [(lo, hi, complemented)], remote) by walking the location with a stack."""
    spans, remote, stack = [], False, []
    i = 0
    while i < len(loc):
        m = re.match(r"(complement|join|order)\(", loc[i:])
        if m:
            stack.append(m.group(1) == "complement")
            i += m.end()
            continue
        if loc[i] == ")":
            if stack:
                stack.pop()
            i += 1
            continue
        if loc[i] == ",":
            i += 1
            continue
        m = re.match(r"([A-Za-z][A-Za-z0-9_.]*:)?[<>]?(\d+)(?:(?:\.\.|\^|\.)[<>]?(\d+))?", loc[i:])
        if m:
            if m.group(1):
                remote = True
            else:
                a = int(m.group(2))
                b = int(m.group(3)) if m.group(3) else a
                spans.append((min(a, b), max(a, b), sum(stack) % 2 == 1))
            i += m.end()
            continue
        i += 1
    return spans, remote


def feature_row(name, source, key, loc):
    spans, remote = parse_location(loc)
    if spans:
        start = min(s[0] for s in spans) - 1
        end = max(s[1] for s in spans)
        n_comp = sum(1 for s in spans if s[2])
        strand = "REVERSE" if n_comp == len(spans) else "FORWARD" if n_comp == 0 else "UNKNOWN"
    else:
        start = end = strand = None
    ordered = sorted((s[0], s[1]) for s in spans)
    gap, reach = False, None
    for lo, hi in ordered:
        if reach is not None and lo > reach + 1:
            gap = True
        reach = hi if reach is None else max(reach, hi)
    return (name, source, key, start, end, strand, None), (remote or gap)


def kept_prefix(parsed, ok=lambda p: p[0]):
    out = []
    for p in parsed:
        if not ok(p):
            break
        out.append(p)
    return out


def fastq_records(raw: bytes):
    """List of (header, sequence, quality), or None when the file is malformed."""
    lines = raw.replace(b"\r", b"").split(b"\n")
    while lines and not lines[-1].strip():
        lines.pop()
    recs, i = [], 0
    try:
        text = [line.decode("utf-8") for line in lines]
    except UnicodeDecodeError:
        return None
    while i < len(text):
        if not text[i].startswith("@"):
            return None
        header = text[i][1:]
        i += 1
        seq = ""
        while i < len(text) and not text[i].startswith("+"):
            if not re.fullmatch(r"[A-Za-z]*", text[i]):
                return None
            seq += text[i]
            i += 1
        if i >= len(text) or text[i] not in ("+", "+" + header):
            return None
        i += 1
        qual = ""
        while len(qual) < len(seq):
            if i >= len(text):
                return None
            qual += text[i]
            i += 1
        if len(qual) != len(seq) or any(not 33 <= ord(c) <= 126 for c in qual):
            return None
        recs.append((header, seq, qual))
    return recs
