"""Alphabets: canonical labels, legal symbol sets and their column expressions.

Nucleotide sets follow the IUPAC ambiguity codes plus the gap symbol; protein is the
26 Latin letters plus the gap, with or without the translation stop ``*``.
Matching always ignores case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DNA = "DNA"
RNA = "RNA"
PROTEIN = "PROTEIN"
PROTEIN_TERM = "PROTEIN-TERM"
CANONICAL = (DNA, RNA, PROTEIN)

# Legal symbols per alphabet, lower case for nucleotides and upper case for protein:
# the bases, the IUPAC ambiguity codes r y m k s w h b v d n, and the gap '-'.
DNA_SYMBOLS = "acgtrymkswhbvdn-"
RNA_SYMBOLS = "acgurymkswhbvdn-"
# Protein without the stop symbol, and the stop-terminated variant used by readers and validation.
PROTEIN_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ-"
PROTEIN_TERM_SYMBOLS = PROTEIN_SYMBOLS + "*"

# Character classes matching one symbol OUTSIDE each set (case-insensitive by listing both cases).
ILLEGAL_DNA = "[^acgtrymkswhbvdnACGTRYMKSWHBVDN-]"
ILLEGAL_RNA = "[^acgurymkswhbvdnACGURYMKSWHBVDN-]"
ILLEGAL_PROTEIN = "[^A-Za-z*-]"

ILLEGAL_BY_ALPHABET = {DNA: ILLEGAL_DNA, RNA: ILLEGAL_RNA, PROTEIN: ILLEGAL_PROTEIN}


def normalize_key(alphabet: str) -> str:
    """Map a user-supplied alphabet name ('dna', 'Rna', ...) to its canonical label."""
    key = alphabet.strip().upper()
    if key not in CANONICAL:
        raise ValueError(f"unknown alphabet {alphabet!r}; expected one of {CANONICAL}")
    return key


def canonical_alphabet(label: Column) -> Column:
    """Exact-match mapping of a raw alphabet label to DNA, RNA or PROTEIN; anything else null."""
    return (
        F.when(label == F.lit(DNA), F.lit(DNA))
        .when(label == F.lit(RNA), F.lit(RNA))
        .when(label.isin(PROTEIN, PROTEIN_TERM), F.lit(PROTEIN))
    )


def illegal_pattern(alphabet: Column) -> Column:
    """Per-row regex class of illegal symbols for a canonical alphabet column (null otherwise)."""
    return (
        F.when(alphabet == F.lit(DNA), F.lit(ILLEGAL_DNA))
        .when(alphabet == F.lit(RNA), F.lit(ILLEGAL_RNA))
        .when(alphabet == F.lit(PROTEIN), F.lit(ILLEGAL_PROTEIN))
    )


def has_illegal_symbol(residues: Column, alphabet: str) -> Column:
    """True when residues hold a symbol outside the (literal) alphabet's set."""
    return residues.rlike(ILLEGAL_BY_ALPHABET[normalize_key(alphabet)])


def residue_case(residues: Column, alphabet: str) -> Column:
    """Nucleotides are emitted in lower case, proteins in upper case."""
    return F.upper(residues) if normalize_key(alphabet) == PROTEIN else F.lower(residues)


def has_illegal_symbol_by(residues: Column, alphabet: Column) -> Column:
    """Per-row variant of ``has_illegal_symbol``: ``alphabet`` is a canonical-label column."""
    return (
        F.when(alphabet == F.lit(DNA), residues.rlike(ILLEGAL_DNA))
        .when(alphabet == F.lit(RNA), residues.rlike(ILLEGAL_RNA))
        .otherwise(residues.rlike(ILLEGAL_PROTEIN))
    )


def residue_case_by(residues: Column, alphabet: Column) -> Column:
    """Per-row variant of ``residue_case`` for a canonical-label column."""
    return F.when(alphabet == F.lit(PROTEIN), F.upper(residues)).otherwise(F.lower(residues))
