"""Loading files by path: the rows of the landed-file loaders, wherever the files are split."""

from __future__ import annotations

import bz2
import gzip
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seqframe.sources import by_path, fasta, flatfile
from seqframe.sources.landing import landed_files_from_paths


def record(draw, i, wrap=0):
    """A made-up FASTQ record; its quality often starts with '@' or '+'."""
    size = draw.randrange(1, 90)
    bases = "".join(draw.choices("ACGTN", k=size))
    quality = draw.choice("@+I") + "".join(draw.choices("@+#IJ~", k=size - 1))
    if wrap:
        bases, quality = ("\n".join(x[j : j + wrap] for j in range(0, size, wrap)) for x in (bases, quality))
    return f"@r{i} run é\n{bases}\n+\n{quality}\n"


@pytest.fixture(scope="module")
def fastq_folder(tmp_path_factory):
    draw, folder = random.Random(4), tmp_path_factory.mktemp("fastq")
    plain = "".join(record(draw, i) for i in range(40))
    files = {
        "plain": plain.encode(), "crlf": plain.replace("\n", "\r\n").encode(), "packed.bz2": bz2.compress(plain.encode()), "packed.gz": gzip.compress(plain.encode()),
        "wrapped": "".join(record(draw, i, 30) for i in range(20)).encode(), "blank_tail": (plain + "\n" * 200 + " \n").encode(),
        "blank_inside": plain.replace("@r30 ", "\n@r30 ").encode(), "cut_off": plain.encode()[:-5], "no_end": plain.rstrip("\n").encode(),
        "latin": plain.replace("é", "e", 1).encode().replace("é".encode(), b"\xe9", 1), "no_plus": plain.replace("\n+\n", "\n", 1).encode(),
        "empty": b"", "blank": b"\n\n", "packed.bgz": gzip.compress(b"x"), "short": b"@a\nA\n+\nI", "no_bases": b"@a\n\n+\n\n@b x\nAC\n+\nII\n@c\n\n+\n\n",
    }
    for name, content in files.items():
        (folder / f"{name}").write_bytes(content)
    return str(folder)


@pytest.fixture(params=["900b", "128m"])
def split(request, spark):
    for key, value in (("spark.sql.files.maxPartitionBytes", request.param), ("spark.sql.files.openCostInBytes", "1")):
        spark.conf.set(key, value)
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def counted(df):
    name = F.substring_index(df.columns[0], "/", -1)
    return Counter(map(tuple, df.withColumn(df.columns[0], name).collect()))


def test_sequences_are_those_of_landed_files(spark, tmp_path, split):
    # Made-up records, one far longer than a split, with a bad one near the end of two files.
    draw = random.Random(5)
    sizes = [draw.randrange(200) for _ in range(20)] + [4000]
    bases = ["".join(draw.choices("acgt", k=n)) for n in sizes]
    genbank = "".join(f"LOCUS       G{i} {len(b)} bp DNA\nDEFINITION  made up\nORIGIN\n        1 {b}\n//\n" for i, b in enumerate(bases))
    files = {
        "fasta/good": "\n" + "".join(f">s{i} some > text\n{b}\n" for i, b in enumerate(bases)) + ">last", "fasta/lead": "junk\n>a\nacgt\n",
        "fasta/bad": "".join(f">s{i}\n{b}{'!' * (i == 15)}\n" for i, b in enumerate(bases)), "fasta/empty": "",
        "genbank/good": genbank + "\n\n", "genbank/cut": genbank[:-3], "genbank/bad": genbank.replace("G12 ", "G12 1"), "genbank/lead": "//\n" + genbank,
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    groups = [(str(tmp_path / fmt), fmt, "dna") for fmt in ("fasta", "genbank")]
    landed = {fmt: landed_files_from_paths(spark, path, fmt, "dna") for path, fmt, _ in groups}
    wanted = Counter()
    for fmt, rows in (("fasta", fasta.fasta_records(landed["fasta"], "dna", rich=True)), ("genbank", flatfile.flatfile_records(landed["genbank"], "genbank", "dna"))):
        named = rows.join(landed[fmt].select("file_id", F.concat_ws("-", F.lit(fmt), F.substring_index("file_name", "/", -1)).alias("path")), "file_id")
        wanted += counted(named.select("path", *fasta.SEQUENCE_COLUMNS))
    found = by_path.load_sequences(spark, groups).withColumn("path", F.regexp_replace("path", "/([^/]*)$", "-$1"))
    assert counted(found) == wanted
    assert sum(wanted.values()) > 60


def test_unknown_formats_are_refused(spark):
    with pytest.raises(ValueError):
        by_path.load_sequences(spark, [("x", "sam", "dna")])
