"""Assembly, screening and clustering against brute force, on tables and on made-up genomes."""

from __future__ import annotations

import random

import pytest

import brute_genomes as brute
from seqframe import jobs
from seqframe.operators import contigs, references
from seqframe.operators.kmers import distinct_kmers, label_hits, packed_kmer_counts


def made_up_reads():
    """Reads of a line, a repeat, two rings and a hairpin, from both strands, some with odd letters."""
    draw = random.Random(6)
    bases = lambda n: "".join(draw.choices("ACGT", k=n))
    line, ring, small, shared = bases(300), bases(90), bases(12), bases(25)
    genomes = [line, ring * 3, small * 8, bases(40) + shared + bases(40), bases(40) + shared + bases(40), shared + brute.twin(shared), "A" * 60]
    reads = []
    for genome in genomes:
        for _ in range(4):
            at = draw.randrange(20)
            reads += [genome[at:], brute.twin(genome)[at:].lower()]
    return [*reads, None, "", "ACG", line[:50] + "N" + line[51:100], line[100:200] * 1]


def test_contigs_equal_brute_force(spark):
    reads = made_up_reads()
    df = spark.createDataFrame([(r,) for r in reads], "sequence string").repartition(3)
    for k, least in ((11, 3), (31, 1)):
        found = {r.contig: (r.length, r.mean_count) for r in contigs.assemble_contigs(df, k, least).collect()}
        wanted = brute.contigs(reads, k, least)
        assert found == {c: (len(c), pytest.approx(n)) for c, n in wanted.items()}
        parted = {r.contig: (r.length, r.mean_count) for r in contigs.assemble_contigs(df, k, least, part_kmers=20).collect()}
        assert parted == found
    assert contigs.assemble_contigs(df.limit(0)).count() == 0


def test_kmers_are_joined_before_they_are_moved_again(spark):
    text = "".join(random.Random(8).choices("ACGT", k=5000))
    kmers = packed_kmer_counts(spark.createDataFrame([(text,)], "sequence string"), 31)
    pieces = contigs.fragments(kmers, 31, 50).collect()
    assert len(pieces) < 2 * 4970 / 5
    assert sum(p.n for p in pieces) == 2 * 4970


def test_genome_jobs_equal_brute_force(spark, data_root):
    folder = str(data_root / "odd")
    reads = [(r.run_id, r.sequence) for r in jobs._run_reads(spark, folder).select("run_id", "sequence").collect()]
    known = {r.name: r.sequence for r in jobs.table(spark, folder, "reference_sequences").collect()}
    assert {tuple(r) for r in jobs.screen_reads_against_references(spark, folder).collect()} == brute.screened(reads, known, 21)
    assert {tuple(r) for r in jobs.cluster_reference_strains(spark, folder).collect()} == brute.clusters(known, 21)
    assert {r.contig: r.mean_count for r in jobs.assemble_contigs(spark, folder).collect()} == pytest.approx(brute.contigs([s for _, s in reads], 31, 3))


def test_strains_link_through_others(spark):
    # Made-up strains: each shares enough with the next one only; copies, a twin, and rows without k-mers.
    text = "".join(random.Random(7).choices("ACGT", k=400))
    known = {f"s{i}": text[i * 30 : i * 30 + 100] for i in range(6)} | {"copy": text[:100].lower(), "twin": brute.twin(text[30:130]), "none": "ACGT", "empty": "", "alone": text[::-1]}
    df = spark.createDataFrame(list(known.items()), "name string, sequence string").repartition(4)
    assert {tuple(r) for r in references.cluster_references(df, 21).collect()} == brute.clusters(known, 21)


def test_reads_are_looked_up_by_stretches(spark):
    text = "".join(random.Random(9).choices("ACGT", k=2000))
    reads = [(0, text), (1, brute.twin(text).lower()), (2, text[:100] + "N" + text[:100]), (3, text[::-1]), (4, None), (5, "ACGT")]
    df = spark.createDataFrame(reads, "id long, sequence string").repartition(2)
    index = distinct_kmers(spark.createDataFrame([(7, text)], "label long, sequence string"), 21)
    rows = label_hits(df, index, 21).collect()
    assert {i: sum(r.hits for r in rows if r.id == i) for i in range(6)} == {0: 1980, 1: 1980, 2: 80, 3: 0, 4: 0, 5: 0}
    assert {r.label for r in rows} == {7}
    assert len(rows) < (2 * 1980 + 80) / 4
