"""Plan shape: single-format scans parse without a shuffle, and decompress once."""

from __future__ import annotations

import re

import pytest

from seqframe import jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "read_fasta_dna", "read_rich_fasta_protein", "read_genbank_dna", "read_embl_rna",
    "read_genbank_rna_features", "read_compressed", "sniff_file_formats",
])
def test_loaders_do_not_shuffle(spark, sf001, name):
    plan = physical(getattr(jobs, name)(spark, sf001))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name", ["sequence_length_by_alphabet", "genbank_embl_agreement", "flatfile_to_fasta", "read_valid_prefix"])
def test_multi_format_jobs_scan_and_decode_once(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = physical(df)
    assert plan.count("FileScan parquet") == 1
    assert plan.count("ArrowEvalPython") == 1


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = physical(jobs.base_composition(spark, sf001))
    assert "ReadSchema: struct<alphabet:string,sequence:string>" in plan
    assert "IsNotNull(sequence)" in plan and "In(alphabet, [DNA,RNA])" in plan


@pytest.mark.parametrize("name", [
    "read_stats_by_run", "base_quality_by_run", "duplicate_reads_by_run", "approx_distinct_reads", "read_length_quantiles", "fastq_record_checks",
])
def test_read_statistics_shuffle_no_bases(spark, sf001, name):
    lines = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [lines[i + 1] for i, line in enumerate(lines[:-1]) if "Exchange" in line]
    assert below and all("HashAggregate" in line for line in below)
    assert not any(re.search(r"\b(sequence|quality|quality_scores|description)#", line) for line in below)


def test_same_rows_for_any_partitioning(spark, sf001):
    files = spark.read.parquet(f"{sf001}/seq_files.parquet")
    from seqframe.plans.summaries import loaded_sequences

    one = loaded_sequences(files.coalesce(1)).collect()
    many = loaded_sequences(files.repartition(13)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def _lambda_bodies(plan: str):
    """Balanced-parenthesis bodies of every lambdafunction(...) in a plan string."""
    out, start = [], 0
    while True:
        i = plan.find("lambdafunction(", start)
        if i < 0:
            return out
        depth, j = 0, i + len("lambdafunction")
        while j < len(plan):
            if plan[j] == "(":
                depth += 1
            elif plan[j] == ")":
                depth -= 1
                if depth == 0:
                    break
            j += 1
        out.append(plan[i:j])
        start = i + 1


@pytest.mark.parametrize("name", ["read_genbank_dna", "read_embl_protein", "read_fasta_rna", "read_fastq", "feature_sequences"])
def test_no_whole_text_work_inside_lambdas(spark, sf001, name):
    # Outer expressions used inside a lambda run once per element; splitting or
    # lower-casing a whole file or entry there makes the parse quadratic.
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    for body in _lambda_bodies(plan):
        assert "split(coalesce(text" not in body
        assert "lower(best" not in body
