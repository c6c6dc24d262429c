"""Statistics against exact brute-force values, catalog merging, ingest and streams."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows
from seqframe import jobs
from seqframe.operators import catalog as C
from seqframe.operators import kmers as K
from seqframe.operators import reads as R
from seqframe.plans import incremental, ingest
from seqframe.streaming import ingest as ST


def staged_python(tables_dir):
    rows = duckdb.sql(
        f"SELECT run_id, source_file, record_no, description, sequence, quality FROM read_parquet('{tables_dir}/fastq_records.parquet')"
    ).fetchall()
    once = {}
    for r in rows:
        if r[3] is None and r[4] is None and r[5] is None:
            continue
        once[(r[1], r[2])] = r
    return list(once.values())


def test_kmer_counts_small_k(spark, sf0001):
    k = 5
    want = Counter()
    comp = str.maketrans("ACGT", "TGCA")
    for r in staged_python(sf0001):
        s = (r[4] or "").upper()
        for i in range(len(s) - k + 1):
            w = s[i : i + k]
            if set(w) <= set("ACGT"):
                want[min(w, w.translate(comp)[::-1])] += 1
    staged = R.staged_reads(spark.read.parquet(f"{sf0001}/fastq_records.parquet"))
    assert dict((r.kmer, r.n) for r in K.kmer_counts(staged, k).collect()) == dict(want)
    assert dict((r.kmer, r.n) for r in K.kmer_counts_packed(staged, k).collect()) == dict(want)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {}
    total = set()
    for r in staged_python(sf001):
        if r[4]:
            exact.setdefault(r[0], set()).add(r[4].upper())
            total.add(r[4].upper())
    got = {r.run_id: r.approx_distinct for r in jobs.approx_distinct_reads(spark, sf001).collect()}
    for run, seqs in exact.items():
        assert abs(got[run] - len(seqs)) <= 0.05 * len(seqs)
    assert abs(got[None] - len(total)) <= 0.05 * len(total)


def test_length_quantiles_rank_error(spark, sf001):
    lengths = {}
    for r in staged_python(sf001):
        if r[4] is not None:
            lengths.setdefault(r[0], []).append(len(r[4]))
    for row in jobs.read_length_quantiles(spark, sf001).collect():
        ls = sorted(lengths[row.run_id])
        n = len(ls)
        assert row.n_reads == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in ls
            ranks = [i + 1 for i, x in enumerate(ls) if x == v]
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_catalog_merge_is_idempotent_and_order_free(spark, sf001, scratch):
    annotated = spark.read.parquet(f"{sf001}/annotated_records.parquet")
    a, b = annotated.randomSplit([0.5, 0.5], seed=7)
    want = C.sequence_catalog(annotated).collect()
    C.upsert_catalog(spark, a, f"{scratch}/c1")
    C.upsert_catalog(spark, b, f"{scratch}/c1")
    once = C.upsert_catalog(spark, b, f"{scratch}/c1").collect()
    C.upsert_catalog(spark, b, f"{scratch}/c2")
    other = C.upsert_catalog(spark, a, f"{scratch}/c2").collect()
    assert_same_rows(once, want)
    assert_same_rows(other, want)


def test_ingest_ledger_and_tables(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/seq_files.parquet")
    ledger = {r.file_id: r for r in ingest.ingest_files(spark, files, scratch).collect()}
    assert len(ledger) == files.count()
    prefix = {r.file_id: r for r in jobs.read_valid_prefix(spark, sf001).collect()}
    relanded = {r.file_id: r for r in jobs.relanded_files(spark, sf001).collect()}
    for fid, row in ledger.items():
        if fid in relanded and relanded[fid].copy_no > 1:
            assert row.status == "duplicate" and row.records_kept is None
        elif row.target == "sequences":
            p = prefix[fid]
            assert (row.records_kept, row.records_dropped) == (p.records_kept, p.records_total - p.records_kept)
    reads = ingest.table(spark, scratch, "reads")
    fq_loaded = sum(r.records_kept for r in ledger.values() if r.target == "reads" and r.status == "loaded")
    assert reads.count() == fq_loaded
    records = ingest.table(spark, scratch, "sequences")
    assert records.count() == sum(r.records_kept for r in ledger.values() if r.target == "sequences" and r.status != "duplicate")
    quarantined = ingest.table(spark, scratch, "quarantine")
    dropped = sum(r.records_dropped or 0 for r in ledger.values() if r.target == "sequences" and r.status != "duplicate")
    rejected = sum(1 for r in ledger.values() if r.target == "reads" and r.status == "rejected")
    assert quarantined.count() == dropped + rejected
    assert quarantined.filter("reason is null").count() == 0


def test_incremental_equals_one_run(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/seq_files.parquet")
    one = ingest.ingest_files(spark, files, f"{scratch}/one").collect()
    times = sorted(r.landed_at for r in files.select("landed_at").collect())
    cuts = [times[len(times) // 3], times[len(times) // 3], times[2 * len(times) // 3], times[-1]]
    state = f"{scratch}/inc"
    incremental.ingest_run(spark, files.filter(F.col("landed_at") <= F.lit(cuts[0])), state, commit=False)
    ledger = incremental.incremental_ingest(spark, files, state, cuts).collect()
    assert_same_rows(ledger, one)
    for name in ("reads", "sequences", "features"):
        a = incremental.committed_table(spark, state, name)
        b = ingest.table(spark, f"{scratch}/one", name)
        assert_same_rows(a.select(*b.columns).collect(), b.collect(), label=name)


def _split_landings(tables_dir, out_dir, n_parts):
    """Write the landed-files table as several Parquet files in landed_at order."""
    table = pq.read_table(f"{tables_dir}/seq_files.parquet").sort_by("landed_at")
    os.makedirs(out_dir)
    step = max(1, -(-table.num_rows // n_parts))
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), f"{out_dir}/part-{i:06d}.parquet")


def test_streams_restart_and_match_batch(spark, sf001, scratch):
    src = f"{scratch}/landing"
    _split_landings(sf001, src, 4)
    out = f"{scratch}/fq"
    first = ST.stream_ingest_fastq(spark, ST.landed_stream(spark, src, files_per_trigger=1), out).collect()
    again = ST.stream_ingest_fastq(spark, ST.landed_stream(spark, src, files_per_trigger=1), out).collect()
    assert_same_rows(again, first)
    files = spark.read.parquet(f"{sf001}/seq_files.parquet")
    batch = ingest.ingest_files(spark, files, f"{scratch}/batch")
    loaded = batch.filter((F.col("target") == "reads") & (F.col("status") == "loaded")).select("file_id")
    want = ingest.table(spark, f"{scratch}/batch", "reads").join(loaded, "file_id", "left_semi")
    assert_same_rows(first, want.select(*ST.FASTQ_RESULT_COLUMNS).collect())

    vol = ST.landing_volume_by_day(spark, ST.landed_stream(spark, src, files_per_trigger=1), f"{scratch}/vol").collect()
    vol_again = ST.landing_volume_by_day(spark, ST.landed_stream(spark, src, files_per_trigger=1), f"{scratch}/vol").collect()
    cols, want_vol = duck_rows(open(jobs.__file__.replace("jobs.py", "sql/landing_volume_by_day.sql")).read(), sf001, ["seq_files"])
    assert_same_rows(vol, want_vol)
    assert_same_rows(vol_again, want_vol)

    feats = ST.stream_ingest_flatfile_features(spark, ST.landed_stream(spark, src, files_per_trigger=1), f"{scratch}/ft").collect()
    dups = {r.file_id for r in jobs.relanded_files(spark, sf001).collect() if r.copy_no > 1}
    want_feats = [r for r in jobs.ingest_flatfile_features(spark, sf001).collect() if r.file_id not in dups]
    assert_same_rows(feats, want_feats)


def test_stream_keeps_earliest_copy_when_it_arrives_late(spark, sf001, scratch):
    table = pq.read_table(f"{sf001}/seq_files.parquet").sort_by("landed_at")
    rel = {r.file_id: r for r in jobs.relanded_files(spark, sf001).collect()}
    if not any(r.copy_no > 1 for r in rel.values()):
        pytest.skip("no re-landed file at this scale")
    src = f"{scratch}/landing"
    os.makedirs(src)
    rows = table.to_pylist()
    late_first = [r for r in rows if r["file_id"] in rel and rel[r["file_id"]].copy_no == 1]
    rest = [r for r in rows if r not in late_first]
    import pyarrow as pa

    pq.write_table(pa.Table.from_pylist(rest, schema=table.schema), f"{src}/part-0.parquet")
    out = f"{scratch}/fq"
    ST.stream_ingest_fastq(spark, ST.landed_stream(spark, src), out)
    ST.stream_ingest_flatfile_features(spark, ST.landed_stream(spark, src), f"{scratch}/ft")
    pq.write_table(pa.Table.from_pylist(late_first, schema=table.schema), f"{src}/part-1.parquet")
    got = ST.stream_ingest_fastq(spark, ST.landed_stream(spark, src), out)
    got_ids = {r.file_id for r in got.select("file_id").distinct().collect()}
    assert not (got_ids & {fid for fid, r in rel.items() if r.copy_no > 1})
    feats = ST.stream_ingest_flatfile_features(spark, ST.landed_stream(spark, src), f"{scratch}/ft")
    dups = {fid for fid, r in rel.items() if r.copy_no > 1}
    want = [r for r in jobs.ingest_flatfile_features(spark, sf001).collect() if r.file_id not in dups]
    assert_same_rows(feats.collect(), want)


def test_landing_days_are_utc_in_any_session_zone(spark, sf001, scratch):
    src = f"{scratch}/landing"
    _split_landings(sf001, src, 2)
    cols, want = duck_rows(open(jobs.__file__.replace("jobs.py", "sql/landing_volume_by_day.sql")).read(), sf001, ["seq_files"])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = ST.landing_volume_by_day(spark, ST.landed_stream(spark, src), f"{scratch}/vol").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, want)


def test_streamed_tables_may_be_files_or_folders(spark, scratch):
    # Made-up landings.
    entry = b"LOCUS  E1  4 bp\nFEATURES  Location\n     gene            1..3\nORIGIN\n 1 acgt\n//\n"
    day = datetime(2024, 5, 1)
    rows = [(i, f"f{i}.fastq", "fastq", None, None, day, 12, b"@r%d\nAC\n+\nII\n" % i) for i in range(3)]
    rows.append((3, "e.gbk", "genbank", "dna", None, day, len(entry), entry))
    landed = spark.createDataFrame(rows, ST.LANDED_SCHEMA)
    landed.repartition(2).write.parquet(f"{scratch}/parts/seq_files.parquet")
    landed.coalesce(1).write.parquet(f"{scratch}/one")
    os.makedirs(f"{scratch}/single")
    shutil.copy(next(Path(scratch, "one").glob("*.parquet")), f"{scratch}/single/seq_files.parquet")
    for folder in (f"{scratch}/parts", f"{scratch}/single"):
        assert {(r.file_id, r.name) for r in jobs.stream_ingest_fastq(spark, folder).collect()} == {(0, "r0"), (1, "r1"), (2, "r2")}
        assert [(r.reference_name, r.start, r.end) for r in jobs.stream_ingest_flatfile_features(spark, folder).collect()] == [("E1", 0, 3)]
        volume = {(r.format, r.n_files, r.total_bytes) for r in jobs.landing_volume_by_day(spark, folder).collect()}
        assert volume == {("fastq", 3, 36), ("genbank", 1, len(entry))}
