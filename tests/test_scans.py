"""Running aggregates stay exact when one key spans many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from seqframe.operators.scans import CHUNK, chunked, running_count, running_max


def test_hot_key_is_split_and_scans_are_exact(spark):
    rng = random.Random(3)
    # One key holds a third of the rows; the rest are spread over many small keys.
    rows = [("hot", i, rng.randint(0, 10_000)) for i in range(3000)]
    rows += [(f"k{j % 400}", j, rng.randint(0, 10_000)) for j in range(6000)]
    df = spark.createDataFrame(rows, "key string, pos int, value int").repartition(8)
    # Tiny test data: keep AQE from merging the range partitions back into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ch = chunked(df, ["key"], ["pos"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot_chunks = ch.filter(F.col("key") == "hot").select(CHUNK).distinct().count()
    assert hot_chunks > 1
    got = running_count(running_max(ch, ["key"], ["pos"], F.col("value"), "before"), ["key"], ["pos"], "n").collect()
    by_key = {}
    for k, p, v in sorted(rows):
        by_key.setdefault(k, []).append((p, v))
    want = {}
    for k, items in by_key.items():
        best = None
        for n, (p, v) in enumerate(items, start=1):
            want[(k, p)] = (best, n)
            best = v if best is None else max(best, v)
    assert {(r.key, r.pos): (r.before, r.n) for r in got} == want


def test_overlaps_and_loci_on_a_hot_entry(spark):
    from seqframe.operators import features as FT

    rng = random.Random(5)
    schema = (
        "name string, description string, alphabet string, sequence string, features array<struct<source:string,"
        "source_term:string,type:string,type_term:string,spans:array<struct<min:bigint,max:bigint>>,strand_token:string,"
        "name:string>>, version int, loaded_at timestamp"
    )

    def feats(n, length):
        out = []
        for _ in range(n):
            lo = rng.randint(1, length)
            hi = min(length, lo + rng.randint(0, 40))
            out.append({"source": "s", "source_term": None, "type": "gene", "type_term": None,
                        "spans": [{"min": lo, "max": hi}], "strand_token": "+", "name": None})
        return out

    entries = [("hot", None, "DNA", "a" * 3000, feats(1200, 3000), 1, None)]
    entries += [(f"e{i}", None, "DNA", "a" * 300, feats(20, 300), 1, None) for i in range(30)]
    annotated = spark.createDataFrame(entries, schema)
    want_pairs, want_loci = set(), {}
    for name, _, _, _, fs, _, _ in entries:
        iv = [(f["spans"][0]["min"] - 1, f["spans"][0]["max"], i) for i, f in enumerate(fs)]
        for a in range(len(iv)):
            for b in range(a + 1, len(iv)):
                lo, hi = max(iv[a][0], iv[b][0]), min(iv[a][1], iv[b][1])
                if lo < hi:
                    want_pairs.add((name, iv[a][2], iv[b][2], hi - lo))
        merged = []
        for s, e, _ in sorted(iv):
            if merged and s <= merged[-1][1]:
                merged[-1] = [merged[-1][0], max(merged[-1][1], e), merged[-1][2] + 1]
            else:
                merged.append([s, e, 1])
        want_loci[name] = sorted(tuple(m) for m in merged)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got_pairs = {tuple(r) for r in FT.overlapping_features(annotated).collect()}
        got_loci = {}
        for r in FT.feature_loci(annotated).collect():
            got_loci.setdefault(r.name, []).append((r.locus_start, r.locus_end, r.n_features))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got_pairs == want_pairs
    assert {k: sorted(v) for k, v in got_loci.items()} == want_loci
