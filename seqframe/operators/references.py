"""Compare reads with reference sequences, and references with one another, by their k-mers.

K-mers are canonical, so neither case nor strand matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqframe.operators.kmers import distinct_kmers, label_hits
from seqframe.plans.steps import connected_components, written


def _reference_kmers(references: DataFrame, k: int) -> DataFrame:
    return distinct_kmers(references.select("name", "sequence"), k).distinct()


def screen_reads(reads: DataFrame, references: DataFrame, k: int = 21) -> DataFrame:
    """Which references the reads of each run come from.

    ``reads`` has ``run_id``, ``file_id``, ``record_no`` (which tell reads apart) and
    ``sequence``; ``references`` has ``name`` and ``sequence``. A read belongs to the reference that
    shares most of its k-mers, to each of them in a tie. The result has a row per run and
    ``reference`` with ``n_reads``, ``n_sole`` (that belong to no other) and ``read_fraction`` of the
    run; reads that belong nowhere are counted under a null reference.
    """
    # K-mers with the same holders have one label, the least of them.
    held = written(_reference_kmers(references, k).groupBy("code").agg(F.array_sort(F.collect_list("name")).alias("names")), "reference-kmers")
    labels = written(held.groupBy("names").agg(F.min("code").alias("label")), "reference-labels")
    read = ["run_id", "file_id", "record_no"]
    hits = label_hits(reads.select(*read, "sequence"), held.join(labels, "names"), k).repartition(*read)
    found = hits.groupBy(*read, "label").agg(F.sum("hits").alias("hits")).groupBy(*read).agg(F.array_sort(F.collect_list(F.struct("label", "hits"))).alias("found"))
    # Reads of a run with the same hits belong to the same references.
    alike = written(found.groupBy("run_id", "found").agg(F.count(F.lit(1)).alias("reads")), "screened-hits")
    numbered = alike.withColumn("id", F.monotonically_increasing_id())  # before the rows are unfolded, so that these share it
    each = numbered.select("run_id", "reads", "id", F.inline("found")).join(labels, "label")
    by_name = each.select("run_id", "reads", "id", "hits", F.explode("names").alias("reference")).groupBy("run_id", "reads", "id", "reference").agg(F.sum("hits").alias("hits"))
    most = by_name.groupBy("run_id", "reads", "id").agg(F.collect_list(F.struct("hits", "reference")).alias("found"), F.max("hits").alias("most"))
    best = most.select("run_id", "reads", F.filter("found", lambda f: f["hits"] == F.col("most")).alias("best"))
    sole = F.when(F.size("best") == 1, F.col("reads")).otherwise(0)
    belonging = best.select("run_id", "reads", sole.alias("sole"), F.explode("best.reference").alias("reference")).groupBy("run_id", "reference").agg(
        F.sum("reads").alias("n_reads"), F.sum("sole").alias("n_sole"))
    placed = written(belonging.unionByName(best.groupBy("run_id").agg(F.sum("reads").alias("n_reads")), allowMissingColumns=True), "screened-reads")

    totals = reads.groupBy("run_id").agg(F.count(F.lit(1)).alias("total"))
    somewhere = placed.filter("reference is null").select("run_id", F.col("n_reads").alias("placed"))
    nowhere = totals.join(somewhere, "run_id", "left").withColumn("n_reads", F.col("total") - F.coalesce("placed", F.lit(0))).filter("n_reads > 0")
    nowhere = nowhere.select("run_id", F.lit(None).cast("string").alias("reference"), "n_reads", F.col("n_reads").alias("n_sole"))
    rows = placed.filter("reference is not null").unionByName(nowhere).join(totals, "run_id")
    return rows.select("run_id", "reference", "n_reads", "n_sole", (F.col("n_reads") / F.col("total")).alias("read_fraction"))


def cluster_references(references: DataFrame, k: int = 21) -> DataFrame:
    """Group references that share at least half of the k-mers that either holds.

    Returns ``name``, ``cluster`` (the least name of those linked directly or through others),
    ``n_members`` and ``representative``, the longest of them. References with the same k-mers are
    compared as one. K-mers with the same holders are counted together, so a pair comes up once for
    each combination of holders that it is in.
    """
    kmers = written(_reference_kmers(references, k), "strain-kmers")
    # Two sums of 64-bit hashes and the size tell sets of k-mers apart.
    sets = kmers.groupBy("name").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("code").cast("decimal(20,0)")).alias("h1"), F.sum(F.xxhash64("code", F.lit(1)).cast("decimal(20,0)")).alias("h2"))
    same = written(sets.withColumn("set", F.min("name").over(Window.partitionBy("size", "h1", "h2"))).select("name", "set", "size"), "strain-sets")
    distinct = same.filter(F.col("name") == F.col("set")).select("name", "size")
    holders = kmers.join(distinct, "name").groupBy("code").agg(F.array_sort(F.collect_list(F.struct("name", "size"))).alias("holders"))
    counted = holders.filter(F.size("holders") > 1).groupBy("holders").agg(F.count(F.lit(1)).alias("n"))
    first = counted.select("n", "holders", F.inline("holders").alias("a", "size_a"))
    pairs = first.select("n", "a", "size_a", F.inline("holders").alias("b", "size_b")).filter("a < b")
    shared = pairs.groupBy("a", "b", "size_a", "size_b").agg(F.sum("n").alias("shared"))
    links = shared.filter(2 * F.col("shared") >= F.col("size_a") + F.col("size_b") - F.col("shared")).select("a", "b")
    copies = same.filter(F.col("name") != F.col("set")).select(F.col("set").alias("a"), F.col("name").alias("b"))
    found = connected_components(links.unionByName(copies)).withColumnRenamed("node", "name")
    named = references.select("name", F.length("sequence").alias("size")).join(found, "name", "left").withColumn("cluster", F.coalesce("least", "name"))
    longest = named.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_members"), F.min(F.struct(-F.coalesce("size", F.lit(-1)), "name")).alias("longest"))
    return named.join(longest, "cluster").select("name", "cluster", "n_members", F.col("longest.name").alias("representative"))
