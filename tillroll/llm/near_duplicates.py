"""Group documents whose word shingles overlap, by min-max hashing.

One pass gives each document's shingle set a signature: under every permutation both
the smallest and the largest value, so that half the hash evaluations fill it. Bands
of the signature name buckets; two sets with the wanted similarity share none with a
probability of about one in a million. Each set is first compared in full with one
member of its buckets, which settles groups of copies. Equal sets count as one.

Buckets that still hold several components may be crowded with texts that share a long
passage and yet are not alike. Their sets are dealt anew, by their rarest shingles: two
sets that share 75 % must share one of so few of those that texts with enough words of
their own no longer meet. The new buckets are compared until each lies within one
component or has no uncompared pair. The sets with the fewest rare shingles come first:
edited copies of one text may be alike only through that text, which has no words of its
own. Then the smaller components follow. Texts that share many shingles meet in many
buckets; those with the same members are one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.tables import stored

WORDS = 5
PERCENT = 75
BANDS = 36
FIRST_CENTERS = 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = arrays.mixed(np.arange(1000, 1000 + 2 * BANDS, dtype=np.uint64)) | np.uint64(1)
_SIGNATURE = "doc long, n_shingles int, left long, right long, bands array<long>"


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int):
    """The sorted distinct shingle hashes of each text; fewer words than `width` are one shingle."""
    for _, data, bounds in arrays.slices(column):
        data = _LOWER[data]
        starts, _, first = arrays.words(data, bounds)
        tokens = arrays.word_hashes(data, starts)
        runs = arrays.mixed(arrays.run_hashes(tokens, width))
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if end - begin >= width:
                yield np.unique(runs[begin : end - width + 1])
            else:
                yield arrays.mixed(arrays.run_hashes(tokens[begin:end], end - begin) + np.uint64(end - begin)) if end > begin else tokens[:0]


def _bands(shingles: np.ndarray) -> np.ndarray:
    """A bucket for each band: two smallest and two largest values, from four permutations."""
    low = np.full(2 * BANDS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(2 * BANDS, np.uint64)
    for start in range(0, len(shingles), 4096):
        values = shingles[start : start + 4096] * _FACTORS[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    high = np.roll(high, 2)
    slots = np.stack([low[::2], low[1::2], high[::2], high[1::2]])
    keys = np.arange(BANDS, dtype=np.uint64)
    for slot in slots:
        keys = arrays.mixed(arrays.joined(keys, slot))
    return keys.view(np.int64)


def _signatures(batches):
    for batch in batches:
        sizes, left, right, bands = [], [], [], []
        for shingles in shingle_sets(batch["text"], WORDS):
            sizes.append(len(shingles))
            left.append(int(arrays.mixed(shingles).sum().view(np.int64)) if len(shingles) else 0)
            right.append(int(arrays.mixed(~shingles).sum().view(np.int64)) if len(shingles) else 0)
            bands.append(_bands(shingles) if len(shingles) else np.zeros(0, np.int64))
        columns = [batch["doc"], pa.array(sizes, pa.int32()), pa.array(left, pa.int64()), pa.array(right, pa.int64()), arrays.lists(bands, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "n_shingles", "left", "right", "bands"])


def _compare(batches):
    """Keep the pairs whose full sets overlap enough."""
    for batch in batches:
        pairs = zip(shingle_sets(batch["text"], WORDS), shingle_sets(batch["center_text"], WORDS), strict=True)
        keep = []
        for one, two in pairs:
            common = len(one) + len(two) - len(np.union1d(one, two))
            keep.append(100 * common >= PERCENT * (len(one) + len(two) - common))
        yield batch.select(["doc", "center"]).filter(pa.array(keep, pa.bool_()))


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns node and component, from columns a and b.

    Alternates two steps until nothing changes: every node's larger neighbours, then
    its smaller ones, are tied to the smallest node next to it.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).where("a <> b").distinct()
        links = stored(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Component of near copies for every document.

    A document's set holds its distinct runs of five words, lower-cased (A-Z); with
    fewer words, all of them as one. Documents are linked when their sets share at
    least 75 % of their union, confirmed on the full sets. Returns doc_id, n_shingles,
    component_id (the smallest id reachable over links, itself included) and kept
    (doc_id = component_id). A null, empty or blank text has no shingle and is linked
    with nothing. Rows that repeat an id are one document if their texts are equal.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"))
    signed = stored(rows.mapInArrow(_signatures, _SIGNATURE))
    sets = stored(
        signed.where("n_shingles > 0 and doc is not null")
        .groupBy("left", "right")
        .agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    )
    members = sets.select("doc", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    active = stored(members.join(shared, "bucket", "left_semi").select("doc", "n_shingles", "bucket", F.col("doc").alias("component"), F.col("n_shingles").alias("most")))
    texts = stored(rows.join(active.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"]))
    found, centers = None, 0
    while not active.isEmpty():
        pairs = _candidates(active, centers)
        against = texts.select(F.col("doc").alias("center"), F.col("text").alias("center_text"))
        new = pairs.join(texts, "doc").join(against, "center").mapInArrow(_compare, "doc long, center long")
        new = stored(new.select(F.col("doc").alias("a"), F.col("center").alias("b")))
        if not new.isEmpty():
            found = components(new if found is None else new.union(found.select("node", "component")))
        active = _open_buckets(active, found, centers)
        if not centers:
            active = _merged(_rare_buckets(active, texts))
        centers = max(FIRST_CENTERS, 4 * centers)
    same = sets.select("left", "right", F.col("doc").alias("node"))
    if found is not None:
        same = same.join(found, "node", "left").select("left", "right", F.coalesce("component", "node").alias("component"))
    else:
        same = same.withColumnRenamed("node", "component")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc")).otherwise(F.col("doc"))
    return (
        signed.select("doc", "n_shingles", "left", "right")
        .join(same, ["left", "right"], "left")
        .select(F.col("doc").alias("doc_id"), F.col("n_shingles").cast("long").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _shingles(batches):
    for batch in batches:
        sets = list(shingle_sets(batch["text"], WORDS))
        docs = np.repeat(batch["doc"].to_numpy(), [len(shingles) for shingles in sets])
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))], ["doc", "shingle"])


def _rare_buckets(active: DataFrame, texts: DataFrame) -> DataFrame:
    """The members of open buckets under those of their rarest shingles that a set like theirs must share.

    With its shingles in one order for all, rarest first, a set of size n shares at most
    n - p with another if the first one they share is its p-th. Sets of sizes n and m are
    linked only if they share 3/7 of n + m, so later places need no bucket. Sizes are
    taken in steps of 5 %, and a bucket is for two steps, its own and the other set's.
    `most` is n - p, with which pairs are judged by their exact sizes.
    """
    docs = active.select("doc", "n_shingles", "component").distinct()
    shingles = texts.join(docs.select("doc"), "doc", "left_semi").mapInArrow(_shingles, "doc long, shingle long")
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ranked = shingles.join(shared, "shingle").join(docs, "doc")
    by_doc = Window.partitionBy("doc")
    alone = F.col("n_shingles") - F.count("*").over(by_doc)
    ranked = ranked.withColumn("place", alone + F.row_number().over(by_doc.orderBy("n", "shingle")) - 1).where("7 * place <= 4 * n_shingles")
    step = F.floor(F.log("n_shingles") / np.log(1.05))
    others = ranked.withColumn("step", step).withColumn("other", F.explode(F.sequence(F.col("step") - 6, F.col("step") + 6)))
    near = others.where(7 * F.col("place") <= 4 * F.col("n_shingles") - 3 * F.floor(F.pow(F.lit(1.05), "other")))
    bucket = F.xxhash64("shingle", F.least("step", "other"), F.greatest("step", "other"))
    return _several(near.select("doc", "n_shingles", bucket.alias("bucket"), "component", (F.col("n_shingles") - F.col("place")).alias("most")))


def _several(active: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one component, without those whose size rules out every pair there.

    Sets of sizes n and m are linked only if 7 * most >= 3 * (n + m) for both, so each bounds the other's size.
    """
    active = stored(active)
    bound = F.expr("7 * most - 3 * n_shingles")
    several = active.groupBy("bucket").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.min("n_shingles").alias("smallest"), F.max(bound).alias("widest")
    )
    rows = active.join(several.where("a < b"), "bucket").where((3 * F.col("smallest") <= bound) & (3 * F.col("n_shingles") <= F.col("widest")))
    return stored(rows.select(active.columns))


def _merged(active: DataFrame) -> DataFrame:
    """One bucket for all that have the same members, each with its largest `most`.

    Buckets whose hashes collide are united, so no pair is lost.
    """
    same = active.groupBy("bucket").agg(F.bit_xor(F.xxhash64("doc")).alias("members"))
    rows = active.join(same, "bucket").groupBy(F.col("members").alias("bucket"), "doc", "n_shingles", "component")
    return stored(rows.agg(F.max("most").alias("most")).select(active.columns))


def _centers(active: DataFrame, centers: int) -> DataFrame:
    """The first `centers` members of each bucket: sets with few rarer shingles first and, after the first round, its largest component last."""
    sizes = active.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    order = Window.partitionBy("bucket").orderBy((F.col("component") == F.col("largest")) & F.lit(centers > FIRST_CENTERS), F.desc(F.col("most") / F.col("n_shingles")), "doc")
    return active.join(largest, "bucket").withColumn("place", F.row_number().over(order)).where(F.col("place") <= centers)


def _candidates(active: DataFrame, centers: int) -> DataFrame:
    """Pairs to compare: every member of a bucket with `centers` of them; with 0, only one pair for each document."""
    if centers:
        chosen = _centers(active, centers)
    else:
        chosen = active.groupBy("bucket").agg(F.min_by(F.struct("doc", "n_shingles", "component", "most"), "doc").alias("c")).select("bucket", "c.*")
    chosen = chosen.select(
        "bucket", F.col("doc").alias("center"), F.col("n_shingles").alias("size"), F.col("component").alias("center_component"), F.col("most").alias("center_most")
    )
    near = (
        active.join(chosen, "bucket")
        .where("component <> center_component")
        .where(7 * F.least("most", "center_most", "n_shingles", "size") >= 3 * (F.col("n_shingles") + F.col("size")))
    )
    if centers:
        return near.select(F.greatest("doc", "center").alias("doc"), F.least("doc", "center").alias("center")).distinct()
    return near.where("center < doc").groupBy("doc").agg(F.min("center").alias("center"))


def _open_buckets(active: DataFrame, found: DataFrame | None, centers: int) -> DataFrame:
    """Members that may still be linked with another component, without the centers that all were compared with."""
    if centers:
        active = active.join(_centers(active, centers).select("bucket", "doc"), ["bucket", "doc"], "left_anti")
    if found is not None:
        active = active.drop("component").join(found.withColumnRenamed("node", "doc"), "doc", "left")
        active = active.withColumn("component", F.coalesce("component", "doc"))
    return _several(active)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy component of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
