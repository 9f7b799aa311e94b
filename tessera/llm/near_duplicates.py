"""Near-duplicate documents: MinHash sketches by hashed bin placement, banding and exact verification.

A document is the set of its word shingles.  Its sketch has ``bands * rows``
coordinates and is filled in rounds: in each of the first rounds every shingle
is hashed into one bin with a random value, in the second half round ``i``
places all shingles into bin ``i``; a bin keeps its smallest (round, value).
Filling stops as soon as no bin is empty, so a long text costs about one pass
instead of one pass per coordinate, and every coordinate is filled after at
most twice as many rounds as there are bins.  Two sets agree in a coordinate
with a probability equal to their Jaccard similarity.

Documents whose sketches agree in all coordinates of a band are candidates.
With the default 32 bands of 5 rows a pair at similarity 0.8 is missed with a
probability of 3e-6.  Candidates are confirmed on the full shingle sets.

Groups of any size are handled without comparing all their pairs:

* documents with equal sets are one class, represented by its smallest id;
* in each band bucket every class is first compared with the bucket's smallest
  class only, and the confirmed links are joined into components;
* then the candidates of such a smallest class that are not in its component are
  compared with all its other candidates, block by block, and only the links
  found are returned.  Pairs left out lie within one component already, so no
  connection between documents is lost.

Edge cases: a null text, or one without words, has no shingles and is linked
with nothing.  Repeated rows and repeated ids are returned as they come.  Ids
are integers; rows with a null id keep their text's component.  Of an id that has
several texts, one is compared with similar texts, the others with equal ones only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import WordHashes, mixed, shingle_hashes, text_slices
from tessera.operators.components import connected_components
from tessera.session import run_folder
from tessera.sources.tables import read_table


BLOCK_DOCUMENTS = 1000


def bin_sketch(elements: np.ndarray, bins: int) -> np.ndarray:
    """Similarity sketch of a set of distinct 64-bit hashes (not empty); ``bins`` 64-bit coordinates.

    The round number takes the top bits of a coordinate, so that a value of an
    earlier round is always smaller than one of a later round.
    """
    sketch = np.full(bins, np.uint64(0xFFFFFFFFFFFFFFFF))
    for step in range(2 * bins):
        value = mixed(elements, step + 1)
        placed = (value >> np.uint64(16)) | np.uint64(step << 48)
        if step < bins:
            target = ((value & np.uint64(0xFFFF)) * np.uint64(bins) >> np.uint64(16)).astype(np.int64)
            order = np.lexsort((placed, target))
            target, placed = target[order], placed[order]
            first = np.concatenate(([True], target[1:] != target[:-1]))
            sketch[target[first]] = np.minimum(sketch[target[first]], placed[first])
        else:
            sketch[step - bins] = min(sketch[step - bins], placed.min())
        if sketch.max() != np.uint64(0xFFFFFFFFFFFFFFFF):
            break
    return sketch


def _sketcher(shingle: int, bands: int, rows: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in text_slices(batches, "text"):
            sizes, keys, sketches = [], [], []
            for text in batch.column("text").to_pylist():
                elements = np.unique(shingle_hashes(hashes.of((text or b"").lower().split()), shingle))
                sizes.append(len(elements))
                if not len(elements):
                    keys.append(None)
                    sketches.append(None)
                    continue
                keys.append(xxhash.xxh3_128_digest(elements.tobytes()))
                sketch = bin_sketch(elements, bands * rows).reshape(bands, rows)
                key = np.arange(bands, dtype=np.uint64)
                for k in range(rows):
                    key = mixed(key + sketch[:, k], k)
                sketches.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()),
                                              pa.array(keys, pa.binary()), pa.array(sketches, schema.field(3).type)],
                                             schema=schema)

    return run


def _confirmer(shingle: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def shingles(text: bytes) -> set:
        words = text.lower().split()
        size = min(shingle, len(words))
        return set(zip(*(words[k:] for k in range(size))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_b"):
            a, b, last, left = [], [], None, set()
            for x, y, text_a, text_b in zip(*(batch.column(k).to_pylist() for k in ("a", "b", "text_a", "text_b"))):
                if last != x:
                    last, left = x, shingles(text_a)
                right = shingles(text_b)
                common = len(left & right)
                if 100 * common >= percent * (len(left) + len(right) - common):
                    a.append(x)
                    b.append(y)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    return run


def _block_linker(shingle: int, percent: int):
    """Links between a block of documents and a block of unlinked ones; one per unlinked document and component."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(block: pa.Table) -> pa.Table:
        hashes = WordHashes()
        ids, components, apart = (block.column(c).to_numpy() for c in ("id", "component", "apart"))
        sets = [np.unique(shingle_hashes(hashes.of(text.lower().split()), shingle))
                for text in block.column("text").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        members, a, b = np.flatnonzero(~apart), [], []
        elements = np.concatenate([np.zeros(0, np.uint64), *[sets[k] for k in members]])
        order = np.argsort(elements)
        elements, owners = elements[order], np.repeat(np.arange(len(members)), sizes[members])[order]
        for x in np.flatnonzero(apart):
            start, stop = np.searchsorted(elements, sets[x], "left"), np.searchsorted(elements, sets[x], "right")
            counts = stop - start
            places = np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            common = np.bincount(owners[places], minlength=len(members))
            similar = 100 * common >= percent * (sizes[x] + sizes[members] - common)
            near = members[similar & (components[members] != components[x])]
            for k in np.unique(components[near], return_index=True)[1]:
                a.append(ids[x])
                b.append(ids[near[k]])
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    return run


def _links_of_unlinked(to_hubs: DataFrame, groups: DataFrame, texts: DataFrame, shingle: int, percent: int,
                       block: int, folder: str) -> DataFrame:
    """Links (a, b) between candidates of a hub that are in different components so far.

    A hub's candidates are cut into blocks of about ``block``, and so are
    those outside the hub's component.  Each pair of blocks is compared in one
    task, which counts common shingles through an index of the block and returns
    only links.
    """
    def kept(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` read back from a file, so that adaptive execution can split a large hub in the next join."""
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.parquet(f"{folder}/{name}")

    members = to_hubs.select(F.col("a").alias("hub"), F.col("b").alias("id"))
    members = members.unionByName(members.select("hub", F.col("hub").alias("id")).distinct())
    members = kept(members.join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
                   .select("hub", "id", F.coalesce("component", "id").alias("component")), "members")
    main = kept(members.where("id = hub").select("hub", F.col("component").alias("main")), "main")
    members = kept(members.join(main, "hub").withColumn("apart", F.expr("component != main")), "apart")
    sizes = kept(members.groupBy("hub").agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("n_all"),
        F.ceil(F.count_if("apart") / block).cast("int").alias("n_apart")).where("n_apart > 0"), "sizes")
    placed = members.join(sizes, "hub").withColumn("at", F.xxhash64("id"))
    whole = placed.select("hub", "id", "component", F.lit(False).alias("apart"), F.expr("pmod(at, n_all)").alias("i"),
                          F.explode(F.expr("sequence(0L, n_apart - 1L)")).alias("j"))
    unlinked = placed.where("apart").select("hub", "id", "component", "apart", F.explode(
        F.expr("sequence(0L, n_all - 1L)")).alias("i"), F.expr("pmod(at, n_apart)").alias("j"))
    return (whole.unionByName(unlinked).join(texts, "id").groupBy("hub", "i", "j")
            .applyInArrow(_block_linker(shingle, percent), "a long, b long"))


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    joined = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
              .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(_confirmer(shingle, percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80, bands: int = 32, rows: int = 5, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id reachable over links) and kept.

    Two documents are linked if ``100 * common >= percent * union`` over their
    distinct shingles of ``shingle`` words (A-Z lower-cased, split at ASCII
    white space).  ``kept`` marks the smallest id of each component.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    (source.mapInArrow(_sketcher(shingle, bands, rows), "id long, n_shingles long, set_key binary, bands array<long>")
     .write.parquet(f"{folder}/sketches"))
    sketches = spark.read.parquet(f"{folder}/sketches")

    filled = sketches.where("set_key IS NOT NULL AND id IS NOT NULL")
    (filled.groupBy("set_key").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"))
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    members = classes.select(F.explode("bands").alias("bucket"), "id")
    hubs = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members.join(hubs.select("bucket", "hub"), "bucket").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")

    # Texts of the classes that share a bucket with another; repeated ids keep one text per class.
    wanted = buckets.select("id").distinct()
    texts = (source.join(wanted, "id", "left_semi").groupBy("id").agg(F.max("text").alias("text")))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    (buckets.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
     .write.parquet(f"{folder}/to-hubs"))
    to_hubs = spark.read.parquet(f"{folder}/to-hubs")
    _confirmed(to_hubs, texts, shingle, percent).write.parquet(f"{folder}/links/step=1")
    first = spark.read.parquet(f"{folder}/links/step=1")
    groups = connected_components(first, "a", "b")

    _links_of_unlinked(to_hubs, groups, texts, shingle, percent, block, folder).write.parquet(f"{folder}/links/step=2")

    links = spark.read.parquet(f"{folder}/links").select("a", "b")
    found = connected_components(links, "a", "b").select(F.col("node").alias("class_id"), "component")
    labels = (classes.select("set_key", F.col("id").alias("class_id")).join(found, "class_id", "left")
              .select("set_key", F.coalesce("component", "class_id").alias("component")))
    out = sketches.select("id", "n_shingles", "set_key").join(labels, "set_key", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 80 percent of their two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=2, percent=80)
