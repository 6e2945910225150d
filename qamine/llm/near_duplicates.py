"""Groups documents whose sets of word n-grams are nearly equal, by a grouped prefix join.

Two sets with a Jaccard similarity of t share an element among the first
``n - ceil(t * n) + 1`` of each, whatever order all sets follow.  N-grams with a
rare word come first here: no more documents can share one than hold the word,
so unrelated documents hardly meet.

1. Documents with equal prefixes and set sizes are one bundle.  Each task sends
   the elements of a bundle's prefix once, however many documents it holds.
2. Bundles that share an element form a group, named after its lowest bundle.
   The groups of one family of copies mostly have the same name, so they are
   one group and its members are sent and compared once.  No pairs are written.
3. Groups are expanded to their members, one for each distinct set.  Signatures,
   which count a set's elements by hash bucket, filter them.  Two signatures
   bound what their sets can share, so the filter loses no link, and they take a
   small part of the sets' space.
4. The sets of those that remain are compared exactly.  A group returns the
   components that it finds, not its pairs, so thousands of near copies give
   thousands of rows.
5. The components of all groups are joined up.

Groups that exceed a task's share are dealt into blocks, and each pair of
blocks is compared by a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qamine.llm.components import connected_components
from qamine.llm.text import chunks, hash_words, inside_one_text, list_array, split_words, window_hashes
from qamine.session import new_run_dir

#: Word frequencies are kept for this many classes of words, as a power of two.
FREQUENCY_BITS = 21

#: Set elements that one task compares at a time; a pair of blocks has twice as many.
BLOCK_ELEMENTS = 1_000_000

#: So many times more elements fit when only their signatures are compared.
SIGNATURE_FACTOR = 4


def _lowered(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Words and starts of the texts with A-Z as a-z."""
    return split_words(pa.array([text and text.lower() for text in texts.cast(pa.binary()).to_pylist()], pa.binary()))


def word_frequencies(documents: DataFrame) -> np.ndarray:
    """For each class of word hashes, how often its words occur in all documents, as a rounded logarithm."""

    def count(batches):
        totals = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for part in chunks(batch.column(0)):
                hashes = hash_words(_lowered(part)[0])
                totals += np.bincount((hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(totals))
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], names=["class", "n"])

    counted = documents.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n"))
    level = F.round(8 * F.log2(1 + F.col("n"))).cast("short")
    found = counted.select("class", level.alias("level")).toArrow()
    levels = np.zeros(1 << FREQUENCY_BITS, np.uint16)
    levels[found["class"].to_numpy()] = found["level"].to_numpy()
    return levels


def shingle_sets(texts: pa.Array, size: int, levels: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted 64-bit numbers, rare ones first.

    The upper ten bits hold how frequent the rarest word is, the others a hash.  A
    text of fewer words has one run of all of them; a text without words has none.
    """
    words, starts = _lowered(texts)
    hashes = hash_words(words)
    frequency = levels[hashes >> np.uint64(64 - FREQUENCY_BITS)]
    counts = np.diff(starts)

    def numbered(length: int) -> np.ndarray:
        runs = window_hashes(hashes, length)
        rarest = np.full(len(runs), 1023, np.uint16)
        for shift in range(length):
            rarest = np.minimum(rarest, frequency[shift : shift + len(runs)])
        return (rarest.astype(np.uint64) << np.uint64(54)) | (runs >> np.uint64(10))

    whole = numbered(size)
    short = {int(n): numbered(int(n)) for n in set(counts[(counts > 0) & (counts < size)].tolist())}
    sets = []
    for start, count in zip(starts[:-1].tolist(), counts.tolist(), strict=True):
        if count >= size:
            sets.append(np.unique(whole[start : start + count - size + 1]))
        else:
            sets.append(short[count][start : start + 1] if count else whole[:0])
    return sets


def _set_column(size: int, shared) -> Column:
    @F.arrow_udf("array<long>")
    def build(texts: pa.Array) -> pa.Array:
        sets = [s for part in chunks(texts) for s in shingle_sets(part, size, shared.value)]
        flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
        return list_array(pa.array(flat), np.array([len(s) for s in sets], np.int64))

    return build.asNondeterministic()("text")


def signature(elements: np.ndarray) -> np.ndarray:
    """How many elements fall into each hash bucket, with two to four elements a bucket on average.

    The number of buckets is a power of two, so a longer signature can be folded to a shorter one's length.
    """
    buckets = 1 << max(len(elements).bit_length() - 2, 0)
    return np.bincount((elements & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets).astype(np.uint8)


def describe_sets(documents: DataFrame, size: int, percent: int, shared) -> DataFrame:
    """Per document the size of its set, a digest of it, its bundle and its signature.

    The first document of each bundle in a task also carries the prefix; it is null for the others.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            ids, at = batch.column("doc_id"), 0
            for part in chunks(batch.column("text")):
                rows = []
                for found in shingle_sets(part, size, shared.value):
                    n = len(found)
                    if not n:
                        rows.append((0, None, None, None, None))
                        continue
                    prefix = found[: n - (percent * n + 99) // 100 + 1]
                    bundle = xxhash.xxh3_64_intdigest(prefix.tobytes(), seed=n) - (1 << 63)
                    elements = None if bundle in sent else prefix.view(np.int64)
                    sent.add(bundle)
                    rows.append((n, xxhash.xxh3_128_digest(found.tobytes()), bundle, signature(found).tobytes(), elements))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([ids.slice(at, len(part)), *columns], names=names)
                at += len(part)

    names = ["doc_id", "n_shingles", "digest", "bundle", "signature", "prefix"]
    types = [pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, digest binary, bundle long, signature binary, prefix array<long>"
    return documents.select("doc_id", "text").mapInArrow(describe, schema)


def _components(
    ids: np.ndarray, sizes: np.ndarray, common: Callable[[int, np.ndarray], np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """(member, first member of its component) for members that some chain of links connects.

    ``sizes`` ascend, and ``common(member, others)`` tells how many elements
    each of the others shares with the member.  Each member is compared once
    with those that nothing has reached yet and whose size allows a link.
    """
    open_ = np.ones(len(ids), bool)
    links = []
    for seed in range(len(ids)):
        if not open_[seed]:
            continue
        open_[seed] = False
        component, queue = [seed], [seed]
        while queue:
            at = queue.pop()
            low = np.searchsorted(100 * sizes, percent * sizes[at])
            high = np.searchsorted(percent * sizes, 100 * sizes[at], side="right")
            others = low + np.flatnonzero(open_[low:high])
            if not len(others):
                continue
            shared = common(at, others)
            near = others[100 * shared >= percent * (sizes[at] + sizes[others] - shared)]
            open_[near] = False
            component += near.tolist()
            queue += near.tolist()
        if len(component) > 1:
            first = int(ids[component].min())
            links += [(int(ids[m]), first) for m in component if ids[m] != first]
    return links


def linked_members(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(member, first member of its component) for members that some chain of similar sets connects."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    elements, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    present = np.zeros(len(elements), bool)

    def common(at: int, others: np.ndarray) -> np.ndarray:
        own = codes[bounds[at] : bounds[at + 1]]
        low, high = others[0], others[-1] + 1
        present[own] = True
        if 2 * len(others) > high - low:
            found = np.add.reduceat(present[codes[bounds[low] : bounds[high]]], bounds[low:high] - bounds[low], dtype=np.int64)
            found = found[others - low]
        else:
            found = np.array([np.count_nonzero(present[codes[bounds[o] : bounds[o + 1]]]) for o in others])
        present[own] = False
        return found

    return _components(ids[order], sizes, common, percent)


def plausible_members(ids: np.ndarray, sizes: np.ndarray, signatures: list[bytes], percent: int) -> list[tuple[int, int]]:
    """The same by signatures: what ``linked_members`` connects is connected here too, and little else."""
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    counts = [np.frombuffer(signatures[i], np.uint8) for i in order]
    lengths = np.array([len(c) for c in counts])
    folded: dict[int, tuple[int, np.ndarray]] = {}

    def common(at: int, others: np.ndarray) -> np.ndarray:
        length = min(lengths[at], lengths[others[0]])
        if length not in folded:
            # Linked sizes differ by a bounded factor, and so do the lengths compared at a time.
            first, end = np.searchsorted(lengths, [length, 2 * length * 10_000 // percent**2 + 1])
            folded[length] = first, np.stack([c.reshape(-1, length).sum(axis=0, dtype=np.uint8) for c in counts[first:end]])
        first, rows = folded[length]
        return np.minimum(rows[others - first], rows[at - first]).sum(axis=1, dtype=np.int64)

    return _components(ids[order], sizes, common, percent)


def _link_table(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _dealt(members: DataFrame, block_elements: int) -> DataFrame:
    """Adds the pairs of blocks (``low``, ``high``) that each member of a group is compared in."""
    blocks = members.groupBy("group_id").agg(F.ceil(F.sum("n_shingles") / block_elements).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "group_id").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(*members.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _grouped_bundles(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """(group_id, bundle) for bundles that share a prefix element, and for those that hold several distinct sets."""
    # One shuffle by element serves both the search for shared elements and the join with them.
    entries = sets.select(F.explode("prefix").alias("element"), "bundle").repartition("element")
    shared = entries.groupBy("element").agg(F.min("bundle").alias("group_id"), F.max("bundle").alias("last"))
    shared = shared.where("group_id < last").select("element", "group_id")
    several = classes.groupBy("bundle").count().where("count > 1").select(F.col("bundle").alias("group_id"), "bundle")
    return entries.join(shared, "element").select("group_id", "bundle").unionAll(several).distinct()


def near_duplicate_components(
    documents: DataFrame, shingle: int = 5, percent: int = 80, block_elements: int = BLOCK_ELEMENTS
) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id that links lead to.

    Two documents are linked if their sets of ``shingle``-word runs, with A-Z
    as a-z, have a Jaccard similarity of at least ``percent`` / 100.  Null
    texts and texts without words have no runs and are linked with nothing.
    Ids must be unique; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    documents = documents.select("doc_id", "text")
    levels = spark.sparkContext.broadcast(word_frequencies(documents))
    describe_sets(documents, shingle, percent, levels).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    classes = sets.where("digest IS NOT NULL").groupBy("digest")
    classes = classes.agg(F.min("doc_id").alias("class_id"), F.min("bundle").alias("bundle"), F.min("n_shingles").alias("n_shingles"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    _grouped_bundles(sets, classes).write.parquet(f"{folder}/groups")
    members = spark.read.parquet(f"{folder}/groups").join(classes, "bundle").withColumnRenamed("class_id", "doc_id")
    members = members.select("group_id", "doc_id", "n_shingles").join(sets.select("doc_id", "signature"), "doc_id")

    def filter_(table: pa.Table) -> pa.Table:
        ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        return _link_table(plausible_members(ids, sizes, table["signature"].to_pylist(), percent))

    plausible = (
        _dealt(members, SIGNATURE_FACTOR * block_elements).groupBy("group_id", "low", "high").applyInArrow(filter_, "a long, b long")
    )
    plausible = plausible.select(F.col("b").alias("group_id"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    plausible.write.parquet(f"{folder}/plausible")
    members = spark.read.parquet(f"{folder}/plausible").join(sets.select("doc_id", "n_shingles"), "doc_id")
    places = _dealt(members, block_elements).groupBy("doc_id").agg(F.collect_list(F.struct("group_id", "low", "high")).alias("to"))
    places.write.parquet(f"{folder}/places")
    sent = (
        documents.join(spark.read.parquet(f"{folder}/places"), "doc_id")
        .select("doc_id", _set_column(shingle, levels).alias("elements"), "to")
        .select("doc_id", "elements", F.explode("to").alias("to"))
        .select("to.*", "doc_id", "elements")
    )

    def compare(table: pa.Table) -> pa.Table:
        elements = [row.values.to_numpy().view(np.uint64) for row in table["elements"]]
        return _link_table(linked_members(table["doc_id"].to_numpy(), elements, percent))

    links = sent.groupBy("group_id", "low", "high").applyInArrow(compare, "a long, b long")
    found = connected_components(links).withColumnRenamed("node", "class_id")
    named = classes.join(found, "class_id", "left").select("digest", F.coalesce("component", "class_id").alias("component_id"))
    return sets.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each near-duplicate component, with all its columns.

    Documents without words or without an id stay.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    found = near_duplicate_components(documents, shingle, percent)
    # Fewer documents go than stay, so texts need a shuffle only where even these ids are too many to broadcast.
    found.where("component_id <> doc_id").select("doc_id").write.parquet(f"{folder}/dropped")
    return documents.join(spark.read.parquet(f"{folder}/dropped"), "doc_id", "left_anti").select(*documents.columns)
