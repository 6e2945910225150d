"""Draws documents that resemble a target collection, by importance resampling on hashed n-grams.

A document's features are its runs of one to a few words.  Each falls into a
bucket by its checksum.  Buckets that are commoner in the target than in the
documents gain, and a document's weight is the mean gain of its features.
Gumbel noise on the weights turns a plain top-k into a draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qamine.llm.text import chunks
from qamine.session import new_run_dir

#: Lower-cases A-Z and turns all other ASCII but digits and letters into spaces. Bytes of other letters stay.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

_SCANNED = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("buckets", T.BinaryType())])


def ngram_pattern(longest: int) -> regex.Pattern:
    """Matches at every word of a text whose words follow one space each; further words of the run are further groups."""
    return regex.compile(rb"(?<= )([^ ]++)" + rb"( [^ ]++)?+" * (longest - 1))


def ngram_buckets(text: bytes | None, pattern: regex.Pattern, n_buckets: int) -> tuple[int, list[int]]:
    """How many words a text has, and the bucket of each of its runs of words.

    Matches overlap, so that each word opens one.  The checksum of a run goes
    on from that of the run without its last word.
    """
    words = (text or b"").translate(_CLEAN).split()
    found = []
    for match in pattern.finditer(b" " + b" ".join(words), overlapped=True):
        checksum = 0
        for part in match.groups():
            if part is None:
                break
            checksum = zlib.crc32(part, checksum)
            found.append(checksum % n_buckets)
    return len(words), found


def _scanned(longest: int, n_buckets: int) -> Column:
    """Words and buckets of each text, as a struct column; the buckets are packed numbers of ``_packed`` type."""
    packed = _packed(n_buckets)

    @F.arrow_udf(_SCANNED)
    def scan(texts: pa.Array) -> pa.Array:
        pattern, sizes, buckets = ngram_pattern(longest), [], []
        for part in chunks(texts):
            for text in part.cast(pa.binary()).to_pylist():
                size, found = ngram_buckets(text, pattern, n_buckets)
                sizes.append(size)
                buckets.append(np.array(found, packed).tobytes())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(buckets, pa.binary())], names=["n_words", "buckets"])

    return scan.asNondeterministic()("text")


def _packed(n_buckets: int) -> np.dtype:
    return np.min_scalar_type(n_buckets - 1)


def bucket_counts(scanned: DataFrame, n_buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket.  Each task sends one row per bucket."""
    packed = _packed(n_buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_buffer(), packed), minlength=n_buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = scanned.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(n_buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and in the documents, rounded down."""
    in_documents, in_target = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    pairs = zip(documents.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * in_documents / ((s + 1) * in_target))) for s, t in pairs], np.int64)


def _mean_gain(gains: np.ndarray) -> Column:
    packed = _packed(len(gains))

    @F.arrow_udf("long")
    def mean(rows: pa.Array) -> pa.Array:
        found = (np.frombuffer(row.as_buffer(), packed) for row in rows)
        return pa.array([int(gains[buckets].sum()) // max(1, len(buckets)) for buckets in found], pa.int64())

    return mean("buckets")


def _noise(seed: int) -> Column:
    """Thousandths of a Gumbel variate per document, rounded down, from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    longest: int = 2,
    n_buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Ranks the documents that a draw of ``percent`` of all takes, those like the target's texts first.

    Returns doc_id, n_features, weight, score and rank for every row of
    ``documents``; rank is null for those not drawn.  Only documents of
    ``least_words`` words or more take part, and the percentage is of these.
    Equal scores are ordered by id.  Null and empty texts have no features and
    the weight 0.  Repeated rows are documents of their own; those without an
    id share one noise value.  Other columns of both tables are ignored, and
    an empty target or document table is allowed.

    Texts are scanned once; their bucket numbers go to the shared folder.  The
    driver sees a count per bucket and one per distinct score.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "resample")
    scans = []
    for name, table, columns in (("documents", documents, ["doc_id"]), ("target", target, [])):
        found = table.select(*columns, _scanned(longest, n_buckets).alias("found"))
        found.select(*columns, "found.*").write.parquet(f"{folder}/{name}")
        scans.append(spark.read.parquet(f"{folder}/{name}"))
    gains = bucket_gains(*(bucket_counts(scan, n_buckets) for scan in scans))
    size = _packed(n_buckets).itemsize
    weighed = scans[0].select(
        "doc_id",
        (F.octet_length("buckets") / size).cast("long").alias("n_features"),
        _mean_gain(gains).alias("weight"),
        (F.col("n_words") >= least_words).alias("eligible"),
    )
    weighed.withColumn("score", F.col("weight") + _noise(seed)).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    return _ranked(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Adds the rank of each drawn document.

    Scores are whole numbers in a range that the logarithms bound, so there are
    at most some hundred thousand different ones, and the noise spreads the
    documents over them: none has more than a 2,700th of equal documents.
    Counting per score first therefore lets each score be ordered on its own.
    """
    per_score = scored.where("eligible").groupBy(F.col("score").alias("of_score")).agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("of_score")).rowsBetween(Window.unboundedPreceding, -1)
    before = per_score.select(
        "of_score",
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    placed = scored.join(before, scored["score"] == before["of_score"], "left")
    inside = F.row_number().over(Window.partitionBy("score").orderBy(F.desc("eligible"), "doc_id"))
    rank = (F.col("before") + inside).cast("long")
    return placed.withColumn("rank", F.when(F.col("eligible") & (rank <= F.col("drawn")), rank))
