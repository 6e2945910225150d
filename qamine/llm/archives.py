"""Web archives (WARC) of pages, and the index of their captures in global order.

Archives are written by Spark's text writer, whose line end is the end of a
WARC record, so they can lie in any store that Spark writes to.  Reading them
back gives one sorted run of captures per archive.  Ranges of the URL keys then
merge their parts of all runs with a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qamine.session import new_run_dir

#: Bytes of payload in one archive, about; a task reads an archive whole.
ARCHIVE_BYTES = 16 << 20

#: Captures that one merging task holds, about.
MERGED_CAPTURES = 200_000

#: Pages known to be copies are broadcast up to this number.
BROADCAST_REVISITS = 1_000_000

CAPTURE = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string,"
    " record_type string, refers_to long, archive string, offset long, place long"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary or text column in upper-case base 32."""
    digits = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    chars = []
    for part in range(8):
        bits = F.conv(F.substring(F.sha1(payload), 5 * part + 1, 5), 16, 10).cast("int")
        chars += [F.substring(digits, F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*chars)


def write_archives(pages: DataFrame, path: str, captured_at: Column, revisit_from: int = 0) -> None:
    """Writes one WARC record per page to archives below ``path``, a folder that doesn't exist yet.

    ``pages`` has a unique page_id, url and html; a null html is an empty
    payload and a null url is named after the page.  Of pages with equal
    payloads of at least ``revisit_from`` bytes, the one with the largest id is
    a response and the others are revisits of it, without the payload.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), captured_at.alias("captured_at"))
    sizes = f"{path}-digests"
    pages.select("page_id", base32_sha1(F.col("payload")).alias("digest"), F.octet_length("payload").alias("bytes")).write.parquet(sizes)
    digests = pages.sparkSession.read.parquet(sizes)
    shared = digests.where(F.col("bytes") >= revisit_from).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = digests.join(shared.where("n > 1"), "digest").where(
        (F.col("page_id") < F.col("refers_to")) & (F.col("bytes") >= revisit_from)
    ).select("page_id", "refers_to")
    if revisits.count() <= BROADCAST_REVISITS:
        revisits = F.broadcast(revisits)
    total, count = digests.agg(F.sum("bytes"), F.count("*")).head()
    newline = "\r\n"
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{newline}Content-Type: text/html; charset=utf-8{newline}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(2 * newline), F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(""),
    )
    page_urn = lambda page: F.concat(F.lit("urn:page:"), page.cast("string"))
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), page_urn(F.col("page_id")))
    moment = F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    headers = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: <"), page_urn(F.col("page_id")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Date: "), F.coalesce(moment, F.lit("1970-01-01T00:00:00Z"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload"))),
        F.when(F.col("refers_to").isNotNull(), F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit(f"{newline}WARC-Refers-To: <"), page_urn(F.col("refers_to")), F.lit(">"),
        )),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http").cast("string")),
    ]
    record = F.concat(F.concat_ws(newline, *headers), F.lit(2 * newline), F.col("http"))
    (
        pages.join(revisits, "page_id", "left")
        .withColumn("http", http)
        .select(record.alias("value"))
        .write.option("lineSep", 2 * newline)
        .option("maxRecordsPerFile", max(1, ARCHIVE_BYTES * count // max(total or 0, 1)))
        .text(path)
    )


def url_key(url: str) -> str:
    """A key that sorts the pages of a site together: the host's parts from the last on, then the path."""
    try:
        parts = urlsplit(url.strip())
    except ValueError:
        return url
    if not parts.netloc:
        return url
    host = parts.netloc.lower().rpartition("@")[2].removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and content of each record of a WARC archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        size = int(headers["Content-Length"])
        yield at, headers, archive[end + 4 : end + 4 + size]
        at = end + 8 + size


def _captures(archive: bytes, name: str) -> list[tuple]:
    """The archive's captures in the order of URL key, time and page."""
    page = lambda urn: int(urn.strip("<>").rpartition(":")[2])
    found = []
    for offset, headers, content in records(archive):
        http, _, payload = content.partition(b"\r\n\r\n")
        size, digest = int(http.rpartition(b"Content-Length: ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "response":
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        refers_to = page(headers["WARC-Refers-To"]) if "WARC-Refers-To" in headers else None
        key = url_key(headers["WARC-Target-URI"])
        found.append((key, headers["WARC-Date"], page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], refers_to, name, offset))
    found.sort(key=lambda capture: capture[:3])
    return [(*capture, place) for place, capture in enumerate(found)]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs by their first three fields with a loser tree.

    Each inner node keeps the loser of its match, so the next winner is found
    by one comparison per level.
    """
    k = len(runs)
    places, ended = [0] * k, (1,)
    heads = [(0, *run[0][:3]) if run else ended for run in runs]
    losers = [0] * k

    def play(node: int) -> int:
        """The winner below a node; leaves are numbered from k on."""
        if node >= k:
            return node - k
        left, right = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (left, right) if heads[left] <= heads[right] else (right, left)
        return winner

    winner = play(1) if k > 1 else 0
    while k and heads[winner] != ended:
        yield runs[winner][places[winner]]
        places[winner] += 1
        more = places[winner] < len(runs[winner])
        heads[winner] = (0, *runs[winner][places[winner]][:3]) if more else ended
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def _batch(rows: list[tuple], like: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(like)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, like, strict=True)], schema=like)


def _schema() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in CAPTURE.split(","))])


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives below ``path``, ordered by URL key, time and page across all partitions.

    Columns: url_key, captured_at, page_id, payload_bytes, payload_digest,
    record_type, refers_to, archive, offset, and place in the archive's run.
    """

    def index(batches):
        for batch in batches:
            for name, archive in zip(batch["path"], batch["content"], strict=True):
                yield _batch(_captures(archive.as_py(), name.as_py()), _schema())

    runs = f"{path}-runs"
    spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(index, CAPTURE).write.parquet(runs)
    captures = spark.read.parquet(runs)

    def merge(batches):
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
        merged = list(merge_runs([list(run) for _, run in groupby(rows, key=lambda row: row[7])]))
        for start in range(0, len(merged), 10_000):
            yield _batch(merged[start : start + 10_000], _schema())

    ranges = captures.count() // MERGED_CAPTURES + 1
    ranged = captures.repartitionByRange(max(ranges, spark.sparkContext.defaultParallelism), "url_key", "captured_at", "page_id")
    return ranged.sortWithinPartitions("archive", "place").mapInArrow(merge, CAPTURE)


def archive_pages(pages: DataFrame, captured_at: Column, revisit_from: int = 0) -> DataFrame:
    """Writes the pages to new archives below the shared folder and returns their capture index."""
    path = new_run_dir(pages.sparkSession, "archives")
    write_archives(pages, path, captured_at, revisit_from)
    return capture_index(pages.sparkSession, path)
