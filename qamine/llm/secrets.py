"""Finds credentials in texts: known shapes by pattern, unknown ones by the entropy of their characters."""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qamine.llm.text import chunks

#: Kinds of findings in the order in which they are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: An assignment to a name that announces a secret; the value is group 2.
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings long enough to hold a key of unknown shape, or one of the two shapes above.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: Window length and least bits per character at which a window counts as random, by character class.
#: A shorter run is a window of its own, with a limit that is the same share of the most bits its length allows.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]{16,}"), 20, 3.0),
    (re.compile(r"[A-Za-z0-9+/_-]{16,}"), 24, 3.9),
)
#: What a shorter run must hold, since joined words and numbers of that length reach the limit too.
_MIXED = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]")

#: Harmless strings with many different characters: words and joined words without digits, numbers,
#: UUIDs, web paths, and the alphabets of encodings.
ALLOWED = (
    r"[A-Za-z_/+=-]+",
    r"[0-9_/+=-]+",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"/?[a-z0-9_-]{1,15}(/[a-z0-9_-]{1,15}){2,}/?",
    r".*(abcdefghij|ABCDEFGHIJ|0123456789).*",
)

_PART = [0.0, *(n * math.log2(n) for n in range(1, 65))]

SPANS = "array<struct<start: int, kind_no: int, end: int>>"


def random_ranges(run: str, width: int, least_bits: float) -> list[tuple[int, int]]:
    """The merged ranges of a run's windows of ``width`` characters with at least ``least_bits`` of entropy each.

    Sliding by one character changes two counts, so each step costs the same
    whatever the width.
    """
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for at, char in enumerate(run):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _PART[n + 1] - _PART[n]
        if at >= width:
            old = run[at - width]
            n = counts[old]
            counts[old] = n - 1
            total += _PART[n - 1] - _PART[n]
        if at >= width - 1 and math.log2(width) - total / width >= least_bits:
            start = at - width + 1
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], at + 1)
            else:
                found.append((start, at + 1))
    return found


def secret_spans(text: str | None, allowed: re.Pattern[str]) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every finding in a text, sorted; ends are exclusive."""
    if not text:
        return []
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    for candidate in _CANDIDATE.finditer(text):
        string, start = candidate[0], candidate.start()
        found += [(start + m.start(), 1, start + m.end()) for m in _ACCESS.finditer(string)]
        found += [(start + m.start(), 2, start + m.end()) for m in _HEX.finditer(string)]
        if not allowed.fullmatch(string):
            ranges = set()
            for runs, width, least_bits in CLASSES:
                for run in runs.finditer(string):
                    size = min(width, len(run[0]))
                    if size == width or _MIXED.search(run[0]):
                        least = least_bits * math.log2(size) / math.log2(width)
                        ranges |= {(run.start() + a, run.start() + b) for a, b in random_ranges(run[0], size, least)}
            found += [(start + a, 3, start + b) for a, b in ranges]
    return sorted(found)


def secrets_in(text: Column | str, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """The findings of each text as a sorted array of (start, kind_no, end), in code points.

    ``kind_no`` counts in ``KINDS``.  The array is empty for null and empty
    texts.  ``allowed`` are patterns of whole strings whose entropy says nothing.
    """
    pattern = re.compile("|".join(f"(?:{p})" for p in allowed))

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind_no", pa.int32()), ("end", pa.int32())]))
        spans = [
            [{"start": s, "kind_no": k, "end": e} for s, k, e in secret_spans(t, pattern)]
            for part in chunks(texts)
            for t in part.to_pylist()
        ]
        return pa.array(spans, kind)

    return find.asNondeterministic()(text)


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and its ``secrets``, an array of (kind, start, end).

    Null and empty texts have an empty array; other columns are ignored.
    """
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(
        "found", lambda s: F.struct(F.element_at(kinds, s["kind_no"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    return documents.select("doc_id", secrets_in("text").alias("found")).select("doc_id", named.alias("secrets"))


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Puts ``mark`` in the place of every finding; overlapping findings get one mark.

    Rows, columns and texts without findings, null ones included, stay as they are.
    """
    allowed = re.compile("|".join(f"(?:{p})" for p in ALLOWED))

    def clean(text: str | None) -> str | None:
        pieces, upto = [], 0
        for start, _, end in secret_spans(text, allowed):
            if start >= upto:
                pieces += [text[upto:start], mark]
            upto = max(upto, end)
        return "".join([*pieces, text[upto:]]) if pieces else text

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([clean(t) for part in chunks(texts) for t in part.to_pylist()], pa.string())

    return documents.withColumn("text", redact("text")).select(*documents.columns)
