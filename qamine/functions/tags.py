"""Column expressions over packed tag lists such as ``<r><regression>``.

Tags may hold ``+``, ``#``, ``.`` or ``-``, so matching is always literal
(``instr``), never a regular expression built from a tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag is the text between a '<' and the next '>'.
PACKED_TAG = r"<([^>]*)>"


def tag_token(tag: Column) -> Column:
    """The packed form ``<tag>`` of a tag."""
    return F.concat(F.lit("<"), tag, F.lit(">"))


def has_tag(tags: Column, tag: str) -> Column:
    """True when ``<tag>`` occurs literally and case-sensitively in ``tags``.

    ``<r>`` does not match ``<regression>``; NULL or '' never match.
    """
    return F.coalesce(F.instr(tags, "<" + tag + ">") > 0, F.lit(False))


def id_label(c: Column) -> Column:
    """Row label of the exported tag matrix: ``id 7``."""
    return F.concat(F.lit("id "), c.cast("string"))


def parse_tags(tags: Column) -> Column:
    """The distinct non-empty tags of a packed list, as written; [] for NULL or ''."""
    found = F.regexp_extract_all(F.coalesce(tags, F.lit("")), F.lit(PACKED_TAG), 1)
    return F.array_distinct(F.filter(found, lambda t: t != F.lit("")))


def enclosed_texts(tags: Column) -> Column:
    """Every distinct text between a '<' and any later '>' of the row.

    These are the tags whose packed form occurs literally in it: ``<a<b>``
    holds ``a<b`` and ``b``.
    """
    opened = F.split(F.coalesce(tags, F.lit("")), "<")

    def closed(after: Column) -> Column:
        parts = F.split(after, ">")
        return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda _, i: F.array_join(F.slice(parts, 1, i + 1), ">"))

    rests = F.transform(F.slice(opened, 2, F.size(opened)), lambda _, i: F.array_join(F.slice(opened, i + 2, F.size(opened)), "<"))
    return F.array_distinct(F.flatten(F.transform(rests, closed)))


def basket(tags: Column, vocabulary: Sequence[str]) -> Column:
    """The vocabulary tags whose ``<t>`` occurs literally in ``tags``, sorted by code point.

    ``vocabulary`` is a bounded list of distinct tags (the mining vocabulary);
    it is inlined as a literal array, so no join or shuffle is needed.
    """
    vocab = F.array(*[F.lit(t) for t in sorted(set(vocabulary))]) if vocabulary else F.array().cast("array<string>")
    text = F.coalesce(tags, F.lit(""))
    return F.array_sort(F.filter(vocab, lambda t: F.instr(text, tag_token(t)) > 0))
