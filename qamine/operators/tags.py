"""Tag vocabulary, question baskets and the multi-hot tag matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamine.functions.tags import basket, enclosed_texts, has_tag, id_label, parse_tags, tag_token

# The mining vocabulary is the first hundred rows of the tag file.
VOCABULARY_ROWS = 100
# Vocabularies up to this size are inlined into each row's basket expression;
# larger ones are matched with an equi-join against the vocabulary table.
INLINE_VOCABULARY_LIMIT = 5000


def vocabulary(tag_names: DataFrame, rows: int | None = VOCABULARY_ROWS) -> DataFrame:
    """Distinct tags, as written, of the first ``rows`` rows by position ('' excluded).

    ``rows=None`` takes every row of the tag file.  Each tag keeps the
    smallest position where it appears.
    """
    head = tag_names.select("position", "tag")
    if rows is not None:
        head = head.orderBy("position").limit(rows)
    return (
        head.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
        .groupBy("tag")
        .agg(F.min("position").alias("position"))
        .select(F.col("position").cast("int"), "tag")
    )


def vocabulary_terms(vocab: DataFrame, limit: int | None = None) -> list[str] | None:
    """The vocabulary as a driver-side list when it has at most ``limit`` tags, else None.

    At most ``limit + 1`` rows are fetched, so the check itself is bounded.
    """
    limit = INLINE_VOCABULARY_LIMIT if limit is None else limit
    head = [r["tag"] for r in vocab.select("tag").limit(limit + 1).collect()]
    return head if len(head) <= limit else None


def question_lines(question_posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct export line (verbatim repeats share a line number).

    Columns: ``line_no``, ``id``, ``tags`` and any raw columns named in ``keep``.
    """
    fields = ["id", "tags", *keep]
    return (
        question_posts.groupBy("line_no")
        .agg(F.any_value(F.struct(*fields)).alias("_q"))
        .select("line_no", *[F.col(f"_q.{f}").alias(f) for f in fields])
    )


def baskets(lines: DataFrame, vocab: DataFrame, terms: list[str] | None = None,
            keep: Sequence[str] = ()) -> DataFrame:
    """``(line_no, id, *keep, items)``: the vocabulary tags each line carries, sorted, [] when none.

    A tag t is carried when ``<t>`` occurs literally and case-sensitively.
    A vocabulary small enough to inline is matched inside each row with no
    shuffle; for a larger one, every text that the line encloses in ``<`` and
    ``>`` is looked up in the vocabulary by a join.  Both give the same baskets.
    """
    if terms is None:
        terms = vocabulary_terms(vocab)
    if terms is not None:
        return lines.select("line_no", "id", *keep, basket(F.col("tags"), terms).alias("items"))
    tokens = lines.select("line_no", F.explode(enclosed_texts(F.col("tags"))).alias("tag"))
    matched = tokens.join(vocab.select("tag"), on="tag", how="left_semi")
    found = matched.groupBy("line_no").agg(F.array_sort(F.collect_set("tag")).alias("found"))
    return lines.join(found, on="line_no", how="left").select(
        "line_no", "id", *keep, F.coalesce(F.col("found"), F.array().cast("array<string>")).alias("items"))


def matrix_long(lines: DataFrame, terms: list[str]) -> DataFrame:
    """One ``(line_no, row_label, tag, flag)`` row per line and vocabulary tag.

    Rows are generated from the inlined vocabulary per line, never by joining
    lines to tags.
    """
    text = F.coalesce(F.col("tags"), F.lit(""))
    flags = F.array(*[
        F.struct(F.lit(t).alias("tag"), (F.instr(text, tag_token(F.lit(t))) > 0).cast("int").alias("flag"))
        for t in sorted(set(terms))
    ])
    return lines.select("line_no", id_label(F.col("id")).alias("row_label"), F.explode(flags).alias("_f")).select(
        "line_no", "row_label", F.col("_f.tag").alias("tag"), F.col("_f.flag").alias("flag"))


def matrix_wide(lines: DataFrame, terms: list[str], column_title: str = "{tag}") -> DataFrame:
    """One row per line: ``line_no``, ``Id`` ('id N') and one 0/1 column per vocabulary tag.

    Column names are the tags themselves (or ``column_title`` filled with the
    tag); they are passed as aliases, never parsed, so any character is safe.
    """
    cols = [F.col("line_no"), id_label(F.col("id")).alias("Id")]
    for t in terms:
        cols.append(has_tag(F.col("tags"), t).cast("int").alias(column_title.format(tag=t)))
    return lines.select(*cols)


def baskets_from_flags(matrix: DataFrame, tags: Sequence[str]) -> DataFrame:
    """``(label, items)``: the baskets of a 0/1 matrix, one per record, sorted, [] when no flag is 1.

    The first column is the record's label; the others are the flags of
    ``tags``, by position.  Equal labels stay separate baskets, and a NULL flag
    counts as 0.
    """
    label, *flags = (F.col(f"`{name}`") for name in matrix.columns)
    if len(flags) != len(tags):
        raise ValueError(f"the matrix has {len(flags)} flag columns for {len(tags)} tags")
    carried = F.array(*[F.when(flag == 1, F.lit(tag)) for flag, tag in zip(flags, tags)]).cast("array<string>")
    return matrix.select(label.alias("label"), F.array_sort(F.array_compact(carried)).alias("items"))


def tag_pairs(tags: F.Column) -> F.Column:
    """All unordered pairs of distinct tags in one row's array, as ``struct(tag_a, tag_b)`` with tag_a < tag_b."""
    s = F.array_sort(tags)
    return F.flatten(F.transform(
        s,
        lambda a, i: F.transform(
            F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
        ),
    ))


def line_tags(lines: DataFrame) -> DataFrame:
    """``(line_no, tags)``: every distinct non-empty packed tag of a line, vocabulary or not."""
    return lines.select("line_no", parse_tags(F.col("tags")).alias("tags"))
