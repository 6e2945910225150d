"""Tag jobs: vocabulary, baskets, the tag matrix, association rules and tag reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qamine.functions.cleaning import parse_datetime_text
from qamine.functions.tags import has_tag, parse_tags
from qamine.operators.association import association_rules, frequent_itemsets
from qamine.operators.tags import (
    INLINE_VOCABULARY_LIMIT,
    VOCABULARY_ROWS,
    baskets,
    baskets_from_flags,
    line_tags,
    matrix_long,
    matrix_wide,
    question_lines,
    tag_pairs,
    vocabulary,
    vocabulary_terms,
)
from qamine.operators.activity import LABEL_REPUTATION, MIN_REPUTATION
from qamine.plans.loading import LOADED_TABLES_SQL, load_tables, new_store
from qamine.session import read_raw, shared_dir
from qamine.sources.csv import read_csv_by_header, read_csv_positional, read_csv_titles, write_csv, write_csv_titled
from qamine.sources.tables import TableStore

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.05
SWEEP_SUPPORTS = (0.005, 0.01, 0.02, 0.05)


def _vocabulary(spark: SparkSession, source_dir: str, rows: int | None = VOCABULARY_ROWS) -> DataFrame:
    return vocabulary(read_raw(spark, source_dir, "tag_names"), rows)


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return question_lines(read_raw(spark, source_dir, "question_posts"))


def tag_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mining vocabulary: distinct tags of the first hundred tag-file rows, in file order."""
    return _vocabulary(spark, source_dir)


def question_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct question line as the sorted set of vocabulary tags it carries."""
    return baskets(_lines(spark, source_dir), _vocabulary(spark, source_dir))


def tag_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions per vocabulary tag and their share of all questions (tags in no question: 0)."""
    vocab = _vocabulary(spark, source_dir)
    b = baskets(_lines(spark, source_dir), vocab)
    return frequency_of(b, vocab)


def frequency_of(b: DataFrame, vocab: DataFrame) -> DataFrame:
    """Baskets holding each vocabulary tag, and their share of all baskets."""
    n_all = b.count()
    counts = b.select(F.explode("items").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    per_tag = vocab.select("tag").join(counts, on="tag", how="left").select(
        "tag", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    share = F.col("n") / F.lit(float(n_all)) if n_all else F.lit(0.0)
    return per_tag.select("tag", "n", share.cast("double").alias("share"))


def mine(store: TableStore, b: DataFrame, min_support: float, min_confidence: float,
         label: str = "") -> tuple[DataFrame, DataFrame, int]:
    """Stores the baskets and frequent itemsets; returns ``(itemsets, rules, N)``."""
    stored = store.replace(f"baskets{label}", b)
    n = stored.count()
    itemsets = store.replace(f"frequent_itemsets{label}", frequent_itemsets(stored, min_support))
    return itemsets, association_rules(itemsets, n, min_confidence), n


def frequent_tag_itemsets(spark: SparkSession, source_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every tag set in at least ``min_support`` of the questions, with its count and size."""
    store = new_store(spark, "frequent-itemsets")
    b = store.replace("baskets", question_baskets(spark, source_dir))
    itemsets = frequent_itemsets(b, min_support)
    return store.replace("frequent_itemsets", itemsets).select("items", "size", "freq")


def tag_association(spark: SparkSession, source_dir: str, vocabulary_rows: int | None = VOCABULARY_ROWS,
                    min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules between vocabulary tags, multi-item consequents included, with statistics."""
    store = new_store(spark, "tag-association")
    vocab = _vocabulary(spark, source_dir, vocabulary_rows)
    b = baskets(_lines(spark, source_dir), vocab)
    _, rules, _ = mine(store, b, min_support, min_confidence)
    return store.replace("rules", rules)


def tag_association_full_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Association rules over every tag of the tag file, not only the first hundred."""
    return tag_association(spark, source_dir, vocabulary_rows=None)


def write_tag_matrix(lines: DataFrame, terms: list[str], path: str) -> None:
    """Writes the 0/1 matrix of question lines as headered CSV: ``Id``, then one column per tag of ``terms``."""
    write_csv_titled(matrix_wide(lines, terms).drop("line_no"), ["Id", *terms], path)


def association_from_matrix(spark: SparkSession, path: str, min_support: float = MIN_SUPPORT,
                            min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules mined from a stored question-by-tag 0/1 matrix, without the questions.

    ``path`` is a headered CSV file, or a folder of them with the same header:
    a label, then a flag per tag.  The flags are read by position and the tags
    taken from the header as written, so tags may differ only in case or be
    named like the label column.  Every record is a basket.
    """
    store = new_store(spark, "matrix-association")
    tags = read_csv_titles(spark, path)[1:]
    schema = T.StructType([T.StructField("label", T.StringType())]
                          + [T.StructField(f"flag_{i}", T.IntegerType()) for i in range(len(tags))])
    _, rules, _ = mine(store, baskets_from_flags(read_csv_positional(spark, path, schema), tags), min_support, min_confidence)
    return store.replace("rules", rules)


def suggest_tags(b: DataFrame, rules: DataFrame) -> DataFrame:
    """``(line_no, id, tag, confidence, n_rules)``: tags that ``rules`` expect in a basket that lacks them.

    A rule applies to a basket that holds its whole antecedent, and not its
    consequent, which must be a single tag.  Per basket and tag, ``confidence``
    is that of the strongest such rule.

    Equal baskets are judged once.  They meet only the rules filed under one of
    their tags: each rule is filed under the rarest tag of its antecedent, so a
    popular tag draws few candidates.
    """
    single = rules.where(F.size("consequent") == 1).select(
        "antecedent", F.element_at("consequent", 1).alias("tag"), "confidence")
    distinct = b.where(F.size("items") > 0).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    used = distinct.select("n", F.explode("items").alias("item")).groupBy("item").agg(F.sum("n").alias("used"))
    filed = (
        single.select("*", F.explode("antecedent").alias("item"))
        .join(used, on="item")
        .groupBy("antecedent", "tag", "confidence")
        .agg(F.min_by("item", F.struct("used", "item")).alias("item"))
    )
    met = distinct.select("items", F.explode("items").alias("item")).join(filed, on="item")
    applies = met.where((F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("tag")))
    suggested = applies.groupBy("items", "tag").agg(
        F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("n_rules"))
    return b.join(suggested, on="items").select("line_no", "id", "tag", "confidence", "n_rules")


def tag_suggestions(spark: SparkSession, source_dir: str, min_support: float = MIN_SUPPORT,
                    min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Vocabulary tags that each question line probably lacks, by the association rules of all lines."""
    store = new_store(spark, "tag-suggestions")
    _, rules, _ = mine(store, question_baskets(spark, source_dir), min_support, min_confidence)
    return suggest_tags(store.read("baskets"), store.replace("rules", rules))


def sampled_tag_association(spark: SparkSession, source_dir: str, fraction: float = 0.2,
                            seed: int = 2017, min_support: float = MIN_SUPPORT,
                            min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules mined from a random ``fraction`` of the question lines.

    Supports and N refer to the sample; a quick first look before mining a
    very large dump in full.
    """
    store = new_store(spark, "sampled-association")
    vocab = _vocabulary(spark, source_dir)
    sample = _lines(spark, source_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    _, rules, _ = mine(store, baskets(sample, vocab), min_support, min_confidence)
    return store.replace("rules", rules)


def user_tag_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per training user (above 110 reputation): the vocabulary tags of the questions they asked.

    Ties tag interests to the users of the activity matrix.  A question's
    asker is the owner of the accepted post with the question's id;
    ``n_questions`` counts distinct question ids carrying the tag.  Posts
    are first narrowed to training users' posts, then joined to the
    exploded baskets on the question id, and counted per ``(user, tag)``.
    """
    store = new_store(spark, "user-tag-profiles")
    t = load_tables(spark, source_dir, store, ["members", "posts"])
    users = t["members"].where(F.col("reputation") > MIN_REPUTATION).select(F.col("uid").alias("user_id"))
    askers = t["posts"].select(F.col("pid").alias("id"), F.col("owner_user_id").alias("user_id")).join(
        users, on="user_id", how="left_semi")
    tagged = baskets(_lines(spark, source_dir), _vocabulary(spark, source_dir)).select(
        "id", F.explode("items").alias("tag"))
    return tagged.join(askers, on="id").groupBy("user_id", "tag").agg(
        F.count_distinct("id").cast("bigint").alias("n_questions"))


def association_rules_by_year(spark: SparkSession, source_dir: str, min_support: float = MIN_SUPPORT,
                              min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules between vocabulary tags, mined separately per question creation year.

    Shows how topic clusters drift: each year's rules use that year's
    baskets only, so support, N and every statistic are relative to the
    year.  Questions with no valid creation date form one more group, with
    ``year`` NULL.  Baskets are built once and stored with their year; each
    year's itemsets are then mined by FP-growth over that year's slice
    (a pushed-down filter on the stored baskets), one distributed fit per
    year.
    """
    store = new_store(spark, "association-by-year")
    vocab = _vocabulary(spark, source_dir)
    lines = question_lines(read_raw(spark, source_dir, "question_posts"), keep=("creation_date",))
    dated = lines.withColumn("year", F.year(parse_datetime_text(F.col("creation_date"))).cast("int"))
    stored = store.replace("baskets_by_year", baskets(dated, vocab, keep=("year",)))
    years = [r["year"] for r in stored.select("year").distinct().collect()]
    parts = []
    for year in sorted(years, key=lambda y: (y is None, y or 0)):
        label = f"_{year}" if year is not None else "_undated"
        in_year = stored.where(F.col("year").eqNullSafe(F.lit(year).cast("int")))
        _, rules, _ = mine(store, in_year, min_support, min_confidence, label)
        parts.append(rules.select(F.lit(year).cast("int").alias("year"), *rules.columns))
    if not parts:
        return spark.createDataFrame([], f"year int, {RULES_BY_YEAR_SCHEMA}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return store.replace("rules_by_year", out)


def tag_rules_by_reputation_class(spark: SparkSession, source_dir: str, min_support: float = MIN_SUPPORT,
                                  min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Tag rules of questions whose asker is above the labelled reputation (``label`` 1), and of all others (0).

    The asker is the owner of the accepted post with the question's id;
    questions without one are left out.  Support, N and every statistic are
    those of the label's own questions.
    """
    store = new_store(spark, "rules-by-class")
    t = load_tables(spark, source_dir, store, ["members", "posts"])
    users = t["members"].select(F.col("uid").alias("owner_user_id"),
                                F.coalesce((F.col("reputation") > LABEL_REPUTATION).cast("int"), F.lit(0)).alias("label"))
    askers = t["posts"].select(F.col("pid").alias("id"), "owner_user_id").join(users, on="owner_user_id").select("id", "label")
    labelled = store.replace("baskets_by_label", question_baskets(spark, source_dir).join(askers, on="id"))
    parts = []
    for label in (0, 1):
        _, rules, _ = mine(store, labelled.where(F.col("label") == label), min_support, min_confidence, f"_{label}")
        parts.append(rules.select(F.lit(label).alias("label"), *rules.columns))
    return store.replace("rules_by_label", parts[0].unionByName(parts[1]))


def tag_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tag: its questions and their askers, and the comments and votes that the questions' posts received.

    A question is a distinct id that is an accepted post; it carries the tags of
    all its lines and counts in full for each.  Comments and votes are summed
    per post first, so a popular post is one row when tags are joined.
    """
    store = new_store(spark, "tag-engagement")
    t = load_tables(spark, source_dir, store, ["members", "posts", "comments", "votes"])
    carried = _lines(spark, source_dir).select("id", F.explode(parse_tags(F.col("tags"))).alias("tag")).distinct()
    comments = t["comments"].groupBy(F.col("post_id").alias("id")).agg(F.count(F.lit(1)).alias("num_comments"))
    votes = t["votes"].groupBy(F.col("post_id").alias("id")).agg(
        F.count(F.lit(1)).alias("num_votes"),
        F.count_if(F.col("vote_type_id") == 2).alias("up_votes"),
        F.count_if(F.col("vote_type_id") == 3).alias("down_votes"))
    posts = t["posts"].select(F.col("pid").alias("id"), "owner_user_id").join(comments, "id", "left").join(votes, "id", "left")
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("num_comments", "num_votes", "up_votes", "down_votes")]
    return carried.join(posts, on="id").groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_questions"), F.count_distinct("owner_user_id").alias("n_askers"), *counts)


def tag_rule_drift(spark: SparkSession, source_dir: str, min_support: float = MIN_SUPPORT,
                   min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Per tag rule: the dated years in which it holds, and how its lift moves between them.

    Built on :func:`association_rules_by_year` (undated questions left out).
    ``lifts`` lists ``(year, lift)`` in year order; ``lift_change`` is the
    last year's lift minus the first's, and ``max_lift_step`` the largest
    absolute change between consecutive years in which the rule holds.
    Each rule's group holds at most one row per year, so gathering it is
    bounded by the number of years, not by the data.
    """
    yearly = association_rules_by_year(spark, source_dir, min_support, min_confidence).where(
        F.col("year").isNotNull())
    rule = Window.partitionBy("antecedent", "consequent").orderBy("year")
    steps = yearly.select(
        "antecedent", "consequent", "year", "lift",
        F.abs(F.col("lift") - F.lag("lift").over(rule)).alias("_step"),
    )
    return steps.groupBy("antecedent", "consequent").agg(
        F.count(F.lit(1)).cast("int").alias("years_held"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.array_sort(F.collect_list(F.struct("year", "lift"))).alias("lifts"),
        (F.max_by("lift", "year") - F.min_by("lift", "year")).alias("lift_change"),
        F.max("_step").alias("max_lift_step"),
    )


RULES_BY_YEAR_SCHEMA = ("antecedent array<string>, consequent array<string>, support bigint, confidence double, "
                        "coverage double, strength double, lift double, leverage double")


def top_rules_by_lift(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    """The ``limit`` association rules with the highest lift, as a readable shortlist."""
    rules = tag_association(spark, source_dir)
    order = [F.col("lift").desc(), F.col("support").desc(),
             F.array_join("antecedent", ",").asc(), F.array_join("consequent", ",").asc()]
    top = rules.orderBy(*order).limit(limit)
    ranked = top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank_no", "antecedent", "consequent", "support", "confidence", "coverage",
                         "strength", "lift", "leverage")


def association_support_sweep(spark: SparkSession, source_dir: str, supports=SWEEP_SUPPORTS,
                              min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Itemset and rule counts at several support thresholds, from one mining pass.

    Itemsets are mined once at the lowest threshold; each higher threshold
    keeps those with ``freq >= support × N``, which are exactly its frequent
    itemsets.
    """
    store = new_store(spark, "support-sweep")
    b = store.replace("baskets", question_baskets(spark, source_dir))
    n = b.count()
    lowest = store.replace("frequent_itemsets", frequent_itemsets(b, min(supports)))
    rows = []
    for s in supports:
        kept = lowest.where(F.col("freq") >= F.lit(float(s)) * F.lit(float(n)))
        sets = kept.agg(F.count(F.lit(1)).alias("n_itemsets"),
                        F.coalesce(F.max("size"), F.lit(0)).alias("max_size")).first()
        rules = association_rules(kept, n, min_confidence)
        rule_stats = rules.agg(F.count(F.lit(1)).alias("n_rules"),
                               F.count_if(F.size("consequent") >= 2).alias("n_multi_consequent")).first()
        rows.append((float(s), int(sets["n_itemsets"]), int(sets["max_size"]),
                     int(rule_stats["n_rules"]), int(rule_stats["n_multi_consequent"])))
    return spark.createDataFrame(
        rows, "min_support double, n_itemsets bigint, max_size int, n_rules bigint, n_multi_consequent bigint")


def questions_with_tag(spark: SparkSession, source_dir: str, tag: str | None = None) -> DataFrame:
    """Question lines carrying ``tag`` as a whole tag (default: the tag at position 1)."""
    if tag is None:
        first = read_raw(spark, source_dir, "tag_names").where(F.col("position") == 1).select("tag").limit(1).collect()
        if not first:
            raise ValueError("the tag file has no row at position 1")
        tag = first[0]["tag"]
    lines = _lines(spark, source_dir)
    return lines.where(has_tag(F.col("tags"), tag)).select("line_no", "id")


def tag_matrix_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """The multi-hot matrix in long form: one 0/1 flag per question line and vocabulary tag."""
    terms = vocabulary_terms(_vocabulary(spark, source_dir))
    return matrix_long(_lines(spark, source_dir), terms)


def _column_terms(vocab: DataFrame) -> list[str]:
    """The vocabulary in file order for a wide matrix, which needs one column per tag.

    Fetches at most ``INLINE_VOCABULARY_LIMIT + 1`` rows and refuses a larger
    vocabulary; the long form (:func:`tag_matrix_long`) has no such bound.
    """
    ordered = vocab.orderBy("position").select("tag")
    terms = vocabulary_terms(ordered, INLINE_VOCABULARY_LIMIT)
    if terms is None:
        raise ValueError(f"a wide tag matrix needs at most {INLINE_VOCABULARY_LIMIT} vocabulary tags;"
                         " use the long form")
    return terms


def tag_matrix_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The multi-hot matrix in wide form: one 0/1 column per vocabulary tag, named after it."""
    terms = sorted(_column_terms(_vocabulary(spark, source_dir)))
    return matrix_wide(_lines(spark, source_dir), terms)


def tag_matrix_csv_export(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Writes the wide matrix as headered CSV ('Id' = 'id N', one column per tag) and reads it back."""
    store = new_store(spark, "tag-matrix-csv")
    target = path or store.path("tag_matrix_csv")
    terms = _column_terms(_vocabulary(spark, source_dir))
    wide = matrix_wide(_lines(spark, source_dir), terms).orderBy("line_no").drop("line_no")
    write_csv(wide, target)
    return read_csv_by_header(spark, target)


def tag_baskets_table_replace(spark: SparkSession, source_dir: str, table: str = "question_baskets",
                              store: TableStore | None = None) -> DataFrame:
    """Saves the question baskets under a fixed table name, replacing any earlier table of that name.

    Without a ``store`` the table is in the database ``qamine_baskets``.
    """
    store = store or TableStore(spark, f"{shared_dir(spark)}/qamine/baskets", "qamine_baskets")
    return store.replace(table, question_baskets(spark, source_dir))


def tag_pair_counts(spark: SparkSession, source_dir: str, min_lines: int = 2) -> DataFrame:
    """Lines carrying both tags of every pair that appears together on at least ``min_lines`` lines."""
    tags = line_tags(_lines(spark, source_dir))
    pairs = tags.select(F.explode(tag_pairs(F.col("tags"))).alias("p"))
    return (
        pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_lines)
    )


def unknown_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags used on questions that the tag file does not list, with the lines using each."""
    listed = read_raw(spark, source_dir, "tag_names").select("tag").where(F.col("tag").isNotNull()).distinct()
    used = line_tags(_lines(spark, source_dir)).select(F.explode("tags").alias("tag"))
    return (
        used.join(listed, on="tag", how="left_anti")
        .groupBy("tag").agg(F.count(F.lit(1)).alias("n_questions"))
    )


def approx_tag_heavy_hitters(spark: SparkSession, source_dir: str, report_share: float = 0.0075) -> DataFrame:
    """The most used question tags, vocabulary or not, with their line counts.

    Counts are exact, computed with map-side partial aggregation so that a
    dominant tag costs one partial row per task; a tag is reported when it is
    on at least ``report_share`` of the lines.
    """
    lines = line_tags(_lines(spark, source_dir))
    n_all = lines.count()
    counts = lines.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("approx_n"))
    return (
        counts.where(F.col("approx_n") >= F.lit(report_share * n_all))
        .select("tag", F.col("approx_n").cast("bigint"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw question_posts and tag_names.
# Frequent itemsets are counted by enumerating every subset of every basket,
# independently of FP-growth.
# ---------------------------------------------------------------------------

def _baskets_sql(vocabulary_rows: int | None = VOCABULARY_ROWS) -> str:
    head = (f"(SELECT position, tag FROM tag_names ORDER BY position LIMIT {vocabulary_rows})"
            if vocabulary_rows is not None else "tag_names")
    return f"""WITH
vocab AS (SELECT CAST(min(position) AS INTEGER) AS position, tag FROM {head} h
          WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag),
lines AS (SELECT line_no, any_value(id) AS id, any_value(tags) AS tags FROM question_posts GROUP BY line_no),
baskets AS (
  SELECT l.line_no, l.id,
         coalesce(list_sort(list(v.tag) FILTER (WHERE v.tag IS NOT NULL)), CAST([] AS VARCHAR[])) AS items
  FROM lines l LEFT JOIN vocab v ON instr(coalesce(l.tags, ''), '<' || v.tag || '>') > 0
  GROUP BY l.line_no, l.id),
n_baskets AS (SELECT count(*) AS n FROM baskets)"""


def _itemsets_sql(min_support: float) -> str:
    return f""",
subsets AS (
  SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
  FROM baskets, unnest(range(1, CAST(1 << len(items) AS BIGINT))) t(m)
  WHERE len(items) > 0),
itemsets AS (
  SELECT items, CAST(len(items) AS INTEGER) AS size, CAST(count(*) AS BIGINT) AS freq FROM subsets
  GROUP BY items HAVING count(*) >= CAST({float(min_support)!r} AS DOUBLE) * (SELECT n FROM n_baskets))"""


def _rules_sql(min_confidence: float) -> str:
    return f""",
splits AS (
  SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent,
         list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequent, freq AS support
  FROM itemsets, unnest(range(1, CAST((1 << size) - 1 AS BIGINT))) t(m)
  WHERE size >= 2),
rules AS (
  SELECT s.antecedent, s.consequent, CAST(s.support AS BIGINT) AS support,
         CAST(s.support AS DOUBLE) / x.freq AS confidence,
         CAST(x.freq AS DOUBLE) / (SELECT n FROM n_baskets) AS coverage,
         CAST(y.freq AS DOUBLE) / x.freq AS strength,
         CAST((SELECT n FROM n_baskets) AS DOUBLE) * (CAST(s.support AS DOUBLE) / x.freq) / y.freq AS lift,
         (CAST(s.support AS DOUBLE) * (SELECT n FROM n_baskets) - CAST(x.freq AS DOUBLE) * y.freq)
           / (CAST((SELECT n FROM n_baskets) AS DOUBLE) * (SELECT n FROM n_baskets)) AS leverage
  FROM splits s JOIN itemsets x ON x.items = s.antecedent JOIN itemsets y ON y.items = s.consequent
  WHERE CAST(s.support AS DOUBLE) / x.freq >= {float(min_confidence)!r})"""


TAG_VOCABULARY_SQL = _baskets_sql() + "\nSELECT position, tag FROM vocab"
QUESTION_BASKETS_SQL = _baskets_sql() + "\nSELECT line_no, id, items FROM baskets"
TAG_FREQUENCY_SQL = _baskets_sql() + """
SELECT v.tag, CAST(count(b.line_no) AS BIGINT) AS n,
       CAST(count(b.line_no) AS DOUBLE) / (SELECT n FROM n_baskets) AS share
FROM vocab v LEFT JOIN baskets b ON list_contains(b.items, v.tag) GROUP BY v.tag"""
FREQUENT_TAG_ITEMSETS_SQL = _baskets_sql() + _itemsets_sql(MIN_SUPPORT) + "\nSELECT items, size, freq FROM itemsets"
TAG_ASSOCIATION_SQL = (_baskets_sql() + _itemsets_sql(MIN_SUPPORT) + _rules_sql(MIN_CONFIDENCE)
                       + "\nSELECT * FROM rules")
TAG_ASSOCIATION_FULL_VOCABULARY_SQL = (_baskets_sql(None) + _itemsets_sql(MIN_SUPPORT)
                                       + _rules_sql(MIN_CONFIDENCE) + "\nSELECT * FROM rules")
TOP_RULES_BY_LIFT_SQL = TAG_ASSOCIATION_SQL.replace("\nSELECT * FROM rules", """
SELECT CAST(row_number() OVER (ORDER BY lift DESC, support DESC, array_to_string(antecedent, ','),
                                        array_to_string(consequent, ',')) AS INTEGER) AS rank_no, *
FROM rules ORDER BY rank_no LIMIT 20""")
ASSOCIATION_SUPPORT_SWEEP_SQL = (_baskets_sql() + _itemsets_sql(min(SWEEP_SUPPORTS))
                                 + _rules_sql(MIN_CONFIDENCE) + """,
thresholds AS (SELECT unnest(CAST([""" + ", ".join(repr(float(s)) for s in SWEEP_SUPPORTS) + """] AS DOUBLE[])) AS min_support)
SELECT t.min_support,
  CAST((SELECT count(*) FROM itemsets i WHERE i.freq >= t.min_support * (SELECT n FROM n_baskets)) AS BIGINT)
    AS n_itemsets,
  CAST(coalesce((SELECT max(size) FROM itemsets i WHERE i.freq >= t.min_support * (SELECT n FROM n_baskets)), 0)
    AS INTEGER) AS max_size,
  CAST((SELECT count(*) FROM rules r JOIN itemsets i ON i.items = list_sort(r.antecedent || r.consequent)
        WHERE i.freq >= t.min_support * (SELECT n FROM n_baskets)) AS BIGINT) AS n_rules,
  CAST((SELECT count(*) FROM rules r JOIN itemsets i ON i.items = list_sort(r.antecedent || r.consequent)
        WHERE i.freq >= t.min_support * (SELECT n FROM n_baskets) AND len(r.consequent) >= 2) AS BIGINT)
    AS n_multi_consequent
FROM thresholds t""")
QUESTIONS_WITH_TAG_SQL = _baskets_sql() + """
SELECT line_no, id FROM lines
WHERE instr(coalesce(tags, ''), '<' || (SELECT tag FROM tag_names WHERE position = 1) || '>') > 0"""
TAG_MATRIX_LONG_SQL = _baskets_sql() + """
SELECT l.line_no, 'id ' || CAST(l.id AS VARCHAR) AS row_label, v.tag,
       CAST(instr(coalesce(l.tags, ''), '<' || v.tag || '>') > 0 AS INTEGER) AS flag
FROM lines l, vocab v"""
TAG_BASKETS_TABLE_REPLACE_SQL = QUESTION_BASKETS_SQL

_PARSED_TAGS_SQL = """WITH
lines AS (SELECT line_no, any_value(tags) AS tags FROM question_posts GROUP BY line_no),
line_tags AS (
  SELECT DISTINCT line_no, t AS tag
  FROM lines, unnest(regexp_extract_all(coalesce(tags, ''), '<([^>]*)>', 1)) u(t) WHERE t <> '')"""

TAG_PAIR_COUNTS_SQL = _PARSED_TAGS_SQL + """
SELECT a.tag AS tag_a, b.tag AS tag_b, CAST(count(*) AS BIGINT) AS n
FROM line_tags a JOIN line_tags b ON a.line_no = b.line_no AND a.tag < b.tag
GROUP BY a.tag, b.tag HAVING count(*) >= 2"""
UNKNOWN_TAGS_SQL = _PARSED_TAGS_SQL + """
SELECT tag, CAST(count(*) AS BIGINT) AS n_questions FROM line_tags
WHERE tag NOT IN (SELECT tag FROM tag_names WHERE tag IS NOT NULL) GROUP BY tag"""
STREAM_TAG_COUNTS_SQL = _baskets_sql() + """
SELECT v.tag, CAST(count(b.line_no) AS BIGINT) AS n
FROM vocab v LEFT JOIN baskets b ON list_contains(b.items, v.tag) GROUP BY v.tag"""
USER_TAG_PROFILES_SQL = LOADED_TABLES_SQL.rstrip() + ",\n" + _baskets_sql().removeprefix("WITH\n") + """
SELECT p.owner_user_id AS user_id, t.tag, CAST(count(DISTINCT b.id) AS BIGINT) AS n_questions
FROM baskets b, unnest(b.items) t(tag)
JOIN posts_l p ON p.pid = b.id
JOIN members_l u ON u.uid = p.owner_user_id
WHERE u.reputation > 110
GROUP BY p.owner_user_id, t.tag"""
TAG_ENGAGEMENT_SQL = LOADED_TABLES_SQL.rstrip() + ",\n" + _PARSED_TAGS_SQL.removeprefix("WITH\n") + """,
tagged AS (SELECT DISTINCT q.id, t.tag FROM line_tags t JOIN question_posts q USING (line_no))
SELECT tag, count(*) AS n_questions, count(DISTINCT p.owner_user_id) AS n_askers,
  CAST(sum((SELECT count(*) FROM comments_l c WHERE c.post_id = p.pid)) AS BIGINT) AS num_comments,
  CAST(sum((SELECT count(*) FROM votes_l v WHERE v.post_id = p.pid)) AS BIGINT) AS num_votes,
  CAST(sum((SELECT count(*) FROM votes_l v WHERE v.post_id = p.pid AND v.vote_type_id = 2)) AS BIGINT) AS up_votes,
  CAST(sum((SELECT count(*) FROM votes_l v WHERE v.post_id = p.pid AND v.vote_type_id = 3)) AS BIGINT) AS down_votes
FROM tagged JOIN posts_l p ON p.pid = tagged.id GROUP BY tag"""
