"""Table specifications for the question-and-answer export.

A :class:`TableSpec` describes one typed table: its columns in file order,
the primary key, which columns are required (and the default a NULL takes),
which text columns have a length limit, how date text is parsed and which
columns reference a parent table.  The constraint operators in
:mod:`qamine.operators.constraints` are driven entirely by these specs, so a
different export only needs different specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column kinds understood by the cleaning step.
INT = "int"            # integer already stored as a number
LONG = "long"          # 64-bit id already stored as a number
INT_TEXT = "int_text"  # integer held as text; parsed after trimming white space
TEXT = "text"          # free text
DATETIME = "datetime"  # date-time text, parsed to timestamp_ntz
DATE = "date"          # date-only text, parsed to date

_SPARK_TYPES = {
    INT: T.IntegerType(),
    LONG: T.LongType(),
    INT_TEXT: T.IntegerType(),
    TEXT: T.StringType(),
    DATETIME: T.TimestampNTZType(),
    DATE: T.DateType(),
}

# Maximum length of VARCHAR columns in the source database, in characters.
VARCHAR_LENGTH = 255


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    required: bool = False
    default: object = None
    max_length: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """A typed table: columns in file order, key, foreign keys."""

    name: str
    columns: tuple[Column, ...]
    key: str
    foreign_keys: tuple[ForeignKey, ...] = ()
    order_column: str = "line_no"
    date_column: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    @property
    def raw_schema(self) -> T.StructType:
        """Schema of the raw export: numbers stay numbers, everything else is text."""
        fields = []
        for c in self.columns:
            t = c.spark_type if c.kind in (INT, LONG) else T.StringType()
            fields.append(T.StructField(c.name, t, True))
        if self.order_column not in self.column_names:
            fields.append(T.StructField(self.order_column, T.LongType(), True))
        return T.StructType(fields)

    @property
    def parents(self) -> list[str]:
        return [fk.parent for fk in self.foreign_keys]


MEMBERS = TableSpec(
    name="members",
    key="uid",
    columns=(
        Column("uid", LONG, required=True),
        Column("reputation", INT, required=True, default=0),
        Column("display_name", TEXT, required=True, default="", max_length=VARCHAR_LENGTH),
        Column("age", INT_TEXT),
        Column("creation_date", DATETIME, required=True),
        Column("last_access_date", DATETIME, required=True),
        Column("website_url", TEXT, max_length=VARCHAR_LENGTH),
        Column("location", TEXT, max_length=VARCHAR_LENGTH),
        Column("about_me", TEXT),
    ),
    date_column="creation_date",
)

POSTS = TableSpec(
    name="posts",
    key="pid",
    columns=(
        Column("pid", LONG, required=True),
        Column("creation_date", DATETIME, required=True),
        Column("body", TEXT, required=True, default=""),
        Column("owner_user_id", LONG, required=True, default=0),
        Column("las_activity_date", DATETIME, required=True),
    ),
    foreign_keys=(ForeignKey("owner_user_id", "members"),),
    date_column="creation_date",
)

BADGES = TableSpec(
    name="badges",
    key="bid",
    columns=(
        Column("bid", LONG, required=True),
        Column("user_info_id", LONG, required=True, default=0),
        Column("name", TEXT, required=True, default="", max_length=VARCHAR_LENGTH),
        Column("date", DATETIME, required=True),
    ),
    foreign_keys=(ForeignKey("user_info_id", "members"),),
    date_column="date",
)

COMMENTS = TableSpec(
    name="comments",
    key="cid",
    columns=(
        Column("cid", LONG, required=True),
        Column("post_id", LONG, required=True, default=0),
        Column("score", INT, required=True, default=0),
        Column("creation_date", DATETIME, required=True),
        Column("user_info_id", LONG, required=True, default=0),
    ),
    foreign_keys=(ForeignKey("post_id", "posts"), ForeignKey("user_info_id", "members")),
    date_column="creation_date",
)

POST_HISTORY = TableSpec(
    name="post_history",
    key="hid",
    columns=(
        Column("hid", LONG, required=True),
        Column("post_history_type_id", INT, required=True, default=0),
        Column("post_id", LONG, required=True, default=0),
        Column("creation_date", DATETIME, required=True),
        Column("user_info_id", LONG, required=True, default=0),
        Column("text", TEXT),
        Column("comment", TEXT),
    ),
    foreign_keys=(ForeignKey("post_id", "posts"), ForeignKey("user_info_id", "members")),
    date_column="creation_date",
)

VOTES = TableSpec(
    name="votes",
    key="vid",
    columns=(
        Column("vid", LONG, required=True),
        Column("post_id", LONG, required=True, default=0),
        Column("vote_type_id", INT, required=True, default=0),
        Column("creation_date", DATE, required=True),
        Column("user_info_id", LONG),
        Column("bounty_amount", INT),
    ),
    foreign_keys=(ForeignKey("post_id", "posts"),),
    date_column="creation_date",
)

QUESTION_POSTS = TableSpec(
    name="question_posts",
    key="id",
    columns=(
        Column("id", LONG, required=True),
        Column("title", TEXT),
        Column("tags", TEXT),
        Column("creation_date", DATETIME),
    ),
    date_column="creation_date",
)

TAG_NAMES = TableSpec(
    name="tag_names",
    key="position",
    columns=(
        Column("position", INT, required=True),
        Column("tag", TEXT, required=True),
    ),
    order_column="position",
)

# The six constrained tables in load order: every parent precedes its children.
LOAD_ORDER: tuple[TableSpec, ...] = (MEMBERS, POSTS, BADGES, COMMENTS, POST_HISTORY, VOTES)

SPECS: dict[str, TableSpec] = {s.name: s for s in LOAD_ORDER + (QUESTION_POSTS, TAG_NAMES)}


def required_parents(names: list[str] | tuple[str, ...]) -> list[TableSpec]:
    """Specs for ``names`` plus every table they depend on, in load order."""
    wanted: set[str] = set()

    def visit(name: str) -> None:
        if name in wanted:
            return
        wanted.add(name)
        for parent in SPECS[name].parents:
            visit(parent)

    for n in names:
        visit(n)
    return [s for s in LOAD_ORDER if s.name in wanted]
