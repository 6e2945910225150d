"""Small raw tables built by the tests, in the export's raw schema."""

from __future__ import annotations

from qamine.schema import SPECS

_FILLERS = {
    "members": {"display_name": "x", "age": "", "creation_date": "2010-01-01 00:00:00",
                "last_access_date": "2011-01-01 00:00:00", "website_url": "", "location": "", "about_me": ""},
    "posts": {"creation_date": "2010-01-01 00:00:00", "body": "text", "las_activity_date": "2010-01-02 00:00:00"},
    "badges": {"name": "Teacher", "date": "2010-01-01 00:00:00"},
    "comments": {"score": 0, "creation_date": "2010-01-01 00:00:00"},
    "post_history": {"post_history_type_id": 2, "creation_date": "2010-01-01 00:00:00", "text": "t", "comment": ""},
    "votes": {"vote_type_id": 2, "creation_date": "2010-01-01", "bounty_amount": None},
}


def raw_table(spark, name: str, rows: list[dict]):
    """Raw rows of ``name``: given values, filler for the rest; line_no is the list position."""
    spec = SPECS[name]
    records = []
    for i, given in enumerate(rows, start=1):
        full = dict(_FILLERS.get(name, {}))
        full.update(given)
        records.append(tuple(full.get(f.name) if f.name != "line_no" else full.get("line_no", i)
                             for f in spec.raw_schema.fields))
    return spark.createDataFrame(records, spec.raw_schema)
