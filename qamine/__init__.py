"""qamine: constraint-aware loading, activity features, tag association mining and
exact decision trees for question-and-answer site exports, as Spark DataFrame jobs."""

__version__ = "0.1.0"
