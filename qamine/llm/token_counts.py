"""Token counts of whole texts under a byte-level BPE vocabulary.

Most pre-tokens of ordinary text are vocabulary entries.  The driver proves
once which entries the merge rules turn into a single token when they stand
alone; tasks count those pre-tokens directly and run the merges only for the
rest.
"""

from __future__ import annotations

import json
import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qamine.llm.text import chunks

#: Distinct stretches of text whose counts a task remembers, to bound its memory.
REMEMBERED = 50_000

#: Bytes of text whose stretches a task holds at a time.
HELD_BYTES = 512 << 10

#: All but the last character of a run of white space, or a run that ends the text: a pre-token of its own.
_WIDE_SPACE = re.compile(r"([^\S\x1c-\x1f]+(?=[^\S\x1c-\x1f](?:\S|[\x1c-\x1f]))|[^\S\x1c-\x1f]+\Z)")

#: Stands for a word whose tokens depend on what follows; more than any text has.
_OPEN = 1 << 40


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary entries that the tokenizer turns into that one token when they stand alone."""
    numbers = sorted(tokenizer.get_vocab().values())
    entries = [tokenizer.decode([number], skip_special_tokens=False) for number in numbers]
    alone = tokenizer.encode_batch_fast(entries, add_special_tokens=False)
    return frozenset(entry for entry, number, found in zip(entries, numbers, alone, strict=True) if found.ids == [number])


class TokenCounter:
    """Counts the tokens of texts as the tokenizer would, merging only what is no whole token.

    A single space between two other characters always opens a pre-token, so
    the stretches between such spaces can be counted one by one and remembered.
    """

    def __init__(self, definition: str, whole: frozenset[str]):
        self._tokenizer = Tokenizer.from_str(definition)
        self._whole = whole
        specials = sorted((t.content for t in self._tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, specials))) if specials else None
        self._after_space: dict[str, int] = {}

    def _merged(self, stretches: list[str]) -> list[int]:
        return list(map(len, self._tokenizer.encode_batch_fast(stretches, add_special_tokens=False)))

    def _learn(self, words: set[str]) -> None:
        """Remembers the tokens of each word with a space before it, or ``_OPEN`` if its neighbours matter."""
        known = self._after_space
        if len(known) >= REMEMBERED:
            known.clear()
        rest = []
        for word in words:
            if not word or word[0].isspace() or word[-1].isspace():
                known[word] = _OPEN
            elif " " + word in self._whole:
                known[word] = 1
            else:
                rest.append(word)
        known.update(zip(rest, self._merged([" " + word for word in rest]), strict=True))

    def _wide(self, text: str) -> int:
        """For texts with runs of white space, which are pre-tokens but for their last character."""
        pieces = [piece for piece in _WIDE_SPACE.split(text) if piece]
        stretches = []
        for piece in pieces:
            first, *rest = piece.split(" ")
            if piece.isspace():
                stretches.append(piece)
            else:
                stretches += [first] * bool(first) + [" " + word for word in rest]
        rest = [stretch for stretch in stretches if stretch not in self._whole]
        return len(stretches) - len(rest) + sum(self._merged(rest))

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; none for a null text."""
        parts = [self._specials.split(text) if text and self._specials else [text or ""] for text in texts]
        flat = [part.split(" ") for of_text in parts for part in of_text]
        words = set().union(*(part[1:] for part in flat))
        if len(self._after_space) + len(words) > REMEMBERED:
            self._after_space.clear()
        self._learn(words - self._after_space.keys())
        openings = self._merged([part[0] for part in flat])
        known, sums = self._after_space.__getitem__, []
        for part, opening in zip(flat, openings, strict=True):
            total = sum(map(known, part[1:])) + opening
            spaced = total >= _OPEN or part[0][-1:].isspace() or not part[0]
            sums.append(self._wide(" ".join(part)) if spaced else total)
        counts, at = [], 0
        for of_text in parts:
            counts.append(sum(sums[at : at + len(of_text)]) + len(of_text) - 1)
            at += len(of_text)
        return counts


def token_count(spark: SparkSession, definition: str, text: Column | str) -> Column:
    """The number of tokens of each text, as a column; a null or empty text has none.

    ``definition`` is the content of a ``tokenizers`` JSON file with byte-level
    pre-tokens and no normaliser.  Special strings inside a text count as their
    special token; none is added at the ends.
    """
    kind = json.loads(definition)
    split = kind["pre_tokenizer"] or {}
    if kind["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or any(
        token["lstrip"] or token["rstrip"] or token["single_word"] for token in kind["added_tokens"]
    ):
        raise ValueError("the single-token proof holds for plain byte-level tokenizers only")
    shared = spark.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))
    counters: list[TokenCounter] = []

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not counters:
            # Spark runs a task per core already; more threads only hold more memory.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            counters.append(TokenCounter(*shared.value))
        return pa.array([n for part in chunks(texts, HELD_BYTES) for n in counters[0].count(part.to_pylist())], pa.int64())

    return count.asNondeterministic()(text)


def count_tokens(documents: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """Per document: bytes, tokens, and whether the tokens exceed a model's ``limit``.

    One row per input row with the columns doc_id, n_bytes, n_tokens and
    over_limit.  A null text has 0 bytes and 0 tokens; other columns are ignored.
    """
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(documents.sparkSession, definition, "text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
