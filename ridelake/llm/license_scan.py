"""Finding license notices in a corpus, misspelt ones included.

A notice that may hold k errors is split into k + 1 pieces: one of them must
occur unchanged.  All pieces of all notices are searched in one pass over a
text, and only around the places found does the regex library look for the
whole notice with at most k errors.  Short phrases that name a license are
searched exactly, word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import text_slices, texts_of, type_of

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening or characteristic words of usual notices, lower case and without punctuation, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc": "cc",
    "licensed under cc by sa": "cc",
    "licensed under a creative commons attribution": "cc",
}
#: One error is allowed for every so many characters of a notice.
CHARACTERS_PER_ERROR = 12
#: Lower-cases A-Z and turns all other ASCII characters but digits and a-z into spaces.
_TO_WORDS = bytes(c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def _errors(notice: str) -> int:
    return len(notice) // CHARACTERS_PER_ERROR


def seeds(notice: str) -> list[tuple[int, str]]:
    """Start and text of the pieces of which one stays whole when the notice holds its most errors."""
    n = _errors(notice) + 1
    cuts = [len(notice) * i // n for i in range(n + 1)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=4)
def _matchers(notices: tuple[tuple[str, str], ...]) -> tuple:
    """The automaton of all seeds, and per notice its pattern."""
    places: dict[str, list[tuple[int, int]]] = {}
    for k, (notice, _) in enumerate(notices):
        for start, seed in seeds(notice):
            places.setdefault(seed, []).append((k, start))
    automaton = ahocorasick.Automaton()
    for seed, at in places.items():
        automaton.add_word(seed, (len(seed), at))
    automaton.make_automaton()
    patterns = [regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(notice)}){{e<={_errors(notice)}}}(?![^ ])") for notice, _ in notices]
    return automaton, patterns


def scan_words(words: list[bytes], phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> tuple[list[dict], list[dict]]:
    """Phrases found (``label``, ``word``) and notices found (``label``, ``first_word``, ``last_word``, ``errors``, ``similarity``)."""
    text = (b" " + b" ".join(words) + b" ").decode("latin-1")  # one character a byte
    named = []
    for phrase, label in phrases.items():
        at, before, count = text.find(f" {phrase} "), 0, 0
        while at >= 0:
            count += text.count(" ", before, at)
            before = at
            named.append({"label": label, "word": count})
            at = text.find(f" {phrase} ", at + 1)
    order = tuple(notices.items())
    automaton, patterns = _matchers(order)
    windows: dict[int, list[tuple[int, int]]] = {}
    for end, (length, places) in automaton.iter(text):
        for k, start in places:
            slack, begin = _errors(order[k][0]) + 1, end + 1 - length - start
            windows.setdefault(k, []).append((max(0, begin - slack), begin + len(order[k][0]) + slack))
    found = []
    for k, spans in windows.items():
        notice, label = order[k]
        past = counted = word = 0
        for low, high in sorted(set(spans)):
            low = max(low, past)
            if high - low >= len(notice) - _errors(notice) and (m := patterns[k].search(text, low, high)):
                word += text.count(" ", counted, m.start())
                counted = m.start()
                errors = sum(m.fuzzy_counts)
                found.append({"label": label, "first_word": word - 1, "last_word": word - 1 + m.group().strip().count(" "), "errors": errors, "similarity": 1 - errors / len(notice)})
                past = m.end()
    return named, found


def _scanned(batches: Iterable[pa.RecordBatch], phrases: dict[str, str], notices: dict[str, str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words = [t.encode("utf-8", "replace").translate(_TO_WORDS).split() for t in texts_of(part)]
        found = [scan_words(w, phrases, notices) for w in words]
        columns = [[len(w) for w in words], [f[0] for f in found], [f[1] for f in found]]
        yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, t) for c, t in zip(columns, schema.types, strict=True))], ["id", *schema.names])


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """``<id_col>, n_words, phrases, notices`` for each row.

    ``phrases`` lists every place of an exact phrase (``label``, ``word``),
    ``notices`` every notice with its span of words, errors and similarity.
    Words are counted from 0; they consist of digits, letters and non-ASCII
    characters, and A-Z is lower-cased.  Overlapping finds of one notice are
    reported once.

    A null text counts as empty.  Repeated rows get equal results; other
    columns are ignored.
    """
    word = pa.int64()
    schema = pa.schema([
        ("n_words", word),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", word)]))),
        ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", word), ("last_word", word), ("errors", word), ("similarity", pa.float64())]))),
    ])
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    columns = "n_words long, phrases array<struct<label: string, word: long>>, notices array<struct<label: string, first_word: long, last_word: long, errors: long, similarity: double>>"
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = plain.mapInArrow(lambda batches: _scanned(batches, phrases, notices, schema), f"id {type_of(docs, id_col)}, {columns}")
    return found.withColumnRenamed("id", id_col)
