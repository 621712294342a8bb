"""Find licence notices, also misspelt ones.

Texts are reduced to words (runs of a-z, 0-9 and characters beyond ASCII,
after lower-casing A-Z) with one space between.  Exact phrases are looked up
as they stand.  A notice may differ by some characters: cut into one piece
more than the edits allowed, at least one piece must occur unchanged, so exact
searches for the pieces find every candidate place, and bounded-error matching
by the ``regex`` library checks the text around it.

A null text counts as empty and has neither notices nor labels.  Texts are
searched whole; repeated rows are searched one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.arrow import map_columns

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Short notices as they head or close a file, in words, with their labels.
NOTICES = {
    "licensed under the apache license version": "apache",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
}
# One edit for so many characters of a notice.
CHARACTERS_PER_EDIT = 12

_WORD = bytes(range(97, 123)) + bytes(range(48, 58)) + bytes(range(128, 256))
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b in _WORD else 32 for b in range(256))


def as_words(text: str | None) -> bytes:
    """The text's words with one space before, between and after them."""
    words = (text or "").encode("utf-8", "replace").translate(TO_WORDS).split()
    return b" " + b" ".join(words) + b" " if words else b" "


def places(words: bytes, phrase: bytes) -> Iterator[int]:
    """Every position of ``phrase``, overlapping ones too."""
    at = words.find(phrase)
    while at >= 0:
        yield at
        at = words.find(phrase, at + 1)


def close_to(notice: str, edits: int) -> regex.Pattern:
    """Matches ``notice`` with at most so many edits, the best match first;
    the library keeps compiled patterns."""
    return regex.compile(rf"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}")


def seeds(notice: str, edits: int) -> list[tuple[int, bytes]]:
    """The notice in ``edits + 1`` pieces, each with its offset."""
    cuts = [len(notice) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, notice[a:b].encode()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def fuzzy_notices(words: bytes, notices: dict[str, str], per_edit: int = CHARACTERS_PER_EDIT) -> list[tuple[str, int, int, int]]:
    """``(notice, first byte, end, edits)`` of each place that is close enough."""
    found = []
    for notice in notices:
        edits, spans = len(notice) // per_edit, set()
        searched = -1
        candidates = sorted({at - offset for offset, seed in seeds(notice, edits) for at in places(words, seed)})
        for at in candidates:
            first, end = max(0, at - edits), at + len(notice) + edits
            if at <= searched:
                continue
            # Bytes stand for characters here, so that places stay byte offsets.
            match = close_to(notice, edits).search(words[first:max(end, 0)].decode("latin-1"))
            if match:
                spans.add((first + match.start(), first + match.end(), sum(match.fuzzy_counts)))
                searched = first + match.start() + edits
        found += [(notice, *span) for span in sorted(spans)]
    return found


def scan(text: str | None) -> dict:
    """Words, exact phrases, fuzzy notices and labels of one text."""
    words = as_words(text)
    exact = {phrase: list(places(words, b" %s " % phrase.encode())) for phrase in PHRASES}
    starts = sorted(at for found in exact.values() for at in found)
    notices = fuzzy_notices(words, NOTICES)
    base = {PHRASES[phrase] for phrase, found in exact.items() if found}
    return {
        "n_words": words.count(b" ") - 1, "n_base": len(starts),
        "first_word": words.count(b" ", 0, starts[0]) if starts else None,
        "last_word": words.count(b" ", 0, starts[-1]) if starts else None,
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {NOTICES[n] for n, *_ in notices})),
        "score": 1.0 if starts else max((1 - edits / len(n) for n, *_, edits in notices), default=0.0),
        "notices": [{"notice": n, "first_word": words.count(b" ", 0, a + 1) - 1, "last_word": words.count(b" ", 0, b - 1) - 1,
                     "edits": e} for n, a, b, e in notices],
    }


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
          "notices array<struct<notice:string,first_word:long,last_word:long,edits:int>>")


def find_licenses(documents: DataFrame) -> DataFrame:
    """``(doc_id, ...)``: phrases, labels and the span of every notice."""

    def run(ids: list, texts: list) -> dict:
        rows = [scan(t) for t in texts]
        return {"doc_id": ids} | {name: [row[name] for row in rows] for name in scan(None)}

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), run, f"doc_id long, {RESULT}")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and notices of every document."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
