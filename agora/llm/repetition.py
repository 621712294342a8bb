"""Repetition coverage: how much of a text lies in repeated phrases and lines.

Words are maximal runs without ASCII white space.  For several phrase lengths
a rolling hash of word numbers finds every n-gram that occurs twice or more;
the measure is the share of the text's word characters inside repeats of an
earlier n-gram, each character once.  The same is done for repeated lines.

A null text has no words and is not kept.  Repeated rows are measured one by
one.  Counts are of code points.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.arrow import map_columns

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
BASE = np.uint64(0x9E3779B97F4A7C15)
# Largest tolerated share of characters in repeated n-grams, by n, and lines.
MAX_PHRASE_SHARE = {5: 0.30, 7: 0.28, 10: 0.25}
MAX_LINE_SHARE = 0.30
MIN_WORDS = 50

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            + ", ".join(f"phrase_share_{n} double" for n in MAX_PHRASE_SHARE) + ", line_share double")


def repeated_words(ids: np.ndarray, sizes: tuple[int, ...], first_too: int = 0) -> dict[int, np.ndarray]:
    """For each n, which words lie in an n-gram that occurred earlier; where n
    is ``first_too``, those of its first occurrence as well."""
    rolling, found = np.zeros(len(ids), np.uint64), {}
    numbers = ids.astype(np.uint64) + np.uint64(1)
    for n in range(1, max(sizes) + 1):
        inside = np.zeros(len(ids), bool)
        if len(ids) >= n:
            rolling = rolling[:len(ids) - n + 1] * BASE + numbers[n - 1:]
            if n in sizes:
                ordered = np.sort(rolling)
                twice = ordered[1:][ordered[1:] == ordered[:-1]]
                if len(twice):
                    starts = np.flatnonzero(np.isin(rolling, twice))
                    if n != first_too:
                        starts = np.delete(starts, np.unique(rolling[starts], return_index=True)[1])
                    for k in range(n):
                        inside[starts + k] = True
        if n in sizes:
            found[n] = inside
    return found


def measure(text: str | None) -> dict[str, float]:
    """All measures of one text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    repeats = repeated_words(ids, (3, *MAX_PHRASE_SHARE), first_too=3)
    out = {"n_words": len(words), "word_chars": n_chars, "n_symbols": sum(map(text.count, SYMBOLS)),
           "n_repeat_words": int(repeats[3].sum())}
    lengths = None
    for n in MAX_PHRASE_SHARE:
        if repeats[n].any() and lengths is None:
            lengths = np.fromiter((len(w.decode()) for w in words), np.int64, len(words))
        out[f"phrase_share_{n}"] = float(lengths[repeats[n]].sum() / n_chars) if repeats[n].any() else 0.0
    lines, copies, chars = set(), 0, 0
    for line in text.split("\n"):
        if line in lines:
            copies += 1
            chars += len(line) - sum(map(line.count, WHITE_SPACE))
        elif line.strip(WHITE_SPACE):
            lines.add(line)
    out["n_dup_lines"], out["line_share"] = copies, chars / n_chars if n_chars else 0.0
    return out


def measure_repetition(documents: DataFrame) -> DataFrame:
    """``(doc_id, measures...)`` for every row of ``documents``."""

    def run(ids: list, texts: list) -> dict:
        rows = [measure(t) for t in texts]
        names = [part.split()[0] for part in MEASURES.split(", ")]
        return {"doc_id": ids} | {name: [row[name] for row in rows] for name in names}

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), run, f"doc_id long, {MEASURES}")


def verdict(measured: Callable[[str], Column] = F.col) -> tuple[Column, Column]:
    """``(base_failed, kept)``: too short or mostly repeated word triples;
    neither that nor beyond a limit on repetition coverage."""
    base = (measured("n_words") < MIN_WORDS) | (100 * measured("n_repeat_words") > 50 * measured("n_words"))
    within = measured("line_share") <= MAX_LINE_SHARE
    for n, most in MAX_PHRASE_SHARE.items():
        within &= measured(f"phrase_share_{n}") <= most
    return base, ~base & within


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    base_failed, kept = verdict()
    measured = measure_repetition(spark.read.parquet(f"{folder}/documents.parquet"))
    shares = [f"phrase_share_{n}" for n in MAX_PHRASE_SHARE]
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           base_failed.alias("base_failed"), kept.alias("kept"), *shares, "line_share")
