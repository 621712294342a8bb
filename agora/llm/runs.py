"""Periodic runs of words: stretches that repeat one phrase over and over.

A run is a stretch with smallest period ``q`` (words ``q`` apart are equal) of
at least twelve words and two periods that no neighbouring word extends.  It cannot
exist without a phrase of six words that occurs twice, so only texts with one are searched.

Their word numbers are compressed by Re-Pair: the most frequent pair of
neighbouring symbols becomes a new symbol until no pair occurs twice.  What is left is halved down to
single symbols.  Every run crosses the middle of the smallest symbol that covers
it, so each distinct symbol is searched once, around its middle, however often the text
derives it.  The stretches found are moved to every place of their symbol, and
those inside others of no longer period are dropped, which leaves the runs.

A null or empty text has no words and no runs.  Repeated rows are searched one by one.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.arrow import map_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_WORDS = 12
# A run holds a phrase of this many words twice, one period apart.
PHRASE = MIN_WORDS // 2
RUN = "struct<start: long, length: long, period: long>"


def has_repeated_phrase(ids: np.ndarray) -> bool:
    """Whether a phrase of :data:`PHRASE` words may occur twice: false only if none does."""
    if len(ids) < MIN_WORDS:
        return False
    rolling = np.zeros(len(ids) - PHRASE + 1, np.uint64)
    for k in range(PHRASE):
        rolling = rolling * np.uint64(0x9E3779B97F4A7C15) + ids[k:len(ids) - PHRASE + 1 + k].astype(np.uint64) + np.uint64(1)
    rolling.sort()
    return bool((rolling[1:] == rolling[:-1]).any())


def compress(ids: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """Re-Pair: the symbols left, and the two parts of each new symbol.

    New symbols are numbered from ``max(ids) + 1``.
    """
    n, first_new = len(ids), max(ids) + 1
    symbols, after, before = list(ids), list(range(1, n + 1)), list(range(-1, n - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for at in range(n - 1):
        places[ids[at], ids[at + 1]].add(at)
    waiting = [(-len(own), pair) for pair, own in places.items() if len(own) > 1]
    heapq.heapify(waiting)
    rules = []
    while waiting:
        count, pair = heapq.heappop(waiting)
        own = places.get(pair, ())
        if len(own) != -count:
            if len(own) > 1:
                heapq.heappush(waiting, (-len(own), pair))
            continue
        new, changed = first_new + len(rules), set()
        starts, taken = [], -1
        for at in sorted(own):  # copies of a pair of equal symbols may overlap
            if at != taken:
                starts.append(at)
                taken = after[at]
        del places[pair]
        if len(starts) < 2:
            continue
        rules.append(pair)
        for at in starts:
            second = after[at]
            left, right = before[at], after[second]
            if left >= 0:
                places[symbols[left], pair[0]].discard(left)
                places[symbols[left], new].add(left)
                changed.add((symbols[left], new))
            if right < n:
                places[pair[1], symbols[right]].discard(second)
                places[new, symbols[right]].add(at)
                changed.add((new, symbols[right]))
                before[right] = at
            symbols[at], symbols[second], after[at] = new, -1, right
        for other in changed:
            if len(places[other]) > 1:
                heapq.heappush(waiting, (-len(places[other]), other))
    return [s for s in symbols if s >= 0], rules


def grammar(ids: list[int]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Every distinct symbol of two parts as ``(start, middle, end)`` of one of its places,
    and the starts of all its places."""
    left, rules = compress(ids)
    first_new = max(ids) + 1
    lengths = [1] * first_new
    for a, b in rules:
        lengths.append(lengths[a] + lengths[b])
    places: list[list[np.ndarray]] = [[] for _ in rules]
    edges = np.cumsum([0, *(lengths[s] for s in left)])
    for at, symbol in zip(edges.tolist(), left, strict=False):
        if symbol >= first_new:
            places[symbol - first_new].append(np.array([at]))
    spans, starts = [], []
    for k in range(len(rules) - 1, -1, -1):
        own = np.concatenate(places[k])
        for part, shift in zip(rules[k], (0, lengths[rules[k][0]]), strict=True):
            if part >= first_new:
                places[part - first_new].append(own + shift)
        if lengths[first_new + k] >= MIN_WORDS:
            spans.append((own[0], own[0] + lengths[rules[k][0]], own[0] + lengths[first_new + k]))
            starts.append(own)
    halves = [(0, len(left))]
    while halves:
        low, high = halves.pop()
        if high - low > 1 and edges[high] - edges[low] >= MIN_WORDS:
            middle = (low + high) // 2
            spans.append((edges[low], edges[middle], edges[high]))
            starts.append(edges[low:low + 1])
            halves += [(low, middle), (middle, high)]
    return np.array(spans, np.int64).reshape(-1, 3), starts


class Extents:
    """How far equal stretches reach, for many pairs of places at once, by hashes of prefixes."""

    def __init__(self, ids: np.ndarray) -> None:
        rng = np.random.default_rng(0)
        values = rng.integers(1, 2 ** 63, int(ids.max()) + 1, np.uint64)[ids]
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(len(ids), 0x9E3779B97F4A7C15, np.uint64)))
        self.prefix = np.append(np.uint64(0), np.cumsum(values * self.powers[:-1]))

    def equal(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether ``n`` words from ``a`` equal those from ``b``, where ``a < b``."""
        return (self.prefix[a + n] - self.prefix[a]) * self.powers[b - a] == self.prefix[b + n] - self.prefix[b]

    def forward(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        return self._search(most, lambda n: self.equal(a, b, n))

    def backward(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The same for the words before ``a`` and ``b``."""
        return self._search(most, lambda n: self.equal(a - n, b - n, n))

    @staticmethod
    def _search(most: np.ndarray, holds) -> np.ndarray:
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = holds(middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def crossing_runs(ids: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """``(span number, start, end, period)`` of the repeating stretches that cross the
    middle of a span, as far as the span goes.

    A stretch of two periods around a middle has the middle's word again one period before
    or behind, so the places of that word give the periods to try.
    """
    order = np.argsort(ids, kind="stable")
    sorted_ids = ids[order]
    size = len(ids) + 1
    keys = sorted_ids * size + order
    low, middle, high = spans.T
    word = ids[middle]
    begin, end = np.searchsorted(keys, word * size + low), np.searchsorted(keys, word * size + high)
    counts = end - begin
    owner = np.repeat(np.arange(len(spans)), counts)
    other = order[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(begin, counts)]
    apart = other != middle[owner]
    owner, other = owner[apart], other[apart]
    a, b = np.minimum(other, middle[owner]), np.maximum(other, middle[owner])
    extents = Extents(ids)
    start = a - extents.backward(a, b, a - low[owner])
    stop = b + extents.forward(a, b, high[owner] - b)
    period = b - a
    kept = (stop - start >= np.maximum(MIN_WORDS, 2 * period)) & (start < middle[owner])
    return np.stack([owner, start, stop, period], axis=1)[kept]


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period."""
    if not has_repeated_phrase(ids):
        return []
    spans, places = grammar(ids.tolist())
    found = set()
    for owner, start, stop, period in crossing_runs(ids, spans).tolist():
        for shift in (places[owner] - spans[owner, 0]).tolist():
            found.add((start + shift, -(stop + shift), period))
    # By start and then longest first, a stretch inside another comes after it.  Those of
    # smaller or equal period that reach furthest so far decide whether it is one.
    kept, reach = [], []
    for start, stop, period in sorted(found):
        if not any(far >= -stop and own <= period for own, far in reach):
            kept.append((start, -stop - start, period))
            reach = [(own, far) for own, far in reach if far > start and (own < period or far > -stop)] + [(period, -stop)]
    return sorted((start, length, period) for start, length, period in kept)


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words left when each run keeps its first period only."""
    if not runs:
        return words
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    return [word for word, gone in zip(words, dropped.tolist(), strict=True) if not gone]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` of every row: its runs, and its words
    joined by single spaces with each run cut to its first period."""

    def search(doc_ids: list, texts: list) -> dict:
        out: dict[str, list] = {"doc_id": doc_ids, "n_words": [], "runs": [], "collapsed": []}
        for text in texts:
            words, seen = WORD.findall(text or ""), {}
            runs = find_runs(np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words)))
            out["n_words"].append(len(words))
            out["runs"].append([{"start": s, "length": n, "period": q} for s, n, q in runs])
            out["collapsed"].append(" ".join(collapse(words, runs)))
        return out

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), search,
                       f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text."""
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    found = collapse_runs(documents).withColumn("best", best).withColumn("length", -F.col("best.less"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "length", "best.period",
        F.floor(1000 * F.col("length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
