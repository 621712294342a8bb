"""Extract the main text of web pages with a recurrent block labeller.

A page is the sequence of its text blocks.  For each block a bidirectional
LSTM reads which tags, classes and ids lie around it, hashed words of its text
and its length and share of links; the states from either side, and so the
whole page, decide whether it belongs to the article.  The network is written
in numpy and trained at first use on generated page layouts: articles under the usual
wrappers, with menus, notices, adverts, forms, comments and the like before, after and
within them.

Scripts, styles and other elements without readable text are left out while
cutting.  A null or empty page gives an empty text.  Pages are read whole.
"""

from __future__ import annotations

import random
import re
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.arrow import map_columns
from agora.llm.html_blocks import Block, page_blocks

HIDDEN = 12
SLOTS = 1 << 24
WORD = re.compile(r"[^\W\d_]+")

# Names under which layouts keep the article, and everything else.
ARTICLE_NAMES = ("article", "main", "content", "post", "entry", "story", "text", "body", "blog", "page", "maincontent")
OTHER_NAMES = ("nav", "menu", "header", "footer", "aside", "sidebar", "ad", "ads", "advert", "advertisement", "banner",
               "promo", "sponsored", "cookie", "consent", "notice", "alert", "popup", "modal", "dialog", "form", "search",
               "login", "newsletter", "subscribe", "share", "social", "related", "recommended", "breadcrumb", "pagination",
               "widget", "toolbar", "copyright", "navigation", "contentinfo",
               "complementary", "tags", "meta", "trending")
COMMENT_NAMES = ("comments", "comment", "replies", "disqus")
# Texts that stand around articles.
OTHER_TEXTS = (
    "Copyright 2020 All rights reserved", "Privacy policy", "Terms of use", "We use cookies to improve your experience",
    "Accept all cookies", "Subscribe to our newsletter", "Enter your email address", "Sign up for free", "Log in to your account",
    "Register now", "Share on Facebook", "Share on Twitter", "Follow us on Instagram", "Related articles", "You may also like",
    "Recommended for you", "Most popular stories", "Read more", "Leave a reply", "Show all comments", "Skip to content",
    "Home", "About us", "Contact us", "Search", "Menu", "Advertisement", "Sponsored content", "Back to top", "Powered by WordPress",
    "Previous post", "Next post", "Download our app", "Login", "Imprint", "Sitemap")
# Words of these that say something; shorter ones are everywhere.
OTHER_WORDS = sorted({word for text in OTHER_TEXTS for word in text.lower().split() if len(word) > 3})
# Share of generated layouts whose names say nothing, so that only texts and places tell.
UNFAMILIAR = 0.3
TAGS = ("article", "main", "nav", "header", "footer", "aside", "form")


def slots(words: tuple[str, ...] | list[str]) -> list[int]:
    """Hashed places of words in a sparse table of vectors."""
    return [crc32(w.encode("utf-8", "replace")) % SLOTS for w in words]


def sums(table: np.ndarray, lists: list[list[int]]) -> np.ndarray:
    """For each list the sum of those rows of ``table``; its row 0 is in all."""
    lengths = np.array([len(own) + 1 for own in lists])
    at = np.fromiter((k for own in lists for k in (0, *own)), np.int64, lengths.sum())
    return np.add.reduceat(table[at], np.cumsum(lengths) - lengths, axis=0)


def made_page(seed: int) -> tuple[list[Block], list[int]]:
    """The blocks of a generated layout, and which belong to its article."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeinorstlhd") for _ in range(draw.randint(1, 9)))
    text = lambda most: " ".join(word() for _ in range(draw.randint(1, most)))

    unfamiliar = draw.random() < UNFAMILIAR

    def element(name: str) -> tuple[str, ...]:
        if unfamiliar:
            return "div", word()
        own = (name,) if name in TAGS and draw.random() < 0.7 else (draw.choice(("div", "div", "section", "ul")), name)
        return own + ((word(),) if draw.random() < 0.2 else ())

    def others(around: tuple[str, ...]) -> list[tuple[Block, int]]:
        comments = draw.random() < 0.2  # these often stand in article elements of their own
        usual = TAGS[2:6] if draw.random() < 0.4 else OTHER_NAMES
        path = around + element(draw.choice(COMMENT_NAMES if comments else usual))
        path += draw.choice((("article",), ("article", "p"), ("article", "content", "p")) if comments and not unfamiliar else
                            ((), ("ul", "li"), ("p",), ("div",), ("h", "p")))
        made = []
        for _ in range(draw.choice((1, 1, 2, 5, 9))):
            words = text(draw.choice((2, 8, 40)))
            if unfamiliar or draw.random() < 0.3:
                words = " ".join(draw.sample(OTHER_TEXTS, draw.choice((1, 1, 1, 3))))
            made.append((Block(path, words, draw.choice((0, len(words)))), 0))
        return made

    top = ("html", "body") + (("div", word()) if draw.random() < 0.3 else ())
    inside = top + (element(draw.choice(ARTICLE_NAMES)) if draw.random() < 0.95 else ())
    inside += element(draw.choice(ARTICLE_NAMES)) if draw.random() < 0.3 else ()
    page = [b for _ in range(draw.randint(0, 4)) for b in others(top)]
    for k in range(draw.choice((1, 3, 8, 20))):
        tag = ("h",) if k == 0 else draw.choice((("p",), ("p",), ("p",), (), ("ul", "li"), ("blockquote", "p"), ("table", "tr", "td")))
        words = text(draw.choice((2, 10, 60, 120)))
        if draw.random() < 0.2 and (not unfamiliar or len(words) > 80):
            words = " ".join([*draw.sample(OTHER_WORDS, draw.randint(1, 3)), *words.split()][:draw.randint(3 if not unfamiliar else 20, 130)])
        if not unfamiliar and draw.random() < 0.15:
            words = draw.choice(OTHER_TEXTS)  # under a known name the article may say the same
        page.append((Block(inside + tag, words, len(words) if draw.random() < 0.05 else 0), 1))
        if draw.random() < 0.06:
            page += others(inside)
    page += [b for _ in range(draw.randint(0, 4)) for b in others(top)]
    return [b for b, _ in page], [label for _, label in page]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM over blocks with a logistic output."""

    def __init__(self, paths: set[str], words: set[str], seed: int = 1) -> None:
        draw, wide = np.random.default_rng(seed), 4 * HIDDEN
        # Rows of the vectors that training has seen; other words say nothing.
        self.path_row = {slot: k for k, slot in enumerate(sorted(set(slots(list(paths)))), 1)}
        self.word_row = {slot: k for k, slot in enumerate(sorted(set(slots(list(words)))), 1)}
        self.p = {
            "path": np.zeros((len(self.path_row) + 1, 2 * wide + 1)), "word": np.zeros((len(self.word_row) + 1, 2 * wide + 1)),
            "form": draw.normal(0, 0.1, (2, 2 * wide + 1)), "back": draw.normal(0, 0.3, (2, HIDDEN, wide)),
            "out": draw.normal(0, 0.3, 2 * HIDDEN),
        }
        self.p["path"][0, HIDDEN:2 * HIDDEN] = self.p["path"][0, wide + HIDDEN:wide + 2 * HIDDEN] = 1
        self.p = {name: values.astype(np.float32) for name, values in self.p.items()}
        self.paths: dict[tuple[str, ...], list[int]] = {}
        self.words: dict[str, int] = {}

    def inputs(self, pages: list[list[Block]]) -> tuple[list[list[int]], np.ndarray, list[list[int]], np.ndarray]:
        """Rows of every distinct path, each block's path, its word rows, and
        its length and share of links."""
        distinct: dict[tuple[str, ...], int] = {}
        at, words, form = [], [], []
        if len(self.words) > 200_000:
            self.words.clear()
            self.paths.clear()
        for block in (b for page in pages for b in page):
            at.append(distinct.setdefault(block.path, len(distinct)))
            own = []
            for word in set(WORD.findall(block.text.lower())):
                row = self.words.get(word)
                if row is None:
                    row = self.words[word] = self.word_row.get(slots([word])[0], 0)
                if row:
                    own.append(row)
            words.append(own)
            form.append((np.log1p(len(block.text)) / 8, block.linked / len(block.text)))
        for path in distinct:
            if path not in self.paths:
                named = slots([re.sub(r"^h\d$", "h", w) for w in path])
                self.paths[path] = [self.path_row[k] for k in named if k in self.path_row]
        return [self.paths[path] for path in distinct], np.array(at), words, np.array(form, np.float32).reshape(-1, 2)

    def project(self, paths: list[list[int]], at: np.ndarray, words: list[list[int]], form: np.ndarray) -> np.ndarray:
        """What each block feeds to the gates and, in the last column, to the output."""
        x = form @ self.p["form"] + sums(self.p["path"], paths)[at]
        told = np.flatnonzero([len(own) for own in words])
        if len(told):
            x[told] += sums(self.p["word"], [words[k] for k in told])
        return x

    def run(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """States for inputs ``(block, page, ...)``; ``there`` marks real blocks."""
        n, pages, wide = len(x), x.shape[1], 4 * HIDDEN
        states, kept = np.zeros((n, pages, 2 * HIDDEN), np.float32), []
        for side in (0, 1):
            h = c = np.zeros((pages, HIDDEN), np.float32)
            for t in range(n) if side == 0 else range(n - 1, -1, -1):
                z = x[t, :, side * wide:(side + 1) * wide] + h @ self.p["back"][side]
                gates, new = sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
                i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
                m = there[t][:, None]
                next_c = m * (f * c + i * new) + (1 - m) * c
                squashed = np.tanh(next_c)
                next_h = m * (o * squashed) + (1 - m) * h
                kept.append((side, t, h, c, i, f, o, new, squashed, m))
                h, c = next_h, next_c
                states[t, :, side * HIDDEN:(side + 1) * HIDDEN] = h
        return states, kept

    def layout(self, pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each block goes: its step and page, and the mask."""
        lengths = np.array([len(p) for p in pages])
        page = np.repeat(np.arange(len(pages)), lengths)
        step = np.arange(len(page)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        there = np.zeros((lengths.max(), len(pages)), np.float32)
        there[step, page] = 1
        return step, page, there

    def label(self, pages: list[list[Block]], at_once: int = 64) -> list[np.ndarray]:
        """For each page, which blocks belong to the article."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
        for at in range(0, len(order), at_once):
            group = [pages[k] for k in order[at:at + at_once]]
            x = self.project(*self.inputs(group))
            step, page, there = self.layout(group)
            grid = np.zeros((*there.shape, x.shape[1] - 1), np.float32)
            grid[step, page] = x[:, :-1]
            states, _ = self.run(grid, there)
            z = states[step, page] @ self.p["out"] + x[:, -1]
            for k, found in zip(order[at:at + at_once], np.split(z > 0, np.flatnonzero(np.diff(page)) + 1), strict=True):
                out[k] = found
        return out

    def fit(self, pages: list[list[Block]], labels: np.ndarray, steps: int = 160, rate: float = 0.03) -> BlockLabeller:
        """Back-propagation through both directions, with Adam."""
        paths, at, words, form = self.inputs(pages)
        step, page, there = self.layout(pages)
        wide = 4 * HIDDEN
        member = {name: np.zeros((len(at), len(self.p[name])), np.float32) for name in ("path", "word")}
        member["path"][:, 0] = 1
        for k, own in enumerate(words):
            np.add.at(member["path"][k], paths[at[k]], 1)
            member["word"][k, [0, *own] if own else []] = 1
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for number in range(1, steps + 1):
            x = self.project(paths, at, words, form)
            grid = np.zeros((*there.shape, 2 * wide), np.float32)
            grid[step, page] = x[:, :-1]
            states, kept = self.run(grid, there)
            error = (sigmoid(states[step, page] @ self.p["out"] + x[:, -1]) - labels) / np.float32(len(labels))
            slope = {"out": error @ states[step, page], "back": np.zeros_like(self.p["back"])}
            into = np.zeros((*there.shape, 2 * HIDDEN), np.float32)
            into[step, page] = error[:, None] * self.p["out"]
            d_grid = np.zeros_like(grid)
            dh = dc = np.zeros((len(pages), HIDDEN), np.float32)
            last = 1
            for side, t, h, c, i, f, o, new, squashed, m in reversed(kept):
                if side != last:
                    dh, dc, last = np.zeros_like(dh), np.zeros_like(dc), side
                dh = dh + into[t, :, side * HIDDEN:(side + 1) * HIDDEN]
                through = m * (dc + dh * o * (1 - squashed ** 2))
                dz = np.concatenate([through * new * i * (1 - i), through * c * f * (1 - f), m * dh * squashed * o * (1 - o),
                                     through * i * (1 - new ** 2)], axis=1)
                d_grid[t, :, side * wide:(side + 1) * wide] = dz
                slope["back"][side] += h.T @ dz
                dh = dz @ self.p["back"][side].T + (1 - m) * dh
                dc = through * f + (1 - m) * dc
            dx = np.column_stack([d_grid[step, page], error])
            slope |= {"form": form.T @ dx} | {name: held.T @ dx for name, held in member.items()}
            for name, d in slope.items():
                first, second = moments[name]
                first += 0.1 * (d - first)
                second += 0.01 * (d ** 2 - second)
                self.p[name] -= rate * (first / (1 - 0.9 ** number)) / (np.sqrt(second / (1 - 0.99 ** number)) + 1e-8)
        return self


def trained_labeller(n_pages: int = 700) -> BlockLabeller:
    """A labeller fitted on so many generated layouts; the same every time."""
    made = [made_page(seed) for seed in range(n_pages)]
    names = {*ARTICLE_NAMES, *OTHER_NAMES, *COMMENT_NAMES, *TAGS, "html", "div", "section", "p", "h", "ul", "li", "blockquote", "table", "tr", "td"}
    labels = np.array([x for _, own in made for x in own], np.float32)
    return BlockLabeller(names, set(OTHER_WORDS)).fit([blocks for blocks, _ in made], labels)


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``(page_id, url, text)`` of every page."""

    def run(ids: list, urls: list, sources: list) -> dict:
        blocks = [page_blocks(html) for html in sources]
        chosen = labeller.label(blocks)
        return {"page_id": ids, "url": urls,
                "text": [" ".join(b.text for b, c in zip(own, keep, strict=True) if c) for own, keep in zip(blocks, chosen, strict=True)]}

    return map_columns(pages.select(F.col("page_id").cast("long"), "url", "html"), run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return (extract_text(spark.read.parquet(f"{folder}/pages.parquet"), trained_labeller())
            .withColumn("n_chars", F.char_length("text").cast("long")))
