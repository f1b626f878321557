"""Main-text extraction with a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM in numpy reads for
each block its tag path and its words, both hashed, and labels it as part of
the article or not with the whole page as context.

It learns from layouts that are put together around the texts of a bounded
sample of pages: articles in different wrappings, between menus, headers,
sidebars, notices, adverts, forms, footers and reader comments.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.blocks import Block, page_blocks
from courtside.sources.tables import read_table

PATH_BUCKETS, WORD_BUCKETS, PLAIN = 192, 16, 4
WIDTH = 2 * PATH_BUCKETS + WORD_BUCKETS + PLAIN

#: Wrappings of the article and of what surrounds it, as opening tags; ``""`` is no wrapping.
ARTICLE = ("article", "main", 'div class="content"', 'div id="main-content"', 'div class="post"', 'div class="entry-content"', 'div class="article-body"', 'section class="story"', 'div role="main"', "div", 'div class="text"')
BEFORE = ("nav", "header", 'div class="menu"', 'div class="ad"', 'div class="advert"', 'div class="cookie-notice"', 'div class="banner"', 'div id="header"', 'ul class="navigation"', 'div class="breadcrumbs"', "form", 'div class="notice"')
AFTER = ("footer", "aside", 'div class="sidebar"', 'div id="comments"', 'section class="comments"', 'div class="comment"', 'div class="related"', 'div class="ad"', 'div class="newsletter"', 'div class="share"', 'div id="footer"', 'div class="copyright"', "form", 'div class="promo"')
INSIDE = ("aside", 'div class="ad"', 'div class="advert"', "nav", "form", 'div class="related"', 'div class="share"', 'div class="notice"', 'div class="sponsored"')


@lru_cache(maxsize=100_000)
def _path_places(path: tuple[str, ...]) -> np.ndarray:
    """Places of the names of a tag path in a block's vector; the last three names have places of their own."""
    hashed = [zlib.crc32(name.encode()) % PATH_BUCKETS for name in path]
    return np.unique([*hashed, *(PATH_BUCKETS + h for h in hashed[-3:])]).astype(np.int64)


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """Hashed tag path, hashed words (by their length and last letter), and length, links and place."""
    x = np.zeros((len(blocks), WIDTH), np.float32)
    for i, block in enumerate(blocks):
        x[i, _path_places(block.path)] = 1.0
        words = block.text.split()
        hashed = np.bincount([(3 * len(w) + ord(w[-1])) % WORD_BUCKETS for w in words], minlength=WORD_BUCKETS)
        x[i, 2 * PATH_BUCKETS : -PLAIN] = hashed / (4 * math.sqrt(hashed @ hashed))
        x[i, -PLAIN:] = (math.log1p(len(words)) / 5, block.linked, i / len(blocks), 1.0)
    return x


@dataclass
class BlockLabeller:
    """Bidirectional LSTM; ``w`` has input, recurrent and bias weights of each direction, and those of the output."""

    w: dict[str, np.ndarray]

    @classmethod
    def new(cls, hidden: int = 16) -> BlockLabeller:
        random = np.random.default_rng(3)
        w = {"out": random.normal(0, 0.2, 2 * hidden), "bias": np.zeros(1)}
        for d in "fb":
            w |= {f"{d}x": random.normal(0, 0.1, (WIDTH, 4 * hidden)), f"{d}h": random.normal(0, 0.2, (hidden, 4 * hidden))}
            w[f"{d}0"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def _run(self, d: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        hidden = self.w[f"{d}h"].shape[0]
        inputs = x @ self.w[f"{d}x"] + self.w[f"{d}0"]
        h = c = np.zeros((x.shape[0], hidden), np.float32)
        states, steps = np.zeros((*x.shape[:2], hidden), np.float32), []
        for t in range(x.shape[1]) if d == "f" else range(x.shape[1] - 1, -1, -1):
            z = inputs[:, t] + h @ self.w[f"{d}h"]
            i, f, o = (_sigmoid(z[:, k * hidden : (k + 1) * hidden]) for k in range(3))
            g = np.tanh(z[:, 3 * hidden :])
            m = mask[:, t, None]
            new = f * c + i * g
            steps.append((t, i, f, o, g, c, h, new, m))
            c = np.where(m, new, c)
            h = np.where(m, o * np.tanh(new), h)
            states[:, t] = h
        return states, steps

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = [self._run(d, x, mask)[0] for d in "fb"]
        return np.concatenate(states, -1) @ self.w["out"] + self.w["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over all blocks."""
        runs = {d: self._run(d, x, mask) for d in "fb"}
        states = np.concatenate([runs[d][0] for d in "fb"], -1)
        error = np.where(mask, _sigmoid(states @ self.w["out"] + self.w["bias"]) - y, 0) / mask.sum()
        grads = {"out": np.einsum("bt,bth->h", error, states), "bias": error.sum(keepdims=True)[0]}
        hidden = states.shape[-1] // 2
        for n, d in enumerate("fb"):
            above = error[..., None] * self.w["out"][n * hidden : (n + 1) * hidden]
            dz_all, dh, dc = np.zeros((*x.shape[:2], 4 * hidden), np.float32), 0.0, 0.0
            grads[f"{d}h"] = np.zeros_like(self.w[f"{d}h"])
            for t, i, f, o, g, c, h, new, m in reversed(runs[d][1]):
                dh = dh + above[:, t]
                squashed = np.tanh(new)
                inner = np.where(m, dh * o * (1 - squashed**2) + dc, 0)
                dz = np.hstack([inner * g * i * (1 - i), inner * c * f * (1 - f), np.where(m, dh * squashed * o * (1 - o), 0), inner * i * (1 - g**2)])
                dz_all[:, t] = dz
                grads[f"{d}h"] += h.T @ dz
                dh = np.where(m, dz @ self.w[f"{d}h"].T, dh)
                dc = np.where(m, inner * f, dc)
            grads[f"{d}x"] = np.einsum("btx,btz->xz", x, dz_all, optimize=True)
            grads[f"{d}0"] = dz_all.sum((0, 1))
        return grads

    def keep(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For every page, which of its blocks belong to the article."""
        found: list = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            some = order[-max(1, 4096 // longest) :]
            del order[-len(some) :]
            x, mask = padded([block_vectors(pages[i]) for i in some])
            for i, s in zip(some, self.scores(x, mask)):
                found[i] = s[: len(pages[i])] > 0
        return found


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * z) + 0.5


def padded(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(vectors), max(map(len, vectors)), WIDTH), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for i, v in enumerate(vectors):
        x[i, : len(v)], mask[i, : len(v)] = v, True
    return x, mask


def layout(random: np.random.Generator, texts: list[str]) -> tuple[list[Block], np.ndarray]:
    """Blocks of one made-up page around given texts, and which of them are its article."""
    text = lambda: texts[random.integers(len(texts))]
    short = lambda: " ".join(text().split()[: random.integers(1, 5)])

    def aside(wrap: str) -> str:
        tag = wrap.split()[0]
        kind = random.integers(4)
        if kind == 0:
            inner = "<ul>" + "".join(f'<li><a href="/x">{short()}</a></li>' for _ in range(random.integers(2, 9))) + "</ul>"
        elif kind == 1:
            inner = "".join(f"<p>{text()}</p>" for _ in range(random.integers(1, 4)))
        else:
            inner = text() if kind == 2 else short()
        return f"<{wrap}>{inner}</{tag}>"

    pick = lambda kinds, most: [aside(kinds[random.integers(len(kinds))]) for _ in range(random.integers(0, most))]
    body = [f"<h1>{text()}</h1>"] if random.random() < 0.7 else []
    for _ in range(random.choice([0, 1, 2, 4, 8, 16])):
        tag = random.choice(["p", "p", "p", "p", "h2", "blockquote", "li", "div", "pre", "td"])
        body.append(f"<{tag}>{text() if random.random() < 0.8 else short()}</{tag}>")
    if random.random() < 0.25:
        body.insert(random.integers(len(body) + 1), "\0" + aside(INSIDE[random.integers(len(INSIDE))]))
    wrap = ARTICLE[random.integers(len(ARTICLE))]
    shell = ["<body>", "<body><div>", '<body><div class="page wrapper">'][random.integers(3)]
    parts = [(False, p) for p in pick(BEFORE, 4)] + [(True, f"<{wrap}>")]
    parts += [(not p.startswith("\0"), p.lstrip("\0")) for p in body] + [(True, f"</{wrap.split()[0]}>")]
    parts += [(False, p) for p in pick(AFTER, 5)]
    blocks = page_blocks("<html>" + shell + "".join(p for _, p in parts))
    labels = [own for own, p in parts for _ in page_blocks(p)]
    return blocks, np.array(labels, bool)


def train_labeller(texts: list[str], pages: int = 1600, epochs: int = 6, batch: int = 32) -> BlockLabeller:
    """Fits the labeller on made-up layouts around ``texts``, by Adam."""
    random = np.random.default_rng(11)
    model = BlockLabeller.new()
    made = [(b, y) for b, y in (layout(random, texts) for _ in range(pages)) if b and len(b) == len(y)]
    made.sort(key=lambda page: len(page[0]))
    sets = []
    for start in range(0, len(made), batch):
        some = made[start : start + batch]
        x, mask = padded([block_vectors(b) for b, _ in some])
        y = np.zeros(mask.shape, np.float32)
        for i, (_, labels) in enumerate(some):
            y[i, : len(labels)] = labels
        sets.append((x, mask, y))
    first, second = ({k: np.zeros_like(v) for k, v in model.w.items()} for _ in range(2))
    t = 0
    for _ in range(epochs):
        for n in random.permutation(len(sets)):
            t += 1
            for k, g in model.gradients(*sets[n]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model.w[k] = model.w[k] - 0.01 * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-7)
    return model


def sample_texts(pages: DataFrame, html_col: str = "html", sample_pages: int = 200, longest: int = 50_000) -> list[str]:
    """Distinct block texts of at most ``sample_pages`` pages of at most ``longest`` characters each."""
    rows = pages.select(F.col(html_col).alias("html")).filter(F.length("html").between(1, longest))
    rows = rows.orderBy(F.xxhash64("html")).limit(sample_pages).collect()
    return sorted({b.text for r in rows for b in page_blocks(r.html)}) or ["text"]


def main_texts(spark: SparkSession, pages: DataFrame, labeller: BlockLabeller, html_col: str = "html") -> DataFrame:
    """``pages`` without the html, with ``text``: the blocks of the article, joined by blanks.

    Null, empty and text-free pages give an empty text.
    """
    shared = spark.sparkContext.broadcast(labeller)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[str] = []
            for start in range(0, len(batch), 256):
                pages = [page_blocks(page) for page in batch.iloc[start : start + 256]]
                kept = shared.value.keep(pages)
                found += [" ".join(b.text for b, own in zip(p, k) if own) for p, k in zip(pages, kept)]
            yield pd.Series(found, dtype=object)

    return pages.withColumn("text", extract(F.col(html_col))).drop(html_col)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = main_texts(spark, pages, train_labeller(sample_texts(pages)))
    return found.withColumn("n_chars", F.length("text").cast("long"))
