"""The main text of web pages, found by a recurrent network that labels their blocks.

A bidirectional LSTM reads a page's blocks in order, each as a vector of its tag path and its
words, and tells main text from menus, notices, adverts and the like with the whole page in view.
It is trained on generated pages, whose labels are known.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cairn.llm.html_blocks import Block, page_blocks

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 32, 24
SIZE = PATH_SIZE + WORD_SIZE + 6
BLOCKS_AT_ONCE = 1 << 14
SAMPLED_WORDS = 20


@lru_cache(1 << 16)
def _bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode()) % size


def block_vectors(blocks: list[Block], sampled_words: int | None = None) -> np.ndarray:
    """One row per block: hashed path names, hashed words, and its length, links and place.

    All words of a block count alike. For training, ``sampled_words`` of a generated block's random
    words stand for it, so that the labeller learns how much the words of one kind of text vary."""
    out = np.zeros((len(blocks), SIZE), np.float32)
    for k, (path, text, linked) in enumerate(blocks):
        for depth, name in enumerate(reversed(path)):
            if name:
                out[k, _bucket(name, PATH_SIZE)] += 1 / (1 + depth / 4)
        words = text.lower().split()
        counted = words[:sampled_words]
        for word in counted:
            out[k, PATH_SIZE + _bucket(word, WORD_SIZE)] += 1 / len(counted)
        out[k, -6:] = (min(1.5, np.log1p(len(text)) / 6), linked, len(path) / 10, min(k, 10) / 10,
                       text[-1] in ".!?:", text.count(",") / (1 + len(words)))
    return out


class BlockLabeller:
    """A bidirectional LSTM with a logistic output, in numpy."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.weights = {
            f"{d}{n}": rng.normal(0, s, shape).astype(np.float32) for d in "fb" for n, s, shape in (
                ("x", 0.15, (SIZE, 4 * HIDDEN)), ("h", 0.2, (HIDDEN, 4 * HIDDEN)), ("c", 0.0, (4 * HIDDEN,)))}
        self.weights |= {"o": rng.normal(0, 0.2, 2 * HIDDEN).astype(np.float32), "p": np.zeros(1, np.float32)}
        for d in "fb":
            self.weights[f"{d}c"][HIDDEN:2 * HIDDEN] = 1  # remember at first

    def _run(self, x: np.ndarray, mask: np.ndarray, d: str, states: np.ndarray, keep: bool) -> list[tuple] | None:
        """Fill in the ``states`` of one direction over ``x (time, page, feature)``, where pages end with
        the mask; ``keep`` returns all that led to them."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        inputs, steps = x @ self.weights[f"{d}x"] + self.weights[f"{d}c"], [None] * len(x) if keep else None
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            z = inputs[t] + h @ self.weights[f"{d}h"]
            gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g, m = np.tanh(z[:, 3 * HIDDEN:]), mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            states[t] = o * squashed
            if keep:
                steps[t] = (h, c, i, f, o, g, squashed)
            h, c = m * states[t] + (1 - m) * h, m * new + (1 - m) * c
        return steps

    def scores(self, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The probability of main text for every block of several pages at once."""
        states = np.empty((*mask.shape, 2 * HIDDEN), np.float32)
        runs = {d: self._run(x, mask, d, states[:, :, own], keep is not None)
                for d, own in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None)))}
        if keep is not None:
            keep += [runs, states]
        return 1 / (1 + np.exp(-(states @ self.weights["o"] + self.weights["p"])))

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy, back through time in both directions."""
        kept: list = []
        error = (self.scores(x, mask, kept) - label) * mask / mask.sum()
        runs, states = kept
        out = {"o": np.einsum("tb,tbh->h", error, states), "p": error.sum(keepdims=True)[0]}
        for d, own in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            slopes = np.zeros((*mask.shape, 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t in range(len(x) - 1, -1, -1) if d == "f" else range(len(x)):
                h, c, i, f, o, g, squashed = runs[d][t]
                m = mask[t][:, None]
                to_state = m * dh + error[t][:, None] * self.weights["o"][own]
                to_cell = m * dc + to_state * o * (1 - squashed ** 2)
                slopes[t] = np.concatenate([to_cell * g * i * (1 - i), to_cell * c * f * (1 - f),
                                            to_state * squashed * o * (1 - o), to_cell * i * (1 - g ** 2)], axis=1)
                dh = slopes[t] @ self.weights[f"{d}h"].T + (1 - m) * dh
                dc = to_cell * f + (1 - m) * dc
            before = np.stack([step[0] for step in runs[d]])
            out |= {f"{d}x": np.einsum("tbi,tbj->ij", x, slopes, optimize=True), f"{d}c": slopes.sum(axis=(0, 1)),
                    f"{d}h": np.einsum("tbi,tbj->ij", before, slopes, optimize=True)}
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 6, batch: int = 32,
            rate: float = 0.01, seed: int = 3) -> BlockLabeller:
        """Train on ``(vectors, labels)`` of whole pages with the Adam rule."""
        rng, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(rounds):
            order = sorted(rng.permutation(len(pages)), key=lambda k: len(pages[k][1]))
            for low in rng.permutation(range(0, len(order), batch)):
                x, mask, label = together([pages[k] for k in order[low:low + batch]])
                step += 1
                for k, slope in self.gradients(x, mask, label).items():
                    slope = np.clip(slope, -1, 1)
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                    self.weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)
        return self


def together(pages: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side as ``(time, page)``, with a mask of what is theirs."""
    longest = max(len(v) for v, _ in pages)
    x = np.zeros((longest, len(pages), SIZE), np.float32)
    mask, label = (np.zeros((longest, len(pages)), np.float32) for _ in range(2))
    for k, (vectors, labels) in enumerate(pages):
        x[:len(vectors), k], mask[:len(vectors), k], label[:len(vectors), k] = vectors, 1, labels
    return x, mask, label


# Names that pages give to what is not their main text, and to what is.
ASIDE = {
    "nav": "menu navbar navigation breadcrumb topnav", "header": "masthead site top banner logo",
    "aside": "sidebar related widget recommended tags", "footer": "bottom copyright legal site",
    "form": "search login subscribe newsletter contact",
    "div": "ad ads advert sponsor promo cookie notice consent popup share social comments comment reply menu "
           "sidebar footer related banner breadcrumb subscribe alert"}
MAIN = {"article": "post entry story", "main": "content main", "section": "article body text",
        "div": "content article post entry story text body main"}
PHRASES = ("home about contact login|accept all cookies|subscribe to our newsletter|read more|all rights reserved|"
           "share this|reply|leave a comment|advertisement|privacy policy terms|search|next page").split("|")


def generated_page(rng: np.random.Generator) -> tuple[str, list[bool]]:
    """A made-up page and, for each of its blocks, whether it is main text."""
    syllables = "an be co da en fi go ha in jo ka le mi no or pa qu re st ta un ver wi xo ya zu th er".split()

    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choice(syllables, rng.integers(1, 5))) for _ in range(rng.integers(low, high)))
        style = rng.random()
        return text.upper() + "!!" if style < 0.05 else text.capitalize() + "." if style < 0.9 else text

    def named(tag: str, names: str) -> str:
        some = rng.choice(names.split(), rng.integers(1, 3))
        marks = f' class="{" ".join(some)}"' if tag == "div" or rng.random() < 0.5 else ""
        return f"<{tag}{marks}>"

    def boilerplate() -> tuple[str, list[bool]]:
        tag = str(rng.choice(list(ASIDE), p=[0.2, 0.1, 0.1, 0.1, 0.1, 0.4]))
        kind, n = rng.random(), int(rng.integers(1, 8))
        if kind < 0.4:
            inner = "<ul>" + "".join(f'<li><a href="/">{words(1, 4)}</a></li>' for _ in range(n)) + "</ul>"
        elif kind < 0.7:
            inner, n = (words(2, 30) if rng.random() < 0.6 else str(rng.choice(PHRASES))), 1
        else:
            inner = "".join(f"<p>{words(2, 40)}</p>" for _ in range(n))
        return f"{named(tag, ASIDE[tag])}{inner}</{tag}>", [False] * n

    def article() -> tuple[str, list[bool]]:
        parts = [f"<h1>{words(2, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(int(rng.choice([1, 2, 4, 8, 16, 40], p=[0.15, 0.2, 0.2, 0.2, 0.15, 0.1]))):
            tag = str(rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "pre"]))
            link = '<a href="/x">on</a> ' if rng.random() < 0.2 else ""
            parts.append(f"<{tag}>{link}{words(1, int(rng.choice([4, 20, 90])))}</{tag}>")
        inner, labels = "".join(parts), [True] * len(parts)
        if rng.random() < 0.25:
            extra, more = boilerplate()
            inner, labels = (inner + extra, labels + more)
        if rng.random() < 0.1:
            return inner, labels
        tag = str(rng.choice(list(MAIN)))
        return f"{named(tag, MAIN[tag])}{inner}</{tag}>", labels

    pieces = [boilerplate() for _ in range(rng.integers(0, 4))]
    if rng.random() < 0.95:
        pieces.append(article())
    pieces += [boilerplate() for _ in range(rng.integers(0, 4))]
    wrap = ("<div>", "</div>") if rng.random() < 0.3 else ("", "")
    return (f"<html><body>{wrap[0]}{''.join(p for p, _ in pieces)}{wrap[1]}</body></html>",
            [x for _, labels in pieces for x in labels])


def train_labeller(pages: int = 1500, seed: int = 1) -> BlockLabeller:
    """A labeller trained on ``pages`` generated pages; the same every time."""
    rng, examples = np.random.default_rng(seed), []
    while len(examples) < pages:
        html, labels = generated_page(rng)
        if labels:
            examples.append((block_vectors(page_blocks(html), SAMPLED_WORDS), np.array(labels, np.float32)))
    return BlockLabeller().fit(examples)


def main_texts(labeller: BlockLabeller, htmls: list[str | None]) -> list[str]:
    """The main text of each page: its main blocks in page order, one a line."""
    pages = [page_blocks(html or "") for html in htmls]
    out = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if pages[k]), key=lambda k: len(pages[k]))
    while order:  # the longest pages first, with as many others as fit beside them
        side_by_side = max(1, min(64, BLOCKS_AT_ONCE // len(pages[order[-1]])))
        some, order = order[-side_by_side:], order[:-side_by_side]
        x, mask, _ = together([(block_vectors(pages[k]), np.zeros(len(pages[k]))) for k in some])
        main = labeller.scores(x, mask) >= 0.5
        for column, k in enumerate(some):
            out[k] = "\n".join(b.text for b, yes in zip(pages[k], main[:, column]) if yes)
    return out


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages (page_id, url, html)``.

    Scripts, styles and markup go, references are decoded and each block is one line. A null or
    empty page, or one without main text, has an empty text. Other columns are ignored, and
    repeated rows come out as often as they came in.
    """
    pages = pages.select("page_id", "url", "html")
    kind = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = main_texts(labeller, part["html"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"), train_labeller())
