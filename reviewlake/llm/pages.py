"""Main text of web pages, by a recurrent network that labels every block of a page.

A page becomes a sequence of text blocks. Each block is described by the elements around it and by
its words, both hashed, and a bidirectional LSTM reads the whole sequence before it decides which
blocks belong to the article. The network learns from the pages themselves: containers whose names
say what they hold label a sample, and copies of it with other names, missing names and added
boilerplate teach it to use words and context too.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that start a new block of text; all others run on inside one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never text of the page. A head is none: all it may hold is silent by
# itself, and a page can leave out its end tag.
SILENT_TAGS = frozenset("button iframe noscript object script select style svg template textarea title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What containers are called, as tag, class or id.
BOILERPLATE = (
    "nav menu navigation breadcrumb header masthead footer aside sidebar ad ads advert advertisement sponsor promo banner cookie cookies "
    "consent notice alert popup modal form search login newsletter subscribe share social related comment comments reply disqus widget copyright"
).split()
ARTICLE = "article main content post entry story text".split()
_NAME = re.compile(r"[a-z0-9]+")

PATH_SIZE, WORD_SIZE, HIDDEN = 512, 32, 16
INPUTS = PATH_SIZE + WORD_SIZE + 4
# Blocks whose inputs are held at a time, and blocks read side by side, padding included; a longer page is read alone.
CHUNK, GROUP_BLOCKS = 1024, 1 << 14


@dataclass
class Block:
    """A stretch of text, the distinct names of the elements around it, and how much of it is linked."""

    path: tuple[str, ...]
    text: str
    linked: int = 0


class _Blocks(HTMLParser):
    """Collects the blocks of a page, and in ``unclosed`` where silent elements without an end tag start.

    Only a second reading, which is given those places, can end such an element at the next block.
    """

    def __init__(self, endless: frozenset[tuple[int, int]] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.endless = endless
        self.unclosed: set[tuple[int, int]] = set()
        # Open silent elements: tag, number of block elements around it, place in the page.
        self.silent: list[tuple[str, int, tuple[int, int]]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.names: Counter[str] = Counter()  # all names in ``open``
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.in_link = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(tuple(self.names), text, self.linked))
        self.parts, self.linked = [], 0
        self.silent = [s for s in self.silent if s[2] not in self.endless]

    def leave_elements(self, at: int) -> None:
        """Close the open elements from number ``at`` on."""
        for _, names in self.open[at:]:
            for name in names:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]
        del self.open[at:]

    def leave_unclosed(self, left: list[tuple[str, int, tuple[int, int]]]) -> None:
        self.unclosed.update(place for _, _, place in left)
        self.silent = [s for s in self.silent if s not in left]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT_TAGS:
            self.silent.append((tag, len(self.open), self.getpos()))
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = 1
        elif tag in BLOCK_TAGS:
            self.end_block()
            if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
                self.leave_elements(len(self.open) - 1)
            if tag not in VOID_TAGS:
                named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
                names = (tag, *_NAME.findall(named))
                self.open.append((tag, names))
                self.names.update(names)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag in SILENT_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT_TAGS:
            at = next((i for i in range(len(self.silent) - 1, -1, -1) if self.silent[i][0] == tag), None)
            if at is not None:
                self.leave_unclosed(self.silent[at + 1 :])
                del self.silent[at:]
        elif tag == "a":
            self.in_link = 0
        elif tag in BLOCK_TAGS:
            self.end_block()
            if tag not in self.names:
                return
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
            if at is not None:
                self.leave_unclosed([s for s in self.silent if s[1] > at])
                self.leave_elements(at)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * self.in_link


def blocks_of(html: str | None) -> list[Block]:
    """The blocks of text of a page. A silent element that is never closed ends at the next block."""
    endless: frozenset[tuple[int, int]] = frozenset()
    while True:
        parser = _Blocks(endless)
        parser.feed(html or "")
        parser.close()
        parser.end_block()
        parser.leave_unclosed(parser.silent)
        if endless or not parser.unclosed:
            return parser.blocks
        endless = frozenset(parser.unclosed)


def _hash(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


def vector(block: Block, place: float) -> np.ndarray:
    """Input of the network: hashed path names, hashed words, length, linked share and place."""
    x = np.zeros(INPUTS, np.float32)
    for name in block.path:
        x[_hash(name, PATH_SIZE)] = 1
    words = block.text.lower().split()
    counts = np.bincount([_hash(w, WORD_SIZE) for w in words], minlength=WORD_SIZE)
    x[PATH_SIZE : PATH_SIZE + WORD_SIZE] = counts / np.sqrt((counts**2).sum())
    x[-4:] = np.log1p(len(words)) / 4, block.linked / max(1, len(block.text)), place, block.text[-1] in ".!?\"”"
    return x


def named_label(path: tuple[str, ...]) -> int | None:
    """1 in an article, 0 in boilerplate, None where no name says."""
    if any(n in BOILERPLATE for n in path):
        return 0
    return 1 if any(n in ARTICLE for n in path) else None


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """Bidirectional LSTM with a logistic output for each block."""

    params: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 9) -> BlockLabeller:
        random = np.random.default_rng(seed)
        params = {"out": random.normal(0, 0.2, 2 * HIDDEN), "bias": np.zeros(1)}
        for side in "fb":
            params[f"{side}x"] = random.normal(0, 0.15, (INPUTS, 4 * HIDDEN))
            params[f"{side}h"] = random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            params[f"{side}b"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # gates: input, forget, output, value
        return cls(params)

    def _given(self, x: np.ndarray, side: str) -> np.ndarray:
        """What the inputs alone add to the gates of each step."""
        return x @ self.params[f"{side}x"] + self.params[f"{side}b"]

    def _read(self, given: np.ndarray, mask: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """States after every step for pages in rows; a masked step leaves the state as it was.

        ``trace`` collects what going back through time needs.
        """
        pages, steps, _ = given.shape
        h, c = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN))
        states = np.zeros((pages, steps, HIDDEN))
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            z = given[:, t] + h @ self.params[f"{side}h"]
            i, f, o = np.split(_sigmoid(z[:, : 3 * HIDDEN]), 3, axis=1)
            g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[:, t, None]
            new = f * c + i * g
            if trace is not None:
                trace.append((t, h, c, i, f, o, g, new, m))
            h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            states[:, t] = h
        return states

    def probabilities(self, pages: list[list[Block]]) -> np.ndarray:
        """For pages in rows, how likely each block belongs to the article. Inputs are made ``CHUNK`` blocks at a time."""
        mask, states = np.zeros((len(pages), max(map(len, pages)))), []
        given = {s: np.zeros((*mask.shape, 4 * HIDDEN)) for s in "fb"}
        for i, page in enumerate(pages):
            mask[i, : len(page)] = 1
            for k in range(0, len(page), CHUNK):
                x = np.array([vector(b, (k + j) / len(page)) for j, b in enumerate(page[k : k + CHUNK])])
                for s in "fb":
                    given[s][i, k : k + len(x)] = self._given(x, s)
        for s in "fb":
            states.append(self._read(given.pop(s), mask, s))
        states = np.concatenate(states, axis=2)
        return _sigmoid(states @ self.params["out"] + self.params["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over all blocks, back through time."""
        traces: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._read(self._given(x, s), mask, s, traces[s]) for s in "fb"], axis=2)
        error = (_sigmoid(states @ self.params["out"] + self.params["bias"]) - y) * mask / mask.sum()
        out = {"out": error.ravel() @ states.reshape(-1, 2 * HIDDEN), "bias": error.sum(keepdims=True)[0]}
        for n, s in enumerate("fb"):
            to_state = error[:, :, None] * self.params["out"][n * HIDDEN : (n + 1) * HIDDEN]
            dh, dc, dz = np.zeros((len(x), HIDDEN)), np.zeros((len(x), HIDDEN)), np.zeros((*x.shape[:2], 4 * HIDDEN))
            recurrent = np.zeros_like(self.params[f"{s}h"])
            for t, h, c, i, f, o, g, new, m in reversed(traces[s]):
                dh = dh + to_state[:, t]
                squashed = np.tanh(new)
                dnew = m * (dc + dh * o * (1 - squashed**2))
                step = [dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * squashed * o * (1 - o), dnew * i * (1 - g**2)]
                dz[:, t] = np.concatenate(step, axis=1)
                recurrent += h.T @ dz[:, t]
                dh, dc = dz[:, t] @ self.params[f"{s}h"].T + (1 - m) * dh, dnew * f + (1 - m) * dc
            out |= {f"{s}x": x.reshape(-1, INPUTS).T @ dz.reshape(-1, 4 * HIDDEN), f"{s}h": recurrent, f"{s}b": dz.sum(axis=(0, 1))}
        return out

    def article(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For every page, which of its blocks belong to the article."""
        out: list[np.ndarray] = [np.zeros(len(p), bool) for p in pages]
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            # The longest page left sets the width of its group, so it says how many go with it.
            size = max(1, min(64, GROUP_BLOCKS // len(pages[order[-1]])))
            group, order = order[-size:], order[:-size]
            for i, p in zip(group, self.probabilities([pages[i] for i in group]), strict=True):
                out[i] = p[: len(pages[i])] >= 0.5
        return out


def _padded(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    x, mask = np.zeros((len(pages), max(map(len, pages)), INPUTS), np.float32), np.zeros((len(pages), max(map(len, pages))))
    for i, page in enumerate(pages):
        x[i, : len(page)] = [vector(b, k / len(page)) for k, b in enumerate(page)]
        mask[i, : len(page)] = 1
    return x, mask


def varied(page: list[tuple[Block, int]], texts: list[str], random: np.random.Generator) -> list[tuple[Block, int]]:
    """A copy of a labelled page with its containers named anew and other boilerplate added.

    The names and places are made up; all texts come from real pages.
    """
    boilerplate, article = str(random.choice(BOILERPLATE)), str(random.choice([*ARTICLE, "div", "section"]))
    wrapper = ("html", "body") if random.random() < 0.7 else ("html", "body", "div")
    out = []
    for block, label in page:
        inner = str(random.choice(["p", "p", "p", "h2", "li", "blockquote", "td", "pre"])) if label else str(random.choice(["li", "p", "div", "a"]))
        name = article if label else boilerplate
        out.append((Block((*wrapper, *(() if name in BLOCK_TAGS else ("div",)), name, inner), block.text, block.linked), label))
    for _ in range(random.integers(0, 5)):
        at, name = int(random.integers(0, len(out) + 1)), str(random.choice(BOILERPLATE))
        inside = 0 < at < len(out) and out[at - 1][1] and random.random() < 0.8
        path = (*wrapper, *((article,) if inside else ()), "div" if name not in BLOCK_TAGS else name, name, "p")
        added = [(Block(path, texts[random.integers(len(texts))]), 0) for _ in range(random.integers(1, 4))]
        out[at:at] = added
    return out


def train(pages: list[str], copies: int = 6, rounds: int = 25, rate: float = 0.01, seed: int = 4) -> BlockLabeller:
    """Fit the network on pages whose containers name their content, and on varied copies of them."""
    model, random = BlockLabeller.new(), np.random.default_rng(seed)
    labelled = []
    for html in pages:
        blocks = [(b, named_label(b.path)) for b in blocks_of(html)]
        if any(label == 1 for _, label in blocks):
            labelled.append([(b, label or 0) for b, label in blocks])
    if not labelled:
        # No page tells: learn the names alone, on made-up pages of one text each.
        labelled = [[(Block((), "Menu", 4), 0), (Block((), "A sentence that stands for an article.", 0), 1)]] * 50
    texts = [b.text for page in labelled for b, _ in page]
    sample = labelled + [varied(page, texts, random) for page in labelled for _ in range(copies)]
    sample.sort(key=len)
    batches = []
    for k in range(0, len(sample), 32):
        x, mask = _padded([[b for b, _ in page] for page in sample[k : k + 32]])
        y = np.zeros(mask.shape)
        for i, page in enumerate(sample[k : k + 32]):
            y[i, : len(page)] = [label for _, label in page]
        batches.append((x, mask, y))
    first = {k: np.zeros_like(v) for k, v in model.params.items()}
    second, step = {k: np.zeros_like(v) for k, v in model.params.items()}, 0
    for done in range(rounds):
        for i in random.permutation(len(batches)):
            step += 1
            for k, g in model.gradients(*batches[i]).items():
                g = np.clip(g, -1, 1)
                first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.99 * second[k] + 0.01 * g * g
                model.params[k] -= rate * (1 - done / rounds) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_pages(pages: DataFrame, sample: int = 200, seed: int = 2) -> BlockLabeller:
    """Train on at most ``sample`` pages, drawn by a hash of the id; only these reach the driver."""
    ids = pages.where("html is not null").select("page_id").distinct().orderBy(F.xxhash64("page_id", F.lit(seed)), "page_id").limit(sample)
    rows = pages.select("page_id", "html").join(F.broadcast(ids), "page_id", "left_semi").dropDuplicates(["page_id"]).collect()
    return train([r.html for r in sorted(rows, key=lambda r: r.page_id)])


def main_text(html: Column, model: BlockLabeller) -> Column:
    """The article of each page: its blocks in page order, a blank line between them; empty if none."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        parsed = [blocks_of(html) for html in pages]
        chosen = model.article(parsed)
        return pd.Series(["\n\n".join(b.text for b, keep in zip(p, c, strict=True) if keep) for p, c in zip(parsed, chosen, strict=True)], dtype=object)

    return extract(html)
