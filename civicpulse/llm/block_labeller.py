"""A bidirectional LSTM in numpy that tells article blocks of a page from everything around them.

It reads a page as the sequence of its text blocks. A block is a vector of hashed features: the tags
that enclose it with their classes and ids, its words, its length, and how much of it is links. Both
directions are read before any block is judged, so each decision can use the whole page.

The network is trained on pages made up here from random words and common page layouts, since
stored pages carry no labels.
"""

from __future__ import annotations

import functools
import random
import zlib
from dataclasses import dataclass, field
from itertools import chain

import numpy as np

PATH_SLOTS, WORD_SLOTS, NUMBERS = 256, 64, 3
WIDTH = PATH_SLOTS + WORD_SLOTS + NUMBERS
HIDDEN = 16


@dataclass
class Block:
    """One leaf of a page: the names on its tag path, its text, and how many characters link."""

    path: tuple[str, ...]
    text: str
    linked: int = 0


class _WordSlots(dict):
    """Slots of the words seen by this worker."""

    def __missing__(self, word: str) -> int:
        slot = zlib.crc32(word.encode()) % WORD_SLOTS
        if len(self) < 500_000:
            self[word] = slot
        return slot


_SLOTS = _WordSlots()


@functools.lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SLOTS, dtype=np.float32)
    for name in path:
        vector[zlib.crc32(name.encode()) % PATH_SLOTS] = 1
    return vector


def features(blocks: list[Block]) -> np.ndarray:
    """One row of `WIDTH` numbers per block."""
    words = [block.text.lower().split() for block in blocks]
    sizes = np.array([len(w) for w in words])
    slots = np.fromiter(map(_SLOTS.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
    slots += np.repeat(np.arange(len(blocks)) * WORD_SLOTS, sizes)
    out = np.empty((len(blocks), WIDTH), dtype=np.float32)
    out[:, :PATH_SLOTS] = [_path_vector(block.path) for block in blocks]
    out[:, PATH_SLOTS:-NUMBERS] = (np.bincount(slots, minlength=len(blocks) * WORD_SLOTS)
                                   .reshape(-1, WORD_SLOTS) / np.maximum(1, sizes)[:, None])
    out[:, -3] = np.log1p(sizes) / 5
    out[:, -2] = [block.linked / max(1, len(block.text)) for block in blocks]
    out[:, -1] = [block.text[-1:] in ".!?" for block in blocks]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class _Pass:
    """One direction over a batch: gates and states of every step, kept for the gradient."""

    hidden: np.ndarray
    steps: list[tuple] = field(default_factory=list)


def _read(inputs: np.ndarray, recurrent: np.ndarray, mask: np.ndarray, keep: bool) -> _Pass:
    """`inputs` (steps, pages, 4 * HIDDEN) through an LSTM; padded steps leave the state as it is."""
    steps, pages, _ = inputs.shape
    h = c = np.zeros((pages, HIDDEN), dtype=np.float32)
    out = _Pass(np.empty((steps, pages, HIDDEN), dtype=np.float32))
    for t in range(steps):
        z = inputs[t] + h @ recurrent
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g, m = np.tanh(z[:, 3 * HIDDEN:]), mask[t][:, None]
        new = f * c + i * g
        squashed = np.tanh(new)
        if keep:
            out.steps.append((h, c, i, f, o, g, squashed, m))
        h, c = np.where(m, o * squashed, h), np.where(m, new, c)
        out.hidden[t] = h
    return out


def _gradient(done: _Pass, d_hidden: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradients for the inputs and the recurrent weights."""
    d_inputs = np.zeros((*d_hidden.shape[:2], 4 * HIDDEN), dtype=np.float32)
    d_recurrent = np.zeros_like(recurrent)
    dh = dc = np.zeros(d_hidden.shape[1:], dtype=np.float32)
    for t in range(len(d_hidden) - 1, -1, -1):
        before, c, i, f, o, g, squashed, m = done.steps[t]
        dh = dh + d_hidden[t]
        d_new = np.where(m, dh * o * (1 - squashed ** 2) + dc, 0)
        d_out = np.where(m, dh * squashed, 0)
        dz = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f),
                             d_out * o * (1 - o), d_new * i * (1 - g ** 2)], axis=1)
        d_inputs[t] = dz
        d_recurrent += before.T @ dz
        dh = np.where(m, 0, dh) + dz @ recurrent.T
        dc = np.where(m, d_new * f, dc)
    return d_inputs, d_recurrent


class BlockLabeller:
    """The network: `label` says for each block of each page whether it is part of the article."""

    def __init__(self, seed: int = 7) -> None:
        r = np.random.default_rng(seed)
        self.weights = {
            "inputs": r.normal(0, 0.1, (WIDTH, 8 * HIDDEN)), "bias": np.zeros(8 * HIDDEN),
            "forward": r.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)),
            "backward": r.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)),
            "out": r.normal(0, 0.1, 2 * HIDDEN), "out_bias": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _scores(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple:
        w = self.weights
        z = x @ w["inputs"] + w["bias"]
        there = _read(z[..., :4 * HIDDEN], w["forward"], mask, keep)
        back = _read(z[::-1, :, 4 * HIDDEN:], w["backward"], mask[::-1], keep)
        state = np.concatenate([there.hidden, back.hidden[::-1]], axis=2)
        return state @ w["out"] + w["out_bias"], state, there, back

    def _learn(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        score, state, there, back = self._scores(x, mask, keep=True)
        d = ((_sigmoid(score) - y) * mask / mask.sum()).astype(np.float32)
        d_state = d[..., None] * w["out"]
        d_there, d_forward = _gradient(there, d_state[..., :HIDDEN], w["forward"])
        d_back, d_backward = _gradient(back, d_state[::-1, :, HIDDEN:], w["backward"])
        dz = np.concatenate([d_there, d_back[::-1]], axis=2)
        return {"inputs": np.tensordot(x, dz, axes=([0, 1], [0, 1])), "bias": dz.sum(axis=(0, 1)),
                "forward": d_forward, "backward": d_backward,
                "out": np.tensordot(d, state, axes=([0, 1], [0, 1])), "out_bias": d.sum(keepdims=True)[0]}

    def fit(self, pages: list[tuple[list[Block], list[bool]]], rounds: int = 6, batch: int = 32,
            rate: float = 0.01) -> None:
        """Adam on pages and the labels of their blocks."""
        r = random.Random(3)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        ready = [(features(blocks), np.array(labels)) for blocks, labels in pages]
        step = 0
        for _ in range(rounds):
            r.shuffle(ready)
            for start in range(0, len(ready), batch):
                x, mask = _padded([f for f, _ in ready[start:start + batch]])
                y = np.zeros(mask.shape)
                for k, (_, labels) in enumerate(ready[start:start + batch]):
                    y[:len(labels), k] = labels
                step += 1
                for k, g in self._learn(x, mask, y).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)

    def label(self, pages: list[list[Block]], cells: int = 20_000) -> list[np.ndarray]:
        """True for the blocks that belong to the article. Pages of similar length are read together,
        at most `cells` blocks at a time unless one page has more."""
        out: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            take = max(1, cells // len(pages[order[-1]]))
            group, order = order[-take:], order[:-take]
            x, mask = _padded([features(pages[i]) for i in group])
            scores = self._scores(x, mask)[0]
            for k, i in enumerate(group):
                out[i] = scores[:len(pages[i]), k] > 0
        return out


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, sequences))
    x = np.zeros((longest, len(sequences), WIDTH), dtype=np.float32)
    mask = np.zeros((longest, len(sequences)), dtype=bool)
    for k, rows in enumerate(sequences):
        x[:len(rows), k], mask[:len(rows), k] = rows, True
    return x, mask


_ARTICLES = ("article", "main", "div .content", "div .post", "div .entry-content", "div .article-body",
             "div #content", "div .story", "section .text", "div .post-content", "main .page-content")
_ASIDES = {
    "nav": ("nav", "div .menu", "div .navbar", "ul .nav", "div #navigation", "div .breadcrumbs"),
    "header": ("header", "div .header", "div #header", "div .masthead", "div .topbar"),
    "footer": ("footer", "div .footer", "div #footer", "div .site-footer", "div .copyright"),
    "side": ("aside", "div .sidebar", "div #sidebar", "div .related", "div .widget", "div .recommended",
             "section .more"),
    "advert": ("div .ad", "div .ads", "div .advert", "div .banner", "div .sponsored", "div .promo",
               "aside .advertisement", "div #ad"),
    "notice": ("div .notice", "div .cookie", "div .cookie-banner", "div .consent", "div .alert",
               "div .newsletter", "div .subscribe", "div .popup", "div #cookies"),
    "form": ("form", "form .search", "div .login", "form .signup"),
    "comments": ("div .comments", "section #comments", "ol .comment-list", "div .comment",
                 "section .comments", "div .replies", "div .discussion"),
}


def _names(place: str) -> tuple[str, ...]:
    """`div .a-b` as the names a parser finds: the tag, the attribute, and its parts."""
    tag, *marks = place.split()
    out = [tag]
    for mark in marks:
        parts = mark[1:].split("-")
        out += ["." + p for p in parts]
    return tuple(out)


def training_pages(count: int, seed: int = 5) -> list[tuple[list[Block], list[bool]]]:
    """Made-up pages: an article among menus, notices, adverts, comments and the rest."""
    r = random.Random(seed)
    syllables = "ka lo mi te ru sa no vi de po ga ti el an or is un qu é ö".split()

    def sentence(least: int, most: int) -> str:
        words = ["".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(r.randint(least, most))]
        return " ".join(words).capitalize() + r.choice(["", ".", ".", ".", "!", " ***"])

    def extras(kind: str, outer: tuple[str, ...]) -> list[Block]:
        path = outer + _names(r.choice(_ASIDES[kind]))
        if kind in ("nav", "side", "header", "footer") and r.random() < 0.7:
            out = []
            for _ in range(r.randint(1, 8)):
                text = sentence(1, 5)
                out.append(Block((*path, "ul", "li"), text, len(text)))
            return out
        leaf = r.choice([(), ("p",), ("label",) if kind == "form" else ("div",), ("h3",)])
        return [Block(path + leaf, sentence(1, 60 if kind == "comments" else 25))
                for _ in range(r.randint(1, 4))]

    pages = []
    for _ in range(count):
        body = ("html", "body", *r.choice([(), (), ("div",), ("div", ".wrapper"), ("div", ".page")]))
        blocks: list[Block] = []
        labels: list[bool] = []

        def add(new: list[Block], label: bool) -> None:
            blocks.extend(new)
            labels.extend([label] * len(new))

        for kind in r.sample(["nav", "header", "notice", "advert", "form", "side"], r.randint(0, 5)):
            add(extras(kind, body), False)
        inner = body + _names(r.choice(_ARTICLES))
        if r.random() < 0.9:
            add([Block((*inner, "h1"), sentence(1, 14))], True)
        for _ in range(r.choice([0, 1, 2, 4, 8, 14])):
            leaf = r.choice([("p",), ("p",), ("p",), ("h2",), ("blockquote",), ("ul", "li"), ("div",), ()])
            text = sentence(1, r.choice([2, 20, 120]))
            add([Block(inner + leaf, text, r.choice([0, 0, 0, len(text) // 3]))], True)
            if r.random() < 0.12:
                add(extras(r.choice(["advert", "notice", "side", "form"]), inner), False)
        if r.random() < 0.2:
            add(extras("comments", inner), False)
        for kind in r.sample(["comments", "side", "advert", "nav", "notice", "footer", "footer", "form"],
                             r.randint(0, 5)):
            add(extras(kind, body), False)
        if blocks:
            pages.append((blocks, labels))
    return pages


@functools.lru_cache(maxsize=1)
def trained_labeller(pages: int = 2_000) -> BlockLabeller:
    """The network after training on `pages` made-up pages; the same in every session."""
    labeller = BlockLabeller()
    labeller.fit(training_pages(pages))
    return labeller
