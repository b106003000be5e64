"""A recurrent network that tells the main text of a page from everything around it.

A bidirectional LSTM reads the blocks of a page in order and labels each with
the whole page in view.  A block is given by hashed names of the tags, classes
and ids above it, hashed words, and a few figures.  The network is trained on
generated pages whose blocks are known to belong to the article or not.
"""

from __future__ import annotations

import re
from functools import lru_cache
from random import Random
from zlib import crc32

import numpy as np

from .html_blocks import NAME, Block, read_blocks

PATH, WORDS, FIGURES, HIDDEN = 128, 32, 4, 24
WIDTH = PATH + WORDS + FIGURES

#: Where page templates put the article, and what else they hold: openings, with words that such blocks use.
ARTICLES = [
    "<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content">', '<div class="post-body">',
    '<div class="entry-content">', '<div class="article-body">', '<section class="story">', '<div id="main-content"><article class="post">',
]
AROUND = [
    ("<nav><ul><li>", ""), ('<div class="menu"><ul><li>', "home about contact"), ('<ul class="nav navbar"><li>', "home news"),
    ("<header>", ""), ('<header class="site-header"><h1>', "welcome"), ('<div id="header">', ""), ('<div class="breadcrumb">', "home"),
    ("<footer>", "© rights reserved"), ("<footer><p>", "©"), ('<div id="footer"><p>', "copyright privacy terms"),
    ("<aside>", ""), ("<aside><p>", "popular"), ('<div class="sidebar"><h3>', "recent posts"), ('<div id="sidebar"><ul><li>', "archive"),
    ('<div class="ad">', ""), ('<div class="ads"><p>', "sponsored"), ('<div class="advert">', "buy now"), ('<div class="advertisement"><p>', ""),
    ('<div class="banner">', "offer"), ('<div class="promo sponsored"><p>', "deal"),
    ('<div class="cookie-notice"><p>', "cookies accept"), ('<div id="cookie-banner">', "cookies consent"), ('<div class="notice"><p>', "please note"),
    ('<div class="alert">', "javascript browser"), ('<div role="alert"><p>', ""), ('<div class="popup modal"><p>', "subscribe"),
    ("<form>", "search email"), ('<form class="newsletter"><p>', "subscribe newsletter"), ('<form id="search"><fieldset><legend>', "search"),
    ('<div class="comments"><p>', "reply great post"), ('<section id="comments"><div class="comment"><p>', "reply said"),
    ('<ol class="comment-list"><li>', "reply thanks"), ('<div id="disqus"><p>', "comment"),
    ('<div class="related"><ul><li>', "read more"), ('<div class="share social">', "share tweet"), ('<div class="tags">', "tags"),
]
ATTRIBUTES = re.compile(r' (class|id|role)="[^"]*"')
#: What may also stand inside the article element without being part of the article.
INSIDE = [i for i, (opening, _) in enumerate(AROUND) if any(w in opening for w in ("ad", "comment", "related", "share", "form", "aside", "promo"))]


#: The names that mean something; a page's own inventions would only disturb.
TELLING = {f".{n}" for o in [*ARTICLES, *(o for o, _ in AROUND)] for names in re.findall(r'"([^"]*)"', o) for n in NAME.findall(names)}
#: Articles that nothing but their text, place and links tells from the rest.
UNNAMED = ["<div>", '<div class="{}">', '<div id="{}">', '<section class="{}">', "<table><tr><td>", '<div class="{}"><div class="{}">', ""]


def made_page(rng: Random, unnamed: float = 0.0) -> tuple[str, set[str]]:
    """A page in a random layout, and the texts of the blocks that are its article.

    ``unnamed`` is the share of pages whose article stands in an element
    without a telling name.  Half of these have no telling names at all.
    """
    stems = ["".join(rng.choice("aeiounrstlmdé") for _ in range(rng.randrange(2, 9))) for _ in range(60)]
    main: set[str] = set()
    number = iter(range(10**6))
    strange = rng.random() < unnamed if unnamed else False
    nameless = strange and rng.random() < 0.5
    tables = nameless and rng.random() < 0.3

    def text(longest: int, extra: str = "", least: int = 1) -> str:
        words = [rng.choice(stems) for _ in range(max(least, int(longest ** rng.random())))] + rng.sample(extra.split(), min(2, len(extra.split())))
        rng.shuffle(words)
        return f"{' '.join(words)} {next(number)}"  # the number tells equal texts apart

    def closing(opening: str) -> str:
        return "".join(f"</{t.split()[0].rstrip('>')}>" for t in reversed(opening.split("<")[1:]))

    def around(i: int) -> str:
        opening, extra = AROUND[i]
        if nameless:
            opening = "<table><tr><td>" if tables else ATTRIBUTES.sub("", opening)
        last = opening.split("<")[-1].split()[0].rstrip(">")
        item = lambda: f'<a href="/x">{text(4, extra)}</a>' if rng.random() < (0.7 if last == "li" else 0.15) else text(8 if strange else 40, extra)
        return opening + f"</{last}><{last}>".join(item() for _ in range(rng.randrange(1, 7 if last in ("li", "p") else 2))) + closing(opening)

    def article() -> str:
        opening, parts = "<table><tr><td>" if tables else rng.choice(UNNAMED if strange else ARTICLES), []
        while "{}" in opening:
            opening = opening.replace("{}", rng.choice(stems), 1)
        for k in range(rng.choice([2, 2, 3, 4, 8, 16, 32] if strange else [1, 2, 4, 8, 16, 32, 64])):
            # Without names, long texts are what tells an article; its headings stay short.
            own = text(400, least=15 if strange and k and rng.random() < 0.85 else 1)
            main.add(own)
            tag = "h1" if k == 0 and rng.random() < 0.6 else rng.choice(["p"] * 12 + ["h2", "h3", "li", "blockquote", "pre", "td", "div"])
            wrap = {"li": "<ul><li>{}</li></ul>", "td": "<table><tr><td>{}</td></tr></table>"}.get(tag, f"<{tag}>{{}}</{tag}>")
            parts.append(wrap.format(f"<b>{own}" if rng.random() < 0.05 else f'<a href="/y">{own}</a>' if rng.random() < 0.03 else own))
            if rng.random() < 0.04:
                parts.append(parts[-1] * rng.randrange(1, 20))  # verses and lists repeat themselves
            if rng.random() < 0.04:
                parts.append(around(rng.choice(INSIDE)))
        return opening + "".join(parts) + closing(opening)

    before, after = (rng.sample(range(len(AROUND)), rng.randrange(0, 6)) for _ in range(2))
    shell = rng.choice(["{}", "{}", '<div class="wrapper">{}</div>', '<div id="page"><div class="container">{}</div></div>'])
    page = "".join(map(around, before)) + article() + "".join(map(around, after))
    return f"<html><head><title>{text(9)}</title></head><body>{shell.format(page)}</body></html>", main


@lru_cache(maxsize=100_000)
def _place(name: str, width: int) -> int:
    return crc32(name.encode()) % width


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row of inputs for each block: the tag path with its telling names, all words, and length, links, digits and bias."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    for row, b in zip(out, blocks):
        for name in b.path:
            if name[0] != "." or name in TELLING:
                row[_place(name, PATH)] = 1.0
        words = b.text.split()
        for w in words:
            row[PATH + crc32(w.encode()) % WORDS] += 1.0
        own = row[PATH : PATH + WORDS]
        own /= np.sqrt(own @ own) + 1.0
        row[-FIGURES:] = np.log1p(len(words)) / 4, min(1.0, b.linked / len(b.text)), "©" in b.text, 1.0
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side as (step, page, input), and which steps each page has."""
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), WIDTH), np.float32), np.zeros((steps, len(pages), 1), np.float32)
    for i, p in enumerate(pages):
        x[: len(p), i], mask[: len(p), i] = p, 1.0
    return x, mask


class Lstm:
    """One direction.  Steps beyond a page's end leave its state as it is."""

    def __init__(self, rng: np.random.Generator):
        self.w = (rng.standard_normal((WIDTH, 4 * HIDDEN)) * 0.1).astype(np.float32)
        self.u = (rng.standard_normal((HIDDEN, 4 * HIDDEN)) * 0.2).astype(np.float32)

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        given, out = x @ self.w, np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            z = given[t] + h @ self.u
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            new = f * c + i * g
            squashed = np.tanh(new)
            if keep is not None:
                keep.append((h, c, i, f, o, g, squashed))
            m = mask[t]
            c, h = m * new + (1 - m) * c, m * o * squashed + (1 - m) * h
            out[t] = h
        return out

    def backward(self, x: np.ndarray, mask: np.ndarray, keep: list, d_out: np.ndarray) -> list[np.ndarray]:
        dz_all = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        du, dh, dc = np.zeros_like(self.u), np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed = keep[t]
            m, dh = mask[t], dh + d_out[t]
            dn = m * (dc + dh * o * (1 - squashed**2))
            dz = np.concatenate(
                [dn * g * i * (1 - i), dn * c * f * (1 - f), m * dh * squashed * o * (1 - o), dn * i * (1 - g**2)], axis=1
            )
            dz_all[t] = dz
            du += h.T @ dz
            dh, dc = dz @ self.u.T + (1 - m) * dh, dn * f + (1 - m) * dc
        return [x.reshape(-1, WIDTH).T @ dz_all.reshape(-1, 4 * HIDDEN), du]


def turned(x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Each page's steps in reverse, with the padding still at the end."""
    lengths = mask[:, :, 0].sum(axis=0).astype(int)
    steps = np.arange(len(x))[:, None]
    return x[np.where(steps < lengths, lengths - 1 - steps, steps), np.arange(x.shape[1])]


class Labeller:
    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.sides = [Lstm(rng), Lstm(rng)]
        self.out = (rng.standard_normal((2 * HIDDEN + 1, 1)) * 0.1).astype(np.float32)

    def read(self, x: np.ndarray, mask: np.ndarray, keep: tuple[list, list] | None = None) -> np.ndarray:
        there = self.sides[0].forward(x, mask, keep and keep[0])
        back = turned(self.sides[1].forward(turned(x, mask), mask, keep and keep[1]), mask)
        return np.concatenate([there, back, np.ones_like(mask)], axis=2)

    def is_main(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the main text."""
        labels = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        at = 0
        while at < len(order):
            # Pages of like length together, and no more blocks at once than memory likes.
            end = at + 1
            while end < len(order) and end - at < 512 and len(pages[order[end]]) * (end - at + 1) <= 30_000:
                end += 1
            x, mask = padded([pages[i] for i in order[at:end]])
            said = (self.read(x, mask) @ self.out)[:, :, 0] > 0
            for k, i in enumerate(order[at:end]):
                labels[i] = said[: len(pages[i]), k]
            at = end
        return labels

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int, batch: int = 32) -> None:
        """Adam on the cross-entropy of every block."""
        rng = np.random.default_rng(3)
        weights = [self.sides[0].w, self.sides[0].u, self.sides[1].w, self.sides[1].u, self.out]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step, total = 0, rounds * -(-len(pages) // batch)
        for _ in range(rounds):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                x, mask = padded([pages[i] for i in own])
                # Names are left out at random, so that no single one decides.
                x = x * (rng.random((1, *x.shape[1:])) > 0.1)
                y = np.zeros_like(mask)
                for k, i in enumerate(own):
                    y[: len(labels[i]), k, 0] = labels[i]
                keep: tuple[list, list] = ([], [])
                h = self.read(x, mask, keep)
                d = (_sigmoid(h @ self.out) - y) * mask / mask.sum()
                dh = d @ self.out.T
                grads = [
                    *self.sides[0].backward(x, mask, keep[0], dh[:, :, :HIDDEN]),
                    *self.sides[1].backward(turned(x, mask), mask, keep[1], turned(dh[:, :, HIDDEN : 2 * HIDDEN], mask)),
                    h.reshape(-1, h.shape[2]).T @ d.reshape(-1, 1),
                ]
                step += 1
                rate = 0.01 * (1 - step / (total + 1))
                for w, g, m, v in zip(weights, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


@lru_cache(maxsize=1)
def trained(pages: int = 2400, rounds: int = 10) -> Labeller:
    """The labeller, trained on generated pages; the same one each time."""
    rng, inputs, labels = Random(11), [], []
    for _ in range(pages):
        html, main = made_page(rng, unnamed=0.5)
        blocks = read_blocks(html)
        inputs.append(vectors(blocks))
        labels.append(np.array([b.text in main for b in blocks]))
    labeller = Labeller()
    labeller.train(inputs, labels, rounds)
    return labeller
