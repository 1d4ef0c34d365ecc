"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its text blocks. Each block has a vector of
hashed tag names, class names and roles on its path, of all its words, hashed,
and of its length and links. A bidirectional LSTM in numpy reads the whole
sequence and labels every block as main text or not, so a block is judged by
its place among all others. The network is trained on page layouts that are
written out from lists of common container names and of typical wording; some
of their containers have names that tell nothing. Where neither names nor
typical words tell, blocks can be labelled wrongly.

Tags are read as browsers do: a quote opens a value only after ``=``, and a
value that is never closed takes the rest of the page. A null page counts as
empty; a page without main text gives an empty text. Repeated rows give equal
rows, and a table without rows gives none.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import once_per_process, read_texts

PATH_PLACES, WORD_PLACES, NUMBERS = 2048, 1024, 4
WIDTH = PATH_PLACES + WORD_PLACES + NUMBERS
HIDDEN = 16
KNOWN_PATHS = 1 << 14

# Comments, declarations, and tags with their attributes. Every part takes all it can, so no place is read twice.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s"'>][^\s>]*+)?|[^=>]++)*+"""
MARKUP = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
UNSEEN = {"script", "style", "template", "noscript", "svg", "textarea", "title", "iframe"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose end tag may be missing: a new one ends the last.
ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

# A-Z become a-z, other ASCII that is neither letter nor digit separates words, all else stays.
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))

Block = tuple[tuple[str, ...], str, float]


def blocks(page: str | None) -> list[Block]:
    """Text blocks in page order: names on the tag path, text, and the share of it in links."""
    page = page or ""
    path: list[tuple[str, tuple[str, ...]]] = []
    found: list[Block] = []
    parts: list[str] = []
    linked = at = in_link = 0
    names: tuple[str, ...] = ()

    def close() -> None:
        nonlocal linked
        text = "".join(parts)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            found.append((names, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while tag := MARKUP.search(page, at):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            linked += (tag.start() - at) * in_link
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "a":
            in_link = not tag[1]
        if name not in INLINE:
            if parts:
                close()
        if tag[1]:
            here = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == name), None)
            if here is not None:
                del path[here:]
        elif name in UNSEEN:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif name not in EMPTY and not tag[3].endswith("/"):
            if name in ENDS_ITSELF and path and (name in (last := [t for t, _ in path if t not in INLINE])[-1:]):
                while path.pop()[0] != name:
                    pass
            own = tuple(w for m in NAMES.finditer(tag[3]) for w in re.split(r"[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower()) if w)
            path.append((name, own))
        else:
            continue
        if name not in INLINE:
            names = tuple(n for t, own in path if t not in INLINE for n in (t, *own))
    parts.append(page[at:])
    close()
    return found


def path_places(names: tuple[str, ...]) -> list[int]:
    """Hashed places of the names on a path, remembered for frequent paths. Like browsers, adds a missing ``html`` and ``body``."""
    known = once_per_process("path places", dict)
    if names not in known:
        if len(known) >= KNOWN_PATHS:
            known.clear()
        known[names] = [zlib.crc32(n.encode("utf-8", "surrogatepass")) % PATH_PLACES for n in ("html", "body", *names)]
    return known[names]


def block_vector(block: Block) -> np.ndarray:
    """Hashed path names and words, and length and share of links. A word weighs less in a long block."""
    names, text, links = block
    vector = np.zeros(WIDTH, np.float32)
    vector[path_places(names)] = 1
    words = text.encode("utf-8", "surrogatepass").translate(LETTERS).split()
    if words:
        vector[[PATH_PLACES + zlib.crc32(w) % WORD_PLACES for w in set(words)]] = len(words) ** -0.5
    vector[-NUMBERS:] = min(text.count(" "), 60) / 60, links, float(text[-1] in ".!?"), 1
    return vector


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_network(seed: int = 3) -> dict[str, np.ndarray]:
    """Weights of what blocks give to both LSTMs (forward and backward) and straight to the output, and of their states."""
    r = np.random.default_rng(seed)
    shapes = {"blocks": (WIDTH, 8 * HIDDEN + 1), "ahead": (HIDDEN, 4 * HIDDEN), "back": (HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN,)}
    return {name: r.normal(0, 0.02 if name == "blocks" else 0.15, shape).astype(np.float32) for name, shape in shapes.items()}


def run_lstm(given: np.ndarray, own: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States for a batch of sequences ``(time, batch, 4 * HIDDEN)``; ``kept`` gathers what training needs."""
    h = c = np.zeros((given.shape[1], HIDDEN), np.float32)
    states = np.empty((*given.shape[:2], HIDDEN), np.float32)
    for t, now in enumerate(given):
        i, f, o, g = np.split(now + h @ own, 4, 1)
        i, f, o, g = sigmoid(i), sigmoid(f + 1), sigmoid(o), np.tanh(g)
        before, c_before = h, c
        c = f * c + i * g
        states[t] = h = o * np.tanh(c)
        if kept is not None:
            kept.append((i, f, o, g, c, c_before, before))
    return states


def scores(given: np.ndarray, weights: dict[str, np.ndarray], kept: tuple[list | None, list | None] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
    """Probability of main text for every block of a batch, and the states; ``given`` is what the blocks give."""
    ahead = run_lstm(given[:, :, :4 * HIDDEN], weights["ahead"], kept[0])
    back = run_lstm(given[::-1, :, 4 * HIDDEN:-1], weights["back"], kept[1])
    states = np.concatenate([ahead, back[::-1]], 2)
    return sigmoid(states @ weights["out"] + given[:, :, -1]), states


def lstm_gradient(own: np.ndarray, kept: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of what blocks give and of the state weights, by back-propagation through time."""
    gates, d_own = np.empty((*above.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(own)
    dh = dc = np.zeros_like(above[0])
    for t in range(len(kept) - 1, -1, -1):
        i, f, o, g, c, c_before, before = kept[t]
        dh = dh + above[t]
        squashed = np.tanh(c)
        dc = dc + dh * o * (1 - squashed ** 2)
        gates[t] = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], 1)
        d_own += before.T @ gates[t]
        dh, dc = gates[t] @ own.T, dc * f
    return gates, d_own


# Names of containers in and outside the main text.
MAIN = ["article", "main", "div content", "div post body", "div entry content", "section story", "div article text", "div main", "article post"]
ASIDE = ["nav", "nav menu", "header", "header site header", "footer", "footer site footer", "aside", "aside sidebar", "div sidebar", "div ad", "div ads",
         "div advert", "div banner", "div sponsored", "div promo", "div cookie notice", "div cookie banner", "div notice", "div consent", "div popup",
         "div newsletter", "form", "form search", "form subscribe", "section comments", "div comments", "div comment", "ol comment list", "ul menu",
         "div related", "div share", "div social", "div breadcrumb", "div footer", "div header", "div nav", "div widget", "div alert", "div modal", "div copyright"]


# Typical wording outside the main text.
WORDING = {
    "menu": ["Home", "News", "Sport", "About us", "Contact", "Products", "Services", "Blog", "Login", "Sign in", "Register", "Archive", "Next", "Previous",
             "Search", "Help", "FAQ", "Shop", "Support", "Read more", "Related articles", "Share this", "Tags", "Categories", "Popular posts"],
    "notice": ["We use cookies to improve your experience.", "This site uses cookies. Accept all cookies or change your settings.", "By using this website you agree to our cookie policy.",
               "We value your privacy.", "Accept", "Accept all", "Please enable JavaScript in your browser.", "Your browser is out of date."],
    "advert": ["Advertisement", "Sponsored", "Buy now and save 50 % today!", "Special offer: free shipping on all orders.", "Shop the sale now.", "Limited time offer, order today!",
               "Get your free trial now.", "Best price deals, click here."],
    "form": ["Subscribe to our newsletter", "Enter your email address", "Sign up for our newsletter.", "Your email", "Your name", "Submit", "Send", "Leave a comment", "Password", "Post comment"],
    "comments": ["{n} comments", "{n} replies", "Comments", "Reply", "Great article, thanks for sharing!", "I agree with you.", "Thanks, very helpful post.", "I think you are wrong about this.",
                 "{name} says:", "{name} wrote {n} hours ago", "Nice read, thank you!", "Report", "Like", "lol so true", "Log in to reply", "{n} likes"],
    "footer": ["Copyright 20{n} All rights reserved.", "\u00a9 20{n} {name} Ltd.", "Privacy policy", "Terms of use", "Terms and conditions", "Imprint", "Follow us on social media", "Powered by {name}"],
}
# Words that are frequent in any English text.
PLAIN = ("the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one you were her all she there would their we "
         "him been has when who will more no if out so said what up its about into than them can only other new some could time these two may then do first any my now such like").split()


def layouts(count: int = 2500, seed: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """Made-up pages as block vectors with labels: 1 for main text."""
    r = random.Random(seed)

    def word() -> str:
        return "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 9)))

    # Any text also holds single words of the typical wording.
    common = 4 * PLAIN + [w for lines in WORDING.values() for line in lines for w in line.lower().split()]
    neutral = [word() for _ in range(40)]

    def unknown() -> list[str]:
        """Names that tell nothing: as likely on containers of main text as on others, and too few to be learnt by heart."""
        return r.sample(neutral, r.choice([0, 0, 1, 2]))

    def text(few: int, many: int, plain: float) -> str:
        return " ".join(r.choice(common) if r.random() < plain else word() for _ in range(r.randint(few, many))) + r.choice([".", ".", ".", "", "!"])

    def aside(name: str, around: tuple[str, ...], plain: float) -> list[tuple[Block, int]]:
        inner = r.choice([("ul", "li"), ("p",), (), ("span",), ("div",)])
        lists, names = inner[:1] == ("ul",), [*name.split(), *unknown()]
        return [((("html", "body", *around, *names, *inner), text(1, 4 if lists else 40, plain), float(lists or r.random() < 0.2)), 0)
                for _ in range(r.randint(2, 8) if lists else r.randint(1, 3))]

    def worded(kind: str, around: tuple[str, ...], plain: float) -> list[tuple[Block, int]]:
        """An aside that is known by its words; its container may have any name or none."""
        outer = ("div", *unknown()) if kind != "menu" or r.random() < 0.5 else ("ul",)
        inner = ("li",) if outer == ("ul",) else r.choice([(), ("p",), ("p",), ("div",), ("span",)])
        lines = [x.format(n=r.randint(2, 40), name=word().title()) for x in r.sample(WORDING[kind], r.randint(1, 5))]
        if kind == "comments":
            # Under a heading stand readers' own words, which look like main text.
            lines = r.sample(lines, min(len(lines), r.randint(0, 3))) + [text(3, 25, plain) for _ in range(r.randint(1, 5))]
            r.shuffle(lines)
            lines.insert(0, f"{r.randint(1, 90)} {r.choice(['comments', 'replies', 'responses'])}")
        return [((("html", "body", *around, *outer, *inner), line, float(kind == "menu" or r.random() < 0.1)), 0) for line in lines]
    made = []
    for _ in range(count):
        around = r.choice([(), (), ("div", "wrapper"), ("div", "page"), ("div", "container")])
        told, plain = r.random() < 0.65, r.choice([0, 0.3, 0.5])
        main = [*(r.choice(MAIN).split() if told else ["div"]), *unknown()]
        page: list[tuple[Block, int]] = []

        def beside(kinds: list[str], where: tuple[str, ...]) -> None:
            for _ in range(r.randint(0, 4)):
                page.extend(worded(r.choice(kinds), where, plain) if r.random() < (0.3 if told else 0.7) else aside(r.choice(ASIDE), where, plain))
        beside(["menu", "menu", "notice", "advert", "form"], around)
        # Some articles are verse or talk: many short lines, often repeated.
        short = told and r.random() < 0.15
        longest, line = (5, text(1, 5, plain)) if short else (60, "")
        for part in range(r.randint(1, 12) if r.random() < (0.5 if short else 0.95) else r.randint(20, 70)):
            tag = "h1" if part == 0 and r.random() < 0.7 else r.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", ""] if told else ["p", "p", "p", "p", "h2", ""])
            listed = {"li": ("ul", "li"), "td": ("table", "tr", "td"), "": ()}.get(tag, (tag,))
            few, many = (1, 8) if tag[:1] == "h" else (1 if told else 6, longest)
            words = line if short and r.random() < 0.6 else text(few, many, plain)
            page.append(((("html", "body", *around, *main, *listed), words, float(r.random() < 0.05)), 1))
            if r.random() < 0.08:
                page += aside(r.choice(ASIDE), (*around, *main), plain)
        beside(["comments", "comments", "comments", "comments", "advert", "form", "footer", "menu"], around)
        made.append((np.stack([block_vector(b) for b, _ in page]).astype(np.float16), np.array([y for _, y in page], np.float32)))
    return made


def padded(pages: list[np.ndarray]) -> np.ndarray:
    """Sequences as one array ``(time, batch, ...)``, filled up with zeros."""
    out = np.zeros((max(map(len, pages)), len(pages), *pages[0].shape[1:]), np.float32)
    for i, page in enumerate(pages):
        out[:len(page), i] = page
    return out


@cache
def trained_network(epochs: int = 4, batch: int = 35, rate: float = 0.01, decay: float = 0.02) -> dict[str, np.ndarray]:
    """Weights learnt once per process from the written-out layouts, by Adam with weight decay and a falling rate."""
    weights, pages = new_network(), layouts()
    first, second, step = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2)), None, 0
    first, second = first
    pages.sort(key=lambda p: len(p[0]))
    groups = [pages[i:i + batch] for i in range(0, len(pages), batch)]
    for epoch in range(epochs):
        for g in np.random.default_rng(epoch).permutation(len(groups)):
            x, y = padded([p for p, _ in groups[g]]), padded([q for _, q in groups[g]])
            kept: tuple[list, list] = ([], [])
            found, states = scores(x @ weights["blocks"], weights, kept)
            error = (found - y) * (x[:, :, -1] > 0) / len(groups[g])
            above = error[:, :, None] * weights["out"]
            ahead, d_ahead = lstm_gradient(weights["ahead"], kept[0], above[:, :, :HIDDEN])
            back, d_back = lstm_gradient(weights["back"], kept[1], above[::-1, :, HIDDEN:])
            given = np.concatenate([ahead, back[::-1], error[:, :, None]], 2)
            change = {"blocks": x.reshape(-1, WIDTH).T @ given.reshape(-1, given.shape[2]), "ahead": d_ahead, "back": d_back,
                      "out": np.einsum("tb,tbk->k", error, states)}
            step += 1
            now = rate * (1 - step / (1 + epochs * len(groups)))
            for k, d in change.items():
                first[k] = 0.9 * first[k] + 0.1 * d
                second[k] = 0.99 * second[k] + 0.01 * d * d
                weights[k] = (1 - now * decay) * weights[k] - now * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return weights


def main_texts(pages: list[str | None], weights: dict[str, np.ndarray], together: int = 4096) -> list[str]:
    """Main text of each page. Pages with equally many blocks go through the network together, about ``together`` blocks at once."""
    found = [blocks(p) for p in pages]
    texts, sizes = [""] * len(pages), {}
    for i, page in enumerate(found):
        sizes.setdefault(len(page), []).append(i)
    sizes.pop(0, None)
    for size, every in sizes.items():
        step = max(1, together // size)
        for same in (every[at:at + step] for at in range(0, len(every), step)):
            row = [b for i in same for b in found[i]]
            given = np.concatenate([np.stack([block_vector(b) for b in row[at:at + together]]) @ weights["blocks"] for at in range(0, len(row), together)])
            chosen, _ = scores(given.reshape(len(same), size, -1).swapaxes(0, 1), weights)
            for k, i in enumerate(same):
                texts[i] = " ".join(b[1] for b, p in zip(found[i], chosen[:, k]) if p >= 0.5)
    return texts


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page."""
    weights = trained_network()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 8192):
                part = batch.iloc[at:at + 8192]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": main_texts(list(part["html"]), weights)})
    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract(read_texts(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
