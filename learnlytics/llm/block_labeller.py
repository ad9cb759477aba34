"""Main text of web pages: a recurrent network labels every text block of a page.

A page is the sequence of its leaf blocks. Each is described by its hashed tag path (tags,
class and id words), its hashed words and a few shares. A bidirectional LSTM reads the
sequence both ways, so that a block's label depends on the whole page.

The network learns from pages that ``practice_page`` composes: articles among menus,
banners, notices, forms and comments under the names that sites commonly give them.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.chunk_encoder import Remembered

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 32, 24
# Pages are labelled side by side while they hold no more blocks than this, padding included.
BLOCKS_TOGETHER = 16384

_PART = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?"
                   r"|<[!?][^>]*>?|[^<]+|<", re.S)
_HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements whose content is not text of the page.
SKIPPED = {"script", "style", "noscript", "template", "title", "svg", "math", "iframe", "object", "select",
           "textarea", "canvas"}
#: Their closing tags. What lies before one may be a program, so it is not read as tags.
_CLOSING = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in SKIPPED}
#: Elements within a line of text; all others end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
VOID = {"br", "hr", "img", "input", "link", "meta", "wbr", "area", "base", "col", "embed", "source", "track"}
#: An opening tag ends an open element of the same group.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


def read_blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """(tag path, text, share of its characters in links) of every non-empty leaf block."""
    blocks, path, text = [], [], []
    linked = length = in_link = at = 0

    def close() -> None:
        nonlocal linked, length
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append((tuple(x for _, x in path), joined, linked / max(length, 1)))
        text.clear()
        linked = length = 0

    while m := _PART.match(page, at):
        at = m.end()
        ending, tag, attributes = m.groups()
        if tag is None:
            if m[0][:1] != "<" or m[0] == "<":
                text.append(m[0])
                length += len(m[0])
                linked += len(m[0]) * bool(in_link)
            continue
        tag = tag.lower()
        if tag in SKIPPED and not ending:
            if not attributes.endswith("/"):
                closing = _CLOSING[tag].search(page, at)
                at = closing.end() if closing else len(page)
        elif tag == "br":
            text.append(" ")
        elif tag in INLINE:
            if tag == "a":
                in_link = not ending
        else:
            close()
            in_link = 0
            if ending:
                for i in range(len(path) - 1, -1, -1):
                    if path[i][0] == tag:
                        del path[i:]
                        break
            elif tag not in VOID:
                while path and path[-1][0] in ENDS.get(tag, ()):
                    path.pop()
                hints = " ".join("".join(h) for h in _HINTS.findall(attributes)).lower()
                path.append((tag, " ".join([tag, *re.findall(r"[a-z]+", hints)])))
    close()
    return blocks


def _bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % size


def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    out[[_bucket("path " + word, PATH_SIZE) for step in path for word in step.split()]] = 1
    return out


class BlockFeatures:
    """Turns blocks into rows of features."""

    def __init__(self):
        self._paths = Remembered(_path_vector)
        self._words = Remembered(lambda word: _bucket(word, WORD_SIZE))

    def __call__(self, blocks: list[tuple]) -> np.ndarray:
        """One row per block."""
        out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 4), np.float32)
        for i, (path, text, linked) in enumerate(blocks):
            words = text.lower().split()
            out[i, :PATH_SIZE] = self._paths[path]
            out[i, PATH_SIZE:-4] = np.bincount([self._words[w] for w in words], minlength=WORD_SIZE) / len(words)
            out[i, -4:] = (np.log1p(len(words)) / 5, linked, sum(map(text.count, ".,;?!")) / len(words),
                           text[-1] in ".?!\"'")
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Bidirectional LSTM with one output per block, in numpy."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def fresh(cls, inputs: int, rng: np.random.Generator) -> Labeller:
        w = {}
        for d in "fb":
            w[d + "x"] = rng.normal(0, 0.1, (inputs, 4 * HIDDEN))
            w[d + "h"] = rng.normal(0, 0.1, (HIDDEN, 4 * HIDDEN))
            w[d + "0"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # gates: in, forget, out; then the cell's input
        w["out"], w["out0"] = rng.normal(0, 0.1, 2 * HIDDEN), np.zeros(1)
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def _pass(self, d: str, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """x: steps, pages, inputs. Padding leaves the state as it is. ``keep`` what training needs."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        ahead = x @ self.w[d + "x"] + self.w[d + "0"]
        for t in range(len(x)) if d == "f" else reversed(range(len(x))):
            z = ahead[t] + h @ self.w[d + "h"]
            i, f, o = np.split(_sigmoid(z[:, :3 * HIDDEN]), 3, 1)
            g, m = np.tanh(z[:, 3 * HIDDEN:]), mask[t][:, None]
            new = f * c + i * g
            if keep:
                kept.append((t, h, c, i, f, o, g, np.tanh(new), m))
            c = m * new + (1 - m) * c
            h = m * o * np.tanh(new) + (1 - m) * h
            out[t] = h
        return out, kept

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._pass(d, x, mask)[0] for d in "fb"], 2)
        return _sigmoid(both @ self.w["out"] + self.w["out0"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        passes = {d: self._pass(d, x, mask, keep=True) for d in "fb"}
        both = np.concatenate([passes[d][0] for d in "fb"], 2)
        error = (_sigmoid(both @ self.w["out"] + self.w["out0"]) - y) * mask / mask.sum()
        grad = {"out": np.einsum("tp,tph->h", error, both), "out0": error.sum(keepdims=True)[0]}
        for k, d in enumerate("fb"):
            top = error[:, :, None] * self.w["out"][k * HIDDEN:(k + 1) * HIDDEN]
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            dz_all, before = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(top)
            for t, h, c, i, f, o, g, tanh, m in reversed(passes[d][1]):
                dh = dh + top[t]
                dnew = m * (dc + dh * o * (1 - tanh * tanh))
                dz = np.hstack([dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * tanh * o * (1 - o),
                                dnew * i * (1 - g * g)])
                dz_all[t], before[t] = dz, h
                dh = dz @ self.w[d + "h"].T + (1 - m) * dh
                dc = dnew * f + (1 - m) * dc
            grad[d + "x"] = np.einsum("tpi,tpz->iz", x, dz_all, optimize=True)
            grad[d + "h"] = np.einsum("tph,tpz->hz", before, dz_all, optimize=True)
            grad[d + "0"] = dz_all.sum((0, 1))
        return grad


def padded(features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, and a mask of their blocks."""
    steps = max(map(len, features))
    x = np.zeros((steps, len(features), features[0].shape[1]), np.float32)
    mask = np.zeros((steps, len(features)), np.float32)
    for i, f in enumerate(features):
        x[:len(f), i], mask[:len(f), i] = f, 1
    return x, mask


#: Containers of main text and of the rest of a page, as opening tags.
MAIN = ["article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"',
        'div class="entry-content"', 'section class="story"', 'div class="article-text"', "section", "div"]
REST = ["nav", "header", "footer", "aside", "form", 'div class="menu"', 'ul class="nav-links"', 'div class="navbar"',
        'div class="breadcrumb"', 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', 'div class="ad"',
        'div class="ads"', 'div class="advert"', 'div class="banner"', 'div class="sponsored promo"',
        'div class="cookie-notice"', 'div id="cookie-banner"', 'div class="consent"', 'div class="notice"',
        'div class="popup"', 'div class="newsletter subscribe"', 'div class="comments"', 'section id="comments"',
        'ol class="comment-list"', 'div class="comment reply"', 'div class="related"', 'div class="share social"',
        'div class="footer"', 'div class="header"', 'div class="login"', 'div class="search"']


def practice_page(rng: np.random.Generator) -> tuple[str, list[int]]:
    """A made-up page and the label of each of its blocks: 1 for main text."""
    pick = lambda xs: xs[rng.integers(len(xs))]
    labels: list[int] = []

    def words(n: int) -> str:
        letters = rng.integers(97, 123, (n, 7))
        return " ".join(bytes(w[:1 + w[0] % 7]).decode() for w in letters.astype(np.uint8))

    def block(main: bool) -> str:
        labels.append(int(main))
        tag = pick(["p", "p", "p", "h2", "li", "blockquote", "td", "pre"] if main else ["p", "li", "div", "span", "h3", "label"])
        line = words(int(rng.integers(1, 60 if rng.random() < 0.6 else 8))) + pick([".", ".", "", "!"])
        if rng.random() < (0.1 if main else 0.5):
            line = f'<a href="/x">{line}</a>'
        return f"<{tag}>{line}</{tag}>" if tag != "span" else f"<div><span>{line}</span></div>"

    def container(opening: str, main: bool, n: int) -> str:
        inner = "".join(block(main) for _ in range(n))
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    out = [container(pick(REST), False, int(rng.integers(1, 7))) for _ in range(rng.integers(0, 4))]
    opening = pick(MAIN)
    out.append(f"<{opening}>")
    if rng.random() < 0.7:
        labels.append(1)
        out.append(f"<h1>{words(int(rng.integers(1, 12)))}</h1>")
    for _ in range(rng.integers(1, 4)):
        out += [block(True) for _ in range(rng.integers(1, 8))]
        if rng.random() < 0.3:
            out.append(container(pick(REST), False, int(rng.integers(1, 4))))
    out.append(f"</{opening.split()[0]}>")
    out += [container(pick(REST), False, int(rng.integers(1, 7))) for _ in range(rng.integers(0, 4))]
    return "<html><body>" + "".join(out) + "</body></html>", labels


def train_labeller(pages: int = 1500, rounds: int = 8, seed: int = 3) -> Labeller:
    """Fit on practice pages with Adam; takes seconds and gives the same model every time."""
    rng, features = np.random.default_rng(seed), BlockFeatures()
    data = []
    for _ in range(pages):
        page, labels = practice_page(rng)
        data.append((features(read_blocks(page)), np.array(labels, np.float32)))
    model = Labeller.fresh(data[0][0].shape[1], rng)
    first = {k: np.zeros_like(v) for k, v in model.w.items()}
    second = {k: np.zeros_like(v) for k, v in model.w.items()}
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(data))
        for low in range(0, len(data), 50):
            part = [data[i] for i in order[low:low + 50]]
            x, mask = padded([f for f, _ in part])
            y, _ = padded([label[:, None] for _, label in part])
            step += 1
            for k, g in model.gradients(x, mask, y[:, :, 0]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model.w[k] = (model.w[k] - 0.01 * first[k] / (1 - 0.9 ** step)
                              / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return model


def label_pages(model: Labeller, pages: list[list[tuple]], features: BlockFeatures | None = None,
                together: int = 64) -> list[np.ndarray]:
    """Probability of main text for every block of every page.

    Pages of like length are labelled together, a very long one by itself: a page of 100,000
    blocks takes about 150 MB.
    """
    out: list[np.ndarray] = [np.zeros(0)] * len(pages)
    features = features or BlockFeatures()
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    low = 0
    while low < len(order):
        high = low + 1
        while high < min(low + together, len(order)) and (high + 1 - low) * len(pages[order[high]]) <= BLOCKS_TOGETHER:
            high += 1
        part, low = order[low:high], high
        x, mask = padded([features(pages[i]) for i in part])
        found = model.predict(x, mask)
        for column, i in enumerate(part):
            out[i] = found[:len(pages[i]), column]
    return out


def extract_text(pages: DataFrame, model: Labeller | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Character references are decoded, white space within a block becomes one space, and the
    blocks labelled as main text are joined by line breaks. Null or empty pages, and pages
    without main text, have an empty text. Repeated rows are handled alike.
    """
    model = model or train_labeller()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = BlockFeatures()
        for whole in batches:
            for low in range(0, len(whole), 500):
                df = whole.iloc[low:low + 500].copy()
                blocks = [read_blocks(p or "") for p in df.pop("html")]
                texts = ["\n".join(b[1] for b, p in zip(page, found) if p >= 0.5)
                         for page, found in zip(blocks, label_pages(model, blocks, features))]
                df["text"], df["n_chars"] = texts, [len(t) for t in texts]
                yield df

    return pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html").mapInPandas(
        run, "page_id string, url string, text string, n_chars long").withColumn("page_id", F.col("page_id").cast("long"))
