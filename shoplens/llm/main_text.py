"""Main text of web pages, by a recurrent block labeller.

A page is cut into blocks of text between block-level tags. Each block becomes a vector of its
hashed tag path (tag names, and the words of class and id) and of its hashed words; a
bidirectional LSTM reads the page's whole sequence and labels every block.

Pages carry no labels. Those of the training pages come from the tags that state their purpose,
and to cope with pages that lack such tags, each training page is also used with its article
and its surroundings moved to other usual places and with further blocks around and inside it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.lstm import SequenceLabeller
from shoplens.llm.textarrays import find_words, hash_words, text_blocks

#: Pages the labeller is trained on, at most.
TRAINING_PAGES = 300
_PATH_SIZE, _WORD_SIZE = 192, 32
_PAGES_AT_ONCE = 256

#: Tags that do not interrupt a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without content.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never text of the page.
UNSEEN = "script|style|noscript|template|textarea|title|svg|iframe|select|button"
#: Path words that state where the main text is, and where it is not.
MAIN = "article main content post entry story body-text article-body post-content entry-content".split()
OTHER = (
    "nav menu navbar breadcrumb header masthead footer aside sidebar widget related form search newsletter signup notice cookie banner "
    "alert consent ad ads advert sponsored promo comments comment reply disclaimer share social pagination copyright"
).split()

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


def split_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """The blocks of a page in order, as (path words, text), without empty ones. Character
    references are decoded and white space is one space."""
    blocks: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []

    def close() -> None:
        text = _SPACE.sub(" ", unescape("".join(pieces))).strip()
        if text:
            blocks.append((tuple(w for _, words in stack for w in words), text))
        pieces.clear()

    at = 0
    for tag in _MARKUP.finditer(html):
        pieces.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        if tag[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in EMPTY and not tag[4].endswith("/"):
            if name not in INLINE:
                while stack and (stack[-1][0] in INLINE or stack[-1][0] == "p" or stack[-1][0] == name == "li"):
                    stack.pop()
            words = [name]
            for found in _NAMES.finditer(tag[4]):
                words += re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", found[1] or found[2] or found[3] or "").lower())
            stack.append((name, tuple(words)))
    pieces.append(html[at:])
    close()
    return blocks


def _vectors(pages: list[list[tuple[tuple[str, ...], str]]]) -> list[np.ndarray]:
    """One row per block: hashed path words, hashed words as shares, and the length."""
    texts = pa.array([text for page in pages for _, text in page], pa.large_string())
    paths = [path for page in pages for path, _ in page]
    out = np.zeros((len(paths), _PATH_SIZE + _WORD_SIZE + 1), np.float32)
    places: dict[tuple[str, ...], list[int]] = {}
    for i, path in enumerate(paths):
        if path not in places:
            places[path] = [crc32(word.encode()) % _PATH_SIZE for word in path]
        out[i, places[path]] = 1
    for row, data, bounds in text_blocks(texts):
        words = find_words(data, bounds)
        bucket = (hash_words(data, words) % np.uint64(_WORD_SIZE)).astype(np.int64)
        n = len(bounds) - 1
        counts = np.bincount(words.row * _WORD_SIZE + bucket, minlength=n * _WORD_SIZE).reshape(n, _WORD_SIZE)
        total = counts.sum(axis=1)
        out[row : row + n, _PATH_SIZE:-1] = counts / np.maximum(1, total)[:, None]
        out[row : row + n, -1] = np.log1p(total) / 5
    return np.split(out, np.cumsum([len(p) for p in pages])[:-1])


def _stated(path: tuple[str, ...]) -> bool:
    """Whether the path says that its block is main text: the innermost telling word decides."""
    return next((word in MAIN for word in reversed(path) if word in MAIN or word in OTHER), False)


def _moved(page: list[tuple[tuple[str, ...], str]], rng: np.random.Generator) -> tuple[list[tuple[tuple[str, ...], str]], list[bool]]:
    """The page with its article in another usual element and other furniture around it."""
    pick = lambda words: tuple(str(rng.choice(words)).split("-"))
    home, blocks, labels = ("html", "body", "div", *pick(MAIN)), [], []
    spare = [text for path, text in page if not _stated(path)] or ["menu"]
    for path, text in page:
        if rng.random() < 0.15:
            inside = home if labels and labels[-1] and rng.random() < 0.5 else ("html", "body")
            place = (*inside, str(rng.choice(["div", "section", "ul", "aside", "form"])), *pick(OTHER), str(rng.choice(["p", "li", "div", "h3"])))
            for _ in range(int(rng.integers(1, 4))):
                blocks.append((place, str(rng.choice(spare if rng.random() < 0.5 else [t for _, t in page]))))
                labels.append(False)
        main = _stated(path)
        blocks.append(((*home, path[-1]) if main else ("html", "body", str(rng.choice(["div", "section"])), *pick(OTHER), path[-1] if path else "div"), text))
        labels.append(main)
    return blocks, labels


def train_labeller(pages: DataFrame, html: str = "html", training_pages: int = TRAINING_PAGES, seed: int = 7) -> SequenceLabeller:
    """Train on at most ``training_pages`` pages, picked by a hash of their content."""
    hashed = pages.select(F.col(html).alias("html"), F.xxhash64(html).alias("hash")).where("html is not null")
    # The hashes alone decide which pages travel.
    last = hashed.select("hash").orderBy("hash").limit(training_pages).agg(F.max("hash")).first()[0]
    rows = hashed.where(F.col("hash") <= F.lit(last)).orderBy("hash").limit(training_pages).collect()
    rng = np.random.default_rng(seed)
    blocks = [b for r in rows if (b := split_blocks(r.html))]
    labels = [[_stated(path) for path, _ in page] for page in blocks]
    for page in [*blocks, *blocks]:
        moved = _moved(page, rng)
        blocks.append(moved[0])
        labels.append(moved[1])
    model = SequenceLabeller(_PATH_SIZE + _WORD_SIZE + 1)
    if blocks:
        model.fit(_vectors(blocks), [np.array(x, np.float32) for x in labels])
    return model


def extract_main_text(pages: DataFrame, model: SequenceLabeller, keep: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The columns ``keep`` of every row and ``text``: the blocks labelled as main text, joined by
    a space. A null or empty page, or one without main text, gives an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_AT_ONCE):
                part = batch.slice(start, _PAGES_AT_ONCE)
                blocks = [split_blocks(page or "") for page in part.column(len(keep)).to_pylist()]
                chosen = model.predict(_vectors(blocks))
                texts = [" ".join(text for (_, text), p in zip(page, chance) if p > 0.5) for page, chance in zip(blocks, chosen)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(texts, pa.string())], [*keep, "text"])

    rows = pages.select(*keep, F.col(html).alias("__html"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "__html")
    return rows.mapInArrow(extract, f"{fields}, text string")
