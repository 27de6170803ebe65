"""Main text extraction from web pages with a recurrent block labeller.

A page is a sequence of leaf blocks, each represented by its hashed tag path and hashed words.
A bidirectional LSTM classifies each block in the sequence as article content or boilerplate.

Training is weakly supervised and needs no manual labels. Labels come from semantic markup such as
``<article>`` and ``class="sidebar"``. The data is augmented by rendering each page's text in random
synthetic layouts, many without such hints, so the network learns to rely on length, link density,
position and neighbouring blocks when the markup is uninformative.
"""

from __future__ import annotations

import html
import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.llm.arrays import (
    Batches,
    as_list,
    sizes_to_offsets,
    prefix_hashes,
    slice_batches,
    split_words,
)
from verdigrid.llm.bilstm import BiLstm
from verdigrid.llm.frames import bounded_sample, clean_text
from verdigrid.llm.html_blocks import (
    CONTENT,
    FURNITURE,
    PATH_BITS,
    Block,
    extract_text_blocks,
)
from verdigrid.llm.learning import Adam

_WORD_BITS = 128
_WORD_COUNT_STEPS = (2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 128)
_LINK_SHARE_STEPS = (0.01, 0.25, 0.5, 0.9)
_NETWORK = BiLstm(
    PATH_BITS + _WORD_BITS + len(_WORD_COUNT_STEPS) + len(_LINK_SHARE_STEPS)
)
_BLOCK_BATCH_SIZE = 4096
_UNLABELLED = -1

# Opening tags used to generate synthetic layouts.
_ARTICLE_WRAPPERS = ["article", "main", 'div class="post"', 'div id="content"']
_BOILERPLATE_WRAPPERS = [
    "header",
    "nav",
    "aside",
    "footer",
    "form",
    'div class="sidebar"',
    'div class="ad"',
    'div class="notice"',
    'section id="comments"',
    'article class="comment"',
]
_NEUTRAL_WRAPPERS = [
    "div",
    "div",
    "section",
    "td",
    'div class="box"',
    'div class="col"',
]
_LEAF_TAGS = ["p"] * 8 + [
    "div",
    "div",
    "li",
    "li",
    "h2",
    "h3",
    "blockquote",
    "pre",
    "td",
]


@dataclass(frozen=True)
class LabellerSettings:
    """Training hyperparameters for the block labeller."""

    sample_size: int = 600
    """Maximum number of pages sampled for training."""
    sample_blocks: int = 48
    """Maximum blocks per training window. Longer pages are split into consecutive windows."""
    steps: int = 400
    batch_size: int = 24
    learning_rate: float = 0.02
    seed: int = 0


def fit_block_labeller(
    pages: DataFrame, settings: LabellerSettings = LabellerSettings()
) -> np.ndarray:
    """Train a block labeller on a bounded sample of the ``html`` column and return its weights.

    Null pages and pages without text are skipped, and duplicates count once. If no pages remain,
    the initial weights are returned. Windows cover every block of a sampled page. If there are more
    than ``steps * batch_size`` windows, they are subsampled before being collected to the driver.
    """
    sample = bounded_sample(pages.select(clean_text("html")), settings.sample_size)

    def featurize_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            for page, seed in zip(as_list(batch["html"]), batch["draw"].to_pylist()):
                page_examples = _build_training_examples(
                    extract_text_blocks(page), random.Random(seed)
                )
                for index, (blocks, labels) in enumerate(
                    _iter_windows(page_examples, settings.sample_blocks)
                ):
                    bits = np.packbits(_extract_features(blocks))
                    labels = np.array(labels, np.int8)
                    columns = [seed], [index], [bits.tobytes()], [labels.tobytes()]
                    yield pa.record_batch(
                        list(columns), ["draw", "number", "bits", "labels"]
                    )

    windows = sample.mapInArrow(
        featurize_partition, "draw bigint, number bigint, bits binary, labels binary"
    )
    shuffled = windows.orderBy(F.xxhash64("draw", "number")).select("bits", "labels")
    examples = sorted(shuffled.limit(settings.steps * settings.batch_size).collect())
    optimizer = Adam(_NETWORK.initial_weights(settings.seed))
    rng = np.random.default_rng(settings.seed)
    for step in range(settings.steps if examples else 0):
        minibatch = [
            examples[i] for i in rng.integers(len(examples), size=settings.batch_size)
        ]
        lengths = np.array([len(example.labels) for example in minibatch])
        labels = np.frombuffer(
            b"".join(example.labels for example in minibatch), np.int8
        )
        bits = np.unpackbits(
            np.frombuffer(b"".join(example.bits for example in minibatch), np.uint8)
        )
        features = _scale_features(bits.reshape(len(labels), -1))
        loss_weights = (labels != _UNLABELLED) / len(labels)
        gradient = _NETWORK.gradient(
            optimizer.weights, features, lengths, labels, loss_weights
        )
        optimizer.step(gradient, settings.learning_rate * (1 - step / settings.steps))
    return optimizer.weights


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Extract the article text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` (the content blocks in page order, one per line),
    ``n_blocks`` and ``n_kept``. Character references are decoded, and whitespace within a block is
    collapsed to a single space. No shuffle is required.

    A page that is null, empty or has no article yields an empty string. Malformed markup is parsed
    on a best-effort basis, and long pages are not truncated. A block with a probability of exactly
    0.5 is dropped. Null ids or urls and duplicate rows are processed like any other row. Empty
    input gives empty output. Other columns are ignored.
    """

    def extract_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            page_blocks = [extract_text_blocks(page) for page in as_list(batch["html"])]
            lengths = np.array([len(blocks) for blocks in page_blocks])
            is_content = _classify_blocks(list(chain(*page_blocks)), lengths, weights)
            content_lines = [
                [block.text for block in compress(blocks, mask)]
                for blocks, mask in zip(
                    page_blocks, np.split(is_content, sizes_to_offsets(lengths)[1:-1])
                )
            ]
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": ["\n".join(lines) for lines in content_lines],
                    "n_blocks": lengths,
                    "n_kept": [len(lines) for lines in content_lines],
                }
            )

    id_columns = F.col("page_id").cast("bigint"), F.col("url").cast("string")
    return pages.select(*id_columns, clean_text("html")).mapInArrow(
        extract_partition,
        "page_id bigint, url string, text string, n_blocks bigint, n_kept bigint",
    )


def _classify_blocks(
    blocks: list[Block], lengths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    if not blocks:
        return np.zeros(0, bool)
    chunks = (
        blocks[i : i + _BLOCK_BATCH_SIZE]
        for i in range(0, len(blocks), _BLOCK_BATCH_SIZE)
    )
    embeddings = np.vstack(
        [
            _NETWORK.embed(weights, _scale_features(_extract_features(chunk)))
            for chunk in chunks
        ]
    )
    return _NETWORK.logits(weights, embeddings, lengths) > 0


def _extract_features(blocks: Sequence[Block]) -> np.ndarray:
    """Encode each block's tag path, hashed words, and thresholded word count and link density."""
    paths = b"".join(
        [block.path.to_bytes(PATH_BITS // 8, "little") for block in blocks]
    )
    paths = np.unpackbits(np.frombuffer(paths, np.uint8), bitorder="little")
    words, row_ids = split_words(
        pc.ascii_lower(pa.array([block.text for block in blocks]))
    )
    word_bits = np.zeros((len(blocks), _WORD_BITS), np.uint8)
    word_bits[row_ids, (prefix_hashes(words)[0] % _WORD_BITS).astype(np.intp)] = 1
    length_bits = (
        np.bincount(row_ids, minlength=len(blocks))[:, None] >= _WORD_COUNT_STEPS
    )
    link_bits = (
        np.array([block.linked for block in blocks])[:, None] >= _LINK_SHARE_STEPS
    )
    return np.hstack(
        [paths.reshape(len(blocks), -1), word_bits, length_bits, link_bits]
    )


def _scale_features(bits: np.ndarray) -> np.ndarray:
    """Convert to floats and L1-normalize the word features so they weigh as much as one tag."""
    features = bits.astype(np.float32)
    word_features = features[:, PATH_BITS : PATH_BITS + _WORD_BITS]
    word_features /= np.maximum(word_features.sum(axis=1, keepdims=True), 1)
    return features


def _build_training_examples(
    blocks: list[Block], rng: random.Random
) -> list[tuple[list[Block], list[int]]]:
    """Return the page labelled from its markup, plus two synthetic pages built from its text."""
    if not blocks:
        return []
    article = [block.text for block in blocks if block.role == CONTENT]
    label_by_role = {CONTENT: 1, FURNITURE: 0, None: 0 if article else _UNLABELLED}
    original = blocks, [label_by_role[block.role] for block in blocks]
    texts = article or [block.text for block in blocks]
    return [
        original,
        _generate_synthetic_page(texts, rng, marked=True),
        _generate_synthetic_page(texts, rng, marked=False),
    ]


def _iter_windows(
    examples: list[tuple[list[Block], list[int]]], max_size: int
) -> Iterator[tuple[list[Block], list[int]]]:
    """Split each example's blocks and labels into evenly sized windows of at most ``max_size``."""
    for blocks, labels in examples:
        n_windows = math.ceil(len(blocks) / max_size)
        for start, end in pairwise(
            np.linspace(0, len(blocks), n_windows + 1).astype(int)
        ):
            yield blocks[start:end], labels[start:end]


def _generate_synthetic_page(
    texts: list[str], rng: random.Random, marked: bool
) -> tuple[list[Block], list[int]]:
    """Generate a random page's blocks and labels. If ``marked``, the article has semantic markup."""
    words = " ".join(rng.choices(texts, k=4)).split()

    def make_element(
        tag: str, *children: tuple[str, list[int]]
    ) -> tuple[str, list[int]]:
        markup = "".join(markup for markup, _ in children)
        return f"<{tag}>{markup}</{tag.split()[0]}>", [
            *chain(*(child_labels for _, child_labels in children))
        ]

    def make_phrase(
        min_words: int, max_words: int, label: int = 0
    ) -> tuple[str, list[int]]:
        return html.escape(
            " ".join(rng.choices(words, k=rng.randint(min_words, max_words)))
        ), [label]

    def make_links() -> tuple[str, list[int]]:
        items = [
            make_element("li", make_element("a", make_phrase(1, 4)))
            for _ in range(rng.randint(2, 6))
        ]
        single_link = make_element(
            rng.choice(["div", "p"]), make_element("a", make_phrase(1, 8))
        )
        return rng.choice([make_element("ul", *items), single_link])

    def make_boilerplate(semantic: bool) -> tuple[str, list[int]]:
        if not semantic:
            inner = (
                make_links()
                if rng.random() < 0.6
                else make_phrase(2, 24 if marked else 9)
            )
            return make_element(rng.choice(_NEUTRAL_WRAPPERS), inner)
        prose = [
            make_element(rng.choice(_LEAF_TAGS), make_phrase(1, 80))
            for _ in range(rng.randint(1, 3))
        ]
        inner = rng.choice(
            [
                prose,
                [make_links()],
                [make_phrase(1, 20)],
                [make_element("h1", make_phrase(1, 4))],
            ]
        )
        return make_element(rng.choice(_BOILERPLATE_WRAPPERS), *inner)

    def make_siblings() -> list[tuple[str, list[int]]]:
        return [make_boilerplate(rng.random() < 0.5) for _ in range(rng.randint(0, 3))]

    start = rng.randrange(len(texts))
    body = [make_element("h1", make_phrase(1, 10, 1))] if rng.random() < 0.6 else []
    for text in texts[start : start + rng.randint(1, 12)]:
        inner = (
            make_phrase(1, 40, 1) if rng.random() < 0.3 else (html.escape(text), [1])
        )
        body.append(make_element(rng.choice(_LEAF_TAGS), inner))
        if rng.random() < 0.15:
            body.append(make_boilerplate(semantic=True))
        if rng.random() < 0.15:
            inner = make_phrase(1, 4, 1)
            inner = make_element("a", inner) if marked and rng.random() < 0.2 else inner
            body.append(make_element(rng.choice(_LEAF_TAGS), inner))
    parts = [
        *make_siblings(),
        make_element(
            rng.choice(_ARTICLE_WRAPPERS if marked else _NEUTRAL_WRAPPERS), *body
        ),
        *make_siblings(),
    ]
    if not marked and rng.random() < 0.15:
        parts = rng.choice([body, [make_phrase(1, 30, 1)]])
    markup, labels = make_element(rng.choice(["body", "body", "div", "span"]), *parts)
    return extract_text_blocks(rng.choice(["<html>", ""]) + markup), labels
