"""The main text of web pages, by a conditional random field over their blocks.

A page is a chain of leaf blocks, each part of the article or not.  A block's
features are the elements around it and the look of its text; a weight for each
pair of neighbouring states makes long stretches of one kind likelier than
scattered blocks.  Training climbs the likelihood of labelled pages, decoding
takes the best chain as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.html_blocks import Block, blocks
from spokeline.llm.page_layouts import compose


def features(block: Block) -> list[str]:
    """What the field sees of a block's text, whatever its language."""
    text, size = block.text, len(block.text)
    words = text.count(" ") + 1
    return [
        f"words {min(words.bit_length(), 7)}",
        f"linked {min(3, 4 * block.linked // max(size, 1))}",
        f"ends {text[-1] in '.!?:'}",
        f"sign {text[0] in '©®·|»›'}",
    ]


@dataclass
class PageField:
    """Weights in favour of "article" for each feature, and for pairs of neighbouring states."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def evidence(self, page: list[Block]) -> list[float]:
        get, known, out = self.weights.get, {}, []
        for block in page:
            around = known.get(block.around)
            if around is None:
                around = known[block.around] = sum(get(a, 0.0) for a in set(block.around))
            out.append(around + sum(get(f, 0.0) for f in features(block)))
        return out

    def decode(self, page: list[Block]) -> list[bool]:
        """The likeliest states of a page's blocks (Viterbi)."""
        (out_out, out_in), (in_out, in_in) = self.steps.tolist()
        outside = inside = 0.0
        back = []
        for i, e in enumerate(self.evidence(page)):
            if i:
                back.append((in_out + inside > out_out + outside, in_in + inside > out_in + outside))
                outside, inside = max(out_out + outside, in_out + inside), max(out_in + outside, in_in + inside)
            inside += e
        states = [inside > outside] if page else []
        for choice in reversed(back):
            states.append(choice[states[-1]])
        return states[::-1]


def train_field(pages: list[tuple[str, list[bool]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> PageField:
    """Fit a field to pages labelled block by block, by adaptive gradient steps."""
    index: dict[str, int] = {}
    chains = []
    for page, labels in pages:
        rows = [[index.setdefault(f, len(index)) for f in {*b.around, *features(b)}] for b in blocks(page)]
        if rows and len(rows) == len(labels):
            chains.append((rows, np.array(labels, dtype=int)))
    w, steps = np.zeros(len(index)), np.zeros((2, 2))
    seen_w, seen_steps = np.full(len(index), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        for rows, labels in chains:
            n = len(rows)
            e = np.zeros((n, 2))
            e[:, 1] = [w[r].sum() for r in rows]
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = e[0]
            for i in range(1, n):
                ahead[i] = e[i] + np.logaddexp(ahead[i - 1, 0] + steps[0], ahead[i - 1, 1] + steps[1])
                behind[-1 - i] = np.logaddexp(steps[:, 0] + (e[-i] + behind[-i])[0], steps[:, 1] + (e[-i] + behind[-i])[1])
            total = np.logaddexp(*ahead[-1])
            miss = labels - np.exp(ahead + behind - total)[:, 1]
            g = np.zeros(len(w))
            for r, m in zip(rows, miss, strict=True):
                g[r] += m
            g -= decay * w
            seen_w += g * g
            w += rate * g / np.sqrt(seen_w)
            if n > 1:
                g = -np.exp(ahead[:-1, :, None] + steps + (e + behind)[1:, None, :] - total).sum(axis=0)
                np.add.at(g, (labels[:-1], labels[1:]), 1)
                seen_steps += g * g
                steps += rate * g / np.sqrt(seen_steps)
    return PageField({f: float(w[i]) for f, i in index.items()}, steps)


def learn_field(pages: DataFrame, vocabulary_pages: int = 200, training_pages: int = 400) -> PageField:
    """Fit a field to ``training_pages`` pages composed from words of ``vocabulary_pages`` pages, picked by hash."""
    usable = pages.where("html is not null").selectExpr("cast(html as string) html", "xxhash64(page_id) pick")
    # the hashes alone tell which pages are needed, so no others are sent here
    last = max((r["pick"] for r in usable.select("pick").distinct().orderBy("pick").limit(vocabulary_pages).collect()), default=0)
    picked = usable.where(F.col("pick") <= last).limit(vocabulary_pages)
    words = sorted({w for r in picked.collect() for b in blocks(r["html"]) for w in b.text.split()})
    return train_field(compose(words or ["text"], training_pages))


def extract_main_text(pages: DataFrame, model: PageField) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` joins the article's blocks in page order by one space; it is empty
    if there are none or the page is null.  Repeated rows come back as often as
    they came; other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column("html").to_pylist():
                found = blocks(page)
                texts.append(" ".join([b.text for b, inside in zip(found, model.decode(found), strict=True) if inside]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html").mapInArrow(work, "page_id long, url string, text string")
