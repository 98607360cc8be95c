"""Byte-pair encoding of whole texts, and decoding, with a word-level vocabulary.

A vocabulary file in the JSON format of the ``tokenizers`` library gives the
tokens and the merges.  Texts are normalised (NFC, white space runs to one
space, lower case), cut into words, and every word is encoded on its own, so
all work is per distinct word.

The distinct words of a batch are walked as a trie.  Two tokens may stand side by
side exactly if encoding their joint text gives these two back; a sequence is
the encoding of its text exactly if all its neighbours may.  So each prefix has
one possible *last token*, and everything before it is the encoding of a
shorter prefix.  The walk goes depth first and keeps the last token of every
prefix on its path: a prefix that thousands of words share is encoded once, and
a word costs only the nodes that are its own.
"""

from __future__ import annotations

import gc
import json
import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from spokeline.llm.words import release_memory

#: Distinct words after which a worker forgets those that it has not met again; bounds its memory, not the result.
MAX_WORDS = 100_000
_SPACES = regex.compile(r"\p{White_Space}+")
SCHEMA = "doc_id long, n_tokens long, ids string, decoded string"


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for
    U+0100 onwards, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class Vocabulary:
    """The parts of a tokenizer file that encoding needs."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.tokens = {i: t for t, i in self.ids.items()}
        self.end: str = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {p: r for r, p in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: t for t, i in self.special.items()})
        self.split = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split").replace(r"[^\s", r"[^\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        # how long a token can be that ends with given three symbols; shorter tokens are tried anyway
        self._reach: dict[bool, dict[str, int]] = {False: {}, True: {}}
        for token in self.ids:
            last = bool(self.end) and token.endswith(self.end)
            text = token.removesuffix(self.end) if last else token
            if len(text) > 2:
                self._reach[last][text[-3:]] = max(len(text), self._reach[last].get(text[-3:], 0))

        self._parts = {a + b: (a, b) for a, b in reversed(pairs)}
        self._edges: tuple[dict[str, list], dict[str, list]] = ({}, {})
        self._fits: dict[tuple[str, str], bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols at one edge of a token while it is built, each with the rank of the merge that ends it."""
        known = self._edges[side].get(token)
        if known is None:
            known, symbol, until = [], token, float("inf")
            while True:
                known.append((symbol, until))
                if symbol not in self._parts:
                    break
                parts = self._parts[symbol]
                symbol, until = parts[side], self.ranks[parts]
            self._edges[side][token] = known
        return known

    def fits(self, left: str, right: str) -> bool:
        """Whether two tokens may stand side by side.

        They may not if, at some moment of building both, the symbols that
        touch would merge first.  Of merges with one rank the leftmost goes
        first, hence the two different comparisons.
        """
        key = (left, right)
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) > MAX_WORDS:
                self._fits.clear()
            known = self._fits[key] = not any(
                rank < a_until and rank <= b_until
                for a, a_until in self._edge(left, 1)
                for b, b_until in self._edge(right, 0)
                if (rank := self.ranks.get((a, b))) is not None
            )
        return known

    def encode_words(self, words: list[str]) -> Iterator[list[str]]:
        """The tokens of each word, given as byte symbols and in sorted order.

        Sorted words are a trie's depth-first traversal.  ``last[i]`` is the
        last token of the current word's first i symbols; what a word shares
        with the one before stays.
        """
        before, last, ends = "", [""], len(self.end) > 0
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for n in range(len(last), len(word) + (not ends)):
                last.append(self._last_token(word, n, last, ""))
            at, out = len(word), []
            if ends:
                out.append(self._last_token(word, at, last, self.end))
                at -= len(out[0]) - len(self.end)
            while at:
                out.append(last[at])
                at -= len(out[-1])
            yield out[::-1]
            before = word[: len(last) - 1]

    def _last_token(self, word: str, n: int, last: list[str], suffix: str) -> str:
        """The one token that can end the word's first ``n`` symbols, or the word if ``suffix`` marks its end."""
        ids, known = self.ids, self._fits
        for k in range(max(0, n - self._reach[suffix != ""].get(word[max(0, n - 3) : n], 2)), n):
            token = word[k:n] + suffix
            if token in ids:
                fits = k == 0 or known.get((last[k], token))
                if fits or fits is None and self.fits(last[k], token):
                    return token
        raise ValueError(f"no encoding for {word[:n] + suffix!r}")


class Encoder:
    """Texts to token ids and back, remembering the results of words.

    There are two generations of them.  A word that is met again moves to the
    newer one; when that is full, it becomes the older one and what was left in
    that is forgotten.  So frequent words are encoded only once.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.symbols = _byte_symbols()
        self.encoded: dict[str, str] = {}
        self.decoded: dict[str, str] = {}
        self.older: tuple[dict[str, str], dict[str, str]] = ({}, {})
        self.names = {str(i): t for i, t in vocabulary.tokens.items()}

    def chunks(self, text: str) -> list[str]:
        """What stands between white space, in lower case; no word reaches across."""
        text = text if text.isascii() else unicodedata.normalize("NFC", text)
        # character by character: no special form of sigma at a word's end
        text = text.replace("Σ", "σ").lower()
        # str.split() also parts at these four, which are not white space in Unicode
        return [c for c in _SPACES.split(text) if c] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def learn(self, chunks: set[str]) -> None:
        """Encode the chunks that are new, each distinct word once."""
        ids, symbols = self.vocabulary.ids, self.symbols
        encoded, decoded = self.older
        chunks = chunks - self.encoded.keys()
        for chunk in chunks & encoded.keys():
            self.encoded[chunk], self.decoded[chunk] = encoded.pop(chunk), decoded.pop(chunk)
        new = {c: [w if w.isascii() and w.isprintable() else "".join([symbols[b] for b in w.encode()]) for w in ((c,) if c.isascii() and c.isalpha() else self.vocabulary.split.findall(c))] for c in chunks - self.encoded.keys()}
        words = sorted({w for ws in new.values() for w in ws})
        tokens = {w: " ".join([str(ids[t]) for t in ts]) for w, ts in zip(words, self.vocabulary.encode_words(words), strict=True)}
        for chunk, ws in new.items():
            self.encoded[chunk] = found = " ".join([tokens[w] for w in ws])
            self.decoded[chunk] = self.decode(found)

    def decode(self, ids: str) -> str:
        """The tokens of ids joined by one space, as a vocabulary without a decoder gives them."""
        return " ".join([self.names[i] for i in ids.split()])

    def encode_batch(self, texts: list[str | None]) -> tuple[list[str], list[str]]:
        """For each text its token ids, in decimal and joined by one space, and the text they decode to."""
        if len(self.encoded) > MAX_WORDS:
            self.older = self.encoded, self.decoded
            self.encoded, self.decoded = {}, {}
        special, specials = self.vocabulary.special, self.vocabulary.specials
        texts = [[p if p in special else self.chunks(p) for p in (specials.split(t) if specials and "<|" in t else [t])] for t in (t or "" for t in texts)]
        self.learn({c for pieces in texts for p in pieces if isinstance(p, list) for c in p})
        ids, back = [], []
        for pieces in texts:
            ids.append(" ".join([str(special[p]) if isinstance(p, str) else " ".join(map(self.encoded.__getitem__, p)) for p in pieces if p]))
            back.append(" ".join([p if isinstance(p, str) else " ".join(map(self.decoded.__getitem__, p)) for p in pieces if p]))
        return ids, back


def read_vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the word-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is the content of a tokenizer file.  ``ids`` holds the
    decimal token ids joined by one space, ``decoded`` the text that they give
    back.  Null and empty texts have no tokens and two empty strings.  Special
    tokens written out in a text count as these tokens.  Repeated rows come
    back as often as they came; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder = Encoder(Vocabulary(shared.value))  # its memory ends with the task
        gc.disable()  # nothing here refers to itself, and each search for that goes through all known words
        try:
            for batch in batches:
                for at in range(0, max(len(batch), 1), 1000):
                    part = batch.slice(at, 1000)
                    ids, decoded = encoder.encode_batch(part.column("text").to_pylist())
                    counts = [x.count(" ") + 1 if x else 0 for x in ids]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])
        finally:
            gc.enable()

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(work, SCHEMA)
