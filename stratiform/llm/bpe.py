"""Encode texts with a trained byte-pair vocabulary and decode them again, exactly as the tokenizers library does.

Text is cut at blanks, each cut piece is encoded once per worker and reused.
A piece that the vocabulary's own split pattern leaves very long (a base64
blob, a script without spaces) is encoded by tree concatenation: its leaves are
encoded in one parallel batch, and neighbours are then joined by encoding a
window around the join again, growing it until its outer tokens equal the
tokens already there.  Every neighbouring token pair of the joined sequence has
then been seen side by side in a true encoding, which makes the whole exact.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

LEAF_CHARS = 512
KEPT_PIECES = 150_000
BATCH_ROWS = 1_000
# Characters that normalising only lower-cases and that Python and the tokenizer class alike.
PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")


class Encoder(dict):
    """Token ids (int32 bytes) per blank-free piece of text; new pieces are added by ``learn``."""

    def __init__(self, path: str, leaf: int = LEAF_CHARS):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.leaf = leaf
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.pattern = self._word_pattern(spec)
        if self.pattern:
            vocab, merges = spec["model"]["vocab"], [tuple(m) for m in spec["model"]["merges"]]
            self.suffix = spec["model"]["end_of_word_suffix"]
            self.ids = vocab
            self.inner = Tokenizer(models.BPE(vocab, merges))
            self.final = Tokenizer(models.BPE(vocab, merges, end_of_word_suffix=self.suffix))
            self.spaced = Tokenizer(models.BPE(vocab, merges, end_of_word_suffix=self.suffix, cache_capacity=0))
            self.spaced.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            self.closing = np.zeros(max(vocab.values()) + 1, bool)
            self.closing[[i for t, i in vocab.items() if t.endswith(self.suffix)]] = True
            self.letters = self._byte_letters()

    @staticmethod
    def _word_pattern(spec: dict):
        """The split pattern of vocabularies that lower-case text and encode words apart; None for other kinds."""
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        parts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        known = (steps == ["NFC", "Replace", "Lowercase"] and [p["type"] for p in parts] == ["Split", "ByteLevel"]
                 and parts[0]["invert"] and not parts[1]["add_prefix_space"] and not parts[1]["use_regex"]
                 and spec["model"]["end_of_word_suffix"] and not spec["post_processor"])
        return regex.compile(parts[0]["pattern"]["Regex"]) if known else None

    @staticmethod
    def _byte_letters() -> list[str]:
        """The printable character that stands for each byte in a byte-level vocabulary."""
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = iter(range(256, 512))
        return [chr(b if b in shown else next(hidden)) for b in range(256)]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not seen yet; their short words go through the library in one call."""
        made = {p: [p] if p.isalpha() else [p[:-1], p[-1]] if p[:-1].isalpha() and p[-1] in ".,;:!?"
                else self.pattern.findall(p) for p in pieces}
        short = []
        for word in {w for words in made.values() for w in words if w not in self}:
            spelled = word if word.isascii() and word.isprintable() else "".join(
                map(self.letters.__getitem__, word.encode()))
            if len(spelled) > 2 * self.leaf:
                self[word] = np.array([self.ids[t] for t in self.encode_long(spelled)], np.int32).tobytes()
            else:
                short.append((word, spelled))
        found = np.array(self.spaced.encode(" ".join(s for _, s in short)).ids, np.int32)
        ends = [0, *((np.flatnonzero(self.closing[found]) + 1) * 4).tolist()]
        raw = found.tobytes()
        for (word, _), start, end in zip(short, ends[:-1], ends[1:], strict=True):
            self[word] = raw[start:end]
        for piece, words in made.items():
            if words != [piece]:
                self[piece] = b"".join(map(self.__getitem__, words))

    def _pieces(self, pieces: list[str]) -> bytes:
        if new := {p for p in pieces if p not in self}:
            self.learn(new)
        return b"".join(map(self.__getitem__, pieces))

    def encode_long(self, spelled: str) -> list[str]:
        """Tokens of one unsplit word by tree concatenation."""
        parts = [spelled[i:i + self.leaf] for i in range(0, len(spelled), self.leaf)]
        tree = [e.tokens for e in self.inner.encode_batch(parts[:-1])] + [self.final.encode(parts[-1]).tokens]
        while len(tree) > 1:
            joined = [self._join(tree[i], tree[i + 1], i + 2 == len(tree)) for i in range(0, len(tree) - 1, 2)]
            tree = joined + tree[len(joined) * 2:]
        return tree[0]

    def _join(self, left: list[str], right: list[str], last: bool) -> list[str]:
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            ends = last and len(b) == len(right)
            text = "".join(a + b)
            coder, text = (self.final, text.removesuffix(self.suffix)) if ends else (self.inner, text)
            again = coder.encode(text).tokens
            if (len(a) == len(left) or again[:2] == a[:2]) and (len(b) == len(right) or again[-2:] == b[-2:]):
                return left[:len(left) - len(a)] + again + right[len(b):]
            width *= 2

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as int32 bytes."""
        if not self.pattern or any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32).tobytes()
        if PLAIN.fullmatch(text):
            return self._pieces(text.lower().split())
        text = self.library.normalizer.normalize_str(text)
        return self._pieces(text.split(" "))


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One encoder per worker process, so that its pieces serve all tasks that run there."""
    return Encoder(path)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the token ids of every whole ``text`` (NULL and empty: none), without special tokens around it.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every executor
    can read.  Columns are kept, and one named ``ids`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != ids.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(tokenizer)
        for batch in (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, b.num_rows, BATCH_ROWS)):
            found = []
            for value in batch.column(text):
                if len(coder) > KEPT_PIECES:
                    coder.clear()
                found.append(coder.encode(value.as_py() or ""))
            ends = np.cumsum([0, *(len(f) // 4 for f in found)])
            values = pa.array(np.frombuffer(b"".join(found), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, ids])

    schema = docs.select(*kept, F.array(F.lit(0)).alias(ids)).schema
    return docs.mapInArrow(run, schema)


def decode(coded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: what the token ids stand for, special tokens included (NULL and no ids: empty text).

    Columns are kept, and one named ``text`` is replaced.
    """
    kept = [c for c in coded.columns if c.lower() != text.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Tokenizer.from_file(tokenizer)
        names = [coder.id_to_token(i) for i in range(coder.get_vocab_size())]
        for batch in (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, b.num_rows, BATCH_ROWS)):
            column = batch.column(ids)
            found = []
            for value in column:
                tokens = value.values.to_numpy(zero_copy_only=False).tolist() if value.is_valid else []
                found.append(" ".join(map(names.__getitem__, tokens)) if coder.decoder is None
                             else coder.decode(tokens, skip_special_tokens=False))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.string())],
                                             [*kept, text])

    return coded.mapInArrow(run, coded.select(*kept, F.lit("").cast("string").alias(text)).schema)
