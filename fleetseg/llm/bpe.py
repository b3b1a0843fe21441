"""Byte-pair encoding and decoding with a public vocabulary file.

The file is in the JSON form of the ``tokenizers`` library: a normaliser (NFC,
white space to a space, lower case), a split pattern, bytes written as printable
characters and merges with ``</w>`` at word ends.  All different words of a
slice of text are merged together: their symbols lie in one flat array, and each
round finds the lowest-ranked pair of every word by binary search over the
sorted pair keys and merges it wherever it occurs in the word.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetseg.llm.text_arrays import slices

#: White space as Unicode defines it.
SPACE = r"\t-\r\x20\x85\xa0  -     　"
PIECE_CHARS, HELD_WORDS, KNOWN_WORDS, NO_RANK = 1 << 20, 200_000, 400_000, np.iinfo(np.int64).max

BREAK = regex.compile(r"[ \n]")
#: Characters beyond Latin letters and common signs.  Unicode tables differ on some of them, so the file's own rules are applied by their library.
UNUSUAL = regex.compile(r"[^\x00-\u02ff\u2010-\u2027\u20ac]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in own else next(other)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        vocabulary, merges = held["model"]["vocab"], held["model"]["merges"]
        self.end = held["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.is_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = held["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", SPACE))
        rules = held | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}, "pre_tokenizer": held["pre_tokenizer"]["pretokenizers"][0]}
        self.rules = Tokenizer.from_str(json.dumps(rules))
        names = vocabulary | self.special
        self.tokens = np.empty(max(names.values()) + 1, object)
        self.tokens[[*names.values()]] = [*names]
        self.width = len(self.tokens)
        marks = byte_characters()
        self.inner = np.array([vocabulary[m] for m in marks], np.int64)
        self.final = np.array([vocabulary[m + self.end] for m in marks], np.int64)
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.forget()

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in order, and how many each word has."""
        coded = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(c) for c in coded])
        raw = np.frombuffer(b"".join(coded), np.uint8)
        symbols, word = self.inner[raw], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[raw[ends]]
        done_words, done_symbols = [], []
        while len(symbols):
            same = word[1:] == word[:-1]
            keys = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.where(same & (self.keys[at] == keys), self.order[at], NO_RANK)
            begin = np.flatnonzero(np.r_[True, ~same])
            lowest = np.minimum.reduceat(np.r_[rank, NO_RANK], begin)
            each = np.repeat(lowest, np.diff(np.r_[begin, len(symbols)]))
            chosen = np.flatnonzero((rank == each[:-1]) & (rank != NO_RANK))
            # Of pairs that overlap, as in a run of one symbol, every second one is merged, from the left.
            run = np.flatnonzero(np.r_[True, np.diff(chosen) > 1]) if len(chosen) else chosen
            place = np.arange(len(chosen)) - np.repeat(run, np.diff(np.r_[run, len(chosen)]))
            chosen = chosen[place % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            stays = np.ones(len(symbols), bool)
            stays[chosen + 1] = False
            over = (each == NO_RANK)
            done_words.append(word[over])
            done_symbols.append(symbols[over])
            symbols, word = symbols[stays & ~over], word[stays & ~over]
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return symbols[order].astype(np.int32), np.bincount(word, minlength=len(words))

    def pieces(self, text: str) -> Iterator[str]:
        """A text in parts that end before white space, where no word goes on."""
        begin = 0
        while len(text) - begin > PIECE_CHARS:
            cut = BREAK.search(text, begin + PIECE_CHARS)
            if not cut:
                break
            yield text[begin : cut.start()]
            begin = cut.start()
        yield text[begin:]

    def split(self, piece: str) -> list[str]:
        """The words of a part of a text; names of special tokens stay as they are.

        No other word mixes letters and signs, so these names can't be confused with words.
        """
        found = []
        for k, part in enumerate(self.is_special.split(piece) if self.is_special and self.is_special.search(piece) else [piece]):
            if k % 2:
                found.append(part)
            elif UNUSUAL.search(part):
                found += [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))]
            else:
                found += self.words.findall(unicodedata.normalize("NFC", part).lower())
        return found

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The token ids of every text."""
        out: list[list[np.ndarray]] = []
        words: list[str] = []
        parts: list[tuple[int, int]] = []

        def looked_up() -> None:
            ids, ends = self.word_ids(words)
            for (text, _), found in zip(parts, np.split(ids, ends[np.cumsum([n for _, n in parts])][:-1])):
                out[text].append(found)
            words.clear()
            parts.clear()

        for text in texts:
            out.append([])
            for piece in self.pieces(text):
                found = self.split(piece)
                words += found
                parts.append((len(out) - 1, len(found)))
                if len(words) >= HELD_WORDS:
                    looked_up()
        if parts:
            looked_up()
        return [o[0] if len(o) == 1 else np.concatenate(o) for o in out]

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in order, and where each word's begin (one more at the end)."""
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.forget()
            new = set(words).difference(self.known)
        if new:
            found, sizes = self.merge([*new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, found])
            self.begin = np.r_[self.begin, self.begin[-1] + np.cumsum(sizes)]
        which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        size = self.begin[which + 1] - self.begin[which]
        ends = np.r_[0, np.cumsum(size)]
        return self.ids[np.repeat(self.begin[which] - ends[:-1], size) + np.arange(ends[-1])], ends

    def forget(self) -> None:
        """Keep the special tokens only of all known words."""
        self.known = {name: k for k, name in enumerate(self.special)}
        self.ids = np.array([*self.special.values()], np.int32)
        self.begin = np.arange(len(self.special) + 1)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with a space between them."""
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and file."""
    return WordEncoder(path)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with a column of token ids for every whole text; a null text counts as empty.

    A column called ``ids`` is replaced.

    ``vocabulary`` is the path of the file, which every worker must be able to read.
    """
    @F.pandas_udf("array<int>")
    def encoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tool = encoder(vocabulary)
        for texts in parts:
            yield pd.Series(tool.encode(texts), index=texts.index, dtype=object)

    return docs.withColumn(ids, encoded(F.coalesce(docs[text], F.lit(""))))


def decode_ids(docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the token ids stand for; null ids give an empty text.

    A column called ``text`` here is replaced.
    """
    @F.pandas_udf("string")
    def decoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tool = encoder(vocabulary)
        for held in parts:
            yield held.map(tool.decode)

    return docs.withColumn(text, decoded(F.coalesce(docs[ids], F.array().cast("array<int>"))))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, the number of tokens, and digests of the ids and of the decoded text of every row.

    Texts are encoded and decoded in one pass, a few megabytes at a time; tokens
    never leave the task.  A null text counts as empty.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(vocabulary)
        for batch in batches:
            for rows, _, _ in slices(batch):
                ids = tool.encode(rows.column("text").to_pylist())
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                    "ids_sha256": pa.array([sha256(" ".join(map(str, i.tolist())).encode()).hexdigest() for i in ids], pa.string()),
                    "decoded_sha256": pa.array([sha256(tool.decode(i).encode()).hexdigest() for i in ids], pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(digested, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def digest_tokens(spark, folder: str) -> DataFrame:
    """Token counts and digests of the documents in ``folder``."""
    return token_digests(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), default_vocabulary())
