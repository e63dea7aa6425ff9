"""Byte-pair encoding and decoding of texts with a public vocabulary.

The vocabulary comes from the JSON file of a byte-level BPE tokenizer.  A word
is encoded in time linear in its length: an Aho-Corasick automaton gives the
longest token at each byte, and a table of compatible pairs tells whether two
tokens may stand side by side in the result of the merges.  Where they may
not, the encoder takes the next shorter token, or goes back by one.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame


#: How byte-level BPE splits a text into words before any merge.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: New words after which a task forgets those it has not met since the last time.
REMEMBERED = 100_000


def _byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary file: the byte's
    own where that is printable, else the next one from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of a tokenizer file's content."""

    def __init__(self, content: str):
        settings = json.loads(content)
        model = settings["model"]
        if model["type"] != "BPE" or (settings["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizers are supported")
        if settings["normalizer"] or settings["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("tokenizers that change the text are not supported")
        ids = model["vocab"]
        self.ids = ids
        self.parts, self.merges = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[ids[left], ids[right]] = rank
            self.parts.setdefault(ids[left + right], (rank, ids[left], ids[right]))
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.characters = _byte_characters()
        byte_of = {c: i for i, c in enumerate(self.characters)}
        tokens = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        tokens |= {i: token.encode() for token, i in self.special.items()}
        joined = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        #: All tokens' bytes, one after another, and where each token begins.
        self.bytes = np.frombuffer(b"".join(joined), np.uint8)
        self.offsets = np.cumsum([0, *map(len, joined)])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the tokens, joined."""
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        return self.bytes[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]


class Encoder(Vocabulary):
    """Encodes texts as the merges of the vocabulary do."""

    def __init__(self, content: str):
        super().__init__(content)
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.ids))
        self.packed = [np.int32(i).tobytes() for i in range(len(self.offsets) - 1)].__getitem__
        self.words = regex.compile(WORD_PATTERN)
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.as_characters = {i: c for i, c in enumerate(self.characters)}
        self.shorter: dict[str, tuple[int, int] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of a token while it was merged, each
        with the rank of the merge that took it up."""
        found, taken = [(token, float("inf"))], self.parts.get(token)
        while taken:
            found.append((taken[side], taken[0]))
            taken = self.parts.get(taken[side])
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens' edges before each is complete."""
        found = self.pairs[left, right] = not any(
            (rank := self.merges.get((a, b))) is not None and rank < a_taken and rank <= b_taken
            for a, a_taken in self._edge(left, 2)
            for b, b_taken in self._edge(right, 1)
        )
        return found

    def _next_shorter(self, token: str) -> tuple[int, int] | None:
        """Length and id of the longest token that begins the given string and is shorter."""
        if token not in self.shorter:
            self.shorter[token] = next(((n, self.ids[token[:n]]) for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)
        return self.shorter[token]

    def _longest(self, rest: str) -> tuple[int, int]:
        """Length and id of the longest token that begins the rest of a word."""
        match = rest[: self.automaton.longest_prefix(rest)]
        token = self.ids.get(match)
        return self._next_shorter(match) if token is None else (len(match), token)

    def encode_word(self, word: str) -> bytes:
        """Ids of one word's tokens as packed 32-bit numbers."""
        if not word.isascii() or not word.isprintable() or " " in word:
            word = word.encode().decode("latin-1").translate(self.as_characters)
        if word in self.ids:
            return self.packed(self.ids[word])
        pairs, at, size, found, dead = self.pairs, 0, len(word), [], set()
        choice, last = self._longest(word[: self.longest]), None
        while at < size:
            while choice and (
                at + choice[0] in dead
                or last is not None
                and not (pairs[last, choice[1]] if (last, choice[1]) in pairs else self.compatible(last, choice[1]))
            ):
                choice = self._next_shorter(word[at : at + choice[0]])
            if choice:
                found.append(choice)
                at += choice[0]
                last = choice[1]
                if at < size:
                    choice = self._longest(word[at : at + self.longest])
            else:  # nothing fits behind the last token: replace that
                dead.add(at)
                length, _ = found.pop()
                at -= length
                last = found[-1][1] if found else None
                choice = self._next_shorter(word[at : at + length])
        return b"".join([self.packed(token) for _, token in found])

    def _encode_plain(self, part: str) -> bytes:
        words = self.words.findall(part)
        ids = list(map(self.known.get, words))
        if None in ids:
            if len(self.known) > REMEMBERED:
                self.older, self.known = self.known, {}
            for i, found in enumerate(ids):
                if found is None:
                    word = words[i]
                    found = self.known.get(word) or self.older.get(word) or self.encode_word(word)
                    if len(word) <= 64:
                        self.known[word] = found
                    ids[i] = found
        return b"".join(ids)

    def encode(self, value: str) -> bytes:
        """Ids of a text's tokens as packed 32-bit numbers."""
        parts, at = [], 0
        for special in self.specials.finditer(value) if self.specials else ():
            parts += [self._encode_plain(value[at : special.start()]), np.int32(self.special[special[0]]).tobytes()]
            at = special.end()
        return b"".join([*parts, self._encode_plain(value[at:] if at else value)])


@lru_cache(1)
def _encoder(content: str) -> Encoder:
    return Encoder(content)


@lru_cache(1)
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


def _encoded(content: Broadcast, column: str):
    """Batches with ids in place of the text, which is their first column."""

    def run(batches):
        encoder = _encoder(content.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids = [encoder.encode(x or "") for x in part.column(column).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)],
                    names=[*part.schema.names[1:], "ids"],
                )

    return run


def _decoded(content: Broadcast, column: str, vocabulary_of=_vocabulary):
    """Batches with one more column, the text of their ids."""

    def run(batches):
        vocabulary = vocabulary_of(content.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids = part.column("ids")
                values = ids.flatten().to_numpy()
                lengths = pa.compute.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
                texts = [
                    vocabulary.decode(x).tobytes().decode("utf-8", "replace")
                    for x in np.split(values, np.cumsum(lengths)[:-1])
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, column])

    return run


def encode(docs: DataFrame, tokenizer_file: str, column: str = "text") -> DataFrame:
    """Add `ids`, the token ids of each text, in place of the column that holds it.

    tokenizer_file is read where this is called and reaches the tasks with the
    code.  Ids equal those of the tokenizers library without added special
    tokens; special tokens that a text spells out get their own id.  Null and
    empty texts have no ids.  Other columns stay; one named ids is replaced.
    """
    source = _text_first(docs, column)
    return source.mapInArrow(_encoded(_content(docs, tokenizer_file), column), _schema(source, column, "ids array<int>"))


def decode(tokens: DataFrame, tokenizer_file: str, column: str = "text") -> DataFrame:
    """Add the text that each row's `ids` stand for; other columns stay.

    Bytes that are not valid UTF-8 become U+FFFD; null ids give an empty text.
    """
    source = tokens.select("ids", *(f"`{c}`" for c in tokens.columns if c not in (column, "ids")))
    return source.mapInArrow(_decoded(_content(tokens, tokenizer_file), column), _schema(source, column, f"`{column}` string"))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, column: str = "text") -> DataFrame:
    """`encode`, then `decode`, in one pass: the ids of each text and what they
    decode to, in place of the text."""
    source, content = _text_first(docs, column), _content(docs, tokenizer_file)
    encoded, decoded = _encoded(content, column), _decoded(content, column, _encoder)
    return source.mapInArrow(
        lambda batches: decoded(encoded(batches)), _schema(source, column, f"ids array<int>, `{column}` string")
    )


def _content(df: DataFrame, tokenizer_file: str) -> Broadcast:
    with open(tokenizer_file, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _text_first(docs: DataFrame, column: str) -> DataFrame:
    return docs.select(f"`{column}`", *(f"`{c}`" for c in docs.columns if c not in (column, "ids")))


def _schema(source: DataFrame, without: str, more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != without), more])
