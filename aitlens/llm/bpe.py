"""Byte-pair encoding and decoding as streaming transducers.

The vocabulary file is that of a public tokenizer: a merge list over bytes in which the last byte of every
word carries an end mark. Merges apply in the order of the list, so what stands further right can still
change a token, but only through a chain of ever earlier merges. ``lookahead`` is computed from the merge
list: no chain reaches further. A word is read in bounded buffers, and a token leaves as soon as at least
``lookahead`` bytes behind its start are known; the rest is carried into the next buffer. However long a
word is, memory stays constant, and the tokens equal those of merging the whole word at once.

Decoding is a state machine as well: ``Decoder.feed`` turns tokens into text as they come and holds back
only the bytes of a character that is not complete yet.

Defined results: NULL and empty texts have no tokens. The strings of special tokens within a text are
special tokens. White space separates words and is not encoded.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from aitlens.llm.columns import append
from aitlens.llm.textbytes import RangeHash

END = "</w>"
#: White space in the sense of Unicode, as the vocabulary's splitting rule means it.
SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BLANK, LETTER, DIGIT, OTHER = range(4)
#: Word ends that are words of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def character_classes() -> np.ndarray:
    """Blank, letter, digit or other, for every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for start in (x for x in range(0, 0x110000, 0x800) if x != 0xD800):
        every = "".join(map(chr, range(start, start + 0x800)))
        for name, kind in (("L", LETTER), ("N", DIGIT)):
            for run in regex.finditer(rf"\p{{{name}}}+", every):
                classes[start + run.start():start + run.end()] = kind
    classes[SPACE] = BLANK
    return classes


def word_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mark where words begin: runs of letters, single digits, runs of other characters, and endings like 's.

    ``points`` are the code points of lower-case texts laid end to end, ``first`` marks where each text begins.
    """
    kind = character_classes()[points]
    start = first | (kind == DIGIT)
    start[1:] |= kind[1:] != kind[:-1]
    start &= kind != BLANK
    quotes = np.flatnonzero(start & (points == ord("'")))
    padded = np.append(points, [0, 0, 0])
    new = np.append(first, [True] * 3)
    for ending in ENDINGS:
        here = np.ones(len(quotes), bool)
        for k, letter in enumerate(ending, 1):
            here &= (padded[quotes + k] == ord(letter)) & ~new[quotes + k]
        found = quotes[here]
        start[found + 1] = False
        after = found + 1 + len(ending)
        after = after[after < len(points)]
        start[after] |= kind[after] != BLANK
    return start


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files: itself, or one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many letters from a token's start on must be known before no merge can change it any more.

    A merge may fail because the end of its right part was taken by an earlier merge, which in turn may
    depend on still earlier ones further right. ``beyond[x]`` is the furthest that such a chain reaches
    behind a part ``x``.
    """
    beyond: dict[str, int] = {}
    furthest = 1
    for left, right in merges:
        left, right = left.removesuffix(END), right.removesuffix(END)
        whole = left + right
        reach = len(whole) + max(beyond.get(whole[k:], 0) for k in range(len(whole)))
        beyond[left] = max(beyond.get(left, 0), reach - len(left))
        furthest = max(furthest, reach)
    return furthest


class Vocabulary:
    """Tokens, merge ranks and special tokens of a vocabulary file (JSON)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        ids = spec["model"]["vocab"]
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in spec["model"]["merges"]]
        self.lookahead = sufficient_lookahead(pairs)
        #: Rank and product of each merge in one number, so that the least number is the earliest merge.
        self.merges = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        letters = byte_letters()
        self.inner = [ids[x] for x in letters]
        self.last = [ids[x + END] for x in letters]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens = {i: x for x, i in ids.items()} | {i: x for x, i in self.special.items()}


class Encoder:
    """Turns texts into tokens; keeps the tokens of the words it has met, up to ``memory`` words."""

    def __init__(self, vocabulary: Vocabulary, buffer: int | None = None, memory: int = 300_000):
        self.vocabulary = vocabulary
        self.buffer = buffer or 2 * vocabulary.lookahead
        self.memory = memory
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._forget()

    def _forget(self) -> None:
        self.words, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids = Ragged(np.uint32)
        special = [x.encode() for x in self.vocabulary.special]
        if special:
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in special])])
            hashes = RangeHash(np.frombuffer(b"".join(special), np.uint8)).ranges(offsets[:-1], offsets[1:])
            self._learn(hashes, [[x] for x in self.vocabulary.special.values()])

    def _learn(self, hashes: np.ndarray, tokens: list[list[int]]) -> None:
        self.ids.extend([np.array(x, np.uint32) for x in tokens])
        order = np.concatenate([self.order, len(self.words) + np.arange(len(hashes))])
        words = np.concatenate([self.words, hashes])
        by_hash = np.argsort(words, kind="stable")
        self.words, self.order = words[by_hash], order[by_hash]

    def _merge(self, ids: list[int]) -> list[int]:
        find, nothing = self.vocabulary.merges.get, 1 << 62
        found = [find(x, nothing) for x in zip(ids, ids[1:])]
        while found and (best := min(found)) < nothing:
            k = found.index(best)
            made = best & 0xFFFFFFFF
            ids[k:k + 2] = [made]
            del found[k]
            if k < len(found):
                found[k] = find((made, ids[k + 1]), nothing)
            if k:
                found[k - 1] = find((ids[k - 1], made), nothing)
        return ids

    def word(self, data: bytes) -> list[int]:
        """Tokens of one word, read in buffers of bounded size."""
        inner, last = self.vocabulary.inner, self.vocabulary.last
        out: list[int] = []
        start = 0
        while len(data) - start > self.buffer:
            window = data[start:start + self.buffer]
            settled, end = 0, self.buffer - self.vocabulary.lookahead
            for token in self._merge([inner[b] for b in window]):
                if settled > end:
                    break
                out.append(token)
                settled += len(self.vocabulary.tokens[token])
            start += settled
        return out + self._merge([*[inner[b] for b in data[start:-1]], last[data[-1]]])

    def _segments(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Normalised texts, cut at special tokens; the text each part belongs to; which parts are special."""
        parts, owner, special = [], [], []
        for row, text in enumerate(texts):
            for k, part in enumerate(self.special.split(text) if self.special and "<" in text else (text,)):
                parts.append(part if k % 2 else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
                owner.append(row)
                special.append(k % 2 == 1)
        return parts, np.array(owner, np.int64), np.array(special, bool)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts laid end to end, and the offsets of each text."""
        parts, owner, special = self._segments(texts)
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        begins = np.cumsum(sizes) - sizes
        first = np.zeros(len(points), bool)
        first[begins[sizes > 0]] = True
        starts = word_starts(points, first)
        for part in np.flatnonzero(special):
            starts[begins[part] + 1:begins[part] + sizes[part]] = False
        starts = np.flatnonzero(starts)
        blank = np.append(np.flatnonzero((character_classes()[points] == BLANK) | first), len(points))
        ends = np.minimum(np.append(starts[1:], len(points)), blank[np.searchsorted(blank, starts, "right")])
        places = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), dtype=np.int64)])
        data = np.frombuffer(joined.encode("utf-8", "replace"), np.uint8)
        hashes = RangeHash(data).ranges(places[starts], places[ends])
        distinct, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words) + len(distinct) > self.memory:
            self._forget()
        new = ~np.isin(distinct, self.words, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            spans = zip(places[starts[example[new]]].tolist(), places[ends[example[new]]].tolist(), strict=True)
            self._learn(distinct[new], [self.word(raw[a:b]) for a, b in spans])
        word = self.order[np.searchsorted(self.words, distinct)][word]
        rows = np.searchsorted(starts, np.append(begins, len(points)))
        text_words = np.append(rows[np.searchsorted(owner, np.arange(len(texts)))], len(starts))
        ids, id_ends = self.ids.take(word)
        return ids, id_ends[text_words]


class Ragged:
    """A growing list of arrays that can be gathered by position all at once."""

    def __init__(self, kind: type):
        self.values, self.offsets = np.zeros(0, kind), np.zeros(1, np.int64)

    def extend(self, arrays: list[np.ndarray]) -> None:
        ends = self.offsets[-1] + np.cumsum([len(x) for x in arrays])
        self.values, self.offsets = np.concatenate([self.values, *arrays]), np.concatenate([self.offsets, ends])

    def take(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen arrays laid end to end, and their offsets there."""
        sizes = np.diff(self.offsets)[positions]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.values[np.repeat(self.offsets[positions] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class Decoder:
    """Turns tokens back into text piece by piece, in memory that does not grow with the text.

    ``feed`` takes more tokens and returns the text that is certain by now; ``finish`` returns the rest and makes
    ready for another text. The bytes of a character may come from several tokens; bytes that form no character
    become U+FFFD. An end mark becomes a blank. With ``plain``, tokens are spelled as in the vocabulary, a blank between
    them, which is how a vocabulary file that names no decoder is meant to be read.
    """

    def __init__(self, vocabulary: Vocabulary, plain: bool = False):
        byte = {x: b for b, x in enumerate(byte_letters())}

        def spelled(token: str) -> bytes:
            if plain:
                return b" " + token.encode()
            if token in vocabulary.special:
                return token.encode()
            return bytes(byte[x] for x in token.removesuffix(END)) + b" " * token.endswith(END)

        self.bytes = {i: spelled(token) for i, token in vocabulary.tokens.items()}
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.plain = self.skip = plain

    def feed(self, ids) -> str:
        data = b"".join([self.bytes[x] for x in np.asarray(ids).tolist()])
        if self.skip and data:
            data, self.skip = data[1:], False
        return self.state.decode(data)

    def finish(self) -> str:
        rest = self.state.decode(b"", True)
        self.state.reset()
        self.skip = self.plain
        return rest


def text_digest(decoder: Decoder, ids: np.ndarray, at_once: int = 1 << 16) -> str:
    """SHA-256 of the text that some tokens stand for, of which only a piece is held at a time."""
    digest = hashlib.sha256()
    for start in range(0, len(ids), at_once):
        digest.update(decoder.feed(ids[start:start + at_once]).encode())
    digest.update(decoder.finish().encode())
    return digest.hexdigest()


def read_vocabulary(path: str) -> str:
    """The content of a vocabulary file, given by its path or by the folder that holds ``word_bpe_49k.json``."""
    with open(os.path.join(path, "word_bpe_49k.json") if os.path.isdir(path) else path, encoding="utf-8") as file:
        return file.read()


_LOADED: dict[str, Encoder] = {}


def _encoder(content: str) -> Encoder:
    """The encoder of this Python process, kept from task to task with the words it knows."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Encoder(Vocabulary(content))
    return _LOADED[key]


def _batches(texts: list[str], limit: int = 1 << 18):
    """Runs of texts of about ``limit`` characters."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield texts[start:k + 1]
            start, size = k + 1, 0
    if start < len(texts):
        yield texts[start:]


def tokenize(docs: DataFrame, vocabulary: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the tokens of every text (``ids``) and their number; ``vocabulary`` is a file's content."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        encoder = _encoder(shared.value)

        def compute(column: pa.Array) -> dict[str, object]:
            ids, ends = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
            for texts in _batches(column.fill_null("").to_pylist()):
                own, own_ends = encoder.encode(texts)
                ids.append(own)
                ends.append(own_ends[1:] + ends[-1][-1])
            ends = np.concatenate(ends)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
            return {"ids": lists, "n_tokens": np.diff(ends)}

        return compute

    return append(docs, text, "ids array<int>, n_tokens long", start, keep_text)


def digests(docs: DataFrame, vocabulary: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the number of tokens and SHA-256 digests of the tokens and of their plain decoding.

    The plain decoding, of a vocabulary that names no decoder, is the tokens' strings joined by blanks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        encoder = _encoder(shared.value)
        decoder = Decoder(encoder.vocabulary, plain=True)

        def compute(column: pa.Array) -> dict[str, object]:
            count, of_ids, of_text = [], [], []
            for texts in _batches(column.fill_null("").to_pylist()):
                ids, ends = encoder.encode(texts)
                count.append(np.diff(ends))
                ids = ids.astype("<u4")
                of_ids += [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                of_text += [text_digest(decoder, ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            return {"n_tokens": np.concatenate([np.zeros(0, np.int64), *count]),
                    "ids_sha256": pa.array(of_ids, pa.string()), "decoded_sha256": pa.array(of_text, pa.string())}

        return compute

    return append(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", start, keep_text)


def document_tokens(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; ``vocabulary`` is a path and defaults to the folder in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return digests(docs, read_vocabulary(vocabulary or os.environ["TOKENIZER_DIR"]), keep_text=False)
