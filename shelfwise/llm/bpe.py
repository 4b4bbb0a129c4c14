"""BPE encoding as a streaming transducer, and decoding as a byte-to-text state machine."""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

WORD_END = "</w>"
#: Words that a worker remembers; then it forgets them all, so memory stays constant.
REMEMBERED = 200_000
#: Marks that end a chunk and are words of their own.
ENDINGS = frozenset(".,;:!?")
#: Characters of a text, and ids, that are in hand at a time.
CHARS, IDS = 1_000_000, 1_000_000
#: Characters of short texts that are encoded together.
TOGETHER = 4_000_000
#: White space as the tokenizer file's patterns see it.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
WIDE_SPACES = [c for c in map(chr, range(0x80, 0x3001)) if re.match(SPACE, c)]


def byte_cuts() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte of lower-cased text, and between which kinds, as ``8 * left + right``, a word surely ends.

    White space is kind 0. Marks, digits and letters part from each other, but an apostrophe may
    belong to the letters after it, and bytes of other characters may be of any kind.
    """
    space, letter, digit, mark, apostrophe, other = range(6)
    kinds = np.full(256, other, np.uint8)
    kinds[:128] = [space if re.match(SPACE, c) else letter if c.isalpha() else digit if c.isdigit() else mark for c in map(chr, range(128))]
    kinds[ord("'")] = apostrophe
    cuts = np.zeros((8, 8), bool)
    cuts[[space, digit]] = cuts[:, digit] = True
    cuts[letter, [mark, apostrophe]] = cuts[mark, letter] = True
    return kinds, cuts.ravel()


KINDS, CUTS = byte_cuts()


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable in Latin-1, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoder(dict):
    """Ids of white-space separated chunks, as bytes, worked out when first asked for.

    ``definition`` is the JSON text of a tokenizer file: byte-level BPE whose last
    symbol of a word carries ``</w>``, over lower-cased NFC text without white space.
    """

    def __init__(self, definition: str):
        super().__init__()
        file = json.loads(definition)
        self.added = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        split = next(p for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.prepare(file, definition)

    def prepare(self, file: dict, definition: str) -> None:
        """Build the tables that :meth:`word` needs."""
        self.vocab = file["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in file["model"]["merges"]]
        self.size = {i: len(t.removesuffix(WORD_END)) for t, i in self.vocab.items()}
        #: By two neighbouring ids: the merge's place in the list; and by place, the id it makes.
        self.rank = {self.vocab[a] << 32 | self.vocab[b]: i for i, (a, b) in enumerate(merges)}
        self.made = [self.vocab[a + b] for a, b in merges]
        if len({a + b for a, b in merges}) < len(merges):
            raise ValueError("two merges make the same token, so no lookahead is known to suffice")
        self.lookahead = sufficient_lookahead(merges)
        letters = byte_letters()
        self.inner = [self.vocab[x] for x in letters]
        self.last = [self.vocab[x + WORD_END] for x in letters]

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a whole sequence: always the earliest in the list, leftmost first."""
        rank, made, never = self.rank.get, self.made, len(self.made)
        ids = ids[:]
        ranks = [rank(a << 32 | b, never) for a, b in pairwise(ids)]
        while ranks and (low := min(ranks)) < never:
            i = ranks.index(low)
            ids[i : i + 2] = (new := made[low],)
            del ranks[i]
            if i:
                ranks[i - 1] = rank(ids[i - 1] << 32 | new, never)
            if i < len(ranks):
                ranks[i] = rank(new << 32 | ids[i + 1], never)
        return ids

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of one word, each as soon as no later symbol can change it."""
        held: list[int] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) > 5 * self.lookahead:
                stable = 0
                for token in self.merge(held):
                    if stable + self.size[token] > len(held) - self.lookahead:
                        break
                    stable += self.size[token]
                    yield token
                held = held[stable:]
        yield from self.merge(held)

    def word(self, word: str) -> Iterable[int]:
        """Tokens of one word; only a long one needs the stream."""
        data = word.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        return self.merge(symbols) if len(symbols) <= self.lookahead else self.stream(symbols)

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isalpha():
            ids = self.word_ids(chunk)
        elif chunk[-1] in ENDINGS and (word := chunk[:-1]).isascii() and word.isalpha():
            # Most other chunks are a word and a mark, which needs no pattern.
            ids = self[word] + self[chunk[-1]]
        else:
            words = self.words.findall(chunk)
            ids = self.word_ids(chunk) if words == [chunk] else b"".join(map(self.__getitem__, words))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(chunk) < 64:
            self[chunk] = ids
        return ids

    def word_ids(self, word: str) -> bytes:
        return array("i", self.word(word)).tobytes()

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of a text as 32-bit integers, a stretch at a time."""
        parts = self.specials.split(text) if self.specials and "<" in text else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield array("i", [self.added[part]]).tobytes()
                continue
            for stretch in stretches(part):
                chunks = unicodedata.normalize("NFC", stretch).replace("Σ", "σ").lower()
                # str.split also splits at four control characters that the patterns keep.
                odd = re.search("[\x1c-\x1f]", chunks)
                yield b"".join(map(self.__getitem__, filter(None, re.split(SPACE, chunks)) if odd else chunks.split()))

    def encode_all(self, texts: Iterable[str], end: bytes = b"") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of some texts at a time, each followed by ``end``, and how many each text has."""
        done, n = [], 0
        for text in texts:
            done.append(b"".join((*self.encode(text), end)))
            n += len(done[-1]) // 4
            if n > IDS:
                yield np.frombuffer(b"".join(done), np.int32), np.array([len(x) // 4 for x in done])
                done, n = [], 0
        if done:
            yield np.frombuffer(b"".join(done), np.int32), np.array([len(x) // 4 for x in done])


class LibraryEncoder(Encoder):
    """The same ids, with each new word merged by the tokenizers library instead of the stream."""

    def prepare(self, file: dict, definition: str) -> None:
        self.model, self.letters = Tokenizer.from_str(definition).model, byte_letters()
        # Tasks already keep all cores busy.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        #: Merges words that are spelt in byte letters, with spaces between them.
        self.merger = Tokenizer(self.model)
        self.merger.pre_tokenizer = WhitespaceSplit()
        self.spelling = np.array([*map(ord, self.letters)], "<u2")
        self.spelling[ord(" ")] = ord(" ")
        #: Whether an id is the last of its word.
        self.final = np.zeros(max(file["model"]["vocab"].values()) + 1, bool)
        self.final[[i for t, i in file["model"]["vocab"].items() if t.endswith(WORD_END)]] = True

    def word_ids(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):
            word = "".join(map(self.letters.__getitem__, word.encode()))
        return array("i", [token.id for token in self.model.tokenize(word)]).tobytes()

    def encode_all(self, texts: Iterable[str], end: bytes = b"") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """As above, but short texts are cut together, and each of their words is looked up once."""
        held, n = [], 0
        for text in texts:
            alone = len(text) > CHARS or self.specials and "<" in text and self.specials.search(text)
            if held and (alone or n + len(text) > TOGETHER):
                yield self.encode_together(held, end)
                held, n = [], 0
            if alone:
                yield from super().encode_all([text], end)
            else:
                held.append(text)
                n += len(text)
        if held:
            yield self.encode_together(held, end)

    def encode_together(self, texts: list[str], end: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts without special tokens, and how many each text has."""
        plain = []
        for text in texts:
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            if not text.isascii() and any(c in text for c in WIDE_SPACES):
                text = re.sub(SPACE, " ", text)
            plain.append(text.encode())
        data = np.frombuffer(b" ".join([b"", *plain]), np.uint8)
        kinds = KINDS[data]
        ink = kinds[1:] > 0
        starts = CUTS[kinds[:-1] << 3 | kinds[1:]] & ink
        offsets = np.append(np.flatnonzero(starts[ink]), np.count_nonzero(ink)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[1:][ink])]
        words = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers).dictionary_encode()
        ids = pa.array([*self.look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()), end], pa.binary())
        # The end is one more word after each text's last.
        ends = np.searchsorted(np.flatnonzero(starts), np.cumsum([len(x) + 1 for x in plain]) - 1)
        found = ids.take(pa.array(np.insert(words.indices.to_numpy(), ends, len(ids) - 1)))
        _, offsets, data = found.buffers()
        until = np.frombuffer(offsets, np.int32)[ends + np.arange(1, len(ends) + 1)] // 4
        return np.frombuffer(data, np.int32, until[-1]) if until[-1] else np.empty(0, np.int32), np.diff(until, prepend=0)

    def look_up(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk; the library merges all new ones in one call."""
        found = list(map(self.get, chunks))
        if new := [chunk for chunk, ids in zip(chunks, found) if ids is None]:
            words = [[chunk] if chunk.isascii() and chunk.isalpha() else self.words.findall(chunk) for chunk in new]
            data = np.frombuffer(" ".join(chain.from_iterable(words)).encode(), np.uint8)
            ids = np.array(self.merger.encode_batch_fast([self.spelling[data].tobytes().decode("utf-16-le")])[0].ids, np.int32)
            ends = np.append(0, np.flatnonzero(self.final[ids]) + 1)[np.cumsum([0, *map(len, words)])]
            buffers = [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)]
            learnt = pa.Array.from_buffers(pa.binary(), len(new), buffers).to_numpy(zero_copy_only=False).tolist()
            each = iter(learnt)
            found = [next(each) if ids is None else ids for ids in found]
            if len(self) + len(new) > REMEMBERED:
                self.clear()
            self.update(zip(new, learnt))
        return found


def stretches(text: str) -> Iterator[str]:
    """Cut a long text at white space, where no token goes on."""
    at = 0
    while len(text) - at > CHARS:
        space = re.compile(r"[ \n]").search(text, at + CHARS)
        if not space:
            break
        yield text[at : space.start()]
        at = space.start()
    yield text[at:] if at else text


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many symbols before the end of a prefix can still change when the text goes on.

    What follows can only change an earlier token by a merge across its right edge,
    and that merge can only matter further left to a later merge whose right part
    starts where it did. ``reach[s]`` is how far left such a chain gets from a symbol
    ``s``, over all merges later than the current one; the list is read backwards.
    """
    size = lambda s: len(s.removesuffix(WORD_END))
    reach: dict[str, int] = {}
    longest = 0
    for left, right in reversed(merges):
        made = reach.get(left + right, 0)
        far = size(left) + max(reach.get(left, 0), made)
        longest = max(longest, far)
        reach[right] = max(reach.get(right, 0), far)
        reach[left] = max(reach.get(left, 0), made)
    return longest + 1


@lru_cache(maxsize=2)
def encoder(definition: str, library: bool = False) -> Encoder:
    """An encoder that a worker keeps for all its tasks."""
    return LibraryEncoder(definition) if library else Encoder(definition)


def packed_type(definition: str) -> str:
    """The smallest numpy type that holds all ids of a tokenizer file."""
    file = json.loads(definition)
    return "<u2" if max([*file["model"]["vocab"].values(), *(t["id"] for t in file["added_tokens"])]) < 1 << 16 else "<u4"


def encode_text(df: DataFrame, definition: str, end_id: int | None = None, library: bool = False, packed: str | None = None) -> DataFrame:
    """Replace the column ``text`` by its token ids, ``ids array<int>``; other columns stay.

    Gives what the tokenizer file's own library gives without added special tokens;
    special tokens spelt out in a text become their ids. ``end_id`` is appended to each
    text if given. With ``library`` the tokenizers library merges new words, many at a time, which takes
    less than half the time but holds a word whole; ids are the same. With ``packed``, a numpy type such as
    ``<u2``, ``ids`` is binary and holds numbers of that type, which Spark moves faster than arrays.
    Null and empty texts have no tokens. Rows are encoded one by one, so
    repeated rows and ties need no care, and an empty table gives no rows.
    """
    kept = [f for f in df.schema.fields if f.name != "text"]
    end = b"" if end_id is None else array("i", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition, library).encode_all
        for batch in batches:
            done = 0
            for ids, counts in encode((text.as_py() or "" for text in batch["text"]), end):
                offsets = np.cumsum([0, *counts], dtype=np.int32)
                if packed:
                    data = ids.astype(packed)
                    column = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)])
                else:
                    column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                rows = batch.slice(done, len(counts))
                yield pa.record_batch([*(rows[f.name] for f in kept), column], [*(f.name for f in kept), "ids"])
                done += len(counts)

    return df.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"ids {'binary' if packed else 'array<int>'}"]))


def decode_ids(df: DataFrame, definition: str, tokens: bool = True) -> DataFrame:
    """Replace the column ``ids`` by its text, ``decoded``; other columns stay.

    With ``tokens`` the text is the tokens' spelling with one space between them: a
    tokenizer file without a decoder defines it so. Otherwise bytes become
    characters again and a word's end a space. Either way ids turn into bytes by a table and
    bytes into characters by a decoder that keeps an unfinished character until its
    other bytes arrive. Null ids give an empty text; an unknown id is an error.
    """
    kept = [f for f in df.schema.fields if f.name != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table(definition, tokens)
        for batch in batches:
            texts = [decode(table, ids.values.to_numpy() if ids.is_valid else np.empty(0, int)) for ids in batch["ids"]]
            yield pa.record_batch([*(batch[f.name] for f in kept), pa.array(texts, pa.string())], [*(f.name for f in kept), "decoded"])

    return df.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "decoded string"]))


@lru_cache(maxsize=2)
def byte_table(definition: str, tokens: bool) -> dict[int, bytes]:
    """The bytes that each id stands for."""
    file = json.loads(definition)
    special = {t["id"]: t["content"].encode() for t in file["added_tokens"]}
    if tokens:
        return {i: t.encode() + b" " for t, i in file["model"]["vocab"].items()} | {i: t + b" " for i, t in special.items()}
    of = {letter: b for b, letter in enumerate(byte_letters())}
    plain = {i: bytes(of[c] for c in t.removesuffix(WORD_END)) + b" " * t.endswith(WORD_END) for t, i in file["model"]["vocab"].items()}
    return plain | special


def decode(table: dict[int, bytes], ids: np.ndarray) -> str:
    """Text of ``ids``, a block of them at a time."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    text = [machine.decode(b"".join(map(table.__getitem__, ids[i : i + IDS].tolist()))) for i in range(0, len(ids), IDS)]
    return "".join([*text, machine.decode(b"", final=True)]).removesuffix(" ")
