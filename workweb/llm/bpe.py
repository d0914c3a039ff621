"""Byte-pair encoding of texts with a public vocabulary, and decoding.

New words of a batch are encoded together.  An index maps each pair of
neighbouring symbols to all its places in all those words.  The pair of the
lowest rank is merged at all its places at once, the pairs that this makes
are added to the index, and so on until no ranked pair is left.  Results are
kept for later texts, up to a bounded number.

Works with tokenizer files of the ``tokenizers`` library whose model is BPE,
whose pre-tokenizer never joins text across white space, and whose decoder is
none.  The library's own normaliser and word splitter are used; the encoding
is made here.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from workweb.llm.batches import map_texts

#: Runs between white space whose tokens are kept for later texts.
KEPT_RUNS = 200_000

# Text without these characters is normalised and split alike by Python and by the library.
_UNUSUAL = re.compile("[\x00\x1c-\x1f\x85\xad\u0100-\U0010ffff]")

# Runs of other characters, or with an apostrophe, are split by the library.
_UNCOMMON = re.compile("[^!-&(-~\u00a1-\u00ac\u00ae-\u00ff]")
_SIGN, _LETTER, _DIGIT, _SPACE = range(4)
_KINDS = np.array([
    _SPACE if c == " " else _LETTER if c.isalpha() else _DIGIT if unicodedata.category(c)[0] == "N" else _SIGN
    for c in map(chr, range(256))
])


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class Merges:
    """The ranked merges of a vocabulary, by token ids."""

    def __init__(self, merges: Sequence[tuple[str, str]], ids: dict[str, int]) -> None:
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.left, self.right, self.merged = pairs.T
        keys = (self.left << 32) | self.right
        self._order = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[self._order], np.iinfo(np.int64).max)
        self._order = np.append(self._order, -1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where the vocabulary has no such merge."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._order[at], -1)


def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of places that overlap in a row, every second one from the first on."""
    chained = np.concatenate([[False], after[places[:-1]] == places[1:]])
    number = np.arange(len(places))
    first = np.maximum.accumulate(np.where(chained, 0, number))
    return places[(number - first) % 2 == 0]


def merge_all(symbols: np.ndarray, merges: Merges) -> np.ndarray:
    """Apply all merges to ``symbols``, words kept apart and ended by -1; merged-away places become -2."""
    symbols = symbols.astype(np.int32)
    after = np.minimum(np.arange(1, len(symbols) + 1, dtype=np.int32), len(symbols) - 1)
    before = np.arange(-1, len(symbols) - 1, dtype=np.int32)  # the first place wraps round to the last -1
    index: dict[int, list[np.ndarray]] = defaultdict(list)
    active: list[int] = []

    def note(left: np.ndarray) -> None:
        """Enter the pairs that begin at the places ``left`` into the index, by rank."""
        ranks = merges.ranks(symbols[left], symbols[after[left]])
        left, ranks = left[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        left, ranks = left[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for part in np.split(np.arange(len(left)), cuts) if len(left) else ():
            rank = int(ranks[part[0]])
            if rank not in index:
                heapq.heappush(active, rank)
            index[rank].append(left[part])

    inner = np.flatnonzero(symbols[:-1] >= 0)
    note(inner[symbols[inner + 1] >= 0])
    while active:
        rank = heapq.heappop(active)
        parts = index.pop(rank)
        left = np.concatenate(parts) if len(parts) > 1 else parts[0]
        a, b = merges.left[rank], merges.right[rank]
        # Earlier merges may have used a place since it was noted.
        left = left[symbols[left] == a]
        left = left[symbols[after[left]] == b]
        if a == b and len(left) > 1:
            left = _apart(np.unique(left), after)
        right = after[left]
        symbols[left], symbols[right] = merges.merged[rank], -2
        after[left] = after[right]
        before[after[left]] = left
        # A place may be noted twice; merging it twice at once changes nothing.
        changed = np.concatenate([before[left], left])
        changed = changed[(symbols[changed] >= 0) & (symbols[after[changed]] >= 0)]
        if len(changed):
            note(changed)
    return symbols


class Codec:
    """Encodes and decodes with one tokenizer file, given as its JSON text."""

    def __init__(self, definition: str) -> None:
        described = json.loads(definition)
        model = described["model"]
        if model["type"] != "BPE" or described["decoder"] is not None:
            raise ValueError("only BPE vocabularies without a decoder are supported")
        library = Tokenizer.from_str(definition)
        self._normaliser, self._splitter = library.normalizer, library.pre_tokenizer
        ids = model["vocab"]
        self._merges = Merges([tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]], ids)
        letters = _byte_letters()
        self._bytes_of = {letter: byte for byte, letter in enumerate(letters)}
        suffix = model["end_of_word_suffix"] or ""
        self._inner = np.array([ids[letter] for letter in letters])
        self._last = np.array([ids[letter + suffix] for letter in letters])
        self._special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        every = {**ids, **self._special}
        self._tokens = np.full(max(every.values()) + 1, "", object)
        for token, i in every.items():
            self._tokens[i] = token
        self._runs: dict[str, bytes] = {}

    def _plain_runs(self, text: str) -> list[str]:
        """The runs between white space of ``text`` as normalised."""
        if _UNUSUAL.search(text):
            return self._normaliser.normalize_str(text).split(" ")
        return text.lower().split()

    def _words(self, run: str) -> list[bytes]:
        """The words of one run as UTF-8, split by the library."""
        return [bytes([self._bytes_of[c] for c in word]) for word, _ in self._splitter.pre_tokenize_str(run)]

    def _common_symbols(self, runs: list[str]) -> np.ndarray:
        """Symbols of runs of common characters: letters stay together, digits alone, signs together."""
        letters = np.frombuffer((" ".join(runs) + " ").encode("latin-1"), np.uint8)
        kinds = _KINDS[letters]
        last = np.append((kinds[1:] != kinds[:-1]) | (kinds[:-1] == _DIGIT), True)
        wide = letters >= 128
        size = 1 + wide.astype(np.int64)
        data, ends = np.repeat(letters, size), np.zeros(size.sum(), bool)
        at = np.cumsum(size) - 1
        ends[at] = last
        data[at[wide] - 1] = 0xC0 | (letters[wide] >> 6)
        data[at[wide]] = 0x80 | (letters[wide] & 0x3F)
        return self._spaced(data, ends)

    def _spaced(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """First symbols of UTF-8 bytes with -1 after each word and -3 after each run, which a space ends."""
        symbols = np.where(ends, self._last[data], self._inner[data])
        space = data == 32
        symbols[space] = -3
        return np.insert(symbols, np.flatnonzero(ends & ~space) + 1, -1)

    def _learn(self, runs: list[str]) -> None:
        """Encode ``runs`` and keep their ids."""
        common = [run for run in runs if not _UNCOMMON.search(run)]
        if len(common) < len(runs):
            others = [run for run in runs if _UNCOMMON.search(run)]
            split = [self._words(run) for run in others]
            data = np.frombuffer(b"".join([b"".join(words) + b" " for words in split]), np.uint8)
            ends = np.zeros(len(data), bool)
            lengths = np.array([n for words in split for n in (*map(len, words), 1)], np.int64)
            ends[np.cumsum(lengths) - 1] = True
            self._keep(others, self._spaced(data, ends))
        if common:
            self._keep(common, self._common_symbols(common))

    def _keep(self, runs: list[str], symbols: np.ndarray) -> None:
        run_ends = np.flatnonzero(symbols == -3)
        symbols = merge_all(symbols, self._merges)
        kept = symbols >= 0
        ends = (np.cumsum(kept)[run_ends] * 4).tolist()
        ids = symbols[kept].tobytes()
        self._runs.update(zip(runs, [ids[a:b] for a, b in zip([0, *ends], ends)]))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of each text, special tokens written in a text included."""
        split = []
        for text in texts:
            parts = self._cut.split(text) if self._cut and "<" in text else [text]
            split.append([part if part in self._special else self._plain_runs(part) for part in parts])
        runs = set().union(*[part for parts in split for part in parts if isinstance(part, list)])
        if len(self._runs) > KEPT_RUNS:
            self._runs.clear()
        if fresh := [run for run in runs if run not in self._runs]:
            self._learn(fresh)
        known = self._runs
        return [
            np.frombuffer(b"".join([
                np.int32(self._special[part]).tobytes() if isinstance(part, str) else b"".join(map(known.__getitem__, part))
                for part in parts
            ]), np.int32)
            for parts in split
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, special ones included, joined by spaces."""
        return " ".join(self._tokens[ids])


_codecs: dict[str, Codec] = {}


def _codec(file_name: str) -> Codec:
    """This worker's codec for a file that Spark has sent to every executor."""
    if file_name not in _codecs:
        with open(SparkFiles.get(file_name), encoding="utf-8") as file:
            _codecs[file_name] = Codec(file.read())
    return _codecs[file_name]


#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 4_000_000


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, ids (array of int) and decoded (their tokens as text) of each document."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    file_name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]

    def encode(texts: Sequence[str]) -> dict:
        codec = _codec(file_name)
        ids: list[np.ndarray] = []
        group: list[str] = []
        held = 0
        for text in texts:
            group.append(text)
            held += len(text)
            if held > GROUP_CHARS:
                ids += codec.encode(group)
                group, held = [], 0
        ids += codec.encode(group)
        ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        flat = np.concatenate([*ids, np.empty(0, np.int32)])
        return {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), "decoded": [codec.decode(i) for i in ids]}

    return map_texts(docs, encode, {"ids": "array<int>", "decoded": "string"})


def encoding_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens, and digests of the ids and of the decoded text."""
    return encode_documents(docs, tokenizer_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
