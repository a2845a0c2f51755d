"""Byte-pair encoding that guesses a word's tokens and checks the guess.

Merging a word pair by pair is slow. Instead, the longest known tokens are taken from left to
right. Such a guess is the true encoding exactly if every two neighbouring tokens would also stand
beside each other when encoded alone, which is checked for the neighbours of many words at once.
Only words that fail are merged step by step.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WORD_END = "</w>"
CACHED_WORDS = 300_000

_NEVER = np.iinfo(np.int64).max
# Code points that are letters or numbers only after Unicode 16, whose classes the vocabularies' own library uses.
_NEWER = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 "
    "16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 "
    "1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 "
    "1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
NEWER_CLASS = "".join("-".join(chr(int(end, 16)) for end in part.split("-")) for part in _NEWER.split())
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
_PIECES = regex.compile(rf"{_ENDINGS}|\p{{L}}+|\p{{N}}|[^\p{{White_Space}}\p{{L}}\p{{N}}]+")
_PIECES_OF_NEWER = regex.compile(
    rf"(?V1){_ENDINGS}|[\p{{L}}--[{NEWER_CLASS}]]+|[\p{{N}}--[{NEWER_CLASS}]]|[[^\p{{White_Space}}\p{{L}}\p{{N}}][{NEWER_CLASS}]]+"
)
_HAS_NEWER = regex.compile(f"[{NEWER_CLASS}]")


def byte_signs() -> dict[int, str]:
    """The visible sign that stands for each byte in byte-level vocabularies: printable Latin-1
    signs for themselves, the other bytes in order for the signs from code point 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@dataclass
class WordBpe:
    """Encoder for vocabularies whose tokens mark the end of a word.

    `tokens` has each id's text; `merges` the joined pairs of ids by rank with the resulting id;
    `special` the ids of texts that are taken as one token wherever they stand.
    """

    tokens: list[str]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]
    _known: dict[str, bytes] = field(default_factory=dict, repr=False)

    @staticmethod
    def from_json(data: str) -> WordBpe:
        """Read a tokenizer file with NFC, lower-casing and byte-level words."""
        parsed = json.loads(data)
        model = parsed["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError("expected a BPE vocabulary with word ends")
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ids = model["vocab"]
        tokens = [""] * (1 + max([*ids.values(), *special.values()]))
        for text, i in [*ids.items(), *special.items()]:
            tokens[i] = text
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        return WordBpe(tokens, merges, special)

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "merges": self.merges, "special": self.special, "_known": {}, "tables": self.tables}

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {text: i for i, text in enumerate(self.tokens)}

    @cached_property
    def _signs(self) -> dict[int, str]:
        return byte_signs()

    @cached_property
    def _special_pattern(self):
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def merged(self, symbols: list[int], least: int = 1) -> list[int]:
        """Join the pair of lowest rank, leftmost first, until no pair can be joined or only
        `least` symbols are left."""
        merges, never = self.merges, (_NEVER, -1)
        symbols = list(symbols)
        found = [merges.get(pair, never) for pair in zip(symbols, symbols[1:])]
        while len(symbols) > least and found:
            best = min(found)
            if best is never:
                break
            at = found.index(best)
            symbols[at : at + 2] = [best[1]]
            del found[at]
            if at:
                found[at - 1] = merges.get((symbols[at - 1], best[1]), never)
            if at < len(found):
                found[at] = merges.get((best[1], symbols[at + 1]), never)
        return symbols

    def symbols(self, text: str) -> list[int]:
        """Ids of the single signs of a token or a word in its written form."""
        if text.endswith(WORD_END):
            text = text[: -len(WORD_END)]
            return [self._ids[c] for c in text[:-1]] + [self._ids[text[-1] + WORD_END]]
        return [self._ids[c] for c in text]

    @cached_property
    def tables(self) -> dict:
        """What the guess and the check look up: the tokens that merging can yield, each with the
        rank and parts of its last merge, and the sorted merges."""
        n = len(self.tokens)
        rank, left, right = np.full(n, -1), np.arange(n), np.arange(n)
        inner, last = {}, {}
        special = set(self.special.values())
        for i, text in enumerate(self.tokens):
            if not text or i in special or text == WORD_END:
                continue
            symbols = self.merged(self.symbols(text), least=2)
            if len(symbols) == 2 and self.merges.get(tuple(symbols), (0, -1))[1] == i:
                rank[i] = self.merges[tuple(symbols)][0]
                left[i], right[i] = symbols
            elif len(symbols) > 1:
                continue
            if text.endswith(WORD_END):
                last[text[: -len(WORD_END)]] = i
            else:
                inner[text] = i
        keys = np.array([a * n + b for a, b in self.merges], np.int64)
        ranks = np.array([r for r, _ in self.merges.values()], np.int64)
        order = np.argsort(keys)
        longest = max(map(len, inner), default=1)
        return {"rank": rank, "left": left, "right": right, "inner": inner, "last": last, "longest": longest, "keys": keys[order], "ranks": ranks[order]}

    def guess(self, word: str) -> list[int]:
        """The longest token at each place, from left to right."""
        inner, last, longest = (self.tables[k] for k in ("inner", "last", "longest"))
        out, at, n = [], 0, len(word)
        while True:
            if n - at <= 2 * longest and (end := last.get(word[at:])) is not None:
                return [*out, end]
            for to in range(min(n - 1, at + longest), at, -1):
                if (token := inner.get(word[at:to])) is not None:
                    out.append(token)
                    at = to
                    break

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbours stays as it is when encoded alone.

        The merges that made both tokens are undone from the last to the first. If at some point
        the two symbols at the border could be joined before the merge that was undone last, the
        true encoding joins them.
        """
        t, n = self.tables, len(self.tokens)
        left, right = left.copy(), right.copy()
        good, limit = np.ones(len(left), bool), np.full(len(left), _NEVER)
        open_ = np.arange(len(left))
        while len(open_):
            a, b = left[open_], right[open_]
            key = a * n + b
            at = np.minimum(np.searchsorted(t["keys"], key), len(t["keys"]) - 1)
            joins = (t["keys"][at] == key) & (t["ranks"][at] < limit[open_])
            good[open_[joins]] = False
            made_a, made_b = t["rank"][a], t["rank"][b]
            undo_b = made_b >= made_a
            # Of two equal pairs the left one is joined first.
            limit[open_] = np.where(undo_b, made_b + 1, made_a)
            left[open_] = np.where(undo_b, a, t["right"][a])
            right[open_] = np.where(undo_b, t["left"][b], b)
            open_ = open_[~joins & (np.maximum(made_a, made_b) >= 0)]
        return good

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, given in lower case."""
        signs = self._signs
        written = ["".join([signs[b] for b in word.encode()]) for word in words]
        guesses = [self.guess(word) for word in written]
        sizes = np.array([len(g) for g in guesses])
        flat = np.array([i for g in guesses for i in g], np.int64)
        word_of = np.repeat(np.arange(len(words)), sizes)
        inside = word_of[1:] == word_of[:-1]
        failed = ~self.compatible(flat[:-1][inside], flat[1:][inside])
        for at in np.unique(word_of[1:][inside][failed]):
            guesses[at] = self.merged(self.symbols(written[at] + WORD_END))
        return guesses

    def _learn(self, words: set[str]) -> None:
        """Keep the ids of the words, as 32-bit integers, at hand."""
        new = [w for w in words if w not in self._known]
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known.clear()
            new = list(words)
        for word, ids in zip(new, self.encode_words(new) if new else ()):
            self._known[word] = array("i", ids).tobytes()

    def pieces(self, text: str) -> list[str]:
        """Words and special tokens of a text, which are encoded one by one."""
        out = []
        for part in self._special_pattern.split(text) if self.special and "<" in text else (text,):
            if part in self.special:
                out.append(part)
            elif part:
                # A capital sigma becomes the same small letter wherever it stands in a word.
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                plain = is_latin(lower) or not _HAS_NEWER.search(lower)
                out += (_PIECES if plain else _PIECES_OF_NEWER).findall(lower)
        return out

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. New words of all texts are encoded together."""
        pieces = [self.pieces(text) for text in texts]
        self._learn(set().union(*pieces) - self.special.keys())
        known = self._known
        known.update((text, array("i", [i]).tobytes()) for text, i in self.special.items())
        return [np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in pieces]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_batch([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """Written tokens, parted by one space; this vocabulary defines no other decoder."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids.tolist()])


def with_tokens(docs: DataFrame, tokenizer: WordBpe, text: str = "text") -> DataFrame:
    """Add `token_ids`, and `decoded` with the text that those ids give, to each row.

    NULL and empty texts have no tokens and decode to an empty text. Columns of these names are
    replaced. Rows are handled one by one, so repeated rows give repeated results.
    """
    kept = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    rows = docs.select(*kept)
    schema = T.StructType([*rows.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                ids = bpe.encode_batch([t or "" for t in part[text].to_pylist()])
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                decoded = pa.array([bpe.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, column, decoded], schema.names)

    return rows.mapInArrow(encode, schema)
