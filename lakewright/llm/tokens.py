"""Token counts of a byte-pair encoding, by a transducer compiled from its merge table.

Reading a piece of text byte by byte, the encoding of what has been read always ends in one
token, found from the tokens that ended at earlier places. Only places from which a token
may still grow matter, so beginnings that agree on those share a state, and each transition
carries the number of tokens by which the encoding grows or shrinks. All pieces of a batch
pass through the transition table together, a byte at a time. At white space the transducer
is back in its first state, hence the counts of words add up and a text's count is a
difference of prefix sums.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from lakewright.llm.text import UNSPACED, Words, per_text

#: States, and pairs of tokens, that a task remembers before it starts afresh.
MOST_STATES, MOST_PAIRS = 100_000, 400_000
#: Marks a transition that has not been needed yet.
NEW = -1


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return [chr(b if b in plain else 256 + sum(x not in plain for x in range(b))) for b in range(256)]


class Transducer:
    """Counts the tokens of texts as a `tokenizers` JSON file of lower-case word BPE gives them."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        self.end = end or ""
        self.rank = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.vocab = model["vocab"].keys()
        self.symbols = _byte_symbols()
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.longer = {t[:i] for t in self.vocab for i in range(1, len(t.removesuffix(self.end)))}
        self.apart: dict[tuple[str, str], bool] = {}
        self._reset()

    def _reset(self) -> None:
        """Forget all states but the first.

        A state lists the places from which a token may still grow, the nearest first: what
        was read since, the token that ended there, and the tokens emitted since.
        """
        self.states = [(("", "", 0),)]
        self.number = {self.states[0]: 0}
        self._make_room(1024)

    def _make_room(self, size: int) -> None:
        """Tables by state and byte: the next state, the tokens emitted, and those if the piece ends there."""
        tables = [np.full((size, 256), NEW, np.int32), np.zeros((size, 256), np.int16), np.full((size, 256), np.iinfo(np.int16).min, np.int16)]
        if len(self.states) > 1:
            for table, old in zip(tables, (self.next, self.emitted, self.last), strict=True):
                table[: len(old)] = old
        self.next, self.emitted, self.last = tables

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens that follow each other are never merged across their border."""
        if (known := self.apart.get((left, right))) is None:
            parts = self._merged([*self._split(left), *self._split(right)])
            known = self.apart[left, right] = parts == ([left, right] if left else [right])
            if len(self.apart) > MOST_PAIRS:
                self.apart.clear()
        return known

    def _split(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end) and token != self.end:
            token = token[: -len(self.end)]
            return [*token[:-1], token[-1] + self.end]
        return [*token]

    def _merged(self, parts: list[str]) -> list[str]:
        """Apply the merge rules to a short sequence, the earliest rule first."""
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get((parts[i], parts[i + 1]), 1 << 60))
            if (pair := (parts[best], parts[best + 1])) not in self.rank:
                break
            merged, i = [], 0
            while i < len(parts):
                both = tuple(parts[i : i + 2]) == pair
                merged.append(parts[i] + parts[i + 1] if both else parts[i])
                i += 1 + both
            parts = merged
        return parts

    def _emit(self, state: int, symbol: str, end: str) -> tuple[str, int]:
        """The token in which the encoding ends after one more symbol, and how many tokens that adds."""
        for since, left, emitted in self.states[state]:
            token = since + symbol + end
            if token in self.vocab and self._stay_apart(left, token):
                return token, 1 - emitted
        raise ValueError(f"no token ends in {symbol!r}")

    def _add_move(self, state: int, byte: int) -> None:
        symbol = self.symbols[byte]
        token, more = self._emit(state, symbol, "")
        grown = [(since + symbol, left, emitted + more) for since, left, emitted in self.states[state] if since + symbol in self.longer]
        new = (("", token, 0), *grown)
        if (number := self.number.get(new)) is None:
            number = self.number[new] = len(self.states)
            self.states.append(new)
            if number == len(self.next):
                self._make_room(2 * number)
        self.next[state, byte], self.emitted[state, byte] = number, more

    def _add_last(self, state: int, byte: int) -> None:
        self.last[state, byte] = self._emit(state, self.symbols[byte], self.end)[1]

    def pieces_tokens(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each piece of text between the borders that no token crosses."""
        if len(self.states) > MOST_STATES:
            self._reset()
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-size, kind="stable")
        at = (np.cumsum(size) - size)[order]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        longer = len(size) - np.cumsum(np.bincount(size, minlength=1))
        state, count, active = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64), len(size)
        for i, more in enumerate(longer[1:].tolist()):
            # Pieces up to `more` go on after this byte, those up to `active` end with it.
            byte = data[at[:active] + i]
            for a, b, table, add, unknown in ((more, active, "last", self._add_last, np.iinfo(np.int16).min), (0, more, "next", self._add_move, NEW)):
                here, read = state[a:b], byte[a:b]
                missing = getattr(self, table)[here, read] == unknown
                if missing.any():
                    for key in np.unique(here[missing] << 8 | read[missing]).tolist():
                        add(key >> 8, key & 255)
            count[more:active] += self.last[state[more:active], byte[more:]]
            count[:more] += self.emitted[state[:more], byte[:more]]
            state[:more] = self.next[state[:more], byte[:more]]
            active = more
        out = np.empty(len(size), np.int64)
        out[order] = count
        return out

    def _plain(self, text: str) -> list[str]:
        """The pieces of text without special tokens."""
        lower = text.lower() if text.isascii() else "".join([c.lower() for c in unicodedata.normalize("NFC", text)])
        return self.pieces.findall(lower)

    def words_tokens(self, words: list[str]) -> np.ndarray:
        """Tokens of strings without white space at their borders; special tokens count as one."""
        special = np.zeros(len(words), np.int64)
        if self.special.search("\n".join(words)):
            special += [len(self.special.findall(w)) for w in words]
        found = [[p for part in self.special.split(w) for p in self._plain(part)] if n else self._plain(w) for w, n in zip(words, special.tolist(), strict=True)]
        each = self.pieces_tokens([p.encode() for pieces in found for p in pieces])
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        return special + np.diff(np.concatenate([[0], np.cumsum(each)])[ends], prepend=0)

    def count(self, texts) -> np.ndarray:
        """Tokens of each text of an Arrow column."""
        words = Words(texts, UNSPACED)
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        data = words.data.tobytes()
        each = self.words_tokens([data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)])
        return np.diff(np.concatenate([[0], np.cumsum(each[which])])[words.first])


def token_counts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `n_bytes` (UTF-8) and `n_tokens` of every row's whole text.

    tokenizer: path of a `tokenizers` JSON file on the driver, by default word_bpe_49k.json
    in the folder TOKENIZER_DIR. NULL and empty texts have no bytes and no tokens. No rows
    give no rows. Other columns are ignored.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    made: list[Transducer] = []

    def score(texts):
        if not made:
            made.append(Transducer(definition))
        return {"n_bytes": pc.binary_length(texts).fill_null(0).cast(pa.int64()), "n_tokens": made[0].count(texts)}

    return per_text(docs, score, "n_bytes bigint, n_tokens bigint", id_col, text_col)
