"""Token ids of whole text columns, by the tokenizers library.

Encoding a text piece by piece gives the same ids as encoding it at once, as long
as no token spans a cut: a space that follows another character than white space,
or, with tokenizers that always split there, the change from letters to signs. So each
distinct piece of a batch is encoded once and remembered for the next ones. Runs of
Latin letters go straight to the merges, without being normalised and split.
"""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED_PIECES = 400_000
#: Runs of white space that one token may cover: such texts are encoded at once.
WIDE_SPACE = r"[\s\p{Z}\x{85}\x0b\x1c-\x1f] ([\s\p{Z}\x{85}\x0b\x1c-\x1f]|$)"
LETTERS = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
_LETTER, _SIGN = (np.isin(np.arange(256), list(x.encode())) for x in (string.ascii_letters, string.punctuation))


def _cuts(data: np.ndarray, signs: bool) -> np.ndarray:
    """Which bytes of UTF-8 text begin a piece: spaces and, with ``signs``, signs and line
    ends after letters, and letters after a single line end."""
    begins = data == ord(" ")
    if signs and len(data) > 2:
        letter, sign, line = _LETTER[data], _SIGN[data], data == ord("\n")
        ends = letter.copy()
        # the letters from U+00C0 to U+00FF, but for two signs
        ends[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        begins[1:] |= ends[:-1] & (sign | line)[1:]
        begins[2:] |= (ends | sign)[:-2] & line[1:-1] & letter[2:]
    return begins


def _joined(pool: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The entries of ``pool`` at ``places`` one after another; entry i has ``lengths[i]`` ids."""
    begins, chosen = np.cumsum(lengths) - lengths, lengths[places]
    total = np.cumsum(chosen)
    return pool[np.repeat(begins[places] - (total - chosen), chosen) + np.arange(total[-1] if len(total) else 0)]


class TextEncoder:
    """``encode`` returns the ids of all texts in one array and their counts."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = json.loads(tokenizer_json)["added_tokens"]
        special = [t["content"] for t in added if t["special"]]
        self.border = special[0] if special else None
        self.added = [t["content"] for t in added]
        self.spelled = self._spelling()
        self._forget()

    def _split(self, text: str) -> list[str]:
        """``text`` as the merges get it."""
        k = self.tokenizer
        text = k.normalizer.normalize_str(text) if k.normalizer else text
        return [part for part, _ in k.pre_tokenizer.pre_tokenize_str(text)] if k.pre_tokenizer else [text]

    def _spelling(self) -> tuple[str, bool, dict[int, str]] | None:
        """How a run of Latin letters reaches the merges: what a space before it becomes, whether
        it is in lower case, and the spelling of other letters than A-Z. None if signs may belong to words."""
        letters = [chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7)]
        run = string.ascii_letters + "".join(letters)
        whole, spaced = self._split(run), self._split(" " + run)
        signs = [c for c in string.punctuation + "\n" if self._split("a" + c)[:1] != self._split("a")]
        if signs or len(whole) != 1 or len(spaced) != 1 or not spaced[0].endswith(whole[0]):
            return None
        lower = self._split("A") == self._split("a")
        table = {ord(c): self._split(c)[0] for c in letters}
        if (run.lower() if lower else run).translate(table) != whole[0]:
            return None
        return spaced[0][:-len(whole[0])], lower, table

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool = np.zeros(0, np.uint32)
        self.lengths = np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return (np.fromiter((i for x in ids for i in x), np.uint32), np.array([len(x) for x in ids], np.int64))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As _encode, but quicker for many short texts: a special token, which
        no word may hold, joins them."""
        joined = self.border and self.border.join([*words, ""])
        if not joined or joined.count(self.border) != len(words):
            return self._encode(words)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        borders = np.flatnonzero(ids == self.tokenizer.token_to_id(self.border))
        return np.delete(ids, borders), np.diff(borders, prepend=-1) - 1

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As _encode, for pieces of words."""
        space, lower, table = self.spelled
        ids: list[list[int]] = [[]] * len(pieces)
        others, merge = [], self.tokenizer.model.tokenize
        for i, piece in enumerate(pieces):
            if not LETTERS.fullmatch(piece):
                others.append(i)
                continue
            run = piece.lower() if lower else piece
            run = run if run.isascii() else run.translate(table)
            ids[i] = [t.id for t in merge(space + run[1:] if run[0] == " " else run)]
        found, lengths = self._encode_words([pieces[i] for i in others])
        ends = np.cumsum(lengths).tolist()
        found = found.tolist()
        for i, start, end in zip(others, [0, *ends], ends):
            ids[i] = found[start:end]
        return np.fromiter((i for x in ids for i in x), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of distinct pieces stand in the pool, adding those not yet there."""
        new = [p for p in pieces if p not in self.known]
        if new:
            ids, lengths = self._encode_pieces(new) if self.spelled else self._encode_words(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.pool, self.lengths = np.append(self.pool, ids), np.append(self.lengths, lengths)
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        wide = pc.match_substring_regex(texts, WIDE_SPACE).to_numpy(zero_copy_only=False)
        if wide.any():
            parts = [None] * len(texts)
            for chosen, ids_of in ((wide, lambda t: self._encode(t.to_pylist())), (~wide, self._by_pieces)):
                rows = np.flatnonzero(chosen)
                ids, counts = ids_of(texts.take(pa.array(rows))) if len(rows) else (np.zeros(0, np.uint32), [])
                for row, part in zip(rows, np.split(ids, np.cumsum(counts)[:-1].astype(int)) if len(rows) else []):
                    parts[row] = part
            return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return self._by_pieces(texts)

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        texts = texts.cast(pa.string())
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        signs = self.spelled is not None and not any(pc.any(pc.match_substring(texts, t)).as_py() for t in self.added)
        begins = np.append(_cuts(data, signs), True)
        begins[bounds] = True
        begins = np.flatnonzero(begins)
        pieces = pa.StringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(data))
        distinct = pieces.dictionary_encode()
        places = self._places(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())[distinct.indices.to_numpy()]
        total = np.concatenate([[0], np.cumsum(self.lengths[places])])
        return _joined(self.pool, self.lengths, places), np.diff(total[np.searchsorted(begins, bounds)])


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks of a worker process."""
    return TextEncoder(tokenizer_json)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and where each text begins (one more at the end)."""
    return (np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32),
            np.concatenate([[0], np.cumsum(counts + 1)]))
