"""SentencePiece encoding and decoding of whole texts.

A byte-pair model defines the tokens of a text by merging neighbours, best
score first.  Encoding here finds the same tokens without running the merges
over the text:

1. An Aho-Corasick automaton over the vocabulary gives the longest piece that
   starts at each position.
2. Tokens are laid down from left to right.  A token may follow another only
   if the two are *compatible*: merging their joined text from scratch gives
   the same two tokens.  If not, the next shorter piece is tried.
3. If no piece fits, the last token is taken back, and the position is set in
   a bitfield of failed positions, so that no position fails twice.

The work is linear in the text.  No piece holds a space mark after another
character, so a text falls apart at its space marks into segments with
independent tokens; each worker keeps the tokens of the segments it has met.
"""

from __future__ import annotations

import re
from functools import lru_cache
from struct import pack

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from popsynth.llm.text import map_texts

SPACE_MARK = "▁"

#: Segments, and pairs of tokens, that a worker remembers before it starts anew.
REMEMBERED = 400_000


class PieceEncoder:
    """Encodes text with the byte-pair model in ``model_file``."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lib = self.library
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        learned = [i for i in range(lib.get_piece_size())
                   if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i)
                           or lib.is_unused(i))]
        self.text = {i: lib.id_to_piece(i) for i in learned}
        self.score = {self.text[i]: lib.get_score(i) for i in learned}
        self.id = {piece: i for i, piece in self.text.items()}
        self.byte = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # A piece that its own merges do not rebuild can never be a token.
        self.id = {p: i for p, i in self.id.items() if self.merged(p) == [p]}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.shorter = {i: self._longest_start(p[:-1]) for p, i in self.id.items()}
        # Characters outside the vocabulary never merge; their bytes are the tokens.
        known = "".join(re.escape(c) for c in sorted({c for p in self.score for c in p}))
        self.unknown = re.compile(f"([^{known}])")
        self.segments = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}\n]*|[^{SPACE_MARK}\n]+|\n"
                                   if "\n" not in known else f"{SPACE_MARK}*[^{SPACE_MARK}]*")
        self.packed: dict[str, bytes] = {}
        self.compatible: dict[tuple[int, int], bool] = {}

    def _longest_start(self, text: str) -> int:
        """The longest piece that ``text`` starts with, or -1."""
        while text and text not in self.id:
            text = text[:-1]
        return self.id[text] if text else -1

    def merged(self, text: str) -> list[str]:
        """Merge neighbours of a short text, best score first, leftmost on ties."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``."""
        known = self.compatible.get((left, right))
        if known is None:
            a, b = self.text[left], self.text[right]
            if len(self.compatible) >= REMEMBERED:
                self.compatible.clear()
            known = self.compatible[left, right] = self.merged(a + b) == [a, b]
        return known

    def tokens(self, text: str) -> list[int]:
        """The tokens of a text of known characters, by backtracking."""
        n, text_of, shorter, fits = len(text), self.text, self.shorter, self.fits
        longest = [-1] * n
        for end, (i, length) in self.automaton.iter(text):
            longest[end - length + 1] = i  # longer pieces end later
        failed = bytearray((n >> 3) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < n:
            while token >= 0:
                end = at + len(text_of[token])
                if not failed[end >> 3] >> (end & 7) & 1 and (not out or fits(out[-1], token)):
                    break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at = end
                token = longest[at] if at < n else -1
            elif out:
                failed[at >> 3] |= 1 << (at & 7)
                last = out.pop()
                at -= len(text_of[last])
                token = shorter[last]
            else:
                raise ValueError(f"the vocabulary cannot spell {text[:40]!r}")
        return out

    def _segment(self, segment: str) -> bytes:
        ids: list[int] = []
        for k, part in enumerate(self.unknown.split(segment)):
            if k % 2:
                ids += [self.byte[b] for b in part.encode()]
            elif part:
                ids += self.tokens(part)
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` with begin and end, as little-endian 32-bit integers."""
        packed, out = self.packed, [pack("<I", self.begin)]
        for segment in self.segments.findall(self.library.normalize(text)):
            ids = packed.get(segment)
            if ids is None:
                if len(packed) >= REMEMBERED:
                    packed.clear()
                ids = self._segment(segment)
                if len(segment) < 64:
                    packed[segment] = ids
            out.append(ids)
        out.append(pack("<I", self.end))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text that packed ``ids`` stand for."""
        return self.library.decode(memoryview(ids).cast("I").tolist())


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """The encoder of a model, built once per worker."""
    return PieceEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode each whole text, and decode its ids again.

    Returns one row per input row: the id column, ``token_ids`` (binary: the
    ids with begin and end, as little-endian unsigned 32-bit integers) and
    ``decoded`` (string).  A null text counts as empty: it has the begin and
    end ids only and decodes to an empty text.  Null and repeated ids stay as
    they are; an empty table gives an empty result; other columns are ignored.
    Every executor must be able to read ``model_file``.
    """
    def run(texts: list[str]) -> list[pa.Array]:
        model = encoder(model_file)
        ids = [model.encode(t) for t in texts]
        return [pa.array(ids, pa.binary()), pa.array(map(model.decode, ids), pa.string())]

    return (map_texts(docs, text_column, run, "token_ids binary, decoded string", [id_column])
            .select("row.*", "token_ids", "decoded"))
