"""The vocabulary of a SentencePiece BPE model, prepared for work on whole batches.

Merging joins neighbouring pieces whenever their text together is a piece, best score
first, leftmost first among equals. So no token ever spans two characters that stand
together in no piece: texts fall apart there into *segments* that are encoded on their
own. Characters outside the vocabulary become one token for each UTF-8 byte.
"""

from __future__ import annotations

import heapq

import numpy as np

from tabloom.llm import textcodes as tc

SPACE = "▁"


class PieceVocabulary:
    """Pieces, scores and character classes of the model file at ``path``.

    The model must be of the BPE type with byte fallback, add a leading space and
    change nothing else about a text; other models raise ValueError."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = [i for i in range(size) if model.is_byte(i)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: model.get_score(i) for i in plain}
        if len(self.byte_ids) != 256 or model.encode(" A½ ﬁ  b", out_type=str) != self.encode_segments(" A½ ﬁ  b"):
            raise ValueError(f"{path} is not a BPE model with byte fallback and unchanged text")
        # Characters that can join with others get a class of their own from 2 on.
        # Class 1: a piece by itself only. Class 0: no piece at all.
        joining = sorted({c for p in self.ids if len(p) > 1 for c in p})
        self.class_of = np.zeros(0x110000, np.int16)
        self.class_of[[ord(p) for p in self.ids if len(p) == 1]] = 1
        self.class_of[[ord(c) for c in joining]] = np.arange(2, len(joining) + 2)
        self.class_of[32] = self.class_of[ord(SPACE)]
        self.meets = np.zeros((len(joining) + 2,) * 2, bool)
        for p in self.ids:
            if len(p) > 1:
                k = self.class_of[[ord(c) for c in p]]
                self.meets[k[:-1], k[1:]] = True

    def merge(self, text: str) -> list[str]:
        """The pieces of a text without white space escapes or fallback to bytes."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        agenda: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                both = parts[i] + parts[after[i]]
                if both in self.scores:
                    heapq.heappush(agenda, (-self.scores[both], i, both))

        for i in range(len(parts)):
            offer(i)
        while agenda:
            _, i, both = heapq.heappop(agenda)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != both:
                continue
            j = after[i]
            parts[i], parts[j], after[i] = both, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def encode_segments(self, text: str) -> list[str]:
        out = []
        for p in self.merge(SPACE + text.replace(" ", SPACE)) if text else []:
            out += [p] if p in self.ids else [f"<0x{b:02X}>" for b in p.encode()]
        return out

    def spaced(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Code points and offsets of the texts, each with its leading space."""
        return tc.code_points([" " + t if t else "" for t in texts])

    def segments(self, codes: np.ndarray, starts: np.ndarray, reversible: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The class of each character and where segments begin. The mark that stands for
        spaces in pieces counts as a space, as in the library, unless the result must be
        ``reversible``: then it is a character outside the vocabulary."""
        kind = self.class_of[codes]
        if reversible:
            kind = np.where(codes == ord(SPACE), np.int16(0), kind)
        fresh = np.ones(len(codes), bool)
        fresh[1:] = ~self.meets[kind[:-1], kind[1:]]
        fresh[starts[:-1][starts[:-1] < len(codes)]] = True
        return kind, np.flatnonzero(fresh)


def utf8_length(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
