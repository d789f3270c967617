"""SentencePiece BPE encoding with merge-dropout, and decoding.

Encoding joins neighbouring pieces from an agenda, best score first. With dropout, a
candidate taken from the agenda is skipped with a given probability, so that a model sees
words cut in varied ways. The choice hangs on keyed hashes of the seed, the document, the
place in the text and the merged piece: the same seed always gives the same tokens, on any
partitioning and after any retry, and another seed gives another cut. Every cut decodes to
the text it came from.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tabloom.llm import textcodes as tc
from tabloom.llm.piece_vocabulary import SPACE, PieceVocabulary

_NONE = np.iinfo(np.int64).max


class PieceEncoder:
    def __init__(self, path: str):
        v = self.words = PieceVocabulary(path)
        order = {s: i for i, s in enumerate(sorted({*v.scores.values()}, reverse=True))}
        pairs = [(v.ids[p[:k]] * len(v.pieces) + v.ids[p[k:]], order[v.scores[p]], i) for p, i in v.ids.items() for k in range(1, len(p)) if p[:k] in v.ids and p[k:] in v.ids]
        # An open hash table from a pair of pieces to its rank and merged piece.
        self.bits = 20
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.rank = np.zeros(1 << self.bits, np.int64)
        self.merged = np.zeros(1 << self.bits, np.int32)
        for key, rank, piece in pairs:
            at = int(self._slot(np.array([key]))[0])
            while self.keys[at] >= 0:
                at = (at + 1) % len(self.keys)
            self.keys[at], self.rank[at], self.merged[at] = key, rank, piece
        self.single = np.full(0x110000, -1, np.int32)
        for p, i in v.ids.items():
            if len(p) == 1:
                self.single[ord(p)] = i
        self.single[32], self.single[ord(SPACE)] = self.single[ord(SPACE)], -1
        self.bytes = np.array(v.byte_ids, np.int32)
        self.text = [p.replace(SPACE, " ").encode() for p in v.pieces]
        for value, i in enumerate(v.byte_ids):
            self.text[i] = bytes([value])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _offers(self, left, right, place, skipped: np.ndarray) -> np.ndarray:
        """The rank of each pair of pieces, and where its entry is; pairs that are no piece
        or are ``skipped`` (sorted numbers of a place and a merged piece) rank last."""
        pair = left.astype(np.int64) * len(self.words.pieces) + right
        at = self._slot(pair)
        found = self.keys[at]
        off = np.flatnonzero((found != pair) & (found >= 0))
        while len(off):
            at[off] = (at[off] + 1) % len(self.keys)
            found[off] = self.keys[at[off]]
            off = off[(found[off] != pair[off]) & (found[off] >= 0)]
        known = found == pair
        if len(skipped):
            merge = place * len(self.words.pieces) + self.merged[at]
            known &= skipped[np.minimum(np.searchsorted(skipped, merge), len(skipped) - 1)] != merge
        return np.where(known, (self.rank[at] << self.bits) + at, _NONE)

    def encode(self, texts, ids: np.ndarray, dropout: float = 0.0, seed: int = 0) -> list[np.ndarray]:
        """The piece ids of each text; ``ids`` are 64-bit numbers that tell documents apart.

        Whether a merge is skipped hangs on the seed, the document, the place in the text
        and the merged piece. All occurrences of a segment are first merged as one, without
        skips. Those that skip a merge made there are merged again without it, together with
        the ones that skip the very same merges, until no merge made is one to skip."""
        codes, starts = self.words.spaced(texts)
        kind, begin = self.words.segments(codes, starts, reversible=True)
        length = np.diff(np.append(begin, len(codes)))
        of = np.searchsorted(starts, begin, side="right") - 1
        document = tc.mix(ids.astype(np.uint64) ^ tc.mix(np.array([seed]).astype(np.uint64)))
        spot = document[of] + (begin - starts[of]).astype(np.uint64) * tc._M1
        alike = tc.span_hashes(codes, begin, begin + length)
        drop = np.uint64(int(dropout * 2**32))
        todo = np.arange(len(begin))
        # The merges skipped so far: occurrence, place in the segment and merged piece.
        skips = np.zeros((3, 0), np.int64)
        made, n_made = [], 0
        where, size = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        while len(todo):
            _, one, each = np.unique(alike[todo], return_index=True, return_inverse=True)
            one = todo[one]
            n = length[one]
            first = np.cumsum(n) - n
            place = np.arange(int(n.sum())) - np.repeat(first, n)
            chars = np.repeat(begin[one], n) + place
            row = np.full(len(begin), -1)
            row[one] = first
            on, at, piece = skips[:, row[skips[0]] >= 0]
            skipped = np.sort((row[on] + at) * len(self.words.pieces) + piece)
            tokens, offset, at, piece = self._merge_all(codes[chars], kind[chars], first, n, skipped)
            where[todo], size[todo] = n_made + offset[first][each], (offset[first + n] - offset[first])[each]
            made.append(tokens)
            n_made += len(tokens)
            if not drop:
                break
            # Each occurrence draws for the merges made in its segment.
            low = np.searchsorted(at, first)
            count = (np.searchsorted(at, first + n) - low)[each]
            merge = np.arange(int(count.sum())) + np.repeat(low[each] - np.cumsum(count) + count, count)
            on, at, piece = np.repeat(todo, count), place[at[merge]], piece[merge]
            step = at.astype(np.uint64) * tc._M1 + piece.astype(np.uint64)
            skip = np.flatnonzero((tc.mix(spot[on] + step) >> np.uint64(32)) < drop)
            on = on[skip]
            np.add.at(alike, on, tc.mix(step[skip]))
            skips = np.concatenate([skips, np.array([on, at[skip], piece[skip]])], axis=1)
            todo = np.unique(on)
        ends = np.append(0, np.cumsum(size))
        out = np.concatenate([*made, np.zeros(0, np.int32)])[np.repeat(where - ends[:-1], size) + np.arange(ends[-1])]
        return np.split(out, ends[np.searchsorted(begin, starts[1:-1])])

    def _merge_all(self, codes, kind, first, length, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Work off the agendas of many segments side by side, one merge of each at a time.
        Returns the tokens in a row, for each character the tokens before it, and the places
        and merged pieces of all merges made, by place."""
        piece = np.where(kind > 0, self.single[codes], -1).astype(np.int32)
        width = np.repeat(length == 1, length).astype(np.int64)  # tokens that begin at a place
        at = np.flatnonzero(width == 0)
        ends = np.zeros(len(codes) + 1, bool)
        ends[first] = ends[-1] = True
        sym, last = piece[at], ends[at + 1]
        rank = np.full(len(at), _NONE)

        def offer(i: np.ndarray) -> None:
            i = i[~last[i]]
            rank[i] = self._offers(sym[i], sym[i + 1], at[i], skipped)

        offer(np.arange(len(at)))
        merges = [(at[:0], sym[:0])]
        while len(at):
            start = np.flatnonzero(np.append(True, last[:-1]))
            count = np.diff(np.append(start, len(at)))
            best = np.minimum.reduceat(rank, start)
            done = np.repeat(best == _NONE, count)
            width[at[done]] = 1
            piece[at[done]] = sym[done]
            # The leftmost of a segment's best offers wins.
            hit = np.flatnonzero((rank >> self.bits == np.repeat(best >> self.bits, count)) & ~done)
            owner = np.searchsorted(start, hit, side="right")
            hit = hit[np.append(True, owner[1:] != owner[:-1])[: len(hit)]]
            sym[hit] = self.merged[rank[hit] & ((1 << self.bits) - 1)]
            merges.append((at[hit], sym[hit]))
            last[hit] = last[hit + 1]
            keep = ~done
            keep[hit + 1] = False
            hit = (np.cumsum(keep) - 1)[hit]
            at, sym, last, rank = at[keep], sym[keep], last[keep], rank[keep]
            rank[hit] = _NONE
            offer(np.concatenate([hit, hit[hit > 0] - 1]))
        # Characters outside the vocabulary become their bytes.
        odd = np.flatnonzero((piece < 0) & (width > 0))
        raw = [chr(c).encode("utf-8", "surrogatepass") for c in codes[odd]]
        width[odd] = [len(b) for b in raw]
        offset = np.append(0, np.cumsum(width))
        tokens = np.repeat(piece, width)
        tokens[tokens < 0] = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        places, pieces = map(np.concatenate, zip(*merges))
        by = np.argsort(places, kind="stable")
        return tokens, offset, places[by], pieces[by].astype(np.int64)

    def decode(self, ids) -> str:
        """The text that the ids were made from."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _path(model_path: str | None) -> str:
    return model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, dropout: float = 0.1, seed: int = 0, model_path: str | None = None) -> DataFrame:
    """Encode every text, each merge skipped with probability ``dropout``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row for
    each row: doc_id, ids (array of piece ids, without special tokens) and restored
    (whether the ids decode to the very text). NULL and empty texts have no ids. Rows that
    repeat both doc_id and text get equal ids. With ``dropout`` 0 the ids are the
    library's, but for texts that hold the space mark U+2581 themselves: it goes into
    bytes, since it would come back as a space. ``model_path`` names a BPE model file that
    every executor can read; the default is the 32k model in $TOKENIZER_DIR."""
    path = _path(model_path)

    def encode(batches):
        encoder = _encoder(path)
        for pdf in batches:
            texts = pdf.pop("text").tolist()
            keys = pdf["doc_id"].fillna(-1).to_numpy().astype(np.int64)
            # A slice is handed on before the next one is encoded, so no task holds more than one.
            for a, b in tc.slices(texts, 100_000):
                ids = encoder.encode(texts[a:b], keys[a:b], dropout, seed)
                restored = [encoder.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts[a:b])]
                yield pdf.iloc[a:b].assign(ids=ids, restored=restored)

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Turn the ``ids`` of each row back into ``text``; other columns are kept. NULL ids
    give a NULL text, no ids the empty one."""
    path = _path(model_path)
    others = [c for c in encoded.columns if c not in ("ids", "text")]
    schema = encoded.select(*[f"`{c}`" for c in others]).schema.add("text", "string")

    def decode(batches):
        encoder = _encoder(path)
        for pdf in batches:
            ids = pdf.pop("ids")
            yield pdf.assign(text=[None if i is None else encoder.decode(i) for i in ids])

    return encoded.select(*[f"`{c}`" for c in others], "ids").mapInPandas(decode, schema)
