"""Counting tokens by running texts through a compiled finite-state transducer.

A BPE tokenizer reads a segment of text from left to right as a deterministic
transducer: each transition consumes a character and says by how much the number of
tokens changes. A state holds what later characters may still need: the last token at
each place from which a piece could still be growing, and the tokens since then. Tokens
``a b`` stand next to each other in an encoding exactly when they do so in the encoding
of their own text, which settles the last token after every character.

States are compiled when a text first reaches them and kept for the task's other texts.
A segment starts in the first state whatever came before it, so its state map is
constant, and composing the maps of a text's segments is a prefix sum of their counts.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tabloom.llm import textcodes as tc
from tabloom.llm.piece_vocabulary import PieceVocabulary, utf8_length

#: Cells of the transition table (8 bytes each); at this size it is started afresh.
MAX_CELLS = 24_000_000


class TokenTransducer:
    def __init__(self, path: str):
        self.words = PieceVocabulary(path)
        self.letters = {int(k): chr(c) for c, k in enumerate(self.words.class_of) if k > 1 and c != 32}
        self.children: list[dict[str, int]] = [{}]
        self.piece: list[str | None] = [None]
        for p in self.words.ids:
            node = 0
            for c in p:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.piece.append(None)
                node = self.children[node][c]
            self.piece[node] = p
        self.follows: dict[tuple[str, str], bool] = {}
        self.restart()

    def restart(self) -> None:
        """Forget all states but the first."""
        self.column = np.full(len(self.letters) + 2, -1, np.int64)
        self.columns = self.width = 0
        self.states: list[tuple] = [(None, ())]
        self.number = {self.states[0]: 0}
        self.next = np.full((1024, 64), -1, np.int32)
        self.gain = np.zeros((1024, 64), np.int32)

    def _together(self, a: str | None, b: str) -> bool:
        if a is None:
            return True
        if (a, b) not in self.follows:
            self.follows[a, b] = self.words.merge(a + b) == [a, b]
        return self.follows[a, b]

    def _compile(self, state: int, kind: int) -> None:
        """Add the transition of a state on a class of characters."""
        letter = self.letters[kind]
        last, growing = self.states[state]
        grown = []
        for node, token, tokens in (*growing, (0, last, 0)):
            if letter in self.children[node]:
                grown.append((self.children[node][letter], token, tokens))
        token, tokens = next((self.piece[n], t + 1) for n, a, t in grown if self.piece[n] and self._together(a, self.piece[n]))
        key = (token, tuple((n, a, t - tokens) for n, a, t in grown if self.children[n]))
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key)
            if len(self.states) > len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.gain = np.concatenate([self.gain, np.zeros_like(self.gain)])
        self.next[state, self.column[kind]] = self.number[key]
        self.gain[state, self.column[kind]] = tokens

    def _columns_for(self, kinds: np.ndarray) -> None:
        new = kinds[(self.column[kinds] < 0) & (kinds > 1)]
        self.column[new] = np.arange(self.columns, self.columns + len(new))
        self.columns += len(new)
        while self.columns > self.next.shape[1]:
            self.next = np.concatenate([self.next, np.full_like(self.next, -1)], axis=1)
            self.gain = np.concatenate([self.gain, np.zeros_like(self.gain)], axis=1)

    def count(self, texts) -> np.ndarray:
        """The number of tokens of each text."""
        codes, starts = self.words.spaced(texts)
        if self.next.size > MAX_CELLS:
            self.restart()
        if not len(codes):
            return np.zeros(len(texts), np.int64)
        kind, begin = self.words.segments(codes, starts)
        self._columns_for(np.flatnonzero(np.bincount(kind)))
        length = np.diff(np.append(begin, len(codes)))
        tokens = np.where(kind[begin] == 0, utf8_length(codes[begin]), 1)
        # Segments run side by side, longest first, so that those still running are the
        # first ones. A single character is one token and needs no run.
        by = np.argsort(-length, kind="stable")
        by = by[: np.count_nonzero(length > 1)]
        at, left = begin[by], length[by]
        running = np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), side="left")
        state, total = np.zeros(len(by), np.int64), np.zeros(len(by), np.int64)
        column = self.column[kind]
        for k, n in enumerate(running):
            here, col = state[:n], column[at[:n] + k]
            to = self.next[here, col]
            if to.min() < 0:
                for s, c in {(int(s), int(c)) for s, c in zip(here[to < 0], kind[at[:n][to < 0] + k])}:
                    self._compile(s, c)
                to = self.next[here, col]
            total[:n] += self.gain[here, col]
            state[:n] = to
        tokens[by] = total
        scan = np.append(0, np.cumsum(tokens))
        first = np.searchsorted(begin, starts)
        return scan[first[1:]] - scan[first[:-1]]


@functools.lru_cache(maxsize=2)
def _transducer(path: str) -> TokenTransducer:
    """One for each Python worker, so that its states serve all of the worker's tasks."""
    return TokenTransducer(path)


def count_tokens(docs: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Count the tokens of every text as the SentencePiece library would encode it, without
    special tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row for
    each row: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens). A
    NULL text counts as empty, with no token. ``model_path`` names a BPE model file that
    every executor can read; the default is the 32k model in $TOKENIZER_DIR."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count(batches):
        counter = _transducer(path)
        for pdf in batches:
            texts = pdf.pop("text").tolist()
            pdf["n_bytes"] = [len(t.encode()) if t else 0 for t in texts]
            pdf["n_tokens"] = np.concatenate([np.zeros(0, np.int64), *(counter.count(texts[a:b]) for a, b in tc.slices(texts))])
            pdf["over_limit"] = pdf["n_tokens"] > limit
            yield pdf

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
