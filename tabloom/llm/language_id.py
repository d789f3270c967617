"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of a little labelled text tells how far any text
can be read as a piece of that language. A text is parsed greedily into the longest such
pieces; the fewer phrases it needs, relative to its length, the closer it is to the
language. Phrase counts turn into bits per character as ``phrases * log2(training
characters) / characters``, and the language with the fewest bits wins.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.llm import textcodes as tc

#: Texts are parsed in pieces of so many characters side by side; a phrase ends there.
LANE = 256


def letters_only(text: str) -> str:
    """Lower case, with each run of anything but letters as one space."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def _suffix_automaton(text: str) -> list[dict[str, int]]:
    """The transitions of the smallest automaton that reads every substring of ``text``."""
    out: list[dict[str, int]] = [{}]
    longest, parent, last = [0], [-1], 0
    for c in text:
        new = len(out)
        out.append({})
        longest.append(longest[last] + 1)
        parent.append(0)
        p, last = last, new
        while p >= 0 and c not in out[p]:
            out[p][c] = new
            p = parent[p]
        if p < 0:
            continue
        q = out[p][c]
        if longest[q] == longest[p] + 1:
            parent[new] = q
            continue
        copy = len(out)
        out.append(dict(out[q]))
        longest.append(longest[p] + 1)
        parent.append(parent[q])
        parent[q] = parent[new] = copy
        while p >= 0 and out[p].get(c) == q:
            out[p][c] = copy
            p = parent[p]
    return out


class CrossParser:
    """Parses texts against one training text for each language."""

    def __init__(self, training: dict[str, str]):
        self.languages = sorted(training)
        texts = [letters_only(training[x]) for x in self.languages]
        alphabet = sorted(set("".join(texts)) | {" "})
        # Class 0 fills up lanes, 1 is any letter that no training text has.
        self.width = len(alphabet) + 2
        self.place = {c: i + 2 for i, c in enumerate(alphabet)}
        self.kind = np.full(0x110000, -1, np.int16)
        tables, self.roots, size = [], [], 0
        for text in texts:
            moves = _suffix_automaton(text)
            # A cell holds twice the start of the next state's row, plus 1 if a phrase ends:
            # where the automaton can't go on, the next phrase begins with this character.
            table = np.full((len(moves), self.width), -1, np.int64)
            for state, there in enumerate(moves):
                for c, to in there.items():
                    table[state, self.place[c]] = 2 * (size + to * self.width)
            fresh = np.where(table[0] < 0, 2 * size, table[0]) + 1
            table = np.where(table < 0, fresh, table)
            table[:, 0] = 2 * (size + np.arange(len(moves)) * self.width)
            tables.append(table.ravel())
            self.roots.append(size)
            size += table.size
        self.moves = np.concatenate([np.zeros(0, np.int64), *tables]).astype(np.int32)
        self.bits = np.log2([max(2, len(t)) for t in texts])

    def _classes(self, codes: np.ndarray) -> np.ndarray:
        kind = self.kind[codes]
        if (kind < 0).any():
            for c in np.unique(codes[kind < 0]).tolist():
                low = chr(c).lower()[0]
                self.kind[c] = self.place.get(low, 1) if low.isalpha() else self.place[" "]
            kind = self.kind[codes]
        return kind

    def bits_per_character(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the characters that count, and the bits of each language."""
        codes, starts = tc.code_points(texts)
        kind = self._classes(codes)
        letter = kind != self.place[" "]
        keep = letter.copy()  # a letter, or the first of a run of others after a letter
        keep[1:] |= letter[:-1]
        kept = np.append(0, np.cumsum(keep))[starts]
        letters = np.diff(np.append(0, np.cumsum(letter))[starts])
        kind = kind[keep]
        length = np.diff(kept)
        lanes = -(-length // LANE)
        of = np.repeat(np.arange(len(texts)), lanes)
        part = np.arange(len(of)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        begin = kept[of] + part * LANE
        size = np.minimum(LANE, kept[of + 1] - begin)
        by = np.argsort(-size, kind="stable")
        begin, size, of = begin[by], size[by], of[by]
        running = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        state = np.repeat(np.array(self.roots)[:, None], len(of), axis=1)
        phrases = np.ones((len(self.languages), len(of)), np.int64)
        for k, n in enumerate(running):
            to = self.moves[state[:, :n] + kind[begin[:n] + k]]
            phrases[:, :n] += to & 1
            state[:, :n] = to >> 1
        total = np.stack([np.bincount(of, weights=p, minlength=len(texts)) for p in phrases])
        return letters, (total * self.bits[:, None] / np.maximum(1, length)).T


def training_texts(docs: DataFrame, chars: int = 20_000) -> dict[str, str]:
    """About ``chars`` characters of text for each language in ``lang``, from whole texts
    in an order that hangs on nothing but the text. Only a first text that is longer than
    this by itself is cut. Rows without a language or text are ignored."""
    rows = docs.where("lang is not null and text rlike '\\\\p{L}'").select("lang", F.xxhash64("text").alias("key"), F.length("text").alias("n")).distinct()
    # More than enough rows to reach the length: Spark ranks them within each task first.
    few = rows.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("key"))).where(f"place <= {max(8, chars // 100)}")
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("place")) - F.col("n")
    few = few.withColumn("before", before).where(F.col("before") < chars)
    picked = docs.select("lang", F.xxhash64("text").alias("key"), F.left("text", F.lit(chars)).alias("text"))
    texts = picked.join(F.broadcast(few.select("lang", "key", "before")), ["lang", "key"]).groupBy("lang", "key").agg(F.min("before").alias("before"), F.min("text").alias("text"))
    out: dict[str, str] = {}
    for r in sorted(texts.collect(), key=lambda r: (r["lang"], r["before"])):
        out[r["lang"]] = f"{out.get(r['lang'], '')} {r['text']}"[: 2 * chars]
    return out


def identify_language(docs: DataFrame, labelled: DataFrame, chars: int = 20_000, keep: list[str | Column] | None = None) -> DataFrame:
    """Tell the language of every text.

    ``labelled`` has ``text`` and ``lang``; about ``chars`` characters of each language are
    learned from it, which bounds the automata whatever its size. ``docs`` needs ``text``;
    the columns in ``keep`` (``doc_id`` by default) are returned with lang_pred and score
    (0 to 1: how much fewer bits the winner needs than the next language). A NULL text, or
    one without a letter, is ``und`` with score 0, as is every text if nothing is learned.
    Ties go to the first language by name."""
    parser = CrossParser(training_texts(labelled, chars))
    shared = docs.sparkSession.sparkContext.broadcast(parser)
    rows = docs.select(*(keep or ["doc_id"]), F.col("text").alias("_text"))
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")

    def identify(batches):
        p = shared.value
        for pdf in batches:
            texts = pdf.pop("_text").tolist()
            names, scores = [], []
            for a, b in tc.slices(texts, 500_000):
                if not p.languages:
                    names += ["und"] * (b - a)
                    scores += [0.0] * (b - a)
                    continue
                letters, bits = p.bits_per_character(texts[a:b])
                ranked = np.sort(bits, axis=1)
                best, score = bits.argmin(axis=1), 1 - ranked[:, 0] / np.maximum(ranked[:, min(1, bits.shape[1] - 1)], 1e-9)
                names += [p.languages[i] if n else "und" for i, n in zip(best, letters)]
                scores += np.where(letters > 0, score if bits.shape[1] > 1 else 1.0, 0.0).tolist()
            yield pdf.assign(lang_pred=names, score=scores)

    return rows.mapInPandas(identify, schema)
