"""Toxic texts, found by a support vector machine on a subsequence string kernel.

Two strings are alike when they share subsequences of four letters, each worth less the
more letters it skips. So ``idxiot`` and ``id-iot`` stay close to ``idiot``, and words of
one stem to each other. The machine works with *landmark* strings (the Nystroem method): a
string is described by its kernel with each of them. As the kernel is a dot product over
subsequences, the trained landmarks fold into one weight for each subsequence, and scoring
is a sum over a text's letters.

Labels come for whole texts, while an insult is one word of a sentence. So training takes
the words that toxic texts hold far more often, and comes back for the words of clean texts
that still look like them. A text is judged by its toxic words and by its length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tabloom.llm import textcodes as tc
from tabloom.llm.labelled_sample import fit_in_one_task, labelled_sample

#: Offsets of a subsequence's later letters: it may skip two letters in all.
GAPS = [(a, b, c) for c in range(3, 6) for b in range(2, c) for a in range(1, b)]
#: What a skipped letter costs.
DECAY = 0.5
#: Subsequences are told apart by a number below this.
CODES = 1 << 18


def strings(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all texts, the string that each is in, and the text of each string.

    A string is a word without its other signs, lower-cased in A-Z, after a mark for its
    start. Single letters that follow each other, as in ``i d i o t``, make one string."""
    codes, starts = tc.code_points(texts)
    low = tc.lower_ascii(codes)
    low = np.where((codes >= 0xC0) & (codes < 0xDF), codes + np.uint32(32), low)
    letter = ((low >= 97) & (low <= 122)) | (low >= 0xC0)
    begin, end = tc.word_spans(tc.not_space(codes), starts)
    before = np.append(0, np.cumsum(letter))
    size = before[end] - before[begin]
    begin, size = begin[size > 0], size[size > 0]
    of = np.searchsorted(starts, begin, side="right") - 1
    fresh = np.ones(len(begin), bool)
    fresh[1:] = (size[1:] > 1) | (size[:-1] > 1) | (of[1:] != of[:-1])
    string = np.repeat(np.cumsum(fresh) - 1, size)
    first = np.flatnonzero(np.append(True, string[1:] != string[:-1])[: len(string)])
    return np.insert(low[letter].astype(np.int64), first, 0), np.insert(string, first, string[first]), of[fresh]


def subsequences(value: np.ndarray, string: np.ndarray):
    """For each shape of gap: the codes of subsequences, where they start, their worth."""
    for a, b, c in GAPS:
        at = np.flatnonzero(string[: max(0, len(value) - c)] == string[c:])
        code = ((value[at] * 31 + value[at + a]) * 1009 + value[at + b]) * 64019 + value[at + c] * 7919
        yield (code ^ (code >> 18)) % CODES, at, DECAY ** (c - 3)


def string_scores(weights: np.ndarray, texts) -> tuple[np.ndarray, np.ndarray]:
    """How toxic each string is (0 parts the classes), and its text."""
    value, string, of = strings(texts)
    total, norm = np.zeros(len(value)), np.zeros(len(value))
    for code, at, worth in subsequences(value, string):
        total[at] += weights[code] * worth
        norm[at] += worth * worth
    total, norm = (np.bincount(string, weights=x, minlength=len(of)) for x in (total, norm))
    return total / np.sqrt(np.maximum(norm, 1.0)) + weights[CODES], of


def _features(words: list[str], columns: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A row of subsequence values for each word, scaled so that long words count alike,
    over the subsequences in ``columns`` or else over all that occur."""
    value, string, of = strings(words)
    found = [(of[string[at]], code, worth) for code, at, worth in subsequences(value, string)]
    if columns is None:
        columns = np.unique(np.concatenate([c for _, c, _ in found]))
    out, norm = np.zeros((len(words), len(columns) + 1)), np.zeros(len(words))
    for row, code, worth in found:
        at = np.minimum(np.searchsorted(columns, code), len(columns) - 1)
        np.add.at(out, (row, np.where(columns[at] == code, at, len(columns))), worth)
        norm += np.bincount(row, minlength=len(words)) * worth**2
    return out[:, :-1] / np.sqrt(np.maximum(norm, 1.0))[:, None], columns


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 200) -> np.ndarray:
    """A linear machine with squared hinge loss, by accelerated gradient steps; the last
    column of ``x`` is the bias."""
    w = v = np.zeros(x.shape[1])
    step = 1 / (1 + 2 * np.linalg.norm(x * np.sqrt(cost)[:, None], 2) ** 2)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ v))
        new = v - step * (v - 2 * x.T @ (cost * slack * y))
        w, v = new, new + k / (k + 3) * (new - w)
    return w


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def fit_string_svm(landmarks: int = 256, clean_words: int = 1_500, rounds: int = 3):
    """Makes the function that fits weights on texts and 0/1 labels."""

    def fit(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        toxic = pdf["label"].to_numpy(np.int64) == 1
        bags = [sorted({"".join(c for c in w if c.isalpha()) for w in t.lower().split()}) for t in pdf["text"]]
        held = pd.DataFrame({"word": [w for b in bags for w in b], "toxic": np.repeat(toxic, [len(b) for b in bags])})
        seen = held[held["word"].str.len().between(3, 30)].groupby("word")["toxic"].agg(["sum", "size"]) if len(held) else held
        if not len(seen) or toxic.all() or not toxic.any():
            return {"weights": np.zeros(CODES + 1), "curve": np.array([0.0, 0.0, 0.0])}
        clean = seen["size"] - seen["sum"]
        share = ((seen["sum"] + 0.5) / toxic.sum()) / ((clean + 0.5) / (~toxic).sum())
        marked = seen[(seen["sum"] >= 3) & (share > 8)]["sum"].sort_values(ascending=False, kind="stable")[: landmarks // 2]
        if not len(marked):
            marked = (share * seen["sum"]).sort_values(ascending=False, kind="stable")[:1]
        bad, words = marked.index.tolist(), clean[clean > 0].sort_values(ascending=False, kind="stable").index
        words = [w for w in words if w not in marked.index]
        good = words[:clean_words]
        for _ in range(rounds):
            marks, columns = _features(bad + good[:: max(1, len(good) // (landmarks - len(bad)))][: landmarks - len(bad)])
            size, turn = np.linalg.eigh(marks @ marks.T)
            root = turn[:, size > 1e-4] / np.sqrt(size[size > 1e-4])
            x = _features(bad + good, columns)[0] @ marks.T @ root
            y = np.append(np.ones(len(bad)), -np.ones(len(good)))
            cost = np.append(np.full(len(bad), 5.0), np.ones(len(good)))
            w = _fit_svm(np.column_stack([x, np.ones(len(x))]), y, cost)
            weights = np.zeros(CODES + 1)
            weights[columns], weights[-1] = marks.T @ (root @ w[:-1]), w[-1]
            hard = np.array(words)[np.argsort(-string_scores(weights, words)[0], kind="stable")[: clean_words // 3]] if words else []
            good = list(dict.fromkeys([*good, *hard]))
        return {"weights": weights, "curve": _fit_curve(toxic_words(weights, pdf["text"].tolist()), toxic)}

    return fit


def toxic_words(weights: np.ndarray, texts) -> np.ndarray:
    """For each text: how toxic its toxic strings are in sum and how many strings it has,
    both as logarithms, and 1."""
    out = [np.zeros((0, 3))]
    for a, b in tc.slices(texts, 500_000):
        score, of = string_scores(weights, texts[a:b])
        total = np.bincount(of, weights=np.maximum(0, score), minlength=b - a)
        out.append(np.column_stack([np.log(total + 0.1), np.log1p(np.bincount(of, minlength=b - a)), np.ones(b - a)]))
    return np.concatenate(out)


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 6_000, landmarks: int = 256) -> DataFrame:
    """Score every text between 0 and 1; higher means toxic.

    The machine is fitted on about ``sample_rows`` rows of ``labelled`` (doc_id, text) that
    have a 0/1 value in ``labels`` (doc_id, ``label``), with at most ``landmarks`` landmark
    strings. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    doc_id and score for each row. A NULL text counts as empty, and a text without
    letters has no toxic word. Without labels of both kinds all scores agree."""
    model = fit_in_one_task(labelled_sample(labelled, labels, label, sample_rows), fit_string_svm(landmarks))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for pdf in batches:
            found = toxic_words(shared.value["weights"], pdf.pop("text").tolist())
            yield pdf.assign(score=1 / (1 + np.exp(-np.clip(found @ shared.value["curve"], -30, 30))))

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
