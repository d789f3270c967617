"""Text quality by logistic regression on hashed word n-grams.

The model is fitted with follow-the-regularised-leader updates, which keep a separate
step size for each weight and hold weights at zero until the evidence for them is strong.
A score is a sparse dot product: the mean weight of the text's n-grams.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tabloom.llm import textcodes as tc
from tabloom.llm.labelled_sample import fit_in_one_task, labelled_sample

WEIGHTS = 1 << 18
#: The total of a text's feature values, shared by its n-grams.
SCALE = 20.0


def hashed_ngrams(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight numbers of all words and word pairs, the text of each, and how many each text
    has. A run of letters and digits is a word, and so is a run of other signs. Words that
    repeat what stands just before them share one number, whichever words they are."""
    codes, starts = tc.code_points(texts)
    low = tc.lower_ascii(codes)
    alnum = ((low >= 97) & (low <= 122)) | ((codes >= 48) & (codes <= 57)) | (codes >= 0xC0)
    spans = [tc.word_spans(m, starts) for m in (alnum, tc.not_space(codes) & ~alnum)]
    begin, end = (np.concatenate(x) for x in zip(*spans))
    by = np.argsort(begin, kind="stable")
    begin, end = begin[by], end[by]
    words = tc.span_hashes(codes, begin, end)
    of = np.searchsorted(starts, begin, side="right") - 1
    for back in (2, 1):  # a word that repeats one of the last two is the word "again"
        again = (words[back:] == words[:-back]) & (of[back:] == of[:-back])
        words[back:][again] = np.uint64(back)
    pairs, pairs_of = tc.ngram_hashes(words, of, 2)
    feature = (np.concatenate([words, pairs]) % np.uint64(WEIGHTS)).astype(np.int64)
    of = np.concatenate([of, pairs_of])
    return feature, of, np.bincount(of, minlength=len(texts))


def fit_ftrl(pdf: pd.DataFrame, passes: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.3, l2: float = 1.0) -> dict[str, np.ndarray]:
    """Weights (the bias last) from the texts and 0/1 labels of ``pdf``, in hashed order."""
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))

    rows = []
    texts, labels = pdf["text"].tolist(), pdf["label"].to_numpy()
    for a, b in tc.slices(texts):
        feature, of, count = hashed_ngrams(texts[a:b])
        by = np.argsort(of, kind="stable")
        for i, own in enumerate(np.split(feature[by], np.cumsum(count)[:-1])):
            at, times = np.unique(own, return_counts=True)
            rows.append((np.append(at, WEIGHTS), np.append(times * SCALE / max(1, len(own)), 1.0), labels[a + i]))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            i, x, y = rows[k]
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return {"weights": weights(slice(None))}


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 8_000) -> DataFrame:
    """Score every text between 0 and 1; higher means that label 1 is likelier.

    The model is fitted on about ``sample_rows`` rows of ``labelled`` (doc_id, text) that
    have a 0/1 value in ``labels`` (doc_id, ``label``). ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored. Returns doc_id and score for each row. NULL, empty
    and blank texts get the score that the model gives to no n-grams at all, and without a
    single label every score is 0.5."""
    model = fit_in_one_task(labelled_sample(labelled, labels, label, sample_rows), fit_ftrl)
    shared = docs.sparkSession.sparkContext.broadcast(model["weights"])

    def score(batches):
        w = shared.value
        for pdf in batches:
            texts = pdf.pop("text").tolist()
            out = [np.zeros(0)]
            for a, b in tc.slices(texts, 1_000_000):
                feature, of, count = hashed_ngrams(texts[a:b])
                total = np.bincount(of, weights=w[feature], minlength=b - a)
                out.append(1 / (1 + np.exp(-np.clip(w[-1] + total * SCALE / np.maximum(1, count), -30, 30))))
            yield pdf.assign(score=np.concatenate(out))

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
