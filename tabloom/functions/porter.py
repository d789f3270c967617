"""The Porter (1980) suffix-stripping algorithm, as published in *An algorithm for
suffix stripping*, Program 14(3). Pure Python, one word at a time; Spark calls it on
executors through :func:`tabloom.functions.text.normalize_text`, once per distinct
token of each batch."""

from __future__ import annotations

import re

# Step 2 rules of the 1980 paper, (suffix, replacement), applied when m > 0.
STEP2 = [
    ("ational", "ate"),
    ("tional", "tion"),
    ("enci", "ence"),
    ("anci", "ance"),
    ("izer", "ize"),
    ("abli", "able"),
    ("alli", "al"),
    ("entli", "ent"),
    ("eli", "e"),
    ("ousli", "ous"),
    ("ization", "ize"),
    ("ation", "ate"),
    ("ator", "ate"),
    ("alism", "al"),
    ("iveness", "ive"),
    ("fulness", "ful"),
    ("ousness", "ous"),
    ("aliti", "al"),
    ("iviti", "ive"),
    ("biliti", "ble"),
]

# Step 3 rules, applied when m > 0.
STEP3 = [
    ("icate", "ic"),
    ("ative", ""),
    ("alize", "al"),
    ("iciti", "ic"),
    ("ical", "ic"),
    ("ful", ""),
    ("ness", ""),
]

# Step 4 suffixes, removed when m > 1 (ion also needs a stem ending in s or t).
STEP4 = [
    "al",
    "ance",
    "ence",
    "er",
    "ic",
    "able",
    "ible",
    "ant",
    "ement",
    "ment",
    "ent",
    "ion",
    "ou",
    "ism",
    "ate",
    "iti",
    "ous",
    "ive",
    "ize",
]

_RUNS = re.compile(r"(.)\1+")


def _consonant(w: str, i: int) -> bool:
    ch = w[i]
    if ch in "aeiou":
        return False
    if ch == "y":
        return i == 0 or not _consonant(w, i - 1)
    return True


def measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    pattern = "".join("c" if _consonant(stem, i) else "v" for i in range(len(stem)))
    return _RUNS.sub(r"\1", pattern).count("vc")


def _has_vowel(stem: str) -> bool:
    return any(not _consonant(stem, i) for i in range(len(stem)))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _consonant(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    return (
        n >= 3
        and _consonant(w, n - 3)
        and not _consonant(w, n - 2)
        and _consonant(w, n - 1)
        and w[-1] not in "wxy"
    )


def _longest_rule(w: str, rules, min_m: int) -> str:
    best = None
    for suffix, repl in rules:
        if w.endswith(suffix) and (best is None or len(suffix) > len(best[0])):
            best = (suffix, repl)
    if best is None:
        return w
    stem = w[: len(w) - len(best[0])]
    return stem + best[1] if measure(stem) > min_m else w


def stem(word: str) -> str:
    """Stem one lower-case word; words of one or two letters are left alone."""
    w = word
    if len(w) <= 2:
        return w
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    if w.endswith("eed"):
        if measure(w[:-3]) > 0:
            w = w[:-1]
    else:
        cut = False
        if w.endswith("ed") and _has_vowel(w[:-2]):
            w, cut = w[:-2], True
        elif w.endswith("ing") and _has_vowel(w[:-3]):
            w, cut = w[:-3], True
        if cut:
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif _double_consonant(w) and w[-1] not in "lsz":
                w = w[:-1]
            elif measure(w) == 1 and _cvc(w):
                w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    w = _longest_rule(w, STEP2, 0)
    w = _longest_rule(w, STEP3, 0)
    # Step 4
    best = None
    for suffix in STEP4:
        if w.endswith(suffix) and (best is None or len(suffix) > len(best)):
            best = suffix
    if best is not None:
        base = w[: len(w) - len(best)]
        if measure(base) > 1 and (best != "ion" or base.endswith(("s", "t"))):
            w = base
    # Step 5a
    if w.endswith("e"):
        base = w[:-1]
        m = measure(base)
        if m > 1 or (m == 1 and not _cvc(base)):
            w = base
    # Step 5b
    if measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w
