"""Toxicity of texts, seen through disguises.

A noisy channel may have written letters as digits or signs, put spaces between them or
repeated them. Each suspicious stretch is a lattice of the letters it may stand for; the
Viterbi path through it under a character model of the corpus is the restored text. Terms
that mark toxic documents are then looked up in the restored words.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportframe.llm.tally import frequent, lookup
from sportframe.llm.textcodes import Words, char_words, letters, mix, runs

#: Letters that a sign may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
SUSPECT = re.compile(
    r"[0-9@$!|+(€](?=[^\W\d_])|[^\W\d_](?=[0-9@$!|+(€])"  # a sign next to a letter
    r"|([^\W\d_])\1"  # a letter twice
    r"|(?<!\w)\w[ ._*-](?=\w[ ._*-]\w(?!\w))"  # single letters with gaps
)
SPACED_OUT = re.compile(r"\w(?:[ ._*-]\w)+(?!\w)")
STRETCH = re.compile(r"[\w@$!|+(€]+")
SYMBOLS = 64
PREFIXES = (4, 5, 6)
#: Costs of readings, as negative log chances next to those of the character model.
SIGN, NO_SIGN, PUNCTUATION = 1.0, 8.0, 1.0  # a sign is a letter, is none, is none at the end of a word
DOUBLED, REPEATED = 6.0, 1.0  # a letter too many in a pair, in a longer run
PARTED = 2.0  # a gap between single letters parts two words
KNOWN = 1 << 17  # decoded stretches that are remembered


@functools.cache
def symbols() -> np.ndarray:
    """Symbol of each code point in the character model: 0 no letter, 1-26 a-z, then the rest."""
    out = np.where(letters(), 27 + np.arange(0x110000) % (SYMBOLS - 27), 0)
    out[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return out


def train_character_model(docs: DataFrame, share: float = 1e-8) -> np.ndarray:
    """Log probability of each letter after two others, from every text of ``docs``."""

    def count(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, texts in runs([t or "" for t in batch.column("text").to_pylist()]):
            s = symbols()[char_words_codes(texts)]
            n = np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=1)
            yield np.flatnonzero(n).astype(np.uint64), n[n > 0]

    keys, n = frequent(docs.select("text"), count, share)
    table = np.full(SYMBOLS**3, 0.05)
    table[keys.astype(np.int64)] += n
    table = table.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(table / table.sum(2, keepdims=True)).astype(np.float32)


def char_words_codes(texts: list[str]) -> np.ndarray:
    """Code points of the lower-cased texts with line feeds around them."""
    return np.frombuffer(("\n\n" + "\n\n".join(t.lower() for t in texts) + "\n\n").encode("utf-32-le", "surrogatepass"), np.uint32)


def decode(stretch: str, model: np.ndarray) -> str:
    """Most likely letters behind ``stretch``; a gap between single letters goes or parts two words."""
    table, best, last = symbols(), {(0, 0): (0.0, "")}, ""
    gaps = " ._*-" if SPACED_OUT.fullmatch(stretch) else ""
    run = iter([n for _, same in groupby(x for x in stretch if x not in gaps) for n in [len(list(same))] for _ in range(n)])
    end = max((i for i, x in enumerate(stretch) if x.isalpha()), default=-1)
    for i, sign in enumerate(stretch):
        if sign in gaps:
            choices = [("", 0.0), (" ", PARTED)]
        else:
            size, own = next(run), 0.0 if sign.isalpha() else SIGN
            if sign.isalpha():
                choices = [(sign, 0.0)]
            else:
                mark = i > end and (size > 2 or sign in "!|(")
                choices = [(x, SIGN) for x in DISGUISES.get(sign, "")] + [(" ", PUNCTUATION if mark else NO_SIGN)]
            if sign == last:
                choices.append(("", own + DOUBLED if size == 2 else REPEATED))
            last = sign
        after = {}
        for (a, b), (chance, text) in best.items():
            for letter, cost in choices:
                if letter == " " and text[-1:] == " ":
                    state, value, letter = (a, b), chance, ""  # the word has ended already
                elif letter:
                    s = int(table[ord(letter)])
                    state, value = (b, s), chance - cost + float(model[a, b, s])
                else:
                    state, value = (a, b), chance - cost
                if state not in after or value > after[state][0]:
                    after[state] = (value, text + letter)
        best = after
    return max((chance + (0.0 if text[-1:] == " " else float(model[a, b, 0])), text) for (a, b), (chance, text) in best.items())[1]


def restore(text: str, model: np.ndarray, known: dict[str, str] | None = None) -> str:
    """``text`` in lower case with its disguised stretches decoded; ``known`` remembers them."""
    text, parts, at = text.lower(), [], 0
    known = {} if known is None else known
    for hit in SUSPECT.finditer(text):
        if hit.start() < at:
            continue
        start = hit.start()
        if hit[0][-1] in " ._*-":
            end = SPACED_OUT.match(text, start).end()
        else:
            while start > at and STRETCH.fullmatch(text[start - 1]):
                start -= 1
            end = STRETCH.match(text, start).end()
        stretch = text[start:end]
        if stretch not in known:
            if len(known) >= KNOWN:
                known.clear()
            known[stretch] = decode(stretch, model) if any(map(str.isalpha, stretch)) else stretch
        parts += [text[at:start], known[stretch]]
        at = end
    return "".join(parts) + text[at:] if parts else text


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a run: (index of one occurrence, number of each word, 63-bit term keys).

    The terms are the word and its first letters, 0 where the word is too short.
    """
    _, at, back = np.unique(words.hash, return_index=True, return_inverse=True)
    start, end = words.start[at], words.end[at]
    keys = [words.hash[at]]
    for n in PREFIXES:
        long = end - start > n
        keys.append(np.where(long, mix(words.hash_spans(start, np.where(long, start + n, end)) + np.uint64(n)), 0))
    return at, back, np.stack(keys, 1).astype(np.uint64) & np.uint64((1 << 63) - 1)


@dataclass
class ToxicityModel:
    """Character model, toxic terms with their weights, and the logistic layer on top."""

    characters: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    layer: np.ndarray


def _evidence(texts: list[str], model: ToxicityModel, known: dict[str, str]) -> np.ndarray:
    """Per text: sum, largest and number of the weights of its distinct toxic words; length."""
    out = np.zeros((len(texts), 5))
    out[:, 0] = 1
    for first, part in runs([restore(t, model.characters, known) for t in texts]):
        words = char_words(part)
        _, back, keys = _terms(words)
        row = lookup(model.keys, keys.ravel())
        weight = np.where(row >= 0, np.append(model.weights, 0)[row], 0).reshape(keys.shape).max(1)
        hit = np.flatnonzero(weight[back] > 0)
        pair = np.unique(np.stack([words.row[hit], back[hit]]), axis=1)
        mine = out[first : first + len(part)]
        mine[:, 1] = np.bincount(pair[0], weight[pair[1]], len(part)) / 10
        np.maximum.at(mine[:, 2], pair[0], weight[pair[1]])
        mine[:, 3] = np.log1p(np.bincount(pair[0], minlength=len(part)))
        mine[:, 4] = np.log1p(np.diff(words.first)) / 10
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train_toxicity(docs: DataFrame, examples: DataFrame) -> ToxicityModel:
    """Fit on ``examples`` (text, label), with a character model of every text of ``docs``.

    Terms are learned on two thirds of the examples and weighed against each other on the
    last third, so that words peculiar to single documents don't count as proof.
    """
    model = ToxicityModel(train_character_model(docs), np.zeros(0, np.uint64), np.zeros(0), np.zeros(5))
    examples = examples.withColumn("last", F.pmod(F.xxhash64("text"), F.lit(3)) == 0)
    sizes = {(r[0], r[1]): r[2] for r in examples.groupBy("last", "label").count().collect()}
    characters = model.characters

    def count(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        label, known = np.array(batch.column("label").to_pylist(), np.uint64), {}
        for first, texts in runs([restore(t, characters, known) for t in batch.column("text").to_pylist()]):
            words = char_words(texts)
            _, back, keys = _terms(words)
            pairs = np.unique(np.stack([words.row, back]), axis=1)
            row = np.repeat(pairs[0], keys.shape[1]).astype(np.uint64)
            term = keys[pairs[1]].ravel()
            row, term = row[term > 0], term[term > 0]
            order = np.lexsort((term, row))
            row, term = row[order], term[order]
            once = np.ones(len(row), bool)
            once[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
            yield (term[once] << np.uint64(1)) | label[first + row[once].astype(np.int64)], np.ones(int(once.sum()), np.int64)

    keys, n = frequent(examples.where("not last").select("text", "label"), count, 1e-7)
    toxic = (keys & np.uint64(1)) == 1
    terms, hits = keys[toxic] >> np.uint64(1), n[toxic]
    clean = lookup(keys[~toxic] >> np.uint64(1), terms)
    other = np.where(clean >= 0, np.append(n[~toxic], 0)[clean], 0)
    bad, good = sizes.get((False, 1), 0), sizes.get((False, 0), 0)
    odds = np.log((hits + 0.5) / (bad + 1)) - np.log((other + 0.5) / (good + 1))
    sure = odds - 2 * np.sqrt(1 / (hits + 0.5) + 1 / (other + 0.5))
    model.keys, model.weights = terms[sure > 1], sure[sure > 1]

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            x = _evidence(batch.column("text").to_pylist(), shared.value, known)
            yield pa.RecordBatch.from_arrays([pa.array(list(x)), batch.column("label")], ["x", "label"])

    rows = examples.where("last").select("text", "label").mapInArrow(features, "x array<double>, label int").toArrow()
    if len(rows):
        model.layer = fit_logistic(np.array(rows["x"].to_pylist()), rows["label"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) of every row with ``score``, 0 to 1, by its whole ``text``.

    A null text counts as empty and gets the score of a text without evidence. A column named
    score is replaced; other columns, nulls and repeated rows stay.
    """
    keep = [c for c in keep or docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            x = _evidence([t or "" for t in batch.column("text").to_pylist()], shared.value, known)
            score = 1 / (1 + np.exp(-np.clip(x @ shared.value.layer, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(score)], [*keep, "score"])

    return docs.select(*{*keep, "text"}).mapInArrow(predict, docs.select(*keep, F.lit(0.0).alias("score")).schema)
