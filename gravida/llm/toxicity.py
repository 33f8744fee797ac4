"""Score texts for toxicity after undoing character tricks.

Writers hide words behind digits and symbols (1d10t), dots and spaces between
letters, and repeated letters. Such tokens are taken as the output of a noisy
channel: a lattice holds every reading of each character, and the Viterbi path
under a character trigram model of the whole corpus restores the token. The
words of the text and the restored ones are then scored by a logistic model of
the words that lean towards texts labelled toxic.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.llm.frames import read, small_side, stored
from gravida.llm.languages import fold
from gravida.llm.shingles import SPACES, Lookup, Words, distinct, mix, text_runs

#: The scorer is fitted on about this many labelled texts.
FITTED_ON = 30_000
#: A word's first letters count as well, so that endings matter less.
STEMS = (4, 5, 6)
TOXIC_FROM = 0.3
#: Steps of the gradient method that fits the scorer, and its penalty on large weights.
STEPS = 500
#: About this many restored tokens are remembered.
REMEMBERED = 400_000
RIDGE = 0.01

#: Letters that a digit or symbol can stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il"}
SEPARATORS = ".-_*~+·,'"
#: Log-probability of a repeated letter that counts once, and of a separator that really separates.
REPEATED, SEPARATED = -2.5, -1.0

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_LETTER[128:] = True
_READ = np.zeros(256, dtype=bool)
_READ[[ord(c) for c in READINGS]] = True
#: Character classes of the trigram model: 0 no letter, 1 to 26, 27 any other letter.
_CLASS = np.where(_LETTER, 27, 0).astype(np.int32)
_CLASS[97:123] = np.arange(1, 27)
_CLASSES = 28


def character_model(docs: DataFrame, text: str) -> np.ndarray:
    """Log-probability of each character class after the two before it, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CLASSES**3, dtype=np.int64)
        for batch in batches:
            for _, data, _ in text_runs(batch["text"], lower=True):
                c = _CLASS[data]
                total += np.bincount(c[:-2] * _CLASSES**2 + c[1:-1] * _CLASSES + c[2:], minlength=_CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["trigram", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "trigram long, n long")
    rows = counted.groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    total = np.full(_CLASSES**3, 0.1)
    total[rows["trigram"].to_numpy(dtype=np.int64)] += rows["n"].to_numpy(dtype=float)
    total = total.reshape((_CLASSES,) * 3)
    return np.log(total / total.sum(axis=2, keepdims=True))


class Decoder:
    """Restores tokens by the likeliest path through the readings of their characters."""

    #: Features of restored tokens by model, kept by a Python worker from one task to the next.
    _known: dict[bytes, dict[bytes, np.ndarray]] = {}

    def __init__(self, model: np.ndarray):
        self.model = model
        self._name = hashlib.sha256(model.tobytes()).digest()

    def features(self, tokens: list[bytes]) -> list[np.ndarray]:
        """Word features of each restored token."""
        if self._name not in self._known:
            self._known.clear()
        known = self._known.setdefault(self._name, {})
        if len(known) > REMEMBERED:
            known.clear()
        new = [t for t in dict.fromkeys(tokens) if t not in known]
        plain = [self.restore(t.decode("utf-8", "replace")).encode() for t in new]
        if any(plain):
            offsets = np.cumsum([0, *map(len, plain)])
            found, bounds = _word_features(np.frombuffer(b"".join(plain), np.uint8), offsets)
            together = [np.concatenate([x[a:b] for x in found]) for a, b in zip(bounds, bounds[1:])]
        else:
            together = [np.zeros(0, np.uint64)] * len(new)
        known.update(zip(new, together, strict=True))
        return [known[t] for t in tokens]

    @staticmethod
    def _readings(char: str, before: str) -> list[tuple[str, float]]:
        if char in READINGS:
            found = [(c, 0.0) for c in READINGS[char]]
        elif char in SEPARATORS:
            found = [("", 0.0), (" ", SEPARATED)]
        elif char.isalpha():
            found = [(char, 0.0)]
        else:
            found = [(" ", 0.0)]
        return [*found, ("", REPEATED)] if char == before else found

    def restore(self, token: str) -> str:
        """The likeliest plain text of a lower-cased token; words are parted by spaces."""
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        before = ""
        for char in [*token, " "]:
            longer: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, path) in paths.items():
                for read_as, cost in self._readings(char, before) if char != " " else [(" ", 0.0)]:
                    state, total, way = (a, b), score + cost, path
                    if read_as:
                        c = 0 if read_as == " " else ord(read_as) - 96 if "a" <= read_as <= "z" else 27
                        state, total, way = (b, c), total + self.model[a, b, c], (path, read_as)
                    if state not in longer or total > longer[state][0]:
                        longer[state] = (total, way)
            paths, before = longer, char
        _, path = max(paths.values(), key=lambda x: x[0])
        out = []
        while path:
            path, char = path
            out.append(char)
        return "".join(reversed(out)).strip()


def _word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the words and, per length in STEMS, of the longer words' beginnings (else of the words again)."""
    words = Words(data, offsets, ~_LETTER)
    whole = words.hashes()
    found = [whole]
    for k in STEMS:
        end = words.start + k
        longer = end < words.end
        found.append(np.where(longer, mix(words.part(words.start, np.minimum(end, words.end)) + np.uint64(k)), whole))
    return found, words.bounds


def _hidden_tokens(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, bytes]]:
    """(rows, token) for tokens that hold a symbol or digit among letters, a letter twice in a row, or lone letters."""
    padded = np.concatenate((np.full(3, 32, np.uint8), data, np.full(5, 32, np.uint8)))
    n, letter, space = len(data), _LETTER[padded], SPACES[padded]
    like = letter | _READ[padded]
    same = (padded[2:-2] == padded[3:-1]) & (padded[2:-2] == padded[1:-3])
    run = np.zeros(len(padded), dtype=bool)  # within three equal characters
    for k in (1, 2, 3):
        run[k : k + len(same)] |= same
    here, left, right = slice(3, 3 + n), slice(2, 2 + n), slice(4, 4 + n)
    amid = (like[left] & like[right]) | (_READ[data] & (((data != 33) & letter[left]) | letter[right]))
    odd = ~letter[here] & ~space[here] & amid & (letter[left] | letter[right]) & ~run[here]
    odd |= letter[here] & (data == padded[left])
    at = np.flatnonzero(odd)
    if len(at):
        words = Words(data, offsets)
        found = np.unique(np.searchsorted(words.start, at, side="right") - 1)
        start, end = words.start[found], words.end[found]
        _, first, which = np.unique(words.part(start, end), return_index=True, return_inverse=True)
        rows = (np.searchsorted(offsets, start, side="right") - 1)[np.argsort(which, kind="stable")]
        for i, among in zip(first, np.split(rows, np.cumsum(np.bincount(which))[:-1]), strict=True):
            yield among, data[start[i] : end[i]].tobytes()
    lone = like[here] & space[left] & space[right]
    spaced = np.flatnonzero(lone[:-4] & lone[2:-2] & lone[4:]) if n > 4 else at[:0]
    upto = -1
    for i in spaced:
        if i <= upto:
            continue
        upto = int(i)
        row = int(np.searchsorted(offsets, i, side="right")) - 1
        while upto + 2 < offsets[row + 1] and lone[upto + 2]:
            upto += 2
        yield np.array([row]), data[i : upto + 1 : 2].tobytes()


def text_features(texts: pa.Array, decoder: Decoder) -> Iterator[tuple[int, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, hashes, bounds, rows, restored): word features of a run of rows, and those of restored tokens with their rows."""
    for first, data, offsets in text_runs(texts, lower=True):
        found, bounds = _word_features(data, offsets)
        rows, restored = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        hidden = list(_hidden_tokens(data, offsets))
        for (among, _), hashes in zip(hidden, decoder.features([token for _, token in hidden])):
            rows.append(np.repeat(among, len(hashes)))
            restored.append(hashes if len(among) == 1 else np.tile(hashes, len(among)))
        yield first, found, bounds, np.concatenate(rows), np.concatenate(restored)


def _sets(texts: pa.Array, decoder: Decoder) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    for _, found, bounds, rows, restored in text_features(texts, decoder):
        order = np.argsort(rows, kind="stable")
        more = np.split(restored[order], np.searchsorted(rows[order], np.arange(1, len(bounds) - 1)))
        for i in range(len(bounds) - 1):
            yield distinct(np.concatenate([*(x[bounds[i] : bounds[i + 1]] for x in found), more[i]]))


class Scorer:
    """A logistic model over telling features: their sorted hashes, weights and the constant."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, constant: float):
        self.features, self.weights, self.constant = Lookup(features), weights, constant

    def present(self, texts: pa.Array, decoder: Decoder) -> tuple[np.ndarray, np.ndarray]:
        """(rows, feature numbers): each telling feature of each text once."""
        pairs = [np.zeros(0, np.int64)]
        for first, found, bounds, among, restored in text_features(texts, decoder):
            for hashes in found:
                at, number = self.features.find(hashes)
                pairs.append((first + np.searchsorted(bounds, at, side="right") - 1) * len(self.features.kept) + number)
            at, number = self.features.find(restored)
            pairs.append((first + among[at]) * len(self.features.kept) + number)
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.features.kept), 1))


def _logistic(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, n: int) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic regression on a sparse 0/1 matrix, with a ridge penalty."""
    weights, constant = np.zeros(n), math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    # Steps are scaled by a bound of the curvature in each weight.
    per_row = np.bincount(rows, minlength=len(labels)) + 1
    scale = np.bincount(columns, weights=per_row[rows], minlength=n) / 4 + 1
    scale_constant = per_row.sum() / 4 + 1
    before, before_constant = weights, constant
    for step in range(STEPS):
        pull = step / (step + 3)
        ahead, ahead_constant = weights + pull * (weights - before), constant + pull * (constant - before_constant)
        odds = ahead_constant + np.bincount(rows, weights=ahead[columns], minlength=len(labels))
        error = labels - 1 / (1 + np.exp(-odds))
        before, before_constant = weights, constant
        weights = ahead + (np.bincount(columns, weights=error[rows], minlength=n) - RIDGE * ahead) / scale
        constant = ahead_constant + error.sum() / scale_constant
    return weights, constant


def fit(labelled: DataFrame, decoder: Decoder, fitted_on: int = FITTED_ON) -> Scorer:
    """Fit on (text, toxic) rows, of which about `fitted_on` are used, chosen by a hash of the text.

    Features are telling if they lean towards toxic texts by more than chance
    gives among all features tried; a logistic regression weighs them.
    """
    total = labelled.count()
    chance = F.xxhash64("text", F.lit(5)).bitwiseAND(F.lit((1 << 30) - 1))
    sample = stored(labelled.filter(chance < int(min(1.0, fitted_on / max(total, 1)) * (1 << 30))))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)

    def counts(toxic: int, among: Lookup | None) -> tuple[np.ndarray, np.ndarray]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = [s if among is None else s[among.find(s)[0]] for s in _sets(batch["text"], decoder)]
                features, n = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), pa.array(n)], ["feature", "n"])

        counted = sample.filter(F.col("toxic") == toxic).select("text").mapInArrow(count, "feature long, n long")
        rows = counted.groupBy("feature").agg(F.sum("n").alias("n")).filter(F.col("n") >= (3 if toxic else 1)).toPandas()
        features = rows["feature"].to_numpy(dtype=np.int64).view(np.uint64)
        order = np.argsort(features)
        return features[order], rows["n"].to_numpy(dtype=float)[order]

    features, toxic = counts(1, None)
    clean = np.zeros(len(features))
    if len(features):
        seen, n = counts(0, Lookup(features))
        clean[np.searchsorted(features, seen)] = n
    share = (toxic + clean) / max(n_toxic + n_clean, 1)
    lean = 2 * (toxic * np.log(toxic / (share * n_toxic)) + clean * np.log(np.maximum(clean, 1e-9) / np.maximum(share * n_clean, 1e-9)))
    telling = features[(toxic > share * n_toxic) & (lean > 2 * math.log(len(features) + 1))]
    scorer = Scorer(telling, np.zeros(len(telling)), 0.0)

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers = scorer.present(batch["text"], decoder)
            found = np.split(numbers, np.searchsorted(rows, np.arange(1, len(batch))))
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.int64()))], ["toxic", "found"])

    rows = sample.select("text", F.col("toxic").cast("int")).mapInArrow(presence, "toxic int, found array<long>").toPandas()
    found = [np.asarray(x, dtype=np.int64) for x in rows["found"]]
    scorer.weights, scorer.constant = _logistic(
        np.repeat(np.arange(len(found)), [len(x) for x in found]),
        np.concatenate([*found, np.zeros(0, np.int64)]),
        rows["toxic"].to_numpy(dtype=float),
        len(telling),
    )
    return scorer


def score_toxicity(docs: DataFrame, decoder: Decoder, scorer: Scorer, text: str = "text") -> DataFrame:
    """docs with toxicity added: the chance, 0 to 1, that a text would be labelled toxic.

    Null and empty texts get the chance of a text without telling features. A
    column of docs named toxicity is replaced.
    """
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers = scorer.present(batch[text], decoder)
            odds = scorer.constant + np.bincount(rows, weights=scorer.weights[numbers], minlength=len(batch))
            chance = pa.array(1 / (1 + np.exp(-odds)))
            yield pa.RecordBatch.from_arrays([*batch.columns, chance], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, docs.withColumn("toxicity", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document by a scorer fitted on three of four folds of the labels."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read(spark, sf_dir, "labels").filter(F.col("toxic").isNotNull() & (fold("doc_id", 4) != 2))
    decoder = Decoder(character_model(docs, "text"))
    labelled = docs.join(small_side(labels.select("doc_id", "toxic")), "doc_id").select("text", "toxic")
    scorer = fit(labelled, decoder)
    return score_toxicity(docs, decoder, scorer).select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
