"""Toxicity as spans of words, tagged by a linear-chain conditional random field.

Labels mark whole documents, so tokens get theirs from them first: in a toxic document,
words whose form is much more frequent in toxic than in clean documents count as toxic.
The field learns weights for word forms and for transitions between clean and toxic
words.  Forward-backward marginals then give each word of a new text its probability of
being toxic; words above one half make the offending spans, and the expected number of
toxic words makes the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.corpus import documents, sample as sample_of, text_groups
from chanscope.sources.tables import load

# The model is fitted on at most this many labelled documents, chosen by a hash.
SAMPLE = 2000
PIECE = 256
# Texts are scored together in groups of about so many bytes: step by step through all of a
# group at once, so larger groups take fewer steps.
GROUP = 4_000_000
WORDS_AT_ONCE = 300_000
EDGE = re.compile(r"^\W+|\W+$")


def forms(word: str) -> list[str]:
    """What the model sees of a word: the word itself and its first letters."""
    word = EDGE.sub("", word).lower()
    return [word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) > n)] if word else []


class Chain:
    """Forward-backward over many sequences at once, step by step from their starts."""

    def __init__(self, lengths: np.ndarray):
        # With the longest sequence first, those still running at a step are a slice.
        self.order = np.argsort(-lengths, kind="stable")
        ordered = lengths[self.order]
        self.active = np.searchsorted(-ordered, -np.arange(ordered.max(initial=0)), "left")
        self.begin = np.concatenate([[0], np.cumsum(self.active)]).astype(np.int64)
        row = np.repeat(np.argsort(self.order), lengths)
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.place = self.begin[step] + row

    def marginals(self, scores: np.ndarray, moves: np.ndarray, counted: bool = True
                  ) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the toxic tag per word, and expected counts of the four moves (zero
        unless ``counted``; only fitting needs them).

        ``scores`` are log-potentials of the toxic tag, ``moves[i, j]`` those of tag j
        after tag i."""
        toxic = np.empty(len(scores))
        toxic[self.place] = np.exp(np.clip(scores, -30, 30))
        m = np.exp(moves)
        ahead, back = np.empty_like(toxic), np.empty_like(toxic)
        slices = [slice(b, b + n) for b, n in zip(self.begin, self.active)]
        for t, now in enumerate(slices):
            if t:
                p = ahead[slices[t - 1]][:self.active[t]]
                one = ((1 - p) * m[0, 1] + p * m[1, 1]) * toxic[now]
                zero = (1 - p) * m[0, 0] + p * m[1, 0]
            else:
                one, zero = toxic[now], 1.0
            ahead[now] = one / (one + zero)
        for t in range(len(slices) - 1, -1, -1):
            now = slices[t]
            back[now] = 0.5
            if t + 1 < len(slices):
                after = slices[t + 1]
                one, zero = back[after] * toxic[after], 1 - back[after]
                to_zero = m[0, 0] * zero + m[0, 1] * one
                to_one = m[1, 0] * zero + m[1, 1] * one
                back[now][:self.active[t + 1]] = to_one / (to_zero + to_one)
        both = ahead * back
        tagged = both / (both + (1 - ahead) * (1 - back))
        counts = np.zeros((2, 2))
        for before, after in zip(slices, slices[1:]) if counted else ():
            p, b = ahead[before][:after.stop - after.start], back[after]
            joint = np.stack([(1 - p) * m[0, 0] * (1 - b), (1 - p) * m[0, 1] * toxic[after] * b,
                              p * m[1, 0] * (1 - b), p * m[1, 1] * toxic[after] * b])
            counts += (joint / joint.sum(0)).sum(1).reshape(2, 2)
        return tagged[self.place], counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Tagger:
    """The fitted field and the line that turns its marginals into a document score."""

    def __init__(self, texts: list[str], toxic: list[int], rounds: int = 25):
        labels = np.array(toxic, bool)
        seen = (Counter(), Counter())
        word_number: dict[str, int] = {}
        numbers = []
        for text, label in zip(texts, labels.tolist()):
            ws = text.split()
            seen[label].update({f for w in set(ws) for f in forms(w)})
            numbers.append(np.fromiter((word_number.setdefault(w, len(word_number)) for w in ws),
                                       np.int64, len(ws)))
        n = np.array([(~labels).sum(), labels.sum()]) + 1
        known = [f for f in seen[0].keys() | seen[1].keys() if seen[0][f] + seen[1][f] >= 4]
        known.sort()
        odds = {f: np.log((seen[1][f] + 0.5) / n[1] * n[0] / (seen[0][f] + 0.5)) for f in known}
        del seen
        number = {f: i for i, f in enumerate(known)}
        words = list(word_number)
        features = [[number[f] for f in forms(w) if f in number] for w in words]
        pairs = np.stack([
            np.repeat(np.arange(len(words)), np.fromiter(map(len, features), int, len(words))),
            np.fromiter((f for fs in features for f in fs), np.int64)], 1)
        marked = np.bincount(pairs[:, 0], np.array([odds[f] > 3 for f in known], float)[pairs[:, 1]],
                             len(words)) > 0
        lengths = np.array(list(map(len, numbers)), np.int64)
        tokens = np.concatenate([np.zeros(0, np.int64), *numbers])
        del word_number, numbers, features
        tags = (marked[tokens] & np.repeat(labels, lengths)).astype(float)
        # Training cuts long texts into pieces, so that all chains are short.
        pieces = np.array([min(PIECE, n - i) for n in lengths for i in range(0, n, PIECE)],
                          np.int64)
        chain = Chain(pieces)
        starts = np.cumsum(pieces) - pieces
        inner = np.setdiff1d(np.arange(1, len(tokens)), starts)
        actual = np.bincount((2 * tags[inner - 1] + tags[inner]).astype(int),
                             minlength=4).reshape(2, 2)

        weights, bias, moves = np.zeros(len(known)), -3.0, np.zeros((2, 2))
        speed, bias_speed, move_speed = np.full(len(known), 1e-3), 1e-3, np.full((2, 2), 1e-3)
        for _ in range(rounds if len(tokens) else 0):
            scores = bias + np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(words))
            expected, counts = chain.marginals(scores[tokens], moves)
            per_word = np.bincount(tokens, tags - expected, len(words))
            slope = np.bincount(pairs[:, 1], per_word[pairs[:, 0]], len(known)) - 0.1 * weights
            move_slope = actual - counts - 0.1 * moves
            speed += slope ** 2
            bias_speed += per_word.sum() ** 2
            move_speed += move_slope ** 2
            weights += 0.5 * slope / np.sqrt(speed)
            bias += 0.5 * per_word.sum() / np.sqrt(bias_speed)
            moves += 0.5 * move_slope / np.sqrt(move_speed)
        self.weights = {f: float(w) for f, w in zip(known, weights) if abs(w) > 1e-3}
        self.bias, self.moves = float(bias), moves
        self.known: dict[str, float] = {}  # scores of words met before

        if not labels.any():  # nothing to tell apart
            self.line = np.array([-5.0, 0.0])
            return
        self.line = np.zeros(2)
        amounts = [self._amount(self.tag(texts[i:i + 100])) for i in range(0, len(texts), 100)]
        x = np.stack([np.ones(len(texts)), np.concatenate([np.zeros(0), *amounts])], 1)
        # Toxic and clean documents weigh the same in all; otherwise the rare toxic ones would
        # need far more toxic words to reach one half.
        weight = 0.5 / (np.bincount(labels) / len(labels))[labels.astype(int)]
        for _ in range(30):  # Newton steps with a weak pull towards zero
            p = _sigmoid(x @ self.line)
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
            step = np.linalg.solve(curve, x.T @ (weight * (labels - p)) - 0.1 * self.line)
            self.line = self.line + step / max(1.0, np.abs(step).max())

    @staticmethod
    def _amount(tagged: list[np.ndarray]) -> np.ndarray:
        return np.log1p([t.sum() for t in tagged])

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """Probability of being toxic for each word of each text."""
        split = [t.split() for t in texts]
        weight = self.weights.get
        if len(self.known) > WORDS_AT_ONCE:
            self.known.clear()
        score = self.known
        score.update({w: self.bias + sum([weight(f, 0.0) for f in forms(w)])
                      for w in set(chain.from_iterable(split)).difference(score)})
        lengths = np.array([len(ws) for ws in split], np.int64)
        scores = np.fromiter(map(score.__getitem__, chain.from_iterable(split)), float)
        tagged, _ = Chain(lengths).marginals(scores, self.moves, counted=False)
        return np.split(tagged, np.cumsum(lengths)[:-1]) if texts else []

    def score(self, texts: list[str]) -> tuple[np.ndarray, list[list[dict]]]:
        """Score and offending spans, in characters, of each text."""
        tagged = self.tag(texts)
        spans = []
        for text, p in zip(texts, tagged):
            found: list[dict] = []
            if (p > 0.5).any():
                previous = False
                for word, bad in zip(re.finditer(r"\S+", text), (p > 0.5).tolist()):
                    if bad and previous:
                        found[-1]["end"] = word.end()
                    elif bad:
                        found.append({"start": word.start(), "end": word.end()})
                    previous = bad
            spans.append(found)
        return _sigmoid(self.line[0] + self.line[1] * self._amount(tagged)), spans


def fit(labelled: DataFrame) -> Tagger:
    """A tagger fitted on all rows of ``text, toxic``, which the caller keeps few.

    Rows without a label are left out, null texts count as empty.  Without any toxic
    row, or any row at all, every text scores low.
    """
    rows = labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")), "toxic").collect()
    rows.sort()
    return Tagger([r[0] for r in rows], [int(r[1]) for r in rows])


def score(docs: DataFrame, tagger: Tagger, text_col: str = "text", to: str = "toxicity"
          ) -> DataFrame:
    """``docs`` with a struct column ``to`` (replaced if it is there): ``score`` from 0 to 1
    and ``spans``, the offending places as character ranges, end excluded."""
    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int>>>")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores: list[float] = []
        spans: list[list[dict]] = []
        for first, last in text_groups(texts, GROUP):
            part = tagger.score([t or "" for t in texts.slice(first, last - first).to_pylist()])
            scores += part[0].tolist()
            spans += part[1]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(spans, kind)], ["score", "spans"])
    return docs.withColumn(to, toxicity(text_col))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum of the id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_on_labels(spark: SparkSession, root: str, sample: int = SAMPLE) -> Tagger:
    """A tagger fitted on up to ``sample`` labelled documents that are not held out.

    They are chosen from the labels alone, so only their texts are read out."""
    labels = load(spark, root, "labels").where(~held_out() & F.col("toxic").isNotNull())
    chosen = sample_of(labels.select("doc_id", "toxic"), sample).limit(sample)
    return fit(documents(spark, root).select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score, verdict and offending places of every document."""
    scored = score(documents(spark, root).select("doc_id", "text"), fit_on_labels(spark, root))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.spans").alias("spans"))
