"""Tag toxic words with a linear-chain conditional random field, and score documents.

Labels exist for documents only, so tokens are labelled first: in toxic
documents of the training sample, words with a feature (the word, or a
beginning of it) that stands in significantly more toxic than other
documents.  A two-state chain learns to tag these words from the features of
every word and its neighbours' states.  On a text, forward-backward
marginals give each word's chance of being toxic; a small logistic model of
the expected number of toxic words turns them into the document's score, and
words above one half become the offending spans.

The model is fitted on the driver from at most ``max_docs`` labelled
documents of each class, and texts are scored where they lie.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbands.llm.text import WORD
from riskbands.tables import read_table

TOKEN = re.compile(WORD)
TRIM = re.compile(r"^[\W_]+|[\W_]+$")
SEGMENT = 32  # words of a training sequence
BUCKETS = 1 << 18
KEPT_WORDS = 400_000
KEPT_LENGTH = 40  # characters; longer words aren't kept
THRESHOLD = 0.7


def word_features(word: str) -> list[str]:
    """The word in lower case without marks at its ends, and its beginnings of 3 to 9 letters."""
    word = TRIM.sub("", word).lower()
    return ["=" + word, *(word[:k] + "*" for k in range(3, min(10, len(word))))]


def feature_bucket(feature: str) -> int:
    """A stable hash; Python's own differs between processes."""
    value = 2166136261
    for byte in feature.encode("utf-8", "surrogatepass"):
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) % BUCKETS


@dataclass
class ToxicityModel:
    """Weights of the chain and of the document score."""

    weights: np.ndarray  # by feature bucket
    bias: float
    moves: np.ndarray  # log potentials [from state, to state]
    document: np.ndarray  # logistic weights of document_features
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def evidence(self, words: Sequence[str]) -> np.ndarray:
        """Log odds of each word by itself."""
        known, out = self.known, np.empty(len(words))
        for i, word in enumerate(words):
            value = known.get(word)
            if value is None:
                value = self.bias + float(sum(self.weights[feature_bucket(f)] for f in word_features(word)))
                if len(known) < KEPT_WORDS and len(word) <= KEPT_LENGTH:
                    known[word] = value
            out[i] = value
        return out


def chain_marginals(evidence: Sequence[np.ndarray], moves: np.ndarray) -> list[np.ndarray]:
    """Chance of state 1 at every position of every sequence, by forward-backward.

    All sequences advance together, the longest first in the arrays, so each
    step works on those that are long enough.  Messages are kept as odds of
    state 1 to state 0, which neither over- nor underflow.
    """
    order = sorted(range(len(evidence)), key=lambda i: -len(evidence[i]))
    lengths = np.array([len(evidence[i]) for i in order])
    longest = int(lengths[0]) if len(lengths) else 0
    if not longest:
        return [np.empty(0) for _ in evidence]
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    starts = np.concatenate([[0], np.cumsum(active)])
    flat, own = np.empty(starts[-1]), []
    for row, i in enumerate(order):
        own.append(starts[:len(evidence[i])] + row)
        flat[own[-1]] = evidence[i]
    odds = np.exp(np.clip(flat, -30, 30))
    (t00, t01), (t10, t11) = np.exp(moves)
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    state = odds[:active[0]]
    forward[:active[0]] = state
    for t in range(1, longest):
        a, b = starts[t], starts[t + 1]
        before = state[:b - a]
        state = odds[a:b] * (t01 + t11 * before) / (t00 + t10 * before)
        forward[a:b] = state
    for t in range(longest - 2, -1, -1):
        a, b = starts[t + 1], starts[t + 2]
        after = odds[a:b] * backward[a:b]
        backward[starts[t]:starts[t] + b - a] = (t10 + t11 * after) / (t00 + t01 * after)
    chance = forward * backward
    chance /= 1 + chance
    out: list[np.ndarray] = [np.empty(0)] * len(evidence)
    for i, places in zip(order, own):
        out[i] = chance[places]
    return out


def document_features(marginals: Sequence[np.ndarray]) -> np.ndarray:
    """Constant, log of expected toxic words, their share (times 20), highest chance, log of length."""
    rows = [(1.0, math.log1p(m.sum()), min(1.0, 20 * m.sum() / len(m)), m.max(), math.log1p(len(m)) / 5) if len(m)
            else (1.0, 0.0, 0.0, 0.0, 0.0) for m in marginals]
    return np.array(rows).reshape(-1, 5)


def suspicious_features(texts: Sequence[list[str]], toxic: np.ndarray) -> set[str]:
    """Features whose share of toxic documents is high beyond chance, counting all features tested."""
    counts: Counter[str] = Counter()
    bad: Counter[str] = Counter()
    for words, y in zip(texts, toxic):
        found_here = {f for w in set(words) for f in word_features(w)}
        counts.update(found_here)
        if y:
            bad.update(found_here)
    base = min(max(toxic.mean(), 1e-9), 1 - 1e-9)
    need = math.log(sum(n >= 5 for n in counts.values()) + 1) + 1  # rarer ones can't be significant
    found = set()
    for feature, k in bad.items():
        n = counts[feature]
        share = k / n
        if n < 5 or share <= min(0.5, 3 * base):
            continue
        excess = k * math.log(share / base) + (n - k and (n - k) * math.log((1 - share) / (1 - base)))
        if excess >= need:
            found.add(feature)
    return found


def fit_chain(sequences: list[list[str]], tags: list[np.ndarray], rounds: int = 80) -> ToxicityModel:
    """Maximise the likelihood of tagged word sequences, with a small penalty on the weights (Adam)."""
    ids: dict[str, int] = {}
    tokens = [np.array([ids.setdefault(w, len(ids)) for w in s], dtype=np.int64) for s in sequences]
    features = [[feature_bucket(f) for f in word_features(w)] for w in ids]
    of_word = np.repeat(np.arange(len(features)), [len(f) for f in features])
    of_feature = np.array([f for fs in features for f in fs], dtype=np.int64)
    length = max(map(len, tokens))
    grid, mask, truth = (np.zeros((length, len(tokens)), dtype=t) for t in (np.int64, bool, float))
    for j, (t, y) in enumerate(zip(tokens, tags)):
        grid[:len(t), j], mask[:len(t), j], truth[:len(t), j] = t, True, y
    params = np.zeros(BUCKETS + 5)  # features, bias, moves
    params[-5] = -3.0
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    pairs = mask[1:]
    total = mask.sum()
    seen = [(pairs * (truth[:-1] == a) * (truth[1:] == b)).sum() for a in (0, 1) for b in (0, 1)]
    for step in range(1, rounds + 1):
        own = np.bincount(of_word, params[of_feature], minlength=len(ids)) + params[-5]
        odds = np.exp(np.clip(own[grid], -30, 30))
        move = np.exp(params[-4:]).reshape(2, 2)
        alpha, beta = np.empty((length, 2, grid.shape[1])), np.ones((length, 2, grid.shape[1]))
        alpha[0] = [np.ones(grid.shape[1]), odds[0]]
        alpha[0] /= alpha[0].sum(0)
        for t in range(1, length):
            alpha[t] = move.T @ alpha[t - 1]
            alpha[t, 1] *= odds[t]
            alpha[t] /= alpha[t].sum(0)
        for t in range(length - 2, -1, -1):
            after = beta[t + 1].copy()
            after[1] *= odds[t + 1]
            beta[t] = np.where(mask[t + 1], move @ after, 1.0)
            beta[t] /= beta[t].sum(0)
        joint = alpha * beta
        chance = joint[:, 1] / joint.sum(1)
        error = (chance - truth) * mask
        by_word = np.bincount(grid.ravel(), error.ravel(), minlength=len(ids))
        slope = np.zeros_like(params)
        slope[:BUCKETS] = np.bincount(of_feature, by_word[of_word], minlength=BUCKETS)
        slope[-5] = by_word.sum()
        both = np.array([alpha[:-1, a] * move[a, b] * (odds[1:] if b else 1.0) * beta[1:, b] for a in (0, 1) for b in (0, 1)])
        slope[-4:] = (both / both.sum(0) * pairs).sum((1, 2)) - seen
        slope = slope / total * 1000 + 0.01 * params
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        params -= 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
    return ToxicityModel(params[:BUCKETS].copy(), float(params[-5]), params[-4:].reshape(2, 2).copy(), np.array([-3.0, 1.0, 0, 0, 0]))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method; the penalty spares the constant."""
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(texts: Sequence[str], toxic: Sequence[int]) -> ToxicityModel:
    """Fit on labelled texts: every third one serves for the document score, the others for the chain.

    Beyond the first eight segments of a text, the chain learns only from those with a suspicious word.

    Without both classes among them the model scores every text by the share of toxic ones.
    """
    labels = np.array(toxic, dtype=float)
    pool: dict[str, str] = {}  # one copy of each word
    words = [[pool.setdefault(w, w) for w in TOKEN.findall(t)] for t in texts]
    chain = np.arange(len(words)) % 3 != 2
    bad = suspicious_features([ws for ws, c in zip(words, chain) if c], labels[chain]) if chain.any() else set()
    sequences, tags = [], []
    for ws, y, c in zip(words, labels, chain):
        if c and ws:
            marks = np.array([bool(y) and not bad.isdisjoint(word_features(w)) for w in ws], dtype=float)
            for start in range(0, len(ws), SEGMENT):
                if marks[start:start + SEGMENT].any() or start < 8 * SEGMENT:
                    sequences.append(ws[start:start + SEGMENT])
                    tags.append(marks[start:start + SEGMENT])
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.01
    if not any(t.any() for t in tags):
        constant = np.array([math.log(share / (1 - share)), 0, 0, 0, 0])
        return ToxicityModel(np.zeros(BUCKETS), -10.0, np.zeros((2, 2)), constant)
    model = fit_chain(sequences, tags)
    judged = ~chain if 0 < labels[~chain].sum() < (~chain).sum() else np.ones(len(words), dtype=bool)
    marginals = chain_marginals([model.evidence(ws) for ws, j in zip(words, judged) if j], model.moves)
    model.document = fit_logistic(document_features(marginals), labels[judged])
    return model


PIECES = 10  # of a long text that is learned from


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int, max_chars: int = 10_000) -> pd.DataFrame:
    """Up to ``max_docs`` labelled texts of each class, in a random but fixed order.

    ``labels`` has ``doc_id`` and the column ``label`` (0 or 1).  Of documents longer than ``max_chars``, as many
    characters are taken here (never when scoring) in ``PIECES`` pieces from all over the text, so the sample is
    bounded in bytes too.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("y"))
    order = F.xxhash64(F.lit("sample"), "doc_id")
    picked = known.where("y = 1").orderBy(order, "doc_id").limit(max_docs).unionAll(
        known.where("y = 0").orderBy(order, "doc_id").limit(max_docs))
    size, step = max_chars // PIECES, (F.length("text") - max_chars // PIECES) / (PIECES - 1)
    pieces = [F.substring("text", F.floor(step * i).cast("int") + 1, F.lit(size)) for i in range(PIECES)]
    part = F.when(F.length("text") <= max_chars, F.col("text")).otherwise(F.concat_ws("\n", *pieces))
    rows = (docs.where(F.col("text").isNotNull()).select("doc_id", part.alias("text"))
            .join(F.broadcast(picked), "doc_id")  # at most twice max_docs ids
            .withColumn("o", order))
    return rows.toPandas().sort_values(["o", "doc_id", "text"], ignore_index=True).drop_duplicates("doc_id", ignore_index=True)


def score_toxicity(docs: DataFrame, model: ToxicityModel, spans: bool = True) -> DataFrame:
    """``doc_id, score, spans`` of every row of ``docs``.

    A span gives the first and the last-plus-one character of a run of toxic
    words.  Null and empty texts have no spans and score as texts without a
    toxic word.  Other columns are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        for batch in batches:
            for start in range(0, len(batch), 4000):
                part = batch.iloc[start:start + 4000]
                texts = [t or "" for t in part["text"]]
                marginals = chain_marginals([fitted.evidence(TOKEN.findall(t)) for t in texts], fitted.moves)
                value = document_features(marginals) @ fitted.document
                out = pd.DataFrame({"doc_id": part["doc_id"].array, "score": 1 / (1 + np.exp(-np.clip(value, -30, 30)))})
                if spans:
                    out["spans"] = [toxic_runs(t, m) for t, m in zip(texts, marginals)]
                yield out

    return docs.select("doc_id", "text").mapInPandas(
        score, "doc_id long, score double" + ", spans array<struct<start: int, end: int>>" * spans)


def toxic_runs(text: str, marginals: np.ndarray) -> list[dict[str, int]]:
    """Character spans of neighbouring words whose chance of being toxic is above one half."""
    runs: list[dict[str, int]] = []
    bad = marginals > 0.5
    if bad.any():
        for i, word in enumerate(TOKEN.finditer(text)):
            if bad[i]:
                if runs and i and bad[i - 1]:
                    runs[-1]["end"] = word.end()
                else:
                    runs.append({"start": word.start(), "end": word.end()})
    return runs


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text falls in this fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str, max_docs: int = 3000) -> DataFrame:
    """Toxicity of each row of ``documents``; a third of the ids is held out from the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~in_fold("doc_id", 3, 1))
    sample = training_sample(docs, labels, "toxic", max_docs)
    scored = score_toxicity(docs, fit_toxicity(list(sample["text"]), list(sample["y"])))
    return scored.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
