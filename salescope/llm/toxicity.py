"""Toxicity scores from weak supervision: many voters, a label model, a linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Insults by kind; a voter each.
INSULTS = {
    "mind": "idiot idiots stupid moron morons dumb imbecile fool clown brainless",
    "worth": "worthless trash garbage scum loser losers pathetic useless vermin",
    "disgust": "disgusting gross vile filthy repulsive ugly",
    "hate": "hate kill die destroy",
    "german": "idiot dumm dummkopf trottel abschaum versager ekelhaft",
    "french": "idiot stupide imbecile abruti ordure nul",
    "spanish": "idiota estupido imbecil basura escoria inutil",
}
#: Patterns of shape; a voter each.
SHAPES = {
    "insulted": r"\byou(?:'re| are)?(?: an?| such an?)? (?:idiot|moron|loser|clown|stupid|pathetic)\b",
    "shouting": r"(?:\b[A-Z]{4,}\b\W+){3}",
    "marks": r"[!?]{3}|[#$%&*]{3}",
}

_WORD = re.compile(r"[^\W\d_]+")
_SHAPES = [re.compile(pattern) for pattern in SHAPES.values()]
_LEXICONS = [frozenset(words.split()) for words in INSULTS.values()]
STEMS = range(4, 8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _terms(word: str) -> list[str]:
    """The word and its stems (its first letters, marked by a dash)."""
    return [word, *(f"{word[:size]}-" for size in STEMS if len(word) > size)]


def induce_terms(texts: Sequence[str], toxic: np.ndarray, most: int, support: int = 3) -> list[str]:
    """Words and stems that labelled toxic texts hold far more often than others, strongest first."""

    def texts_with_term(label: int, wanted: Container[str] | None = None) -> Counter:
        seen: Counter = Counter()
        for text, own in zip(texts, toxic):
            if own == label:
                terms = {term for word in set(_WORD.findall(text.lower())) for term in _terms(word)}
                seen.update(terms if wanted is None else (term for term in terms if term in wanted))
        return seen

    hits = {term: count for term, count in texts_with_term(1).items() if count >= support}
    others = texts_with_term(0, hits)
    n_clean, n_toxic = max(1, int((toxic == 0).sum())), max(1, int((toxic == 1).sum()))
    strength = {
        term: np.log((count + 0.1) / n_toxic) - np.log((others[term] + 1) / n_clean) + 0.5 * np.log(count)
        for term, count in hits.items()
        if count / n_toxic > 3 * others[term] / n_clean
    }
    return sorted(strength, key=lambda term: (-strength[term], term))[:most]


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probability that each text is toxic, from all voters and the given label.

    Expectation maximisation over a mixture of two classes. A voter's accuracy
    is how often it fires in either class. Voters that fire together beyond
    what the class explains are correlated, and share their weight. The given
    label is one more voter, independent of the others.
    """
    votes = np.column_stack([votes, labels]).astype(np.float64)
    belief = np.clip(labels.astype(np.float64), 0.05, 0.95)
    for _ in range(rounds):
        fires = [(weight @ votes + 0.5) / (weight.sum() + 1) for weight in (1 - belief, belief)]
        rest = votes - np.outer(belief, fires[1]) - np.outer(1 - belief, fires[0])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        together = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 0)
        together[-1] = together[:, -1] = 0
        share = 1 / (1 + together.sum(axis=1))
        on = np.log(fires[1] / fires[0]) * share
        off = np.log((1 - fires[1]) / (1 - fires[0])) * share
        prior = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        belief = _sigmoid(np.log(prior / (1 - prior)) + votes @ on + (1 - votes) @ off)
    return belief


@dataclass
class ToxicityModel:
    """A linear classifier over terms, lexicons and shapes."""

    terms: dict[str, int]
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self._known: dict[str, tuple[int, ...]] = {}

    def features(self, text: str) -> np.ndarray:
        """How often (as a logarithm) each term, lexicon and shape occurs in the whole text."""
        found = np.zeros(len(self.terms) + len(_LEXICONS) + len(_SHAPES))
        if len(self._known) > 200_000:
            self._known.clear()
        for word, count in Counter(_WORD.findall(text.lower())).items():
            if (places := self._known.get(word)) is None:
                places = [self.terms[term] for term in _terms(word) if term in self.terms]
                places += [len(self.terms) + i for i, lexicon in enumerate(_LEXICONS) if word in lexicon]
                places = self._known[word] = tuple(places)
            for place in places:
                found[place] += count
        for i, shape in enumerate(_SHAPES, len(self.terms) + len(_LEXICONS)):
            found[i] = shape.search(text) is not None
        return np.log1p(found)

    def score(self, text: str) -> float:
        return float(_sigmoid(self.features(text) @ self.weights + self.bias))


def train(
    texts: Sequence[str], labels: Sequence[int], most_terms: int = 1500, voters: int = 64, steps: int = 400
) -> ToxicityModel:
    """Fit the voters, the label model and the classifier on labelled texts.

    Besides the fixed lexicons and shapes, the strongest terms of the labelled
    texts vote, each alone. The classifier learns from the label model's
    probabilities. Without labelled texts every text scores 0.5 at most.
    """
    toxic = np.array(labels, np.int64)
    terms = induce_terms(texts, toxic, most_terms) if len(toxic) else []
    model = ToxicityModel({term: i for i, term in enumerate(terms)}, np.zeros(len(terms) + len(_LEXICONS) + len(_SHAPES)), 0.0)
    if not len(toxic) or toxic.min() == toxic.max():
        model.bias = -5.0 if len(toxic) and not toxic.any() else 0.0
        return model
    found = np.empty((len(texts), len(model.weights)), np.float32)
    for row, text in zip(found, texts):
        row[:] = model.features(text)
    strongest = np.r_[: min(voters, len(terms)), len(terms) : found.shape[1]]
    belief = label_model(found[:, strongest] > 0, toxic)
    weights, bias = model.weights, np.log(belief.mean() / (1 - belief.mean()))
    speed = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):  # Adam on the cross-entropy, with a small penalty
        error = _sigmoid(found @ weights.astype(np.float32) + bias) - belief
        slope = np.append(found.T @ error.astype(np.float32) / len(error) + 2e-5 * weights, error.mean())
        speed = 0.9 * speed[0] + 0.1 * slope, 0.99 * speed[1] + 0.01 * slope**2
        move = 0.05 * (speed[0] / (1 - 0.9**step)) / (np.sqrt(speed[1] / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    model.weights, model.bias = weights, float(bias)
    return model


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_toxic: int = 1500, most_clean: int = 3000
) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents that are not held out.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic``. At most
    ``most_toxic`` and ``most_clean`` documents of either class, chosen by a
    hash of their ids, reach the Spark driver. Rows with a null id or label are
    not used.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out()
    )
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = (
        known.filter("toxic = 1").orderBy(*order).limit(most_toxic)
        .unionByName(known.filter("toxic = 0").orderBy(*order).limit(most_clean))
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda row: (row.doc_id, row.text or "", row.toxic))
    return train([row.text or "" for row in rows], [row.toxic for row in rows])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of every whole text from 0 to 1; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(value.as_py() or "") for value in texts], pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every document with a model trained on ``labels``.

    Returns ``doc_id, held_out, score, predicted``, one row per row of
    ``docs``. Only the text decides a score. A null or empty text scores as a
    text without any sign of toxicity. Without usable labels all texts score
    0.5, which predicts 0. An empty table gives no rows.
    """
    texts = docs.select("doc_id", "text")
    scored = texts.select("doc_id", toxicity_score(fit_toxicity(texts, labels), F.col("text")).alias("score"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
