"""Toxicity scores from a weighted finite-state grammar of clauses.

A lexical transducer turns each word into a tag: an insult of some weight, a
threatening act, an intent, a person addressed, a negation or a verb of
reporting. The scope transducers read a clause's tags side by side and weigh
each insult or carried-out threat by what surrounds it: aimed at someone it
counts more, negated or reported it counts less. A text's score is the logistic
value of what its clauses add up to. The insults and their weights, beyond a
short base list, are learnt from labelled texts as word beginnings, so that
inflected forms match in any language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_TEXTS = 20_000
STEM_LENGTHS = range(3, 11)
LEAST_TEXTS = 4
LEAST_WEIGHT = 1.5
BASE_WEIGHT = 3.0
CACHED_WORDS = 250_000

INSULTS = "idiot moron imbecile stupid worthless pathetic scum loser trash disgusting clown".split()
PERSONS = "you your you're u".split()
# In these words' languages, the person can stand before the act: "ich werde dich ...".
EARLY_PERSONS = "du dich dir dein ihr euch tu te toi vous ton tú usted ustedes vosotros".split()
NEGATIONS = "not never isn't aren't wasn't don't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says wrote claimed called quoted sagte schrieb nannte disait écrit dijo escribió llamó".split()
INTENTS = "will gonna shall i'll we'll werde werden vais allons voy vamos".split()
THREATS = "kill hurt beat burn shoot stab strangle töten schlagen erschießen tuer frapper brûler matar golpear quemar".split()

TAGS = {w: tag for tag, words in (("y", PERSONS), ("d", EARLY_PERSONS), ("n", NEGATIONS), ("s", REPORTS), ("w", INTENTS), ("t", THREATS), ("o", ["no"])) for w in words}
OTHER, END, COLON = "-", ".", ":"
# Insults carry their weight in the tag: A is one step of weight, P sixteen.
LEVELS = "ABCDEFGHIJKLMNOP"
STEP = 0.5
WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*|[.!?;:]")
CHARGED = re.compile(f"[{LEVELS}t]")


@dataclass(frozen=True)
class Transducer:
    """`arcs` leads from (state, tag) to the next state; without an arc for the
    tag, the one for any tag ("*") holds, else the state stays. A colon leads
    back to the start, unless the state outlasts it. An insult read in a state
    is multiplied by its gain."""

    start: str
    arcs: dict[tuple[str, str], str]
    gain: dict[str, float] = field(default_factory=dict)
    outlasts_colon: bool = False

    def step(self, state: str, tag: str) -> str:
        if tag == COLON:
            return state if self.outlasts_colon else self.start
        return self.arcs.get((state, tag)) or self.arcs.get((state, "*")) or state


TARGET = Transducer("nobody", {("nobody", "y"): "someone", ("nobody", "d"): "someone"}, {"someone": 1.5})
NEGATION = Transducer(
    "plain",
    {("plain", "n"): "negated 3", ("negated 3", "*"): "negated 2", ("negated 2", "*"): "negated 1", ("negated 1", "*"): "plain"},
    {"negated 3": 0.3, "negated 2": 0.3, "negated 1": 0.3},
)
REPORT = Transducer("own words", {("own words", "s"): "reported"}, {"reported": 0.5}, outlasts_colon=True)
THREAT = Transducer(
    "idle",
    {
        ("idle", "w"): "intent", ("intent", "t"): "act", ("act", "y"): "threat", ("act", "d"): "threat", ("intent", "n"): "idle", ("threat", "*"): "idle",
        ("intent", "d"): "aimed", ("aimed", "t"): "threat", ("aimed", "n"): "idle",
        # Right before the intent, as in "te voy a ...".
        ("idle", "d"): "person", ("person", "d"): "person", ("person", "w"): "aimed", ("person", "*"): "idle",
        # "no te voy a ..." takes it back beforehand.
        ("idle", "o"): "denied", ("person", "o"): "denied", ("denied", "d"): "denied", ("denied", "*"): "idle",
    },
)
SCOPES = (TARGET, NEGATION, REPORT)
THREAT_WEIGHT = 6.0


class Grammar:
    """The composed transducers with a lexicon of insults and a calibration."""

    def __init__(self, stems: dict[str, float], bias: float = -3.0, slopes: tuple[float, float] = (1.0, 1.0)):
        self.stems = {w + "$": BASE_WEIGHT for w in INSULTS} | stems
        self.bias, self.slopes = bias, slopes
        self.tags: dict[str, str] = {}
        self.arcs: dict[tuple, tuple] = {}

    def tag(self, word: str) -> str:
        """The lexical transducer: the weightiest stem that the word starts
        with, or the whole word, marked by a final $."""
        if word in ".!?;:":
            return COLON if word == ":" else END
        weight = max((self.stems.get(s, 0.0) for s in stems_of(word)), default=0.0)
        if weight:
            return LEVELS[min(len(LEVELS), max(1, round(weight / STEP))) - 1]
        return TAGS.get(word, OTHER)

    def tagged(self, text: str) -> str:
        """The tags of a text. Each blank-free piece is looked up once."""
        out = []
        for piece in text.split():
            if (tags := self.tags.get(piece)) is None:
                self.tags[piece] = tags = "".join(map(self.tag, WORD.findall(piece.lower())))
            out.append(tags)
        return "".join(out)

    def arc(self, states: tuple, tag: str) -> tuple[tuple, float]:
        """One move of the composed automaton, and the weight it adds."""
        if (found := self.arcs.get((states, tag))) is None:
            *scopes, threat = states
            added = 0.0
            if tag in LEVELS:
                added = STEP * (LEVELS.index(tag) + 1) * math.prod(t.gain.get(s, 1.0) for t, s in zip(SCOPES, scopes))
            following = THREAT.step(threat, tag)
            if following == "threat":
                added += THREAT_WEIGHT * math.prod(t.gain.get(s, 1.0) for t, s in zip(SCOPES[1:], scopes[1:]))
            found = (*(t.step(s, tag) for t, s in zip(SCOPES, scopes)), following), added
            self.arcs[states, tag] = found
        return found

    def clause(self, tags: str) -> float:
        states, total = (*(t.start for t in SCOPES), THREAT.start), 0.0
        for tag in tags:
            states, added = self.arc(states, tag)
            total += added
        return total

    def features(self, text: str | None) -> tuple[float, float]:
        """What the clauses add up to, and that as a share of the text."""
        tags = self.tagged(text or "")
        if len(self.tags) > CACHED_WORDS:
            self.tags.clear()
        total = sum(self.clause(clause) for clause in tags.split(END) if CHARGED.search(clause))
        return math.log1p(total), math.log1p(100 * total / (len(tags) + 20))

    def score(self, text: str | None) -> float:
        a, b = self.features(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + self.slopes[0] * a + self.slopes[1] * b))))


def stems_of(word: str) -> list[str]:
    return [*(word[:n] for n in STEM_LENGTHS if n <= len(word)), word + "$"]


def stem_counts(rows: DataFrame, among: set[str] | None = None) -> dict[str, int]:
    """In how many of the texts each stem occurs, for stems `among` a given set
    or in LEAST_TEXTS texts at least."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                stems = {s for w in set(WORD.findall(text.as_py().lower())) for s in stems_of(w)}
                n.update(stems if among is None else stems & among)
        yield pa.RecordBatch.from_pydict({"stem": pa.array(n.keys(), pa.string()), "n": pa.array(n.values(), pa.int64())})

    counts = rows.select("text").mapInArrow(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))
    return {r.stem: r.n for r in counts.where(F.col("n") >= (LEAST_TEXTS if among is None else 1)).collect()}


def learn_stems(toxic: DataFrame, clean: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Stems that mark toxic texts, weighted by the logarithm of how much more
    often they occur there."""
    inside = stem_counts(toxic)
    outside = stem_counts(clean, set(inside))
    weight = {s: math.log((n + 0.5) / (n_toxic + 1) * (n_clean + 1) / (outside.get(s, 0) + 0.5)) for s, n in inside.items()}
    strong = {s: w for s, w in weight.items() if w >= LEAST_WEIGHT}
    # Of stems that occur in the same texts, only the longest stays.
    covered = {s[:-1] for s in strong if inside.get(s[:-1], 0) <= 1.02 * inside[s]}
    return {s: w for s, w in strong.items() if s not in covered}


def calibrate(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight ridge, by Newton's method."""
    x = np.c_[np.ones(len(features)), features]
    ridge = np.diag([0.01, 0.1, 0.1])
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = SAMPLE_TEXTS) -> Grammar:
    """Learns from about `sample` labelled texts, drawn by the hash of their
    key. Rows without text or label are passed over. Without labelled texts of
    both kinds the base list stands alone."""
    known = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    share = min(1.0, sample / max(1, known.count()))
    # The sample bounds what is broadcast.
    drawn = F.broadcast(known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(drawn, "key").where("text is not null").checkpoint()
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Grammar({})
    grammar = Grammar(learn_stems(rows.where("toxic = 1"), rows.where("toxic = 0"), sizes[1], sizes[0]))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([grammar.features(t) for t in batch["text"]]).reshape(-1, 2)
            yield pd.DataFrame({"total": found[:, 0], "share": found[:, 1], "toxic": batch["toxic"]})

    seen = rows.mapInPandas(features, "total double, share double, toxic int").toPandas()
    bias, *slopes = calibrate(seen[["total", "share"]].to_numpy(), seen["toxic"].to_numpy()).tolist()
    grammar.bias, grammar.slopes = bias, tuple(slopes)
    return grammar


def toxicity(spark: SparkSession, text: str | Column, grammar: Grammar) -> Column:
    """The toxicity (0 to 1) of each whole text. Null and empty texts get the
    score of a text without any match."""
    shared = spark.sparkContext.broadcast(grammar)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
