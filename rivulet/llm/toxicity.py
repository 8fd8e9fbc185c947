"""Toxic clauses, found by a weighted finite-state grammar.

Every word becomes a symbol: an insult, a threat, a target, a negation, a
reporting verb, the end of a clause, or any other word.  Small transducers
follow one kind of context each (is somebody addressed, is it negated, is it
somebody else's speech) and are composed into one machine.  It tags each
insult and threat of a clause with its context, so that "you idiot" and "he
did not call anyone an idiot" count differently.  The insults and the weight
of each context are learnt from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.labelled import id_remainder, labelled_sample
from rivulet.llm.lineage import saved
from rivulet.llm.subwords import SegmentCache
from rivulet.session import ship_package

TOXIC_SCORE = 0.7
TOKENS = re.compile(r"[^\W\d_]+|[.!?;\n]")

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)

#: Words of the grammar in English, German, French and Spanish.
WORDS = {
    THREAT: "kill hurt destroy murder töten umbringen tuer frapper matar golpear",
    TARGET: "you your yours he she they him her them du dich dein ihr euch tu toi vous tú usted ustedes",
    NEGATION: "not never no nobody nicht nie kein keine jamais aucun nunca nadie",
    REPORT: "said says called reported wrote quoted claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}


@dataclass
class Transducer:
    """A machine over symbols.  A symbol without a transition leaves the state
    as it is; the end of a clause leads back to state 0.  ``tag[state]`` is
    what the machine says about a word met in that state."""

    moves: dict[tuple[int, int], int]
    tag: list[tuple[int, ...]]

    def next(self, state: int, symbol: int) -> int:
        return 0 if symbol == END else self.moves.get((state, symbol), state)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that follows both and says what both say."""
    states, moves = [(0, 0)], {}
    for number, (a, b) in enumerate(states):  # grows while new pairs are reached
        for symbol in range(END + 1):
            pair = (first.next(a, symbol), second.next(b, symbol))
            if pair not in states:
                states.append(pair)
            moves[number, symbol] = states.index(pair)
    return Transducer(moves, [first.tag[a] + second.tag[b] for a, b in states])


#: Whether the clause has addressed somebody so far.
ADDRESSED = Transducer({(0, TARGET): 1}, [(0,), (1,)])
#: A negation reaches over the next three words.
NEGATED = Transducer(
    {(s, NEGATION): 4 for s in range(5)} | {(s, x): s - 1 for s in (1, 2, 3, 4) for x in (OTHER, TARGET, REPORT, INSULT, THREAT)},
    [(0,), (1,), (1,), (1,), (1,)],
)
#: What follows a reporting verb in a clause is somebody else's speech.
REPORTED = Transducer({(0, REPORT): 1}, [(0,), (1,)])
GRAMMAR = compose(compose(ADDRESSED, NEGATED), REPORTED)


@dataclass
class ToxicityModel:
    """Learnt insults with their strength (whole words, and word beginnings
    with many endings) and the weights of the matches' contexts."""

    words: dict[str, float] = field(default_factory=dict)
    beginnings: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(6))

    def __post_init__(self) -> None:
        self.grammar_words = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
        self.symbols = SegmentCache(self.symbol, 500_000)

    def __reduce__(self):
        return ToxicityModel, (self.words, self.beginnings, self.weights)

    def strength(self, token: str) -> float:
        """The largest learnt log odds that apply to a word; 0 if none."""
        return max(self.words.get(token, 0.0), *(self.beginnings.get(token[:k], 0.0) for k in BEGINNINGS))

    def symbol(self, token: str) -> int:
        if self.strength(token):
            return INSULT
        return self.grammar_words.get(token, END if token in ".!?;\n" else OTHER)

    def matches(self, text: str | None) -> list[float]:
        """A constant, then the summed strength of the insults that are plain,
        addressed, negated and reported, and the number of open threats, each
        as a logarithm."""
        sums = [0.0] * 5
        tokens = TOKENS.findall(text.lower()) if text else []
        symbols = bytes(map(self.symbols.__getitem__, tokens))
        if INSULT in symbols or THREAT in symbols:
            state = 0
            for token, symbol in zip(tokens, symbols, strict=True):
                state = GRAMMAR.moves[state, symbol]
                if symbol == INSULT:
                    addressed, negated, reported = GRAMMAR.tag[state]
                    sums[3 if reported else 2 if negated else 1 if addressed else 0] += self.strength(token)
                elif symbol == THREAT and not any(GRAMMAR.tag[state][1:]):
                    sums[4] += 1
        return [1.0, *map(math.log1p, sums)]

    def score(self, matches: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(matches @ self.weights, -500, 500)))


BEGINNINGS = (4, 5, 6)


def learn_insults(sample: DataFrame, most: int = 5_000) -> tuple[dict[str, float], dict[str, float]]:
    """Words and word beginnings that stand almost only in toxic documents,
    each with its log odds against the share of toxic documents.

    An entry needs nine toxic documents in ten and more toxic documents than
    chance gives any of as many words.  A beginning also needs five endings.
    At most the ``most`` strongest of each kind are returned.
    """
    documents = sample.select("label", F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("words"))
    words = (
        documents.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    )
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return {}, {}
    beginnings = (
        words.select("*", F.explode(F.array(*(F.when(F.length("word") > k, F.substring("word", 1, k)) for k in BEGINNINGS))).alias("beginning"))
        .where("beginning is not null")
        .groupBy("beginning")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"), F.count_if(F.col("toxic") > 0).alias("endings"))
    )

    def strongest(entries: DataFrame, name: str) -> dict[str, float]:
        rate = F.col("toxic") / F.col("n")
        against = F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share))).otherwise(0.0)
        evidence = F.col("n") * (rate * F.log(rate / share) + against)
        likely = entries.where(rate >= 0.9).withColumn("evidence", evidence).where(F.col("evidence") > math.log(50_000))
        strength = F.log((F.col("toxic") + 0.5) / (F.col("n") - F.col("toxic") + 0.5)) - math.log(share / (1 - share))
        return {r[0]: r[1] for r in likely.orderBy(F.desc("evidence"), name).limit(most).select(name, strength).collect()}

    return strongest(words, "word"), strongest(beginnings.where("endings >= 5"), "beginning")


def fit_contexts(model: ToxicityModel, matches: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> None:
    """Weights of the contexts, by logistic regression with Newton steps."""
    weights = np.zeros(matches.shape[1])
    for _ in range(30):
        likely = 1 / (1 + np.exp(-np.clip(matches @ weights, -30, 30)))
        gradient = matches.T @ (toxic - likely) - penalty * weights
        curvature = (matches * (likely * (1 - likely))[:, None]).T @ matches + penalty * np.eye(len(weights))
        weights = weights + np.linalg.solve(curvature, gradient)
    model.weights = weights


def learn_toxicity(documents: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = 20_000) -> ToxicityModel:
    """Learn from at most ``sample_rows`` documents with a ``toxic`` label (0 or
    1).  Without toxic and harmless documents there is nothing to learn, and
    every document scores 0.5, which is below the bar."""
    ship_package(documents.sparkSession)
    sample = saved(labelled_sample(documents, labels, "toxic", usable, sample_rows))
    model = ToxicityModel(*learn_insults(sample))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = pa.array([model.matches(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), matches], ["label", "matches"])

    rows = sample.mapInArrow(describe, "label int, matches array<double>").collect()
    if len({r.label for r in rows}) == 2:
        fit_contexts(model, np.array([r.matches for r in rows]), np.array([r.label for r in rows], dtype=float))
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", to: str = "toxicity_score") -> DataFrame:
    """``df`` with a score from 0 to 1 in column ``to``, higher for toxic texts.

    Null and empty texts have no matches and score like any harmless text.
    Other columns and repeated rows stay; a column already named ``to`` is
    replaced.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            if batch.num_rows:
                scores = own.score(np.array([own.matches(t) for t in batch.column(text).to_pylist()]))
                kept = [n for n in batch.schema.names if n != to]
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(scores)], [*kept, to])

    rest = df.drop(to)
    return rest.mapInArrow(score, T.StructType([*rest.schema, T.StructField(to, T.DoubleType())]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; the
    last third is held out to measure the accuracy."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = learn_toxicity(documents, labels, id_remainder("doc_id", 3) != 1)
    return score_toxicity(documents, model, to="score").select(
        "doc_id",
        F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
