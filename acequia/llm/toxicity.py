"""Toxicity scoring by maximum-scoring segment search.

1. Log-odds for each term (a word or its byte prefix) are estimated from labelled documents under a Dirichlet prior.
   Terms strongly associated with toxic text form the lexicon; all other words share one slightly negative score.
2. A linear-time scan finds every maximal scoring passage of a text (Ruzzo and Tompa, 1999).
3. The top passage score of a clean text follows an extreme-value distribution that depends on text length (Karlin
   and Altschul, 1990 and 1993). This null distribution determines which passages are significant and their combined
   evidence.
4. Logistic regression calibrates that evidence into a probability. Both the null distribution and the calibration
   are fitted on out-of-fold scores.

As a result, a short insult is not diluted by a long text, and a long clean text is not penalised for its length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.llm.corpus import (
    SUB_BATCH_BYTES,
    flat_map_texts,
    apply_text_udf,
    materialize_step,
    broadcast_with_code,
    expand_struct,
)
from acequia.llm.words import ALPHANUMERIC, TokenizedTexts, mix64
from acequia.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
MAX_EXAMPLES = 200_000
MAX_TERMS = 100_000

STEM_BYTES = (4, 5, 6, 8)
NUM_FOLDS = 4

# Dirichlet prior pseudo-count per term, in documents, split between the classes in proportion to their size.
PRIOR_DOCUMENTS = 1.0
# Lexicon terms need an odds ratio of about 20 or more and a log-likelihood ratio against chance of at least 8.
MIN_LOG_ODDS = 3.0
MIN_SUPPORT = 8.0
# Maximum p-value of a significant passage, relative to clean texts of the same length.
SIGNIFICANCE_LEVEL = 0.05

_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
]
_PREDICTION_SCHEMA = "score double, passages array<struct<start int, end int, log_odds double, p_value double>>"

Passage = tuple[int, int, float]


def find_maximal_segments(
    positions: list[int], scores: list[float], other_score: float
) -> list[Passage]:
    """Return (start, end, score) for all maximal scoring segments, in time linear in the number of positive scores.

    The input is sparse: positive ``scores`` at the ascending ``positions``, and ``other_score`` everywhere else.
    """
    # Each entry: start, end, cumulative score before and after, and the index of the nearest entry that starts lower.
    stack: list[tuple[int, int, float, float, int]] = []
    total, end_pos = 0.0, 0
    for position, score in zip(positions, scores):
        start, start_total = position, total + (position - end_pos) * other_score
        total, end_pos = start_total + score, position + 1
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= start_total:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= total:
                break
            start, _, start_total, _, next_lower_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((start, end_pos, start_total, total, lower_idx))
    return [
        (start, end, end_total - start_total)
        for start, end, start_total, end_total, _ in stack
    ]


def _hash_terms(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, and the word index of each hash."""
    terms = [tokens.hashes]
    word_indices = [np.arange(len(tokens))]
    for stem_size in STEM_BYTES:
        stemmable_idx = np.flatnonzero(tokens.ends - tokens.starts > stem_size)
        terms.append(
            mix64(tokens.leading_bytes(tokens.starts[stemmable_idx], stem_size))
        )
        word_indices.append(stemmable_idx)
    return np.concatenate(terms).view(np.int64), np.concatenate(word_indices)


class Lexicon:
    """Log-odds of the terms that indicate toxic text, plus a default score for all other words.

    ``counts`` holds each term's clean and toxic document frequencies; ``totals`` holds their sums over all terms.
    """

    def __init__(self, terms: np.ndarray, counts: np.ndarray, totals: np.ndarray):
        class_priors = ((totals + 1) / (totals + 1).sum())[:, None]
        log_clean, log_toxic = np.log(counts / class_priors + PRIOR_DOCUMENTS)
        expected = np.maximum(counts.sum(axis=0), 1) * class_priors
        support = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
        selected = np.flatnonzero(
            (log_toxic - log_clean >= MIN_LOG_ODDS) & (support >= MIN_SUPPORT)
        )
        self.terms = pd.Index(terms[selected])
        self.log_odds = (log_toxic - log_clean)[selected]
        log_clean_other, log_toxic_other = np.log1p(
            -counts[:, selected].sum(axis=1) / (totals + 1)
        )
        self.other_score = float(log_toxic_other - log_clean_other)

    def passages(self, tokens: TokenizedTexts) -> list[list[Passage]]:
        """Return the maximal scoring segments of each text. A word's score is the highest log-odds among its terms."""
        terms, word_indices = _hash_terms(tokens)
        lexicon_idx = self.terms.get_indexer(terms)
        scores = np.zeros(len(tokens))
        np.maximum.at(
            scores,
            word_indices[lexicon_idx >= 0],
            self.log_odds[lexicon_idx[lexicon_idx >= 0]],
        )
        hits = np.flatnonzero(scores)
        return [
            find_maximal_segments(
                (text_hits - offset).tolist(),
                scores[text_hits].tolist(),
                self.other_score,
            )
            for offset, text_hits in zip(
                tokens.first[:-1],
                np.split(hits, np.searchsorted(hits, tokens.first[1:-1])),
            )
        ]


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of passage scores in clean text.

    A text of n words is expected to have ``rate * n * exp(-decay * (s - MIN_LOG_ODDS))`` passages scoring at least s.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: list[float], n_words: int) -> NullDistribution:
        """Fit to clean passage scores, smoothed by one pseudo-observation with decay 1 (the value for true log-odds)."""
        excess = sum(scores) - MIN_LOG_ODDS * len(scores)
        return cls(
            rate=(len(scores) + 1) / (n_words + 1),
            decay=(len(scores) + 1) / (excess + 1),
        )

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log E-value of a passage score, which follows a standard Gumbel distribution."""
        return self.decay * (score - MIN_LOG_ODDS) - math.log(self.rate * n_words)

    def p_value(self, score: float, n_words: int) -> float:
        """Return the probability that a clean text has a passage scoring at least ``score``."""
        return -math.expm1(-math.exp(-self.surprise(score, n_words)))

    def evidence(self, scores: list[float], n_words: int) -> float:
        """Return the negative log p-value of the top passage, or of several significant ones combined if stronger."""
        if not scores:
            return 0.0
        scores = sorted(scores, reverse=True)
        normalised_scores = [
            self.surprise(score, n_words)
            for score in scores
            if self.p_value(score, n_words) <= SIGNIFICANCE_LEVEL
        ]
        if not normalised_scores:
            return -math.log(self.p_value(scores[0], n_words))
        # The top r normalised scores sum to at least t with probability approximately e^-t t^(r-1) / (r! (r-1)!).
        return max(
            total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r)
            for r, total in enumerate(accumulate(normalised_scores), 1)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its passage scores, and a logistic calibration on ``log(1 + evidence)``."""

    lexicon: Lexicon
    law: NullDistribution
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> dict:
        """Return the ``score`` and the significant ``passages`` of each text."""
        tokens = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
        evidence, significant_passages = [], []
        for passages, n_words in zip(
            self.lexicon.passages(tokens), tokens.counts.tolist()
        ):
            evidence.append(
                self.law.evidence([score for _, _, score in passages], n_words)
            )
            with_p_values = [
                (*passage, self.law.p_value(passage[2], n_words))
                for passage in passages
            ]
            significant_passages.append(
                [
                    passage
                    for passage in with_p_values
                    if passage[3] <= SIGNIFICANCE_LEVEL
                ]
            )
        return {
            "score": _sigmoid(self.intercept + self.slope * np.log1p(evidence)),
            "passages": significant_passages,
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit ridge logistic regression by Newton's method, clamped so that zero evidence never scores above 0.5."""
    features = np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])
    weights, l2_penalty = np.zeros(2), 0.1
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        weights -= np.clip(
            np.linalg.solve(
                hessian, features.T @ (probs - labels) + l2_penalty * weights
            ),
            -1,
            1,
        )
    return min(float(weights[0]), 0.0), max(float(weights[1]), 0.0)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return deduplicated labelled texts, each assigned to one fold. Conflicting labels resolve to toxic."""
    valid_labels = labels.where(
        F.col("toxic").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    distinct_texts = labelled_texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return materialize_step(
        distinct_texts.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS))),
        "toxicity-examples",
    )


def _count_terms(batch: pa.RecordBatch) -> dict:
    """Compute each term's document frequency by label and fold. A term counts at most once per text."""
    tokens = TokenizedTexts(batch["text"], ALPHANUMERIC, lower=True)
    terms, word_indices = _hash_terms(tokens)
    codes, vocabulary = pd.factorize(terms)
    text_idx, term_idx = np.divmod(
        pd.unique(tokens.owners[word_indices] << 32 | codes), 1 << 32
    )
    column_idx = (batch["toxic"].to_numpy() * NUM_FOLDS + batch["fold"].to_numpy())[
        text_idx
    ]
    counts = np.bincount(
        column_idx * len(vocabulary) + term_idx,
        minlength=len(_COUNT_COLUMNS) * len(vocabulary),
    )
    return {
        "term": vocabulary,
        **dict(zip(_COUNT_COLUMNS, counts.reshape(len(_COUNT_COLUMNS), -1))),
    }


def _select_top_terms(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms most associated with toxic text, their counts by label and fold, and totals over all terms."""
    schema = ", ".join(["term long", *(f"{name} int" for name in _COUNT_COLUMNS)])
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS
    ]
    counts = materialize_step(
        flat_map_texts(examples, _count_terms, schema, 2 * SUB_BATCH_BYTES)
        .groupBy("term")
        .agg(*sum_exprs),
        "terms",
    )
    totals = np.array(counts.agg(*sum_exprs).first()).reshape(2, NUM_FOLDS)

    clean = sum(map(F.col, _COUNT_COLUMNS[:NUM_FOLDS]))
    toxic = sum(map(F.col, _COUNT_COLUMNS[NUM_FOLDS:]))
    # Terms with a weaker association than this cannot enter the lexicon for any subset of folds.
    candidates = counts.where(
        (toxic > 1)
        & (toxic * float(totals[0].sum()) > 2 * clean * float(totals[1].sum()))
    )
    top_terms = (
        candidates.orderBy((toxic * toxic / (toxic + clean)).desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    top_counts = np.array(
        [top_terms[name].to_numpy() for name in _COUNT_COLUMNS]
    ).reshape(2, NUM_FOLDS, len(top_terms))
    return top_terms["term"].to_numpy(), top_counts, totals


def _score_out_of_fold(lexicons: Broadcast, texts: pa.Array, folds: pa.Array) -> dict:
    lengths = np.zeros(len(texts), np.int64)
    scores = [[] for _ in texts]
    for fold, lexicon in enumerate(lexicons.value):
        row_indices = np.flatnonzero(folds.to_numpy() == fold)
        tokens = TokenizedTexts(texts.take(row_indices), ALPHANUMERIC, lower=True)
        lengths[row_indices] = tokens.counts
        for row_idx, passages in zip(row_indices, lexicon.passages(tokens)):
            scores[row_idx] = [score for _, _, score in passages]
    return {"length": lengths, "scores": scores}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labels are used, sampled by a hash of the id, and the lexicon has at most ``max_terms``
    terms. Null ids, texts and labels are ignored, and duplicate texts count once. Without examples of both classes,
    the lexicon is empty and no text scores above 0.5.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    terms, counts, totals = _select_top_terms(examples, max_terms)
    all_counts = counts.sum(axis=1)
    all_totals = totals.sum(axis=1)
    oof_lexicons = [
        Lexicon(terms, all_counts - counts[:, fold], all_totals - totals[:, fold])
        for fold in range(NUM_FOLDS)
    ]

    score_fn = partial(
        _score_out_of_fold, broadcast_with_code(docs.sparkSession, oof_lexicons)
    )
    oof_scores = expand_struct(
        examples,
        apply_text_udf(score_fn, "length long, scores array<double>", "text", "fold"),
    )
    oof_scores = sorted(oof_scores.select("toxic", "length", "scores").collect())
    clean_rows = [row for row in oof_scores if not row.toxic]
    null_dist = NullDistribution.fit(
        [score for row in clean_rows for score in row.scores],
        sum(row.length for row in clean_rows),
    )
    evidence = np.array(
        [null_dist.evidence(row.scores, row.length) for row in oof_scores]
    )
    coefficients = _fit_logistic_regression(
        evidence, np.array([row.toxic for row in oof_scores])
    )
    return ToxicityModel(
        Lexicon(terms, all_counts, all_totals), null_dist, *coefficients
    )


def _prediction_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = broadcast_with_code(spark, model)
    return apply_text_udf(
        lambda texts: broadcast_model.value.judge(texts), _PREDICTION_SCHEMA, "text"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its significant ``passages``.

    Each passage has word offsets ``start`` and ``end`` (exclusive), ``log_odds`` and ``p_value``. Only the ``text``
    column is used. Null texts, empty texts and texts with no lexicon terms all get the minimum score.
    """
    return expand_struct(docs, _prediction_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the documents that score below the threshold, leaving their columns unchanged."""
    return docs.where(_prediction_column(docs.sparkSession, model)["score"] < threshold)


def held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate for the third of documents held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col(id_col).cast("string")) % 3).eqNullSafe(1)


def fit_on_tables(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model on the ``documents`` and ``labels`` tables in ``data_dir``, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").where(~held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label at threshold 0.7, and significant passages."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), fit_on_tables(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "passages"
    )
