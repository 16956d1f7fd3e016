"""Quality rules based on word statistics and compression ratio bounds.

Repetitive text compresses far better than prose, and encoded or random text far worse. The compression ratio of prose
depends on its length, so each length bucket has its own bounds: the median Zstandard ratio plus or minus a few robust
standard deviations. Fixed-size chunks are checked against separate bounds, which catches texts whose low-quality
sections average out or are masked by the rest.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.llm.corpus import apply_text_udf, materialize_step, expand_struct
from acequia.llm.words import as_bytes, coverage_mask
from acequia.sources.tables import read_table

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
COMPRESSION_LEVEL = 3

# A bucket's median ratio is shrunk toward the expected prose ratio with a prior worth this many texts, then clamped to
# within MAX_DRIFT of it.
RATIO_PRIOR_WEIGHT = 20
MAX_DRIFT = 0.15

# To estimate its spread, a bucket is pooled with its neighbours until they hold this many texts. Like the median, the
# spread is shrunk toward a prior, so that a small sample cannot produce overly narrow bounds.
DEVIATION_PRIOR_WEIGHT = 100
PRIOR_DEVIATION = 0.05
MAD_TO_STDDEV = 1.4826

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CHUNK_BUCKET = -1
_WORD_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _WORD_STAT_COLUMNS),
        "n_bytes long, ratio double, chunks array<float>",
    ]
)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the quality rules.

    Ratio bounds extend a number of deviations below and above the typical ratio, clamped to ``low`` and ``high`` times
    that ratio. The upper bound is looser because names and numbers give good prose a long upper tail.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    low: float = 0.6
    high: float = 1.35
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    deviations_below: float = 3
    deviations_above: float = 5


def _compute_word_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = np.fromiter(
        map(Counter(trigrams).get, trigrams), np.int64, len(trigrams)
    )
    repeat_starts = np.flatnonzero(trigram_counts > 1)
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        np.count_nonzero(coverage_mask(repeat_starts, repeat_starts + 3, len(words))),
    )


def _compute_text_metrics(chunk_bytes: int, texts: pa.Array) -> dict:
    compressor = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL)

    def compute_ratio(data: bytes) -> float | None:
        return len(compressor.compress(data)) / len(data) if data else None

    def compute_chunk_ratios(data: bytes) -> list[float]:
        # Align the last chunk to the end of the text, overlapping the previous one, so all chunks have the same length.
        last_start = len(data) - chunk_bytes
        return [
            compute_ratio(data[start : start + chunk_bytes])
            for start in [*range(0, last_start, chunk_bytes), last_start]
            if last_start >= 0
        ]

    raw_texts = as_bytes(texts)
    word_stats = np.array(
        [_compute_word_stats(text) for text in raw_texts], np.int64
    ).reshape(-1, len(_WORD_STAT_COLUMNS))
    return {
        **dict(zip(_WORD_STAT_COLUMNS, word_stats.T)),
        "n_bytes": [len(text) for text in raw_texts],
        "ratio": [compute_ratio(text) for text in raw_texts],
        "chunks": [compute_chunk_ratios(text) for text in raw_texts],
    }


def _length_bucket(n_bytes: Column) -> Column:
    """Return the log-scale length bucket, with four buckets per doubling."""
    return F.floor(4 * F.log2(n_bytes))


def _expected_prose_ratio(n_bytes: Column) -> Column:
    """Estimate the compression ratio of alphabetic prose: about 2/3 at 256 bytes, approaching 0.39 for long texts."""
    return 0.39 + 4.6 / F.sqrt(F.greatest(n_bytes, F.lit(1)))


def _min_deviation(n_bytes: float) -> float:
    """Estimate the sampling noise in the compression ratios of distinct texts of the same length."""
    return max(0.5 / n_bytes**0.5, 0.01)


def _quartiles(histogram: Counter) -> list[float]:
    weights = list(histogram.values())
    return np.quantile(
        list(histogram), [0.25, 0.5, 0.75], weights=weights, method="inverted_cdf"
    ).tolist()


def _shrinkage_weight(histogram: Counter) -> float:
    return histogram.total() / (histogram.total() + RATIO_PRIOR_WEIGHT)


def _pool_adjacent_buckets(histograms: dict[int, Counter], bucket: int) -> Counter:
    pooled = Counter()
    for other in sorted(histograms, key=lambda other: (abs(other - bucket), other)):
        if pooled.total() < DEVIATION_PRIOR_WEIGHT and (other == _CHUNK_BUCKET) == (
            bucket == _CHUNK_BUCKET
        ):
            pooled += histograms[other]
    return pooled


def _compute_ratio_bounds(
    histograms: dict[int, Counter], bucket: int, limits: QualityLimits
) -> list[float]:
    """Return a bucket's lower and upper bounds from the ratio histograms, as multiples of the expected prose ratio.

    Ratios are skewed, so each side has its own deviation, based on the distance from its quartile to the median. To
    stop many junk or duplicate texts of one length from shifting the baseline, the centre is clamped near the expected
    ratio, and each deviation is at least the sampling noise and the distance from the median to the expected ratio.
    """
    drift = _quartiles(histograms[bucket])[1] - 1
    centre = 1 + min(
        max(_shrinkage_weight(histograms[bucket]) * drift, -MAX_DRIFT), MAX_DRIFT
    )
    pooled = _pool_adjacent_buckets(histograms, bucket)
    (q1, median, q3), weight = _quartiles(pooled), _shrinkage_weight(pooled)
    min_deviation = max(
        abs(median - 1),
        _min_deviation(
            limits.chunk_bytes if bucket == _CHUNK_BUCKET else 2 ** (bucket / 4)
        ),
    )
    lower_deviation, upper_deviation = (
        weight * max(MAD_TO_STDDEV * spread, min_deviation)
        + (1 - weight) * PRIOR_DEVIATION
        for spread in (median - q1, q3 - median)
    )
    return [
        max(centre - limits.deviations_below * lower_deviation, limits.low * centre),
        min(centre + limits.deviations_above * upper_deviation, limits.high * centre),
    ]


def _build_bounds_map(metrics_df: DataFrame, limits: QualityLimits) -> Column:
    """Build a map column from each length bucket, and the chunk bucket, to its ratio bounds."""
    n_bytes = F.col("n_bytes")
    doc_ratios_df = metrics_df.select(
        _length_bucket(n_bytes), F.col("ratio") / _expected_prose_ratio(n_bytes)
    )
    chunk_ratios_df = metrics_df.select(F.explode("chunks").alias("ratio"))
    chunk_ratios_df = chunk_ratios_df.select(
        F.lit(_CHUNK_BUCKET),
        F.col("ratio") / _expected_prose_ratio(F.lit(limits.chunk_bytes)),
    )
    factors_df = doc_ratios_df.union(chunk_ratios_df).toDF("class", "factor").dropna()
    # Safe to collect: rounding leaves at most a few thousand distinct values in each of at most 125 buckets.
    histograms = defaultdict(Counter)
    for bucket, factor, count in (
        factors_df.groupBy("class", F.round("factor", 3)).count().collect()
    ):
        histograms[bucket][factor] = count
    entries = [
        F.lit(value)
        for bucket in histograms
        for value in (bucket, _compute_ratio_bounds(histograms, bucket, limits))
    ]
    return (
        F.create_map(*entries)
        if entries
        else F.lit(None).cast("map<long, array<double>>")
    )


def evaluate_quality(
    docs: DataFrame, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Return ``doc_id``, the metrics below and a ``kept`` flag for each input row. Reads only ``doc_id`` and ``text``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the words
    covered by a trigram that occurs more than once. ``base_failed`` is true if a text has too few words or too many
    repeated words.

    ``ratio`` is compressed size over original size, ``low`` and ``high`` are its bounds, and ``n_odd_chunks`` counts
    how many of the ``n_chunks`` fall outside the chunk bounds. Bounds are derived from the medians and spreads of all
    texts that pass the base rules. ``reason`` names the first rule that a text fails. A null or empty text has a null
    ratio and zero counts, and fails with too few words.
    """
    metrics = apply_text_udf(
        partial(_compute_text_metrics, limits.chunk_bytes), _METRICS_SCHEMA, "text"
    )
    metrics_df = materialize_step(
        expand_struct(docs.select("doc_id", "text"), metrics).drop("text"),
        "quality-measures",
    )
    too_short = F.col("n_words") < limits.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col(
        "n_words"
    )
    bounds_map = _build_bounds_map(
        metrics_df.filter(~(too_short | too_repetitive)), limits
    )

    def get_bounds(bucket: Column | int, n_bytes: Column) -> tuple[Column, Column]:
        factors = F.coalesce(bounds_map[bucket], F.lit([limits.low, limits.high]))
        return factors[0] * _expected_prose_ratio(n_bytes), factors[
            1
        ] * _expected_prose_ratio(n_bytes)

    low, high = get_bounds(_length_bucket(F.col("n_bytes")), F.col("n_bytes"))
    chunk_bounds = get_bounds(_CHUNK_BUCKET, F.lit(limits.chunk_bytes))
    n_outlier_chunks = F.size(
        F.filter("chunks", lambda ratio: ~ratio.between(*chunk_bounds))
    )
    with_bounds_df = metrics_df.withColumns(
        {
            "low": low,
            "high": high,
            "n_chunks": F.size("chunks"),
            "n_odd_chunks": n_outlier_chunks,
        }
    )
    reason = (
        F.when(too_short, "few_words")
        .when(too_repetitive, "repeated_words")
        .when(F.col("ratio") < F.col("low"), "repetitive")
        .when(F.col("ratio") > F.col("high"), "incompressible")
        .when(
            F.col("n_odd_chunks") > limits.max_odd_chunk_share * F.col("n_chunks"),
            "odd_chunks",
        )
    )
    result_cols = {
        "base_failed": too_short | too_repetitive,
        "kept": reason.isNull(),
        "reason": reason,
    }
    compression_cols = ["ratio", "low", "high", "n_chunks", "n_odd_chunks"]
    return with_bounds_df.withColumns(result_cols).select(
        "doc_id", *_WORD_STAT_COLUMNS, *result_cols, *compression_cols
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and compression ratios, and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))
