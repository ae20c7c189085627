"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Calibration follows Angelopoulos et al., "Learn then Test" (2021). A tuning split of the labelled documents is used to
propose a cutoff for each rule. The cutoffs are then validated per stratum on the holdout split with exact binomial
tests, and relaxed where the bound cannot be certified. Tests within a stratum run in a fixed sequence from lenient
to strict, with a Bonferroni correction across strata.

    cutoffs = calibrate(measure_texts(prefilter_labelled(docs, labels)), labels)
    verdicts = apply_cutoffs(measure_texts(docs), cutoffs)
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from candlemill.llm.columns import null_safe_key, text_or_empty
from candlemill.llm.key_filter import split_by_bloom_filter
from candlemill.llm.tasks import large_row_udf, row_udf
from candlemill.operators.keys import skew_aware_join, unique_column_name
from candlemill.workspace import stage_as_parquet

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)

# Each rule scores a text by the ratio of two measures. A higher score is worse.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "upper_case": ("n_upper_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

_SYMBOLS = b"#*$%&|<>"

# Scores are quantized on a log scale: step s represents 2 ** (s / _STEPS_PER_DOUBLING), from -_MAX_STEP to _MAX_STEP.
_STEPS_PER_DOUBLING = 8
_MAX_STEP = 80

# When proposing cutoffs, rejecting a good document costs as much as keeping _REJECTION_COST bad ones.
# A rule is selected only if its net gain, in bad documents, is at least _MIN_GAIN.
_REJECTION_COST = 4
_MIN_GAIN = 2


@dataclass(frozen=True)
class RiskTarget:
    """Maximum false rejection rate, and the ``confidence`` with which it must hold in all strata simultaneously."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "false_rejection and confidence must lie strictly between 0 and 1"
            )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [i for i, count in enumerate(map(counts.get, trigrams)) if count > 1]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )


def _measure_text(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_whitespace = len(data) - sum(map(len, words))
    return (
        len(words),
        len(text) - n_whitespace,
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
    )


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the ``MEASURES`` columns, computed over the full text. All measures are 0 for a null text.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts the
    characters ``#*$%&|<>``, ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.
    """
    measures = row_udf(_measure_text, ", ".join(f"{name} long" for name in MEASURES))(
        text_or_empty(text)
    )
    return docs.withColumns({name: measures[name] for name in MEASURES})


def _base_failure_reason() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return F.when(F.col("n_words") < MIN_WORDS, "too_short").when(
        is_repetitive, "too_repetitive"
    )


def _quantize_score(rule: str) -> Column:
    step = F.coalesce(
        F.ceil(F.log2(F.try_divide(*RULES[rule])) * _STEPS_PER_DOUBLING),
        F.lit(-_MAX_STEP),
    )
    return F.least(F.greatest(step, F.lit(-_MAX_STEP)), F.lit(_MAX_STEP)).cast("int")


def _step_to_score(step: Column) -> Column:
    return F.round(F.pow(2.0, step / _STEPS_PER_DOUBLING), 9)


def _cutoff_to_step(cutoff: Column) -> Column:
    """Return the highest step whose score is at most ``cutoff``. The epsilon offsets rounding in ``_step_to_score``."""
    return F.floor(F.log2(cutoff) * _STEPS_PER_DOUBLING + 1e-4)


def _excess_steps(cutoff_steps: Mapping[str, int]) -> Column:
    """Return the number of steps by which all cutoffs must be relaxed for the document to pass."""
    return F.array_max(
        F.array(F.lit(0), *(F.col(rule) - step for rule, step in cutoff_steps.items()))
    )


def _find_best_step(gain_by_step: np.ndarray) -> tuple[int, int]:
    """Return the maximum gain from rejecting scores above a cutoff, and the step at the optimal range's midpoint."""
    gains = gain_by_step.sum() - np.cumsum(gain_by_step)
    high = low = int(np.flatnonzero(gains == gains.max())[-1])
    while low and gains[low - 1] == gains[high]:
        low -= 1
    midpoint = (
        2 ** (low / _STEPS_PER_DOUBLING) + 2 ** (high / _STEPS_PER_DOUBLING)
    ) / 2
    return (
        int(gains[high]),
        round(math.log2(midpoint) * _STEPS_PER_DOUBLING) - _MAX_STEP,
    )


def _propose_cutoffs(tuning_df: DataFrame) -> dict[str, int]:
    """Select cutoffs greedily, each time adding the rule with the highest gain on the documents that still pass."""
    cutoff_steps: dict[str, int] = {}
    rejection_gain = F.when(F.col("good"), -_REJECTION_COST).otherwise(1)
    while unused_rules := [rule for rule in RULES if rule not in cutoff_steps]:
        steps = tuning_df.filter(_excess_steps(cutoff_steps) == 0).select(
            "good", F.posexplode(F.array(*unused_rules))
        )
        histograms = np.zeros((len(unused_rules), 2 * _MAX_STEP + 1), np.int64)
        for rule_index, step, gain in (
            steps.groupBy("pos", "col").agg(F.sum(rejection_gain)).collect()
        ):
            histograms[rule_index, step + _MAX_STEP] = gain
        rule, (gain, step) = max(
            zip(unused_rules, map(_find_best_step, histograms)),
            key=lambda item: item[1][0],
        )
        if gain < _MIN_GAIN:
            break
        cutoff_steps[rule] = step
    return cutoff_steps


def _certify_cutoffs(
    histogram: list[dict], false_rejection: float, alpha: float
) -> tuple:
    """Return a stratum's holdout size and smallest passing slack, with that slack's rejection count and risk bound."""
    excess, counts = (
        [bucket[name] for bucket in histogram] for name in ("excess", "count")
    )
    tail_counts = np.bincount(excess, counts)[::-1].cumsum()[::-1].astype(int).tolist()
    n_holdout, certified = tail_counts[0], None
    for slack, n_rejected in reversed(list(enumerate([*tail_counts[1:], 0]))):
        if binomial_cdf(n_rejected, n_holdout, false_rejection) > alpha:
            break
        certified = (slack, n_rejected)
    if certified is None:
        return n_holdout, None, 0, 0.0
    return (
        n_holdout,
        *certified,
        clopper_pearson_upper_bound(certified[1], n_holdout, alpha),
    )


def prefilter_labelled(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """Return all labelled rows, plus a few Bloom filter false positives, without shuffling the texts.

    ``calibrate`` ignores unlabelled rows, so only the returned rows need to be measured for calibration.
    """
    ids = labels.select(
        F.col(doc_id).try_cast(docs.schema[doc_id].dataType).alias(doc_id)
    )
    return split_by_bloom_filter(docs, ids, doc_id)[0]


def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskTarget = RiskTarget(),
    tuning_percent: int = 25,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Calibrate per-stratum cutoffs on all labelled documents that pass the base rules.

    ``labels`` contains the document ID and ``quality`` (1 for good, 0 for bad). Null and other values are ignored,
    duplicate documents count once, and conflicting labels resolve to good. Null is treated as its own stratum.
    The guarantee covers good documents that pass the base rules, provided the labelled ones are a random sample.

    Returns one row per stratum with holdout data: ``stratum``, ``n_holdout``, ``n_rejected`` (within the holdout),
    ``risk_bound`` (the exact upper bound on the false rejection rate) and ``cutoffs``, a map from rule to the highest
    passing score. If the holdout is too small to certify the bound, ``cutoffs`` is null and rejects nothing.
    """
    labels_by_id = labels.filter(F.col("quality").isin(0, 1)).groupBy(
        F.col(doc_id).alias("id")
    )
    scored = stage_as_parquet(
        measured.select(
            F.col(doc_id).alias("id"),
            F.col(stratum).alias("stratum"),
            _base_failure_reason().isNull().alias("passed"),
            *(_quantize_score(rule).alias(rule) for rule in RULES),
        )
    )
    labelled = (
        scored.filter("passed")
        .distinct()
        .join(labels_by_id.agg((F.max("quality") == 1).alias("good")), "id")
    )
    labelled = stage_as_parquet(
        labelled.withColumn(
            "tuning", F.pmod(F.xxhash64("id"), F.lit(100)) < tuning_percent
        )
    )
    cutoff_steps = _propose_cutoffs(labelled.filter("tuning"))

    holdout = labelled.filter(~F.col("tuning") & F.col("good"))
    counts = holdout.groupBy(
        "stratum", _excess_steps(cutoff_steps).alias("excess")
    ).count()
    strata = stage_as_parquet(
        counts.groupBy("stratum").agg(
            F.collect_list(F.struct("excess", "count")).alias("histogram")
        )
    )
    alpha = (1 - risk.confidence) / max(strata.count(), 1)
    certify_udf = large_row_udf(
        lambda histogram: _certify_cutoffs(histogram, risk.false_rejection, alpha),
        "n_holdout long, slack int, n_rejected long, risk_bound double",
    )
    entries = [
        part
        for rule, step in cutoff_steps.items()
        for part in (F.lit(rule), _step_to_score(F.col("slack") + step))
    ]
    cutoffs = F.when(
        F.col("slack").isNotNull(), F.create_map(*entries).cast("map<string,double>")
    )
    test_results = strata.select(
        "stratum", certify_udf("histogram").alias("test")
    ).select("stratum", "test.*")
    return stage_as_parquet(test_results.withColumn("cutoffs", cutoffs).drop("slack"))


def apply_cutoffs(
    measured: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add or replace the ``base_failed``, ``rejected_by`` and ``kept`` columns, preserving all rows.

    The base rules reject texts with fewer than ``MIN_WORDS`` words, including empty and null texts, and texts with
    more than ``MAX_REPEATED_PERCENT`` of their words in repeated trigrams. ``rejected_by`` is the first rule that
    a text fails. A score equal to its cutoff passes, as does every score in a stratum without cutoffs.
    Duplicate rows get identical results, and empty input yields empty output.
    """
    join_key = unique_column_name("stratum", measured)
    cutoffs_col = unique_column_name("cutoffs", measured)
    cutoff_steps = F.transform_values(
        "cutoffs", lambda _, cutoff: _cutoff_to_step(cutoff)
    )
    lookup = cutoffs.select(
        null_safe_key("stratum").alias(join_key), cutoff_steps.alias(cutoffs_col)
    )
    joined = skew_aware_join(
        measured.withColumn(join_key, null_safe_key(stratum)),
        lookup,
        [join_key],
        "left",
        [doc_id],
    )
    failures = (
        F.when(_quantize_score(rule) > F.col(cutoffs_col)[rule], rule) for rule in RULES
    )
    reason = F.coalesce(_base_failure_reason(), *failures)
    result_cols = {
        "base_failed": _base_failure_reason().isNotNull(),
        "rejected_by": reason,
        "kept": reason.isNull(),
    }
    return joined.withColumns(result_cols).drop(join_key, cutoffs_col)
