"""Detect credentials in text using only built-in Spark functions.

Three regex rules match known secret formats. Keys in unknown formats are detected by two character-level Markov
chains, one trained on random strings and one on ordinary identifiers: a long run of key characters is reported if it
is much more likely under the first than under the second.

    found = find_secrets(docs, train_model(generate_labelled_samples(docs)))
"""

import math
import operator
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import text_or_empty
from candlemill.llm.regex_spans import let, find_match_spans, prefix_scan
from candlemill.llm.sampling import bounded_sample

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"
KINDS = (*RULE_KINDS, MODEL_KIND)

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX = r"[0-9a-f]{16,}"
_CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"

# These characters are the Markov states, numbered from 1. State 0 is both the start state and any other character.
_ALPHABET = string.ascii_letters + string.digits + "+/_-="
_STATES = len(_ALPHABET) + 1

# Share of the probability mass distributed uniformly, so that unseen transitions have a non-zero probability.
_SMOOTHING = 0.1

# Common words in source code identifiers. They substitute for code when a corpus contains only prose.
_CODE_WORDS = """
abstract access account action adapter address application array async attribute authentication background balance
batch block buffer builder button cache callback change check class click client column command component config
connection content context controller count create current customer database default delete dialog display document
download element empty engine entry error event exception execute export factory field file filter find format from
function get global group handler header http image import index input instance international item job json key layout
length library link list load lock manager map max message method model module name network new next node number
object offset option output package page parse path policy private process project property proxy public query queue
read request resource response result row schema search security server service session set size source status stream
string style subject system table task test text thread time type update user utf8 valid value version view window
with work write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Return the log-likelihood ratio of a string. A positive score means it looks random."""
        table = F.split(
            F.lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        transitions = _extract_transitions(value)
        return let(
            table,
            lambda ratios: F.aggregate(
                transitions, F.lit(0.0), lambda acc, idx: acc + ratios[idx]
            ),
        )


def _extract_transitions(value: Column) -> Column:
    def encode_pairs(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _STATES
            + state,
        )

    characters = F.regexp_extract_all(value, F.lit("(?s)."), 0)
    return let(
        F.transform(characters, lambda character: F.instr(F.lit(_ALPHABET), character)),
        encode_pairs,
    )


def _generate_identifiers(words: Column, seed: Column) -> list[Column]:
    """Join three words using common naming conventions for identifiers, paths and constants."""
    lower = F.lower(F.array_join(words, " "))
    snake = F.translate(lower, " ", "_")
    pascal = F.translate(F.initcap(lower), " ", "")
    number = F.pmod(seed, F.lit(3000)).cast("string")
    numbered = F.array(
        F.concat(pascal, number),
        F.concat_ws("_", snake, number),
        F.concat_ws("-", number, snake),
    )
    sep = F.array(F.lit("-"), F.lit("/"))[F.pmod(seed, F.lit(2))]
    return [
        snake,
        pascal,
        F.upper(snake),
        F.replace(lower, F.lit(" "), sep),
        numbered[F.pmod(seed, F.lit(3))],
    ]


def _generate_random_keys(seed: Column) -> list[Column]:
    """Generate digests in common key alphabets: hex, base64, URL-safe base64 and base36."""

    def digest(salt: int) -> Column:
        return F.sha2(F.concat_ws(":", seed, F.lit(salt)), 256)

    def base64(salt: int) -> Column:
        return F.base64(F.unhex(digest(salt)))

    base36 = [
        F.regexp_replace(base64(3), "[^a-z0-9]", ""),
        F.regexp_replace(base64(4), "[^A-Z0-9]", ""),
    ]
    return [
        F.substring(digest(0), 1, 16),
        base64(1),
        F.translate(base64(2), "+/=", "-_"),
        *base36,
    ]


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 5000, text: str = "text"
) -> DataFrame:
    """Generate synthetic training rows (``value``, ``is_random``) for an unlabelled corpus.

    Samples at most ``max_documents`` documents. Each one seeds a few random keys and contributes a few words, which
    are joined into identifiers. More identifiers are built the same way from common source code words.
    """
    seed = F.xxhash64(text)
    start = F.pmod(seed, F.greatest(F.length(text) - 200, F.lit(1))).cast("int") + 1
    words = F.regexp_extract_all(
        F.substring(text, start, 200), F.lit(r"(?<= )[A-Za-z][a-z]{2,19}(?= )"), 0
    )
    excerpts = docs.select(seed.alias("draw"), F.slice(words, 1, 3).alias("words"))
    seed = F.col("draw")
    sample = bounded_sample(excerpts, seed, max_documents, docs.count())

    vocabulary = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    code_words = F.array(
        *(
            vocabulary[F.pmod(F.hash(seed, F.lit(i)), F.lit(len(_CODE_WORDS)))]
            for i in range(3)
        )
    )
    labelled = [
        (value, False)
        for source in ("words", "code")
        for value in _generate_identifiers(F.col(source), seed)
    ]
    labelled += [(value, True) for value in _generate_random_keys(seed)]
    rows = (
        F.struct(value.alias("value"), F.lit(label).alias("is_random"))
        for value, label in labelled
    )
    return sample.withColumn("code", code_words).select(F.inline(F.array(*rows)))


def _log_probabilities(counts: list[int]) -> list[float]:
    log_probs = []
    for state in range(_STATES):
        row = counts[state * _STATES : (state + 1) * _STATES]
        total = sum(row) + 1
        log_probs += [
            math.log(
                (1 - _SMOOTHING) * (n + 1 / _STATES) / total + _SMOOTHING / _STATES
            )
            for n in row
        ]
    return log_probs


def train_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on any number of (``value``, ``is_random``) rows.

    Rows containing a null are skipped. With no training rows, every string scores 0. Only the transition counts, a
    few thousand values, are collected to the driver.
    """
    exploded = samples.dropna(subset="is_random").select(
        "is_random", F.explode(_extract_transitions(F.col("value")))
    )
    counts = {label: [0] * _STATES**2 for label in (False, True)}
    for is_random, transition, count in (
        exploded.groupBy("is_random", "col").count().collect()
    ):
        counts[is_random][transition] = count
    return RandomnessModel(
        tuple(
            map(operator.sub, *map(_log_probabilities, (counts[True], counts[False])))
        )
    )


def _matches_to_spans(matches: Column, kind: str) -> Column:
    """Convert matches to span structs that sort by start offset, then by position in ``KINDS``."""
    rank = F.lit(KINDS.index(kind)).alias("rank")
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"), rank, match["end"].alias("end")
        ),
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop model-detected spans that are contained in an earlier span. ``spans`` must be sorted."""

    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (span["rank"] < len(RULE_KINDS)) | (
                span["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            )

        return F.filter(spans, should_keep)

    return let(prefix_scan(spans["end"], F.greatest), filter_spans)


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_score: float = 8.0, text: str = "text"
) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of (``kind``, ``start``, ``end``) structs.

    Offsets are in code points, zero-based and end-exclusive. Spans are sorted by start, then in ``KINDS`` order:

    - ``assign``: a name such as password or token and an assigned value of 12 or more characters, name included
    - ``access``: AKIA followed by 14 or more upper-case letters or digits
    - ``hex``: 16 or more lower-case hexadecimal digits
    - ``random``: 16 or more key characters scoring at least ``min_score``, not contained in a span of another kind

    Each row is scanned in full and independently, including duplicates. Null and empty texts have no spans, and
    empty input returns an empty DataFrame.
    """

    def has_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def is_random(match: Column) -> Column:
        return model.score(match["value"]) >= min_score

    def label_span(span: Column) -> Column:
        kind = F.array(*map(F.lit, KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    def scan(content: Column) -> Column:
        spans = F.concat(
            _matches_to_spans(
                F.filter(find_match_spans(content, _ASSIGNMENT), has_min_length),
                "assign",
            ),
            _matches_to_spans(find_match_spans(content, _ACCESS_KEY), "access"),
            _matches_to_spans(find_match_spans(content, _HEX), "hex"),
            _matches_to_spans(
                F.filter(find_match_spans(content, _CANDIDATE), is_random), MODEL_KIND
            ),
        )
        return F.transform(let(F.sort_array(spans), _drop_covered_spans), label_span)

    return docs.withColumn("secrets", let(text_or_empty(text), scan))
