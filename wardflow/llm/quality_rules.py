"""Text quality rules evaluated as a short-circuit cascade.

A rule is a predicate on one or more text measures. A sample is profiled to estimate the cost of each measure and
the selectivity of each rule. Rules are then ordered by rejections per unit cost, and each is evaluated only on
texts that passed all earlier rules. The order affects performance but never which texts are kept. Text data is
never shuffled.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from wardflow.llm.frames import bounded_sample
from wardflow.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    get_run_indices,
    concat_ranges,
    iter_text_slices,
)

REPEAT_WINDOW = 8

Measure = Callable[[Sequence[bytes]], Sequence[int]]

_WHITESPACE_BYTES = b" \t\n\v\f\r"
# Each code point has exactly one byte that is not a UTF-8 continuation byte.
_UTF8_LEAD_BYTES = bytes(byte for byte in range(256) if byte >> 6 != 0b10)


def _make_byte_counter(target_bytes: bytes) -> Measure:
    table = bytes(byte in target_bytes for byte in range(256))
    return lambda texts: [
        np.count_nonzero(np.frombuffer(text.translate(table), bool)) for text in texts
    ]


def _get_nonblank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip(_WHITESPACE_BYTES)]


def _count_repeat_words(texts: Sequence[bytes]) -> np.ndarray:
    words = TokenizedTexts(texts)
    ngram_hashes, counts = words.windows(REPEAT_WINDOW)
    is_repeated = (
        pd.Series(
            ngram_hashes + get_run_indices(counts).view(np.uint64) * HASH_MULTIPLIER
        )
        .duplicated(keep=False)
        .to_numpy()
    )
    starts = concat_ranges(words.offsets[:-1], counts)[is_repeated]
    is_covered = np.zeros(words.offsets[-1], bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_covered), words.offsets))


def _count_consecutive_duplicate_words(texts: Sequence[bytes]) -> np.ndarray:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    text_indices = get_run_indices(words.counts)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return np.bincount(text_indices[1:][repeats_previous], minlength=len(texts))


MEASURES: Mapping[str, Measure] = {
    "n_words": lambda texts: TokenizedTexts(texts).counts,
    # Code points within words.
    "word_chars": _make_byte_counter(
        _UTF8_LEAD_BYTES.translate(None, _WHITESPACE_BYTES)
    ),
    "n_symbols": _make_byte_counter(b"#*$%&|<>"),
    "n_capitals": _make_byte_counter(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": _make_byte_counter(b"0123456789"),
    # Non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": lambda texts: [len(_get_nonblank_lines(text)) for text in texts],
    "n_dup_lines": lambda texts: [
        len(lines) - len(set(lines)) for lines in map(_get_nonblank_lines, texts)
    ],
    # Words covered by an n-gram that is repeated within the text, including its first occurrence.
    "n_repeat_words": _count_repeat_words,
    # Words identical to the previous word.
    "n_echo_words": _count_consecutive_duplicate_words,
}


@dataclass(frozen=True)
class Rule:
    """A quality rule. `rejects` takes one array per entry in `measures` and returns a mask of the failing texts."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

RULES = (
    Rule("too_short", ("n_words",), lambda words: words < MIN_WORDS),
    Rule(
        "repetitive",
        ("n_repeat_words", "n_words"),
        lambda repeats, words: 100 * repeats > MAX_REPEAT_PERCENT * words,
    ),
    Rule(
        "symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words
    ),
    Rule(
        "shouting",
        ("n_capitals", "word_chars"),
        lambda capitals, chars: 10 * capitals > 3 * chars,
    ),
    Rule(
        "numeric", ("n_digits", "word_chars"), lambda digits, chars: 2 * digits > chars
    ),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, words: (chars < 2 * words) | (chars > 15 * words),
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda duplicates, lines: 10 * duplicates > 7 * lines,
    ),
    Rule(
        "stuttering",
        ("n_echo_words", "n_words"),
        lambda duplicates, words: 10 * duplicates > 3 * words,
    ),
)


def apply_rules(
    docs_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 1000,
) -> DataFrame:
    """Evaluate the rules on each row's full `text`, adding `kept` and `rejected_by` (the first rule that fails).

    Measures listed in `report` are computed for every text and added as columns. Rules are ordered by profiling
    at most `sample_size` texts, sampled by `doc_id`. Because the order depends on timings, `rejected_by` may
    differ between runs for a text that fails several rules.

    Null text is treated as empty. Each input row produces one output row, including duplicates. Other columns
    pass through unless overwritten by an added column of the same name. Empty input returns no rows.
    """
    cascade = order_rules(
        rules, *profile_rules(docs_df, rules, sample_size), paid=report
    )
    output_types = dict.fromkeys(report, "long") | {
        "rejected_by": "string",
        "kept": "boolean",
    }

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in output_types.items())
    )
    def evaluate_rules(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                run_cascade(text_slice, cascade, report)
                for _, text_slice in iter_text_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    evaluated_df = docs_df.withColumn(
        "kept", evaluate_rules.asNondeterministic()("text")
    )
    return evaluated_df.withColumns({name: col("kept")[name] for name in output_types})


def profile_rules(
    docs_df: DataFrame, rules: Sequence[Rule], sample_size: int
) -> tuple[dict[str, float], np.ndarray]:
    """Profile a sample and return the CPU seconds per measure and a rejection mask per rule."""
    measure_names = sorted({name for rule in rules for name in rule.measures})

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                values, seconds = {}, []
                for name in measure_names:
                    start_time = time.thread_time()
                    values[name] = np.asarray(MEASURES[name](texts))
                    seconds.append(time.thread_time() - start_time)
                rejected = [
                    rule.rejects(*(values[name] for name in rule.measures)).tolist()
                    for rule in rules
                ]
                schema = pa.schema(
                    {
                        "seconds": pa.list_(pa.float64()),
                        "rejected": pa.list_(pa.list_(pa.bool_())),
                    }
                )
                yield pa.record_batch([[seconds], [rejected]], schema=schema)

    sample_df = bounded_sample(docs_df.select("doc_id", "text"), sample_size, "doc_id")
    profiles = sample_df.mapInArrow(
        profile_batches, "seconds array<double>, rejected array<array<boolean>>"
    ).collect()
    costs = {
        name: sum(profile.seconds[i] for profile in profiles)
        for i, name in enumerate(measure_names)
    }
    rejected = [
        [failed for profile in profiles for failed in profile.rejected[i]]
        for i in range(len(rules))
    ]
    return costs, np.array(rejected, bool, ndmin=2)


def order_rules(
    rules: Sequence[Rule],
    costs: Mapping[str, float],
    rejected: np.ndarray,
    paid: Sequence[str] = (),
) -> list[Rule]:
    """Order rules greedily by the number of remaining texts they reject per unit of incremental cost.

    Measures listed in `paid` or used by an earlier rule add no cost. Each rule gets a pseudocount of 0.5
    rejections, so rules that reject nothing in the sample are ordered cheapest first.
    """
    pending, cascade, paid = dict(enumerate(rules)), [], set(paid)
    passing_mask = np.ones(rejected.shape[1], bool)

    def rejections_per_cost(rule_index: int) -> float:
        cost = sum(costs[name] for name in set(rules[rule_index].measures) - paid)
        return (np.count_nonzero(rejected[rule_index] & passing_mask) + 0.5) / (
            cost + 1e-9
        )

    while pending:
        best_index = max(pending, key=rejections_per_cost)
        cascade.append(pending.pop(best_index))
        paid.update(rules[best_index].measures)
        passing_mask &= ~rejected[best_index]
    return cascade


def run_cascade(
    texts: Sequence[bytes], cascade: Sequence[Rule], report: Sequence[str] = ()
) -> pa.StructArray:
    """Evaluate rules in order. Measures not in `report` are computed lazily, only for texts not yet rejected."""
    values = {name: np.asarray(MEASURES[name](texts), np.int64) for name in report}
    rejected_by = np.full(len(texts), None)
    passing_indices = np.arange(len(texts))
    for rule in cascade:
        for name in set(rule.measures) - values.keys():
            values[name] = np.zeros(len(texts), np.int64)
            values[name][passing_indices] = MEASURES[name](
                [texts[i] for i in passing_indices]
            )
        failed = rule.rejects(
            *(values[name][passing_indices] for name in rule.measures)
        )
        rejected_by[passing_indices[failed]] = rule.name
        passing_indices = passing_indices[~failed]
    rejection_reasons = pa.array(rejected_by, pa.string())
    columns = [
        *(values[name] for name in report),
        rejection_reasons,
        rejection_reasons.is_null(),
    ]
    return pa.StructArray.from_arrays(columns, [*report, "rejected_by", "kept"])
