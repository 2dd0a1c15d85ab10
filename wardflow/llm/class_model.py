"""A class-based bigram language model: P(word | previous) = P(class | previous class) * P(word | class).

All counts are computed over the full corpus, and a vocabulary table stores each word's count and class. The most
frequent words are clustered first by running the exact exchange algorithm on their bigram counts. Distributed
exchange sweeps (Uszkoreit and Brants, ACL 2008) then assign every word to the class that best fits its context.

Texts are never shuffled: tasks pre-aggregate their counts. Words are looked up in a size-limited broadcast
dictionary. Tokens missing from it ("pending" tokens) are emitted with their neighbours' classes and resolved by a
join with the vocabulary. Both lookup paths produce the same scores.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    split,
    zeroifnull,
)

from wardflow.llm.exchange import (
    END_CLASS,
    FIRST_FREE_CLASS,
    RARE_CLASS,
    compute_class_affinities,
    aggregate_class_bigrams,
    run_exchange_clustering,
    transition_probabilities,
)
from wardflow.llm.words import TokenizedTexts, lengths_to_offsets, iter_text_slices
from wardflow.operators.joins import splittable_join
from wardflow.sources.scratch import materialize, release

# End-of-text token, which also serves as the left context of a text's first word.
_END_TOKEN = 0
_TOKENS_PER_BATCH = 2_000_000
# Tokens missing from the broadcast dictionary. A neighbour's class is null if that neighbour is also missing;
# for a missing left neighbour, `previous` holds its hash.
_PENDING_COLUMN_DDL = "pending array<struct<word: long, previous: long, previous_class: int, next_class: int>>"


@dataclass(frozen=True)
class ModelSettings:
    """Model size and smoothing parameters."""

    classes: int = 64
    # Number of words in the initial clustering, and number of subsequent sweeps over the full vocabulary.
    seed_words: int = 800
    sweeps: int = 1
    # Words below this count stay in the class for rare and unknown words.
    min_count: int = 2
    # Additive smoothing for every word (including the unknown word), and the class unigram weight in transitions.
    added_count: float = 0.5
    backoff: float = 0.01
    # Maximum number of frequent words to broadcast.
    dictionary_words: int = 1_000_000


@dataclass(frozen=True)
class ClassModel:
    """A trained model: a materialized `vocabulary` (hashed `word`, `count`, `class`) and class bigram counts."""

    vocabulary: DataFrame
    dictionary: Broadcast
    bigrams: np.ndarray
    class_words: np.ndarray
    settings: ModelSettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full `text`, tokenized as lower-cased words followed by one end token.

        Returns `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` (log10 probability under the smoothed
        unigram model), `score` (log10 probability under this model) and this model's `perplexity`. Null or blank
        text is scored as a single end token. Each input row produces one output row, even if its id is null or
        duplicated. Other columns are ignored, and empty input returns no rows.
        """
        added = self.settings.added_count
        steps = self.log_steps()
        schema = f"doc_id long, n_tokens long, n_known long, words double, steps double, {_PENDING_COLUMN_DDL}"
        texts = docs.select(col("doc_id").cast("long"), "text")
        partial_scores = texts.mapInArrow(
            partial(_score_batches, self.dictionary, steps, added), schema
        )
        scored = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )

        step_lookup = split(lit(",".join(map(repr, steps.ravel().tolist()))), ",").cast(
            "array<double>"
        )
        step_in, step_out = (
            step_lookup[cell] for cell in _bigram_cell_indices(len(steps))
        )
        pending_scores = (
            _join_vocabulary(
                scored.selectExpr("row", "inline(pending)"), self.vocabulary
            )
            .groupBy("row")
            .agg(
                count_if(col("count") > 0).alias("more_known"),
                F.sum(log10(col("count") + added)).alias("more_words"),
                F.sum(step_in + zeroifnull(step_out)).alias("more_steps"),
            )
        )

        train_tokens = int(self.bigrams.sum())
        log_normalizer = math.log10(train_tokens + added * (self.class_words.sum() + 1))
        log_count_sum = col("words") + zeroifnull("more_words")
        score = log_count_sum + col("steps") + zeroifnull("more_steps")
        return scored.join(pending_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("more_known")).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (log_count_sum - col("n_tokens") * log_normalizer).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )

    def log_steps(self) -> np.ndarray:
        """Return log10(transition probability / smoothed count of the target class) for each class pair."""
        class_sizes = self.class_words + (np.arange(len(self.bigrams)) == RARE_CLASS)
        transitions = transition_probabilities(self.bigrams, self.settings.backoff)
        transitions /= transitions[:, class_sizes > 0].sum(axis=1, keepdims=True)
        return np.log10(
            transitions
            / (
                self.bigrams.sum(axis=0)
                + self.settings.added_count * np.maximum(class_sizes, 1)
            )
        )


def train_class_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> ClassModel:
    """Train a model on each row's full `text`. Null text is treated as empty, and rows are not deduplicated.

    Ties are broken by the lowest word hash or class id, so the model depends only on the input rows. A model
    trained on empty input contains only the unknown word.
    """
    if settings.classes <= FIRST_FREE_CLASS or settings.sweeps < 1:
        raise ValueError("A model needs three classes and one sweep at least")
    texts = docs.select("text")
    classes = settings.classes
    dictionary, bigrams = _fit_seed_classes(texts, settings)
    for _ in range(settings.sweeps):
        contexts = texts.mapInArrow(
            partial(_count_contexts, dictionary, classes),
            "word long, contexts array<short>, counts array<int>",
        )
        assign_classes = partial(
            _assign_classes,
            compute_class_affinities(bigrams, settings.backoff),
            settings.min_count,
        )
        by_word = contexts.repartition("word").sortWithinPartitions("word")
        vocabulary = materialize(
            by_word.mapInArrow(assign_classes, "word long, count long, class int")
        )
        dictionary = _broadcast_frequent_words(vocabulary, settings.dictionary_words)
        bigrams = _count_class_bigrams(texts, vocabulary, dictionary, classes)
    class_words = np.zeros(classes, np.int64)
    for word_class, count in vocabulary.groupBy("class").count().collect():
        class_words[word_class] = count
    return ClassModel(vocabulary, dictionary, bigrams, class_words, settings)


def _broadcast_dictionary(
    df: DataFrame, words: np.ndarray, counts: np.ndarray, classes: np.ndarray
) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast((words, counts, classes))


def _broadcast_frequent_words(vocabulary: DataFrame, max_words: int) -> Broadcast:
    """Broadcast the end token and up to `max_words` frequent words, using a log-count histogram to avoid a sort."""
    bucket = floor(8 * log2("count"))
    histogram = sorted(vocabulary.groupBy(bucket).count().collect(), reverse=True)
    totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, totals, strict=True)
            if total > max_words
        ),
        -1,
    )
    frequent = vocabulary.where(
        (bucket > cutoff) | (col("word") == _END_TOKEN)
    ).toArrow()
    columns = (
        [column.to_numpy() for column in frequent]
        if len(frequent)
        else np.array([[_END_TOKEN], [0], [RARE_CLASS]])
    )
    return _broadcast_dictionary(vocabulary, *columns)


def _collect_count_matrix(cell_counts: DataFrame, side: int) -> np.ndarray:
    """Sum `n` by flattened `cell` index and collect the result as a `side` x `side` matrix."""
    sums = cell_counts.groupBy("cell").agg(F.sum("n")).toArrow()
    return (
        np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), side * side)
        .astype(float)
        .reshape(side, side)
    )


def _fit_seed_classes(
    texts: DataFrame, settings: ModelSettings
) -> tuple[Broadcast, np.ndarray]:
    """Cluster the most frequent words, leaving all other words in the rare class."""
    word_counts = (
        texts.mapInArrow(_count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("count"))
    )
    top_words = (
        word_counts.where(col("word") != _END_TOKEN)
        .orderBy(desc("count"), "word")
        .limit(settings.seed_words)
    )
    words = top_words.toArrow()["word"].to_numpy()
    words, side = np.r_[_END_TOKEN, words], FIRST_FREE_CLASS + len(words)
    singleton_classes = np.r_[END_CLASS, FIRST_FREE_CLASS:side]
    seeds = _broadcast_dictionary(texts, words, np.zeros_like(words), singleton_classes)
    bigrams = _collect_count_matrix(
        texts.mapInArrow(
            partial(_count_seed_bigrams, seeds, side), "cell long, n long"
        ),
        side,
    )
    assignments = run_exchange_clustering(bigrams, settings.classes)
    dictionary = _broadcast_dictionary(
        texts, words, np.zeros_like(words), assignments[singleton_classes]
    )
    return dictionary, aggregate_class_bigrams(bigrams, assignments, settings.classes)


def _count_class_bigrams(
    texts: DataFrame, vocabulary: DataFrame, dictionary: Broadcast, classes: int
) -> np.ndarray:
    schema = f"cells array<long>, {_PENDING_COLUMN_DDL}"
    counts = materialize(
        texts.mapInArrow(partial(_count_bigrams, dictionary, classes), schema)
    )
    resolved = _join_vocabulary(counts.selectExpr("inline(pending)"), vocabulary)
    resolved_cells = resolved.select(
        explode(array(*_bigram_cell_indices(classes))), lit(1)
    ).dropna()
    bigrams = _collect_count_matrix(
        counts.selectExpr("posexplode(cells) AS (cell, n)").union(resolved_cells),
        classes,
    )
    release(counts)
    return bigrams


def _join_vocabulary(pending: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Look up `count` and `class` for pending tokens, and `previous_class` for the few that follow a pending token."""
    previous_lookup = vocabulary.selectExpr(
        "word AS previous", "class AS previous_class"
    )
    needs_previous = pending.where("previous IS NOT NULL").drop("previous_class")
    with_previous = pending.where("previous IS NULL").unionByName(
        splittable_join(needs_previous, previous_lookup, ["previous"], "left")
    )
    resolved = splittable_join(
        with_previous.drop("previous"), vocabulary, ["word"], "left"
    )
    return resolved.fillna(
        {"count": 0, "class": RARE_CLASS, "previous_class": RARE_CLASS}
    )


def _bigram_cell_indices(classes: int) -> list[Column]:
    """Return the indices of a resolved token's incoming and outgoing bigrams in the flattened class matrix."""
    return [
        expr(f"previous_class * {classes} + class"),
        expr(f"class * {classes} + next_class"),
    ]


class _Dictionary:
    """Task-local index of the broadcast dictionary. Missing words map to index -1, with count 0 and the rare class."""

    def __init__(self, shared: Broadcast):
        words, counts, classes = shared.value
        self.find = pd.Index(words).get_indexer
        self.counts = np.r_[counts, 0]
        self.classes = np.r_[classes, RARE_CLASS].astype(np.int32)

    def pending(
        self, tokens: np.ndarray, indices: np.ndarray, offsets: Sequence[int]
    ) -> pa.ListArray:
        """Return one list of missing tokens per segment in `offsets`. The end token is never missing."""
        positions = np.flatnonzero(indices < 0)
        previous_indices = indices[positions - 1]
        next_indices = indices[positions + 1]
        fields = {
            "word": tokens[positions],
            "previous": pa.array(tokens[positions - 1], mask=previous_indices >= 0),
            "previous_class": pa.array(
                self.classes[previous_indices], mask=previous_indices < 0
            ),
            "next_class": pa.array(self.classes[next_indices], mask=next_indices < 0),
        }
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets),
            pa.record_batch(fields).to_struct_array(),
        )


def _tokenize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened tokens and the token count of each text.

    The array ends with an end token, so `np.roll` gives the correct predecessor for every token.
    """
    words = TokenizedTexts(texts, lower=True)
    return (
        np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN),
        words.counts + 1,
    )


def _iter_token_batches(
    batches: Iterator[pa.RecordBatch], at_least: int
) -> Iterator[np.ndarray]:
    """Yield arrays of roughly `at_least` tokens without splitting any text across arrays."""
    buffer = []
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            buffer.append(_tokenize(texts)[0])
            if sum(map(len, buffer)) >= at_least:
                tokens, buffer = np.concatenate(buffer), []
                yield tokens
    if buffer:
        yield np.concatenate(buffer)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _iter_token_batches(batches, _TOKENS_PER_BATCH):
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["word", "n"]
        )


def _count_seed_bigrams(
    shared: Broadcast, side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dictionary = _Dictionary(shared)
    counts = np.zeros(side * side, np.int64)
    for tokens in _iter_token_batches(batches, 1):
        seed_classes = dictionary.classes[dictionary.find(tokens)]
        np.add.at(counts, np.roll(seed_classes, 1) * side + seed_classes, 1)
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _count_contexts(
    shared: Broadcast, classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the left and right context classes of each word. Right context ids are offset by `classes`."""
    dictionary = _Dictionary(shared)
    for tokens in _iter_token_batches(batches, _TOKENS_PER_BATCH):
        codes, words = pd.factorize(tokens)
        class_ids = dictionary.classes[dictionary.find(words)][codes]
        codes = (codes * (2 * classes)).astype(
            np.min_scalar_type(-2 * classes * len(words))
        )
        cells = np.r_[
            codes + np.roll(class_ids, 1), codes + (classes + np.roll(class_ids, -1))
        ]
        cells, counts = np.unique(cells, return_counts=True)
        offsets = np.searchsorted(cells, np.arange(len(words) + 1) * (2 * classes))
        list_values = (cells % (2 * classes)).astype(np.int16), counts.astype(np.int32)
        columns = [
            words,
            *(pa.ListArray.from_arrays(offsets, values) for values in list_values),
        ]
        yield pa.record_batch(columns, ["word", "contexts", "counts"])


def _assign_classes(
    gains: np.ndarray, min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each word's context counts and assign it to the highest-gain class. Input must be sorted by word."""

    def build_assignments(words: np.ndarray, contexts: np.ndarray) -> pa.RecordBatch:
        counts = contexts.sum(axis=1).astype(np.int64) // 2
        best = FIRST_FREE_CLASS + (
            contexts @ gains[:, FIRST_FREE_CLASS:] / counts[:, None]
        ).round(9).argmax(axis=1)
        classes = np.select(
            [words == _END_TOKEN, counts < min_count], [END_CLASS, RARE_CLASS], best
        )
        return pa.record_batch(
            {"word": words, "count": counts, "class": classes.astype(np.int32)}
        )

    last_word = np.zeros(0, np.int64)
    last_contexts = np.zeros((0, len(gains)))
    for batch in batches:
        words, rows = np.unique(
            np.r_[last_word, batch["word"].to_numpy()], return_inverse=True
        )
        rows = np.repeat(
            rows[len(last_word) :], batch["contexts"].value_lengths().to_numpy()
        )
        cells, counts = (
            rows * len(gains) + batch["contexts"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
        contexts = np.bincount(cells, counts, len(words) * len(gains)).reshape(
            len(words), -1
        )
        contexts[: len(last_word)] += last_contexts
        yield build_assignments(words[:-1], contexts[:-1])
        last_word = words[-1:]
        last_contexts = contexts[-1:]
    yield build_assignments(last_word, last_contexts)


def _count_bigrams(
    shared: Broadcast, classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count class bigrams for words in the broadcast dictionary, and emit pending tokens for the vocabulary join."""
    dictionary = _Dictionary(shared)
    for tokens in _iter_token_batches(batches, _TOKENS_PER_BATCH // 4):
        indices = dictionary.find(tokens)
        class_ids = dictionary.classes[indices]
        both_found = (indices >= 0) & (np.roll(indices, 1) >= 0)
        cells = np.bincount(
            (np.roll(class_ids, 1) * classes + class_ids)[both_found],
            minlength=classes * classes,
        )
        # Use short lists to keep batches small when these rows are read back. The first row holds all cell counts.
        pending = dictionary.pending(
            tokens, indices, range(0, len(tokens) + 1024, 1024)
        )
        cell_lists = pa.ListArray.from_arrays([0, *[len(cells)] * len(pending)], cells)
        yield pa.record_batch({"cells": cell_lists, "pending": pending})


def _score_batches(
    shared: Broadcast,
    steps: np.ndarray,
    added: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores from the broadcast dictionary, and emit pending tokens for the vocabulary join."""
    dictionary = _Dictionary(shared)
    log_counts = np.r_[np.log10(dictionary.counts[:-1] + added), 0]
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            tokens, lengths = _tokenize(texts)
            indices = dictionary.find(tokens)
            offsets = lengths_to_offsets(lengths)
            class_ids = dictionary.classes[indices]
            both_found = (indices >= 0) & (np.roll(indices, 1) >= 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(
                        dictionary.counts[indices] > 0, offsets[:-1], dtype=np.int64
                    ),
                    "words": np.add.reduceat(log_counts[indices], offsets[:-1]),
                    "steps": np.add.reduceat(
                        np.where(
                            both_found, steps[np.roll(class_ids, 1), class_ids], 0
                        ),
                        offsets[:-1],
                    ),
                    "pending": dictionary.pending(tokens, indices, offsets),
                }
            )
