"""In-memory exchange clustering of words into classes (Kneser and Ney, Eurospeech 1993).

The objective is the log-likelihood of a class bigram model (Brown et al., Computational Linguistics, 1992): the sum
of n log n over the class bigram counts, minus twice the sum of n log n over the class counts.
"""

import numpy as np

# Two classes are reserved: one for the end-of-text token and one for rare or unknown words.
END_CLASS, RARE_CLASS, FIRST_FREE_CLASS = 0, 1, 2


def aggregate_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts using the word-to-class `assignments`."""
    membership = np.eye(n_classes)[assignments]
    return membership.T @ bigrams @ membership


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int = 12
) -> np.ndarray:
    """Greedily reassign each word to the class that maximizes likelihood, until convergence or `max_sweeps`.

    The first two rows and columns of `bigrams` are the reserved classes, followed by words in descending count order.
    """
    round_robin = np.resize(
        np.arange(FIRST_FREE_CLASS, n_classes), len(bigrams) - FIRST_FREE_CLASS
    )
    assignments = np.r_[END_CLASS, RARE_CLASS, round_robin]
    class_bigrams = aggregate_class_bigrams(bigrams, assignments, n_classes)
    for _ in range(max_sweeps):
        previous_assignments = assignments.copy()
        for word in range(FIRST_FREE_CLASS, len(bigrams)):
            old_class = assignments[word]
            self_loops = bigrams[word, word]
            left, right = (
                np.bincount(assignments, counts, n_classes)
                for counts in (bigrams[:, word], bigrams[word])
            )
            left[old_class] -= self_loops
            right[old_class] -= self_loops
            _add(class_bigrams, old_class, -left, -right, -self_loops)
            assignments[word] = (
                FIRST_FREE_CLASS
                + _compute_class_gains(class_bigrams, left, right, self_loops)[
                    FIRST_FREE_CLASS:
                ].argmax()
            )
            _add(class_bigrams, assignments[word], left, right, self_loops)
        if (assignments == previous_assignments).all():
            break
    return assignments


def _add(
    class_bigrams: np.ndarray,
    class_id: int,
    left: np.ndarray,
    right: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[:, class_id] += left
    class_bigrams[class_id] += right
    class_bigrams[class_id, class_id] += self_loops


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _compute_class_gains(
    class_bigrams: np.ndarray, left: np.ndarray, right: np.ndarray, self_loops: float
) -> np.ndarray:
    """Return the objective gain from adding a word to each class.

    `left` and `right` are the word's context counts by class; `self_loops` is how often it follows itself.
    """
    baseline = _n_log_n(class_bigrams)
    diag = class_bigrams.diagonal()
    totals = class_bigrams.sum(axis=1) + left
    column_gains = (_n_log_n(class_bigrams + left[:, None]) - baseline).sum(axis=0)
    row_gains = (_n_log_n(class_bigrams + right) - baseline).sum(axis=1)
    correction = (
        _n_log_n(diag + left + right + self_loops)
        - _n_log_n(diag + left)
        - _n_log_n(diag + right)
        + _n_log_n(diag)
    )
    return (
        column_gains
        + row_gains
        + correction
        - 2 * (_n_log_n(totals + right.sum() + self_loops) - _n_log_n(totals))
    )


def transition_probabilities(class_bigrams: np.ndarray, backoff: float) -> np.ndarray:
    """Return P(class | previous class), interpolated with P(class).

    `backoff` controls the unigram weight, which increases when the previous class is infrequent.
    """
    totals = class_bigrams.sum(axis=1, keepdims=True)
    unigram = (class_bigrams.sum(axis=0) + 0.5) / (
        class_bigrams.sum() + 0.5 * len(class_bigrams)
    )
    prior = 1 + backoff * totals
    return (class_bigrams + prior * unigram) / (totals + prior)


def compute_class_affinities(class_bigrams: np.ndarray, backoff: float) -> np.ndarray:
    """Return the objective gain per context occurrence for each candidate class.

    Rows are left context classes followed by right context classes; columns are candidate classes. The gain is a
    first-order approximation, so all words can be reassigned in parallel against the same `class_bigrams`.
    """
    transitions = transition_probabilities(class_bigrams, backoff)
    log_lift = np.log(transitions / (class_bigrams.sum(axis=0) + 0.5))
    return np.vstack([log_lift, log_lift.T])
