"""A k-nearest-neighbours (k-NN) text quality classifier in a latent semantic space.

Terms are words and word shapes, mapped to a fixed-width vector by feature hashing. Weighted term frequencies are
projected onto the leading singular vectors of the labelled examples (Deerwester et al., JASIS 1990). The examples
are broadcast, and each text is compared with all of them by blocked matrix multiplication. Text data is never
shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, lit

from wardflow.llm.frames import bounded_sample
from wardflow.llm.words import (
    TokenizedTexts,
    as_binary,
    as_matrix,
    get_run_indices,
    mix64,
    iter_text_slices,
)
from wardflow.sources.scratch import materialize

WORD_TERMS, FORM_TERMS = 512, 256

# Cosine similarities in the latent space are all high, so votes are weighted by similarity raised to this power.
VOTE_SHARPNESS = 8

_NUM_TERMS = WORD_TERMS + FORM_TERMS
_PRODUCTS_PER_BATCH = 1 << 19
# Treat similarities within this tolerance as equal, since matrix multiplication rounding varies by block.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KnnQualityModel:
    """A fitted k-NN model: the term-to-latent `projection`, and the unit vectors and labels of the `examples`."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add a `score` column: the similarity-weighted mean label of the neighbours of each row's full `text`.

        Examples tied with the k-th neighbour are included; those without a positive cosine similarity are not.
        A text with no neighbours, such as a null or blank one, gets the mean label, or 0.5 if there are no
        examples. Each input row produces one output row. Other columns pass through, and an existing `score`
        is overwritten.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(astuple(self))

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            model = KnnQualityModel(*broadcast_model.value)
            return pa.array(
                np.concatenate(
                    [
                        model.votes(text_slice)
                        for _, text_slice in iter_text_slices(texts)
                    ]
                )
            )

        return docs_df.withColumn("score", score_texts("text"))

    def votes(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the quality score for each text."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        embeddings = _normalize_vectors(compute_term_weights(texts) @ self.projection)
        blocks = np.array_split(
            embeddings, len(texts) * len(self.labels) // _PRODUCTS_PER_BATCH + 1
        )
        return np.concatenate([self._vote(block) for block in blocks]).round(9)

    def _vote(self, embeddings: np.ndarray) -> np.ndarray:
        similarities = embeddings @ self.examples.T
        kth_index = max(len(self.labels) - self.neighbours, 0)
        thresholds = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, [kth_index]] - _TOLERANCE,
            _TOLERANCE,
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(self.labels)
        )
        weights = similarities[rows, neighbour_indices] ** VOTE_SHARPNESS
        total, positive = (
            np.bincount(rows, w, len(embeddings))
            for w in (weights, weights * self.labels[neighbour_indices])
        )
        return np.divide(
            positive,
            total,
            out=np.full(len(embeddings), self.labels.mean()),
            where=total > 0,
        )


def fit_knn_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 32,
    neighbours: int = 15,
) -> KnnQualityModel:
    """Fit the model on a sample of at most `max_examples` documents whose `doc_id` has a `label` of 0 or 1.

    Other labels, null IDs and texts without words are skipped. Multiple labels for a document are averaged, and
    duplicate rows count as one example. Other columns are ignored, and either input may be empty.
    """
    valid_labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels_df = materialize(
        valid_labels_df.join(docs_df.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels_df = broadcast(
        bounded_sample(matched_labels_df, max_examples, "doc_id")
    )
    texts_df = docs_df.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    features_df = texts_df.mapInArrow(
        _vectorize_batches,
        texts_df.select("doc_id", "label", lit(b"").alias("terms")).schema,
    )
    sample = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(sample):
        return KnnQualityModel(
            np.zeros((_NUM_TERMS, 0)), np.zeros((0, 0)), np.zeros(0), neighbours
        )

    term_weights = as_matrix(sample["terms"].combine_chunks(), np.float32)
    idf = 1 + np.log(
        (1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0))
    )
    blocks = np.array_split(term_weights, len(term_weights) // 1024 + 1)
    gram_matrix = sum(
        rows.T @ rows for rows in (_normalize_vectors(block * idf) for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    top_indices = np.flatnonzero(eigenvalues > _TOLERANCE * eigenvalues[-1])[
        -dimensions:
    ]
    projection = idf[:, None] * eigenvectors[:, top_indices]
    examples = _normalize_vectors(np.vstack([block @ projection for block in blocks]))
    return KnnQualityModel(projection, examples, sample["label"].to_numpy(), neighbours)


def compute_term_weights(texts: Sequence[bytes]) -> np.ndarray:
    """Return the square root of each term's frequency in each text.

    A word's shape encodes the classes of its first and last characters, its length bucket, and whether it repeats
    the previous word. Shapes help detect low-quality text regardless of language or vocabulary.
    """
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    text_indices = get_run_indices(words.counts)
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09", b"\x80\xff"):
        char_classes[first : last + 1] = first
    repeats_previous = np.r_[
        False, (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ][: len(hashes)]
    boundary_classes = (
        char_classes[words.data[words.starts]] << 8
        | char_classes[words.data[words.starts + words.lengths - 1]]
    )
    shape_hashes = mix64(
        boundary_classes << 8
        | np.minimum(words.lengths >> 2, 5).view(np.uint64) << 1
        | repeats_previous
    )
    counts = [
        np.bincount(
            text_indices * width + (terms & width - 1).view(np.int64),
            minlength=len(texts) * width,
        )
        for terms, width in ((hashes, WORD_TERMS), (shape_hashes, FORM_TERMS))
    ]
    return np.sqrt(
        np.hstack([part.reshape(len(texts), -1) for part in counts]), dtype=np.float32
    )


def _vectorize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            weights = compute_term_weights(texts)
            examples = (
                batch[row_slice]
                .select(["doc_id", "label"])
                .append_column("terms", as_binary(weights))
            )
            yield examples.filter(weights.any(axis=1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(
        vectors, norms, out=np.zeros_like(vectors), where=norms > _TOLERANCE
    )
