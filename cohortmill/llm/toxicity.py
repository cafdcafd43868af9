"""Score toxicity severity with ordinal regression on word and word-prefix features."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, lit, log, when

from cohortmill.llm.arrays import (
    flatten_lists,
    list_array,
    chunk_by_size,
    split_batches,
)
from cohortmill.llm.ordinal import SparseRows, fit_cumulative_logit
from cohortmill.llm.tables import (
    bounded_sample,
    checkpoint_to_storage,
    select_id_and_text,
    sanitize_text,
)
from cohortmill.operators.joins import dimension_join

# Word prefixes of these lengths are also terms, so that inflected forms of a word share features.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_BATCH_BYTES = 2**21
_TRAINING_BATCH_BYTES = 2**19

# Added to each document's word count, so that a single word does not dominate a very short document.
_SMOOTHING_WORDS = 50
# Minimum likelihood-ratio statistic for selecting a term. About 1 in 2,000 terms reaches it by chance.
_MIN_TERM_EVIDENCE = 12

# Assumes a false negative (toxic text kept) costs three times as much as a false positive (harmless text dropped).
REJECTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: term weights, the training grades in ascending order, and thresholds between adjacent ones."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        grades: DataFrame,
        max_labelled: int = 20_000,
        max_terms: int = 1000,
        ridge: float = 2.0,
    ) -> "SeverityModel":
        """Fit on the documents labelled with a ``grade``, joined on doc_id: 0 is harmless, and higher is more severe.

        Training uses a random sample of at most ``max_labelled`` documents. Spark counts their terms and selects the
        ``max_terms`` most informative ones, and only that sparse matrix is collected to the driver. Rows with a null
        id or grade are dropped. Duplicate ids are deduplicated by taking the maximum grade and the maximum text.
        With only one distinct grade the model always predicts it; with no labels it always predicts harmless.
        """
        labels = (
            grades.select("doc_id", "grade")
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("grade").alias("grade"))
        )
        labels = checkpoint_to_storage(
            labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        sampled_labels = checkpoint_to_storage(
            bounded_sample(labels, "doc_id", max_labelled)
        )
        grade_counts = dict(sorted(sampled_labels.groupBy("grade").count().collect()))
        if len(grade_counts) < 2:
            return cls((), (), tuple(grade_counts) or (0,), ())
        sample = dimension_join(select_id_and_text(docs), sampled_labels, ["doc_id"])
        sample = checkpoint_to_storage(
            sample.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
        )

        terms, log_ratio = _select_discriminative_terms(sample, grade_counts, max_terms)
        features, sample_grades = _build_training_matrix(sample, terms)
        # Terms that are nearly as common in harmless texts are regularised more strongly (Wang and Manning, 2012).
        fitted = fit_cumulative_logit(
            features,
            np.searchsorted(list(grade_counts), sample_grades),
            ridge / log_ratio**2,
        )
        weights, thresholds = (tuple(values.tolist()) for values in fitted)
        return cls(tuple(terms.to_pylist()), weights, tuple(grade_counts), thresholds)

    def score(self, text: Column | str) -> Column:
        """Return the linear score of the full text, or 0 if it is null, empty or contains no known term."""
        terms = pa.array(self.terms, pa.string())
        weights = np.array(self.weights)

        @arrow_udf("double")
        def linear_score(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for rows in chunk_by_size(pc.binary_length(texts).to_numpy(), _BATCH_BYTES):
                scores[rows] = _extract_features(texts[rows], terms)[0].times(weights)
            return pa.array(scores)

        return linear_score(sanitize_text(text))

    def predict(
        self, docs: DataFrame, reject_above: float = REJECTION_THRESHOLD
    ) -> DataFrame:
        """Return doc_id, expected_severity, the median ``grade``, p_toxic (probability of grade > 0) and ``toxic``.

        A document is toxic if p_toxic is strictly above ``reject_above``. Each row is scored on its text alone, even
        if doc_id is null or duplicated. Other columns are ignored, and empty input produces empty output.
        """
        score = col("score")
        expected = lit(float(self.grades[0]))
        median = lit(self.grades[0])
        for threshold, (lower, upper) in zip(self.thresholds, pairwise(self.grades)):
            expected += (upper - lower) * _sigmoid(score - threshold)
            median = when(score > threshold, upper).otherwise(median)
        return docs.select("doc_id", self.score("text").alias("score")).select(
            "doc_id",
            expected.alias("expected_severity"),
            median.alias("grade"),
            self._p_toxic(score).alias("p_toxic"),
            (self._p_toxic(score) > reject_above).alias("toxic"),
        )

    def drop_toxic(
        self, docs: DataFrame, reject_above: float = REJECTION_THRESHOLD
    ) -> DataFrame:
        """Filter out the rows that ``predict`` flags as toxic, keeping all columns. Requires no shuffle."""
        return docs.filter(self._p_toxic(self.score("text")) <= reject_above)

    def _p_toxic(self, score: Column) -> Column:
        n_harmless_grades = sum(grade <= 0 for grade in self.grades)
        if 0 < n_harmless_grades < len(self.grades):
            return _sigmoid(score - self.thresholds[n_harmless_grades - 1])
        return lit(float(n_harmless_grades == 0))


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _extract_features(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return a document-term matrix of log(1 + count per 100 words) and its terms (by default, all that occur)."""
    tokens = pc.utf8_split_whitespace(texts)
    # Dictionary-encode so that each distinct whitespace-delimited token is processed only once.
    encoded_tokens = tokens.flatten().dictionary_encode()
    word_lists = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary.cast(pa.string())),
        _WORD_SEPARATOR_PATTERN,
    )
    words = word_lists.flatten()
    word_to_token = word_lists.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    candidates = [words.filter(lengths > 0)]
    token_indices = [word_to_token[lengths > 0]]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        candidates.append(pc.binary_join_element_wise(stems, "-", ""))
        token_indices.append(word_to_token[lengths >= length])
    candidates = pa.concat_arrays(candidates)
    token_indices = np.concatenate(token_indices)
    terms = candidates.unique() if terms is None else terms

    columns = pc.index_in(candidates, terms).fill_null(-1).to_numpy()
    in_vocab = np.flatnonzero(columns >= 0)
    in_vocab = in_vocab[np.argsort(token_indices[in_vocab])]
    token_columns = list_array(
        columns[in_vocab],
        np.searchsorted(token_indices[in_vocab], np.arange(len(word_lists) + 1)),
    )
    columns, offsets = flatten_lists(token_columns.take(encoded_tokens.indices))
    rows = np.repeat(tokens.value_parent_indices().to_numpy(), np.diff(offsets))
    entries, counts = np.unique(rows << 32 | columns, return_counts=True)
    rows = entries >> 32
    columns = entries.astype(np.int32)
    values = np.log1p(
        100 * counts / (tokens.value_lengths().to_numpy()[rows] + _SMOOTHING_WORDS)
    )
    return SparseRows(rows, columns, values, (len(texts), len(terms))), terms


def _select_discriminative_terms(
    sample: DataFrame, grade_counts: dict[int, int], max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms that best separate the lowest grade from the rest, and their log document-frequency ratios."""
    min_grade = min(grade_counts)
    total = sum(grade_counts.values())

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TRAINING_BATCH_BYTES):
            features, terms = _extract_features(batch["text"])
            is_high = batch["grade"].to_numpy()[features.row] > min_grade
            low, high = (
                np.bincount(features.column[mask], minlength=len(terms))
                for mask in (~is_high, is_high)
            )
            yield pa.record_batch({"term": terms, "low": low, "high": high})

    counts = sample.mapInArrow(count_terms, "term string, low long, high long").groupBy(
        "term"
    )
    counts = counts.agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
    low = col("low")
    high = col("high")
    n_low = grade_counts[min_grade]
    n_high = total - grade_counts[min_grade]
    pooled_rate = (low + high) / total
    cells = [(low, n_low * pooled_rate), (high, n_high * pooled_rate)]
    cells += [
        (n_low - low, n_low * (1 - pooled_rate)),
        (n_high - high, n_high * (1 - pooled_rate)),
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    log_ratio = log((high / n_high + 1 / total) / (low / n_low + 1 / total)).alias(
        "contrast"
    )
    top_terms = (
        counts.filter(g_statistic >= _MIN_TERM_EVIDENCE)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    table = top_terms.select("term", log_ratio).toArrow()
    return (
        table["term"].combine_chunks().cast(pa.string()),
        table["contrast"].to_numpy(),
    )


def _build_training_matrix(
    sample: DataFrame, terms: pa.Array
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's features and grades, sorted by doc_id so that the fit does not depend on partitioning."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            features = _extract_features(batch["text"], terms)[0]
            offsets = np.searchsorted(features.row, np.arange(len(batch) + 1))
            entries = {
                "columns": list_array(features.column, offsets),
                "values": list_array(features.value, offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "grade": batch["grade"].cast(pa.int64()),
                    **entries,
                }
            )

    schema = "doc_id long, grade long, columns array<int>, values array<double>"
    table = sample.mapInArrow(featurize, schema).toArrow().sort_by("doc_id")
    (columns, offsets), (values, _) = (
        flatten_lists(table[name].combine_chunks()) for name in ("columns", "values")
    )
    rows = np.repeat(np.arange(len(table)), np.diff(offsets))
    return (
        SparseRows(rows, columns, values, (len(table), len(terms))),
        table["grade"].to_numpy(),
    )
