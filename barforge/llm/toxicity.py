"""Toxicity scoring with a factorization machine over hashed terms (Rendle, "Factorization Machines", 2010).

Each term has a linear weight and a low-rank factor vector. Each pair of terms in a text contributes the dot product
of their vectors, so the model can learn that an insult is toxic next to a group name and harmless elsewhere. Terms
are lowercased alphanumeric tokens, plus their prefixes as stems for inflected forms. Features are binary and
identified only by a 64-bit hash; a term that repeats within a text produces a separate repetition feature.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.documents import with_small_arrow_batches
from barforge.llm.texts import Words, lengths_to_offsets, slice_by_bytes
from barforge.runtime import materialize, materialize_with_metrics

_STEM_LENGTHS = (5, 7)
_TRAINING_STEPS = 600
_BATCH_ROWS = 256
_LEARNING_RATE = 0.1
# Fraction of terms dropped in each step, so the model does not rely on many insults occurring together.
_DROPOUT = 0.15
# Association scores are log-likelihood ratios. Scores above this threshold are unlikely to be due to chance.
_TERM_SIGNIFICANCE_THRESHOLD = 11.0
# There are far more pairs than terms, so pairs need a stricter threshold to account for multiple comparisons.
_PAIR_SIGNIFICANCE_THRESHOLD = 14.0
# Number of most frequent terms tested for interactions with all other terms, even if not significant on their own.
_MAX_PAIRED_TERMS = 512


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: each hash in ``terms`` has one entry in ``weights`` and one row in ``factors``."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the toxicity probability for each row of a binary document-term matrix."""
        # Squaring the summed vectors counts each pair twice and includes self-interactions, so correct for both.
        linear_coefs = self.weights - 0.5 * (self.factors**2).sum(axis=1)
        logits = (
            self.bias
            + features @ linear_coefs
            + 0.5 * ((features @ self.factors) ** 2).sum(axis=1)
        )
        return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 4096,
    rank: int = 8,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``docs`` joined on ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    At most ``max_examples`` documents are sampled by id hash. Spark counts their terms and keeps up to
    ``max_terms``, plus every term significantly associated with the label on its own or in a pair. Training
    uses one bit per example and term. Rows with a null id or label are ignored.
    Identical texts are deduplicated and take the majority label, with ties resolved as toxic.
    With no training examples, all scores are low.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    majority_label = (2 * F.count_if("toxic") >= F.count("*")).alias("toxic")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(majority_label)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)))
        .limit(max_examples)
    )
    texts = (
        with_small_arrow_batches(docs)
        .select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    hashes = F.arrow_udf(_distinct_terms, "array<bigint>")("text").alias("terms")
    row_id = F.monotonically_increasing_id().alias("row")
    hashed_df = materialize(
        texts.select(row_id, F.xxhash64("text").alias("key"), "toxic", hashes)
    )
    # Duplicate ids can yield more texts than were sampled, so apply the limit again.
    deduped_df = (
        hashed_df.groupBy("key")
        .agg(F.min("row").alias("row"), majority_label)
        .orderBy("key")
        .limit(max_examples)
    )
    selected_df, (num_examples, num_toxic) = materialize_with_metrics(
        deduped_df.drop("key"), F.count("*"), F.count_if("toxic")
    )
    examples = hashed_df.drop("toxic").join(F.broadcast(selected_df), "row")
    term_counts = _count_terms(examples, (num_toxic + 1) / (num_examples + 2))
    terms = _select_vocabulary(term_counts, term_counts.limit(0), max_terms)
    _, bits, is_toxic = _pack_term_bits(examples, terms.index)
    model = _train_with_adam(terms, bits, is_toxic, rank, seed)

    # Search the first model's residuals for additional term interactions.
    batches = np.array_split(bits, num_examples // _BATCH_ROWS + 1)
    scores = np.concatenate(
        [
            model.probabilities(np.unpackbits(batch, axis=1, count=len(terms)))
            for batch in batches
        ]
    )
    anchors = term_counts.where(
        F.col("association") > _TERM_SIGNIFICANCE_THRESHOLD
    ).union(_top_terms(term_counts, "texts", _MAX_PAIRED_TERMS))
    terms = _select_vocabulary(
        term_counts,
        _find_paired_terms(examples, _collect_by_term(anchors).index, scores),
        max_terms,
    )
    if not terms["paired"].any():
        return model
    _, bits, is_toxic = _pack_term_bits(examples, terms.index)
    return _train_with_adam(terms, bits, is_toxic, rank, seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text as a whole is toxic.

    Null and empty texts score the same as a text with no in-vocabulary terms. Every input row produces an output
    row, including duplicates and rows with null ids.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = pd.Index(model.terms)
        for texts in batches:
            matrices = (
                _build_presence_matrix(terms, len(chunk), *_hash_terms(chunk))
                for chunk in slice_by_bytes(texts)
            )
            yield pa.array(
                np.concatenate(
                    [
                        model.probabilities(features.astype(np.float64))
                        for features in matrices
                    ]
                )
            )

    return with_small_arrow_batches(docs).select("doc_id", score("text").alias("score"))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, plus the inverted hash of those repeated in a text."""
    words = Words(texts, str.isalnum)
    rows = [words.rows]
    hashes = [words.hashes(words.starts, words.ends)]
    for length in _STEM_LENGTHS:
        long_word_idx = np.flatnonzero(words.ends - words.starts > length)
        rows.append(words.rows[long_word_idx])
        hashes.append(
            words.hashes(
                words.starts[long_word_idx], words.starts[long_word_idx] + length
            )
        )
    rows = np.concatenate(rows)
    hashes = np.concatenate(hashes)
    is_repeat = pd.Index(hashes ^ rows).duplicated()
    return np.append(rows, rows[is_repeat]), np.append(hashes, ~hashes[is_repeat])


def _distinct_terms(texts: pa.Array) -> pa.Array:
    term_lists = []
    for chunk in slice_by_bytes(texts):
        rows, hashes = _hash_terms(chunk)
        codes, hashes = pd.factorize(hashes)
        rows, codes = np.divmod(
            np.sort(pd.unique(rows * len(hashes) + codes)), max(len(hashes), 1)
        )
        term_lists.append(
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(rows, minlength=len(chunk))),
                hashes[codes],
            )
        )
    return pa.concat_arrays(term_lists)


def _build_presence_matrix(
    terms: pd.Index, row_count: int, rows: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    columns = terms.get_indexer(hashes)
    matrix = np.zeros((row_count, len(terms)), bool)
    matrix[rows[columns >= 0], columns[columns >= 0]] = True
    return matrix


def _pack_term_bits(
    examples: DataFrame, terms: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect each example's ``row`` id, bit-packed term presence vector and label."""

    @F.arrow_udf("binary")
    def pack(hashes: pa.Array) -> pa.Array:
        rows = pc.list_parent_indices(hashes).to_numpy()
        features = _build_presence_matrix(
            terms, len(hashes), rows, hashes.flatten().to_numpy()
        )
        return pa.array(map(bytes, np.packbits(features, axis=1)), pa.binary())

    table = (
        examples.select("key", "row", "toxic", pack("terms").alias("bits"))
        .toArrow()
        .sort_by("key")
    )
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(
        len(table), -(-len(terms) // 8)
    )
    return table["row"].to_numpy(), bits, table["toxic"].to_numpy()


def _count_terms(examples: DataFrame, toxic_rate: float) -> DataFrame:
    """Return the document frequency (``texts``) and label ``association`` of each ``term`` found in multiple texts."""

    def class_llr(observed: Column, base_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (F.col("texts") * base_rate))
        ).otherwise(0.0)

    association = class_llr(F.col("toxic"), toxic_rate) + class_llr(
        F.col("texts") - F.col("toxic"), 1 - toxic_rate
    )
    return materialize(
        examples.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.count_if("toxic").alias("toxic"))
        .where("texts > 1")
        .select("term", "texts", association.alias("association"))
    )


def _top_terms(term_counts: DataFrame, sort_col: str, limit: int) -> DataFrame:
    return term_counts.orderBy(F.desc(sort_col), "term").limit(limit)


def _collect_by_term(term_counts: DataFrame) -> pd.DataFrame:
    return term_counts.toArrow().to_pandas().groupby("term").max()


def _select_vocabulary(
    term_counts: DataFrame, paired_terms: DataFrame, max_terms: int
) -> pd.DataFrame:
    """Select the vocabulary and return its counts and ``paired`` flags, indexed by term.

    ``max_terms`` is split evenly between the terms most associated with the label and the most frequent terms.
    Significant and paired terms are always kept, regardless of that limit.
    """
    most_associated, most_frequent = (
        _top_terms(term_counts, sort_col, max_terms // 2)
        for sort_col in ("association", "texts")
    )
    single_df = most_associated.union(most_frequent).union(
        term_counts.where(F.col("association") > _TERM_SIGNIFICANCE_THRESHOLD)
    )
    paired_df = term_counts.join(paired_terms, "term", "left_semi")
    return _collect_by_term(
        single_df.withColumn("paired", F.lit(False)).union(
            paired_df.withColumn("paired", F.lit(True))
        )
    )


def _find_paired_terms(
    examples: DataFrame, anchors: pd.Index, scores: np.ndarray
) -> DataFrame:
    """Return each ``term`` in an (anchor, term) pair where each is significant among the texts containing the other.

    The labels of the pair's texts must also deviate from their ``scores``, since unnecessary factors degrade the fit.
    Each term is tested against all anchors at once using its posting list, which avoids a row per candidate pair.
    """
    example_row_ids, bits, is_toxic = _pack_term_bits(examples, anchors)
    residual_stats = np.stack([is_toxic - scores, scores * (1 - scores)])

    def count_anchors_by_label(indices: np.ndarray) -> np.ndarray:
        """Count the given examples that contain each anchor: row 0 for non-toxic examples, row 1 for toxic."""
        groups = indices[~is_toxic[indices]], indices[is_toxic[indices]]
        return np.stack(
            [
                np.unpackbits(bits[group], axis=1, count=len(anchors)).sum(0, np.int32)
                for group in groups
            ]
        )

    def has_significant_residual(indices: np.ndarray, anchor: int) -> bool:
        has_anchor = (bits[indices, anchor // 8] & (128 >> anchor % 8)) > 0
        effect, variance = residual_stats[:, indices[has_anchor]].sum(axis=1)
        return effect**2 / (2 * variance + 1) > _PAIR_SIGNIFICANCE_THRESHOLD

    @F.arrow_udf("array<bigint>")
    def find_interacting_anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_index = pd.Index(example_row_ids)
        anchor_counts = count_anchors_by_label(np.arange(len(bits)))
        for posting_lists in batches:
            matches = []
            for row_ids in posting_lists:
                indices = row_index.get_indexer(row_ids.values.to_numpy())
                pair_counts = count_anchors_by_label(indices)
                term_counts = np.bincount(is_toxic[indices], minlength=2)[:, None]
                llr = np.minimum(
                    _log_likelihood_ratio(pair_counts, anchor_counts),
                    _log_likelihood_ratio(pair_counts, term_counts),
                )
                significant = np.flatnonzero(
                    llr > _PAIR_SIGNIFICANCE_THRESHOLD
                ).tolist()
                matches.append(
                    [
                        anchors[anchor]
                        for anchor in significant
                        if has_significant_residual(indices, anchor)
                    ]
                )
            yield pa.array(matches, pa.list_(pa.int64()))

    # Prune terms that cannot be significant: each text adds at most log 2 to the log-likelihood ratio,
    # and the ratio is zero if all texts have the same label.
    is_candidate = (F.size("rows") > _PAIR_SIGNIFICANCE_THRESHOLD / log(2)) & F.col(
        "toxic"
    ).between(1, F.size("rows") - 1)
    pairs = (
        examples.select("row", "toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.collect_list("row").alias("rows"), F.count_if("toxic").alias("toxic"))
        .where(is_candidate)
        .select("term", F.explode(find_interacting_anchors("rows")).alias("anchor"))
    )
    return materialize(
        pairs.select(F.explode(F.array("term", "anchor")).alias("term")).distinct()
    )


def _log_likelihood_ratio(
    subset_counts: np.ndarray, total_counts: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood ratio that a subset's toxic rate differs from the rest. Inputs have one row per label."""

    def log_likelihood(counts: np.ndarray) -> np.ndarray:
        return (
            counts * np.log(np.maximum(counts, 1) / np.maximum(counts.sum(axis=0), 1))
        ).sum(axis=0)

    return (
        log_likelihood(subset_counts)
        + log_likelihood(total_counts - subset_counts)
        - log_likelihood(total_counts)
    )


def _select_interacting_terms(
    terms: pd.DataFrame, bits: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the terms that get factors: significant terms, paired terms and frequent terms that interact.

    With factors on every term, the model would overfit before learning any real interaction.
    """
    frequent_idx = np.argsort(-terms["texts"].to_numpy(), kind="stable")[
        :_MAX_PAIRED_TERMS
    ]
    means = terms["texts"].to_numpy()[frequent_idx] / len(bits)
    residuals = is_toxic - is_toxic.mean()
    effects, variances = np.zeros((2, len(frequent_idx), len(frequent_idx)))
    for batch_idx in np.array_split(np.arange(len(bits)), len(bits) // _BATCH_ROWS + 1):
        centered = np.unpackbits(bits[batch_idx], axis=1)[:, frequent_idx] - means
        weighted = centered * residuals[batch_idx, None]
        effects += centered.T @ weighted
        variances += centered.T**2 @ weighted**2
    np.fill_diagonal(effects, 0)
    interaction_mask = (
        terms["association"].to_numpy() > _TERM_SIGNIFICANCE_THRESHOLD
    ) | terms["paired"].to_numpy()
    interaction_mask[frequent_idx] |= (
        effects**2 / (2 * variances + 1) > _PAIR_SIGNIFICANCE_THRESHOLD
    ).any(axis=1)
    return interaction_mask


def _train_with_adam(
    terms: pd.DataFrame, bits: np.ndarray, is_toxic: np.ndarray, rank: int, seed: int
) -> ToxicityModel:
    """Minimize log loss with Adam, applying stronger L2 regularization to the weights of weakly associated terms."""
    rng = np.random.default_rng(seed)
    num_examples = len(is_toxic)
    bias = np.log(
        [(is_toxic.sum() + 0.1) / (num_examples - is_toxic.sum() + 1)], dtype=np.float32
    )
    weights, factors = np.zeros(len(terms), np.float32), np.zeros(
        (len(terms), rank), np.float32
    )
    model = ToxicityModel(terms.index.to_numpy(), bias, weights, factors)
    if terms.empty:
        return model
    interaction_mask = _select_interacting_terms(terms, bits, is_toxic)[:, None]
    factors += rng.normal(0, 0.1, factors.shape) * interaction_mask
    # If no term is significant, normalize by the strongest association instead of the threshold.
    strength = terms["association"].to_numpy() / np.clip(
        terms["association"].max(), 1, _TERM_SIGNIFICANCE_THRESHOLD
    )
    l2_penalties = 1 / (5 * strength**6 + 1e-3) / num_examples

    moments = [np.zeros((2, *param.shape)) for param in (bias, weights, factors)]
    for step in range(1, _TRAINING_STEPS):
        batch_idx = rng.integers(num_examples, size=_BATCH_ROWS)
        features = np.unpackbits(bits[batch_idx], axis=1, count=len(terms)).astype(
            np.float32
        )
        features *= rng.random(features.shape, np.float32) >= _DROPOUT
        errors = (
            (model.probabilities(features) - is_toxic[batch_idx]) / _BATCH_ROWS
        ).astype(np.float32)
        weight_grad = errors @ features
        factor_grad = (
            features.T @ (errors[:, None] * (features @ factors))
            - weight_grad[:, None] * factors
        )
        gradients = (
            errors.sum(),
            weight_grad + l2_penalties * weights,
            (factor_grad + factors / num_examples) * interaction_mask,
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            (bias, weights, factors), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
