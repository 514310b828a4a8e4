"""Score text toxicity after deobfuscating words.

The classifier is a logistic regression on counts of cues, which are deobfuscated words and word
prefixes. Cue weights are non-negative, so benign words cannot offset an insult, and the length
weight is non-positive. A cue that also occurs in clean texts is ambiguous: any long text may
contain it by chance, so it is scored on its densest passage, wherever that is in the text. Cues
are learned from labels; there is no built-in word list.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from spokeledger.llm.arrays import RaggedArray, is_run_start
from spokeledger.llm.deobfuscation import fit_character_model, deobfuscate_words
from spokeledger.llm.expressions import doc_id, text_or_empty
from spokeledger.llm.runtime import Step, map_batches, prepare_workers, steps

TOXICITY_THRESHOLD = 0.7

PREFIX_LENGTHS = range(3, 9)
# Occurrences of a cue beyond this count add no evidence.
MAX_CUE_COUNT = 9
# An ambiguous cue gets its full weight once it makes up this fraction of a passage's words.
SATURATION_DENSITY = 0.01
# A passage is a sliding window of this many words, or the entire text if it is shorter.
PASSAGE_WORDS = 300

# Minimum log-likelihood ratio for a cue's association with toxic texts to be significant.
_MIN_EVIDENCE = 6.0
# Drop a prefix if at least _COVERED_SHARE of its toxic count is covered by a single longer cue,
# or by words that each occur in at least _WELL_ATTESTED toxic texts.
_WELL_ATTESTED, _COVERED_SHARE = 20, 0.8
# A strongly weighted cue found in at least this many toxic texts and no clean ones is boosted
# so that it can flag a text on its own.
_DECISIVE_TEXTS = 8
# A cue's clean-to-toxic ratio up to this value is treated as label noise rather than ambiguity.
_LABEL_NOISE = 0.02
# L1 and L2 regularization strengths, iteration count and learning rate.
_L1, _L2, _STEPS, _STEP_SIZE = 0.1, 0.02, 400, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted classifier with ``cues`` (``word`` or ``prefix*``) and their ``ambiguous`` mask.
    ``weights`` holds one weight per cue, then the log passage length weight and the intercept.
    """

    character_model: np.ndarray
    cues: list[str]
    ambiguous: np.ndarray
    weights: np.ndarray


class _CueCounts(NamedTuple):
    """Sparse text-by-cue matrix of the total ``count`` and the ``peak`` count in any passage.
    ``words`` holds each text's word count."""

    text: np.ndarray
    cue: np.ndarray
    count: np.ndarray
    peak: np.ndarray
    words: np.ndarray

    def features(
        self, is_ambiguous: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format: row indices, column indices and values."""
        text_ids = np.arange(len(self.words))
        n_cues = len(is_ambiguous)
        passage_length = self.words.clip(max=PASSAGE_WORDS)
        use_density = is_ambiguous[self.cue]
        saturation = (self.peak / passage_length[self.text] / SATURATION_DENSITY).clip(
            max=1
        )
        scaled_counts = np.sqrt(
            np.where(use_density, self.peak, self.count).clip(max=MAX_CUE_COUNT)
        )
        cue_features = scaled_counts * np.where(use_density, saturation, 1)
        # Use the passage length so that surrounding text cannot dilute a toxic passage. Centring
        # it on a typical text's length keeps the intercept small.
        length_feature = np.log1p(passage_length) - 5
        return (
            np.concatenate([self.text, text_ids, text_ids]),
            np.concatenate([self.cue, np.repeat([n_cues, n_cues + 1], len(text_ids))]),
            np.concatenate([cue_features, length_feature, np.ones(len(text_ids))]),
        )


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit the character model on all texts and the classifier on the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); other label values are ignored. Texts are
    deduplicated and treated as toxic if any of their labels is toxic. The classifier is trained on
    a hash-based sample of at most ``max_examples`` labels and fits a weight for every significant
    cue. If the sample lacks either toxic or clean examples, the model flags nothing.
    """
    spark = documents.sparkSession
    character_model = fit_character_model(documents)
    broadcast_model = spark.sparkContext.broadcast(character_model)
    sampled_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy(doc_id())
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def count_cues_by_label(texts: pa.Array, toxic: pa.Array) -> dict:
        vocabulary, cue_counts = _extract_cue_counts(texts, broadcast_model.value)
        is_toxic = np.asarray(toxic)[cue_counts.text]
        return {
            "cue": vocabulary,
            "toxic": np.bincount(cue_counts.cue[is_toxic], minlength=len(vocabulary)),
            "clean": np.bincount(cue_counts.cue[~is_toxic], minlength=len(vocabulary)),
        }

    def vectorize_batch(texts: pa.Array, toxic: pa.Array) -> dict:
        _, cue_counts = _extract_cue_counts(texts, broadcast_model.value, cues)
        offsets = np.searchsorted(cue_counts.text, np.arange(len(texts) + 1))
        columns = {
            "used": cue_counts.cue,
            "counts": cue_counts.count,
            "peaks": cue_counts.peak,
        }
        list_columns = {
            name: RaggedArray(values, offsets).as_lists()
            for name, values in columns.items()
        }
        return {"toxic": toxic, "words": cue_counts.words, **list_columns}

    with steps(spark) as checkpoint:
        labelled = documents.select(doc_id(), text_or_empty("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = checkpoint(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        n_toxic, n_examples = examples.agg(count_if("toxic"), F.count("*")).first()
        if not 0 < n_toxic < n_examples:
            fallback_weights = np.array([0, -np.log(n_examples + 2)])
            return ToxicityModel(
                character_model, [], np.zeros(0, bool), fallback_weights
            )
        partial_counts = map_batches(
            examples, count_cues_by_label, "cue string, toxic long, clean long"
        )
        candidates = _select_candidate_cues(
            partial_counts, n_toxic / n_examples, checkpoint
        )
        cues = [candidate.cue for candidate in candidates]
        is_ambiguous = np.array(
            [clean > _LABEL_NOISE * toxic for _, toxic, clean in candidates], bool
        )
        schema = "toxic boolean, words long, used array<long>, counts array<long>, peaks array<long>"
        weights = _fit_weights(
            map_batches(examples, vectorize_batch, schema).toArrow(), is_ambiguous
        )
    for cue_id, (_, toxic_count, clean_count) in enumerate(candidates):
        if weights[cue_id] >= 1 and toxic_count >= _DECISIVE_TEXTS and not clean_count:
            weights[cue_id] = max(
                weights[cue_id], np.log(toxic_count + 1) - weights[-1]
            )
    nonzero_ids = np.flatnonzero(weights[: len(cues)])
    return ToxicityModel(
        character_model,
        [cues[i] for i in nonzero_ids],
        is_ambiguous[nonzero_ids],
        weights[[*nonzero_ids, -2, -1]],
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed over each document's full text.

    Null texts are scored as empty strings, which have no cues. Identical texts get identical
    scores, and duplicate rows are preserved. An existing ``score`` column is replaced.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        _, cue_counts = _extract_cue_counts(
            texts, local_model.character_model, local_model.cues
        )
        return pa.array(
            _predict(*cue_counts.features(local_model.ambiguous), local_model.weights)
        )

    return documents.withColumn("score", score(text_or_empty("text")))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    wrapped = documents.select(struct("*").alias("row"), "text")
    return (
        score_toxicity(wrapped, model).filter(col("score") < threshold).select("row.*")
    )


def _extract_cue_counts(
    texts: pa.Array, character_model: np.ndarray, cues: list[str] | None = None
) -> tuple[pa.Array, _CueCounts]:
    """Return the cue vocabulary and counts. ``cues`` defaults to all deobfuscated words and prefixes."""
    words = deobfuscate_words(texts, character_model, letters_only=True)
    term_lists = pc.ascii_split_whitespace(words.distinct)
    terms = term_lists.values
    parent_indices = np.asarray(term_lists.value_parent_indices())
    term_lengths = np.asarray(pc.utf8_length(terms))
    candidates = [terms.filter(term_lengths > 0)]
    prefix_lengths = (
        PREFIX_LENGTHS
        if cues is None
        else {len(cue) - 1 for cue in cues if cue.endswith("*")}
    )
    for length in prefix_lengths:
        prefixes = pc.utf8_slice_codeunits(
            terms.filter(term_lengths > length), 0, length
        )
        candidates.append(pc.binary_join_element_wise(prefixes, "*", ""))
    word_ids = np.concatenate(
        [parent_indices[term_lengths > length] for length in (0, *prefix_lengths)]
    )

    vocabulary = (
        pa.concat_arrays(candidates).unique()
        if cues is None
        else pa.array(cues, pa.string())
    )
    cue_ids = np.asarray(
        pc.index_in(pa.concat_arrays(candidates), vocabulary).fill_null(-1)
    )
    order = np.flatnonzero(cue_ids >= 0)[
        np.argsort(word_ids[cue_ids >= 0], kind="stable")
    ]
    offsets = np.searchsorted(word_ids[order], np.arange(len(words.distinct) + 1))
    occurrences = RaggedArray.of_lists(
        RaggedArray(cue_ids[order], offsets).as_lists().take(words.texts.values)
    )
    text_ids = words.texts.owners[occurrences.owners]
    pair_keys, counts, peaks = _count_occurrences(
        text_ids << 32 | occurrences.values, occurrences.owners
    )
    return vocabulary, _CueCounts(
        *np.divmod(pair_keys, 2**32), counts, peaks, words.texts.lengths
    )


def _count_occurrences(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct keys with their total and peak per-passage counts. ``positions`` must be sorted."""
    order = np.argsort(keys, kind="stable")
    is_key_start = is_run_start(keys[order])
    # Offset each key's positions so that a passage window never spans two keys.
    shifted = (
        np.cumsum(is_key_start) * (positions.max(initial=0) + PASSAGE_WORDS)
        + positions[order]
    )
    window_counts = np.searchsorted(shifted, shifted + PASSAGE_WORDS) - np.arange(
        len(shifted)
    )
    key_starts = np.flatnonzero(is_key_start)
    counts = np.diff(key_starts, append=len(keys))
    return (
        keys[order[key_starts]],
        counts,
        np.maximum.reduceat(window_counts, key_starts),
    )


def _select_candidate_cues(
    partial_counts: DataFrame, toxic_rate: float, checkpoint: Step
) -> list[Row]:
    """Select cues significantly overrepresented in toxic texts, dropping redundant prefixes."""
    toxic, clean = col("toxic"), col("clean")

    def llr_term(count: Column, base_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (toxic + clean) / base_rate)
        ).otherwise(0)

    significant_cues = checkpoint(
        partial_counts.groupBy("cue")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter((toxic > 1) & (toxic > toxic_rate * (toxic + clean)))
        .withColumn(
            "evidence", llr_term(toxic, toxic_rate) + llr_term(clean, 1 - toxic_rate)
        )
        .filter(col("evidence") >= _MIN_EVIDENCE)
    )
    cue = col("cue")
    prefixes = [
        when(F.length(cue) > n, concat(cue.substr(1, n), lit("*")))
        for n in PREFIX_LENGTHS
    ]
    frequent_word_count = when((toxic >= _WELL_ATTESTED) & ~cue.endswith("*"), toxic)
    prefix_coverage = (
        significant_cues.withColumn("beginning", explode(array(*prefixes)))
        .filter(col("beginning") != cue)
        .groupBy("beginning")
        .agg(greatest(F.max(toxic), F.sum(frequent_word_count)).alias("covered"))
        .withColumnRenamed("beginning", "cue")
    )
    return (
        significant_cues.join(prefix_coverage, "cue", "left")
        .filter(coalesce("covered", lit(0)) < _COVERED_SHARE * toxic)
        .orderBy(desc("evidence"), "cue")
        .select("cue", "toxic", "clean")
        .collect()
    )


def _predict(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    return (
        1 + np.tanh(np.bincount(row_indices, values * weights[col_indices]) / 2)
    ) / 2


def _fit_weights(examples: pa.Table, is_ambiguous: np.ndarray) -> np.ndarray:
    """Fit with projected Adam. The L1 penalty zeroes out words that only co-occur with insults."""
    cue_ids, counts, peaks = (
        RaggedArray.of_lists(examples[name].combine_chunks())
        for name in ("used", "counts", "peaks")
    )
    word_counts = examples["words"].to_numpy()
    cue_counts = _CueCounts(
        cue_ids.owners, cue_ids.values, counts.values, peaks.values, word_counts
    )
    row_indices, col_indices, values = cue_counts.features(is_ambiguous)
    labels = examples["toxic"].to_numpy()
    n_cues = len(is_ambiguous)
    weights, first_moment, second_moment = np.zeros((3, n_cues + 2))
    for step in range(1, _STEPS + 1):
        errors = _predict(row_indices, col_indices, values, weights) - labels
        gradient = (
            np.bincount(col_indices, values * errors[row_indices]) + _L2 * weights
        )
        gradient[:n_cues] += _L1
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= (
            _STEP_SIZE
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights[:n_cues] = weights[:n_cues].clip(min=0)
        weights[n_cues] = weights[n_cues].clip(-1, 0)
    return weights
