"""Language identification using one character-level language model per language.

The models are interpolated Kneser-Ney 4-gram models (Chen and Goodman 1999) over lowercase letters, with word
separators collapsed to a single space. A text is assigned the language with the lowest cross-entropy in bits per
character. It is rejected if that cross-entropy is still far above that of held-out texts in the same language.

Each n-gram is packed into one integer with 16 bits per character, the last character in the highest bits. No character
is encoded as 0, so n-grams of different lengths never collide.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.arrays import (
    SPACE,
    to_code_points,
    folding_table,
    splitmix64,
    sizes_to_offsets,
    pad_texts,
)
from lotline.llm.batches import add_columns, map_slices
from lotline.operators.frames import union_all
from lotline.operators.lookup import Lookup
from lotline.runtime import materialize, materialize_with_metrics

UNDETERMINED = "und"
_NGRAM_ORDER = 4
_RESULT_SCHEMA = "lang_pred string, score double, cross_entropy double, n_scored bigint, rejected boolean"
# One fold is held out for calibration. Rejection is disabled if it has fewer than the minimum number of texts.
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 20
# Even for a small calibration set, the rejection threshold is at least this many standard deviations above the mean.
_MIN_DEVIATIONS = 4
# Below this text length, sampling noise affects cross-entropy more than the topic does.
_STEADY_LENGTH = 400


@dataclass(frozen=True)
class HashedValues:
    """A lookup table of values indexed by sorted key hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, keys: np.ndarray, values: np.ndarray) -> "HashedValues":
        hashes, slots = np.unique(splitmix64(keys), return_inverse=True)
        return cls(hashes, np.bincount(slots, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is missing."""
        slots = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[slots] == hashes, self.values[slots], 0.0)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and their sums per context. The remaining mass backs off to lower orders."""

    shares: HashedValues
    taken: HashedValues

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of the last character of each 4-gram."""
        probability = np.full(len(ngrams), 2.0**-16)
        for order in range(1, _NGRAM_ORDER + 1):
            codes, suffixes = pd.factorize(ngrams >> 16 * (_NGRAM_ORDER - order))
            contexts = suffixes & (1 << 16 * (order - 1)) - 1
            probability *= 1 - self.taken.get(splitmix64(contexts))[codes]
            probability += self.shares.get(splitmix64(suffixes))[codes]
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and baseline cross-entropies, with a rejection ``limit`` and ``spread`` for the excess."""

    alphabet: np.ndarray
    models: dict[str, CharacterModel]
    usual_bits: dict[str, float]
    limit: float = math.inf
    spread: float = 1.0

    def judge(self, texts: pa.Array) -> list:
        has_letter = np.array(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        entropies = np.full(len(texts), np.nan)
        lengths = np.zeros(len(texts), np.int64)
        rejected = ~has_letter
        if self.models and has_letter.any():
            ngrams, offsets = _extract_four_grams(
                texts.filter(has_letter), self.alphabet
            )
            (codes, uniques), n_scored = pd.factorize(ngrams), np.diff(offsets)
            total_bits = [
                np.add.reduceat(model.bits(uniques)[codes], offsets[:-1])
                for model in self.models.values()
            ]
            bits_per_char = np.array(total_bits) / n_scored
            best = bits_per_char.argmin(axis=0)
            min_bits = bits_per_char.min(axis=0)
            baselines = np.array(
                [self.usual_bits.get(language, math.inf) for language in self.models]
            )
            margin = (
                self.limit
                - _normalized_excess_bits(min_bits, baselines[best], n_scored)
            ) / self.spread
            # Adjacent characters are strongly correlated, so scale the evidence by the square root of the length.
            confidence = 1 / np.exp2(
                (min_bits - bits_per_char) * np.sqrt(n_scored)
            ).sum(axis=0)
            labels[has_letter] = np.array(list(self.models), object)[best]
            scores[has_letter], rejected[has_letter] = (
                confidence * (1 + np.tanh(margin)) / 2,
                margin < 0,
            )
            entropies[has_letter], lengths[has_letter] = min_bits, n_scored
        return [
            pa.array(labels, pa.string()),
            scores,
            pa.array(entropies, from_pandas=True),
            lengths,
            rejected,
        ]


def predict_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, its ``cross_entropy`` in bits over ``n_scored`` characters, ``rejected`` and ``score``.

    Only ``text`` is read. The score ranges from 0 to 1. It is high when the language fits well and clearly outscores
    the others, and below 0.5 for rejected texts. Ties are broken by language name. Null texts and texts without letters
    are labelled ``und``, score 0 and are rejected. With no trained models, other texts are ``und`` but not rejected.
    """
    return add_columns(docs, identifier.judge, ["text"], _RESULT_SCHEMA)


def train(
    docs: DataFrame,
    false_rejection_rate: float = 0.001,
    max_ngrams: int = 250_000,
    max_languages: int = 256,
) -> LanguageIdentifier:
    """Train a language identifier on all rows with non-null ``text`` and ``lang``.

    All n-grams are counted. A model keeps those with a relative frequency of at least ``1 / max_ngrams``, so at most
    ``max_ngrams`` per order, and the pruned probability mass backs off to lower orders. Raises ``ValueError`` if there
    are more than ``max_languages`` languages.

    The rejection threshold is calibrated on a 10% holdout set, scored by trial models trained without it, so that
    the rejected fraction of that set is at most ``false_rejection_rate``.
    """
    alphabet = _build_alphabet()
    is_holdout = (F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0).alias(
        "set_aside"
    )
    labelled = docs.select(F.col("lang").cast("string"), "text", is_holdout).dropna()
    ngrams = _select_model_ngrams(
        _count_four_grams(labelled, alphabet), max_ngrams, max_languages
    ).toArrow()
    trial, final = (
        LanguageIdentifier(alphabet, _build_models(ngrams, is_trial), {})
        for is_trial in (True, False)
    )

    predictions = (
        predict_language(labelled.filter("set_aside").select("text"), trial)
        .drop("text")
        .dropna()
    )
    predictions, metrics = materialize_with_metrics(predictions, n_texts=F.count("*"))
    if metrics["n_texts"] < _MIN_CALIBRATION_TEXTS:
        return final
    medians = predictions.groupBy("lang_pred").agg(
        F.percentile_approx("cross_entropy", 0.5).alias("usual")
    )
    baselines = Lookup.build(medians, "lang_pred")
    excess = _normalized_excess_bits(
        F.col("cross_entropy"), F.col("usual"), F.col("n_scored")
    )
    quantile_expr = F.percentile_approx(excess, 1 - false_rejection_rate, 100_000)
    mean, stddev, quantile = (
        baselines.join(predictions)
        .agg(F.avg(excess), F.std(excess), quantile_expr)
        .first()
    )
    stddev = max(stddev, 1.0)
    threshold = max(quantile, mean + _MIN_DEVIATIONS * stddev)
    return replace(
        final,
        usual_bits=dict(baselines.table.collect()),
        limit=threshold,
        spread=stddev,
    )


def _normalized_excess_bits(bits, baseline_bits, length):
    """Return the cross-entropy above the baseline, normalized to be comparable across text lengths."""
    return (bits - baseline_bits) / (1 / length + 1 / _STEADY_LENGTH) ** 0.5


def _build_alphabet() -> np.ndarray:
    """Map letters and marks to 16-bit codes. Rare code points above U+FFFF share the unused surrogate range."""
    folded = folding_table("LM")
    return np.where(folded > 0xFFFF, 0xD800 + folded % 0x800, folded).astype("<u2")


def _extract_four_grams(
    texts: pa.Array, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-grams ending at each letter and at the space after each word, with their per-text offsets."""
    code_points, offsets = to_code_points(
        pad_texts(texts, " " * (_NGRAM_ORDER - 1), " ")
    )
    symbols = alphabet.take(code_points, mode="clip")
    is_scored = symbols != SPACE
    is_scored[1:] |= is_scored[:-1].copy()
    keep_mask = is_scored.copy()
    keep_mask[offsets[:-1, None] + np.arange(_NGRAM_ORDER - 1)] = True
    symbols = symbols[keep_mask]
    windows = np.ndarray(
        len(symbols) - (_NGRAM_ORDER - 1), "<u8", symbols, strides=symbols.strides
    )
    return windows[is_scored[keep_mask][_NGRAM_ORDER - 1 :]], sizes_to_offsets(
        np.add.reduceat(is_scored, offsets[:-1], dtype=np.int32)
    )


def _count_four_grams(labelled: DataFrame, alphabet: np.ndarray) -> DataFrame:
    """Count 4-grams per language as ``seen``: over all texts, and excluding the holdout set for the trial models."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        groups = (
            batch.select(["lang", "set_aside"])
            .to_pandas()
            .groupby(["lang", "set_aside"])
            .indices
        )
        for rows in groups.values():
            ngrams, freqs = np.unique(
                _extract_four_grams(batch["text"].take(rows), alphabet)[0],
                return_counts=True,
            )
            labels = batch.select(["lang", "set_aside"]).take(
                np.full(len(ngrams), rows[0])
            )
            yield labels.append_column(
                "gram", pa.array(ngrams.view(np.int64))
            ).append_column("seen", pa.array(freqs))

    counts = map_slices(
        labelled,
        count_batch,
        "lang string, set_aside boolean, gram bigint, seen bigint",
        by="text",
    )
    sums = (
        F.expr("sum(seen) AS in_all"),
        F.expr("sum(if(set_aside, 0, seen)) AS in_trial"),
    )
    unpivot_sql = "stack(2, false, in_all, true, in_trial) AS (is_trial, seen)"
    return (
        counts.groupBy("lang", "gram")
        .agg(*sums)
        .selectExpr("lang", "gram", unpivot_sql)
        .filter("seen > 0")
    )


def _select_model_ngrams(
    four_grams: DataFrame, max_ngrams: int, max_languages: int
) -> DataFrame:
    """Return the n-grams to store in the models, each with its context and discounted conditional probability."""
    # Lower-order n-grams are weighted by continuation count: the number of distinct preceding characters.
    order_dfs = [
        materialize(four_grams).withColumns(
            {"length": F.lit(_NGRAM_ORDER), "weight": F.col("seen")}
        )
    ]
    for order in reversed(range(1, _NGRAM_ORDER)):
        by_suffix = order_dfs[-1].groupBy(
            "lang", "is_trial", F.shiftrightunsigned("gram", 16).alias("gram")
        )
        order_dfs.append(
            by_suffix.agg(
                *map(
                    F.expr,
                    ("sum(seen) AS seen", "count(*) AS weight", f"{order} AS length"),
                )
            )
        )
    context = F.expr("gram & (shiftleft(1L, 16 * (length - 1)) - 1)")
    ngrams = materialize(union_all(*order_dfs).withColumn("context", context))

    group_keys = ("lang", "is_trial", "length")
    discount = F.expr(
        "(count_if(weight = 1) + 1) / (count_if(weight = 1) + 2 * count_if(weight = 2) + 2) AS discount"
    )
    statistics = Lookup.build(
        ngrams.groupBy(*group_keys).agg(discount, F.sum("seen").alias("n_seen")),
        *group_keys,
    )
    if (
        n_languages := statistics.table.filter("length = 1 AND NOT is_trial").count()
    ) > max_languages:
        raise ValueError(
            f"The texts have {n_languages} languages, and max_languages is {max_languages}."
        )
    # Window partitions are bounded: a context has at most 65,536 continuations.
    context_total = F.sum("weight").over(Window.partitionBy(*group_keys, "context"))
    probabilities = statistics.join(ngrams).withColumn(
        "share", (F.col("weight") - F.col("discount")) / context_total
    )
    frequent = probabilities.filter(F.col("seen") >= F.col("n_seen") / max_ngrams)
    return frequent.select("lang", "is_trial", "gram", "context", "share")


def _build_models(ngrams: pa.Table, is_trial: bool) -> dict[str, CharacterModel]:
    ngrams = ngrams.filter(pc.field("is_trial") == is_trial).sort_by("gram")
    models = {}
    for language in sorted(ngrams["lang"].unique().to_pylist()):
        lang_ngrams = ngrams.filter(pc.field("lang") == language)
        keys = (
            lang_ngrams[name].to_numpy().view(np.uint64) for name in ("gram", "context")
        )
        models[language] = CharacterModel(
            *(
                HashedValues.summing(key, lang_ngrams["share"].to_numpy())
                for key in keys
            )
        )
    return models
