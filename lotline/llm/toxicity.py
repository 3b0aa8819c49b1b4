"""Toxicity scoring with a lexicon trained on labelled documents.

A word matches if it is a lexicon term, is a misspelling of one, or starts with a lexicon stem. Its weight is scaled
according to its context window, which indicates whether it is quoted, mentioned, or aimed at the reader. A document's
score combines its top two matches, so that weak matches do not accumulate in long texts. The score is then calibrated
against the labels, using total match weight and text length as features.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lotline.llm.arrays import (
    SPACE,
    to_code_points,
    folding_table,
    splitmix64,
    pad_texts,
    find_true_runs,
    from_code_points,
)
from lotline.llm.batches import add_columns, map_slices
from lotline.llm.levenshtein import STEM_MARK, TermTrie
from lotline.llm.shingles import hash_values
from lotline.runtime import materialize, materialize_with_metrics

_MATCH_TYPE = "struct<start: bigint, word: string, term: string, edits: int, context: string, weight: double>"
_WINDOW_WORDS = 12
# Words consist of Unicode letters, marks and numbers, plus single interior characters that mask a letter.
_WORD_CATEGORIES = "LMN"
_MASK_CODE_POINTS = [ord(mask) for mask in "*@$!"]

# For each context, regexes for the window before and after the word. The first matching context applies.
_CONTEXT_PATTERNS = {
    "quoted": (
        r"""(?:(?<!\w)"(?! )|[“„«])[^"”»\n]*\Z|(?<!\w)['‘]\Z""",
        r"""\A.*?(?:(?<! )"|[”“»])|\A['’]""",
    ),
    "mentioned": (
        r"(?i)\b(?:the|das|le|la) (?:word|term|slur|insult|wort|mot|palabra)\W+\Z",
        "",
    ),
    "reported": (
        r"(?i)\b(?:said|wrote|called|quoted|sagte|nannte|dijo|llamó|traité)\b[^.!?\n]*\Z",
        "",
    ),
    "aimed": (r"(?i)\b(?:you|your|bist|vous|eres)\b[^.!?\n]*\Z", ""),
    "plain": ("", ""),
}
DEFAULT_CONTEXT_FACTORS = {
    "quoted": 0.2,
    "mentioned": 0.15,
    "reported": 0.4,
    "aimed": 1.6,
    "plain": 1.0,
}
# Per-edit multiplier for misspellings with no learned weight. Low enough that one misspelling alone cannot flag a text.
_MISSPELLING_FACTOR = 0.45
# Prior strength: a default value carries the weight of this many labelled examples.
_DEFAULT_STRENGTH = 8
_STEM_LENGTHS = range(4, 9)


@dataclass(frozen=True)
class Lexicon:
    """The probability that a text is toxic given each term, and given its misspellings by edit distance.

    ``harmless`` is an allowlist of legitimate words that resemble a term. ``calibration`` adjusts a score's log odds
    and holds an intercept and the coefficients for log total match weight and log text length.
    """

    weights: Mapping[str, float]
    misspelling_weights: Mapping[tuple[str, int], float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()
    context_factors: Mapping[str, float] = field(
        default_factory=DEFAULT_CONTEXT_FACTORS.copy
    )
    calibration: Sequence[float] = (0.0, 0.0, 0.0)

    def weight(self, term: str, edits: int) -> float:
        return self.misspelling_weights.get(
            (term, edits), self.weights[term] * _MISSPELLING_FACTOR**edits
        )


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add each text's lexicon ``matches``, with code point offsets, and a toxicity ``score`` from 0 to 1.

    Only ``text`` is read. Texts with no matches, including null and empty ones, score 0.
    """
    matcher = _LexiconMatcher(lexicon, folding_table(_WORD_CATEGORIES))
    matched_df = add_columns(docs, matcher, ["text"], f"matches array<{_MATCH_TYPE}>")
    log_odds, *features = _calibration_features(
        F.col("matches.weight"), F.length("text")
    )
    log_odds += sum(
        coef * feature
        for coef, feature in zip(lexicon.calibration, features, strict=True)
    )
    return matched_df.withColumn(
        "score", F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    )


def _calibration_features(weights: Column, n_chars: Column) -> list[Column]:
    """Return the log odds of the top two matches (null if there are none), then the three calibration features."""
    top_weights = F.slice(F.sort_array(weights, asc=False), 1, 2)
    p_clean = F.greatest(
        F.aggregate(top_weights, F.lit(1.0), lambda acc, weight: acc * (1 - weight)),
        F.lit(1e-6),
    )
    total_weight = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    return [
        F.ln((1 - p_clean) / p_clean),
        F.lit(1.0),
        F.ln(total_weight),
        F.log1p(n_chars / 1000),
    ]


def train_lexicon(
    labelled_df: DataFrame, max_terms: int = 20_000, max_harmless: int = 200_000
) -> Lexicon:
    """Train on all rows with non-null ``text`` and a ``toxic`` label of 0 or 1. Too few rows yield an empty lexicon.

    Keeps the ``max_terms`` most significant terms and the ``max_harmless`` most frequent harmless fuzzy matches.
    """
    labelled_df = labelled_df.select(
        "text", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    usage_df, metrics = materialize_with_metrics(
        _count_word_usage(labelled_df),
        base_rate=F.expr("try_divide(sum(n_toxic), sum(n_toxic + n_clean))"),
        n_tested=F.expr("count_if(n_settings + n_clean > 2)"),
    )
    if not 0 < (base_rate := metrics["base_rate"] or 0) < 1:
        return Lexicon({})
    llr = _log_likelihood_ratio(base_rate)
    terms_df = (
        usage_df.drop("n_toxic")
        .unionByName(_count_stem_usage(usage_df))
        .filter(llr > math.log(metrics["n_tested"] + 1))
    )
    weight = (F.col("n_settings") + base_rate) / (
        F.col("n_settings") + F.col("n_clean") + 1
    )
    top_terms = (
        terms_df.orderBy(llr.desc(), "word")
        .limit(max_terms)
        .select("word", weight)
        .collect()
    )
    lexicon = Lexicon(
        dict(sorted(top_terms, key=lambda term: term.word.endswith(STEM_MARK)))
    )
    lexicon = _fit_misspelling_weights(lexicon, usage_df, base_rate, max_harmless)

    unscaled_df = score(
        labelled_df,
        replace(lexicon, context_factors=dict.fromkeys(_CONTEXT_PATTERNS, 1.0)),
    )
    matched_df = materialize(
        unscaled_df.filter("size(matches) > 0").selectExpr(
            "toxic", "matches", "len(text) AS n_chars"
        )
    )
    return _fit_calibration(_fit_context_factors(lexicon, matched_df), matched_df)


def _count_word_usage(labelled_df: DataFrame) -> DataFrame:
    """Count each word's toxic and clean occurrences, and its distinct neighbour pairs in toxic texts (``n_settings``)."""

    def count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _TokenizedTexts(batch["text"], fold_table)
        is_toxic = np.array(batch["toxic"])[words.texts]
        padded_hashes = np.pad(hash_values(words.distinct)[words.codes], 1)
        same_text = np.diff(words.texts, prepend=-1, append=-1) == 0
        neighbour_hashes = splitmix64(padded_hashes[:-2] * same_text[:-1]) ^ (
            padded_hashes[2:] * same_text[1:]
        )
        occurrences = pa.table(
            {
                "code": words.codes,
                "setting": pa.array(neighbour_hashes.view(np.int64), mask=~is_toxic),
            }
        )
        totals = occurrences.group_by(["code", "setting"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        for counts in totals.to_batches():
            word = words.distinct.take(counts["code"])
            yield pa.record_batch(
                {"word": word, "setting": counts["setting"], "n": counts["count_all"]}
            )

    fold_table = folding_table(_WORD_CATEGORIES)
    partial_counts_df = map_slices(
        labelled_df, count_words, "word string, setting bigint, n bigint", by="text"
    )
    return partial_counts_df.groupBy("word").agg(
        F.expr("sum(if(setting IS NULL, 0, n)) AS n_toxic"),
        F.expr("sum(if(setting IS NULL, n, 0)) AS n_clean"),
        F.expr("count(DISTINCT setting) AS n_settings"),
    )


def _count_stem_usage(usage_df: DataFrame) -> DataFrame:
    """Count toxic and clean words per prefix. Stems generalize to unseen word forms, so each known form counts once."""
    exploded_df = usage_df.withColumn(
        "n_letters", F.explode(F.lit(list(_STEM_LENGTHS)))
    ).filter("n_letters <= length(word)")
    by_stem = exploded_df.groupBy(
        F.concat(F.left("word", "n_letters"), F.lit(STEM_MARK)).alias("word")
    )
    is_toxic = F.col("n_settings") > F.col("n_clean")
    return by_stem.agg(
        F.count_if(is_toxic).alias("n_settings"), F.count_if(~is_toxic).alias("n_clean")
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a word's toxic rate against the base rate, for mostly toxic words only.

    Toxic occurrences between the same two words count once; otherwise every rare word in a heavily duplicated toxic
    text would become a term.
    """
    n_toxic = F.col("n_settings")
    n_clean = F.col("n_clean")
    rate = n_toxic / (n_toxic + n_clean)
    llr = n_toxic * F.ln(rate / base_rate) + F.coalesce(
        n_clean * F.ln((1 - rate) / (1 - base_rate)), F.lit(0)
    )
    return F.when((n_toxic > 2) & (rate > max(base_rate, 0.5)), llr)


def _fit_misspelling_weights(
    lexicon: Lexicon, usage_df: DataFrame, base_rate: float, max_harmless: int
) -> Lexicon:
    """Estimate misspelling weights from fuzzy matches seen exactly once, as a proxy for unseen misspellings."""
    terms = list(lexicon.weights)
    fuzzy_df = add_columns(
        usage_df, TermTrie(terms).nearest, ["word"], "term_no bigint, edits bigint"
    )
    fuzzy_df = materialize(fuzzy_df.filter("term_no >= 0"))
    harmless_df = (
        fuzzy_df.filter("n_clean > n_settings")
        .orderBy(F.desc("n_clean"), "word")
        .limit(max_harmless)
    )
    singletons = fuzzy_df.filter("edits > 0 AND n_settings + n_clean = 1").groupBy(
        "term_no", "edits"
    )
    weights = {}
    for term_idx, edits, n_words, n_toxic in singletons.agg(
        F.count("*"), F.sum("n_settings")
    ).collect():
        excess_toxic = (
            n_toxic
            - base_rate * n_words
            + _DEFAULT_STRENGTH * lexicon.weight(terms[term_idx], edits)
        )
        weights[terms[term_idx], edits] = max(excess_toxic, 0) / (
            (1 - base_rate) * n_words + _DEFAULT_STRENGTH
        )
    return replace(
        lexicon,
        misspelling_weights=weights,
        harmless=frozenset(row.word for row in harmless_df.collect()),
    )


def _fit_context_factors(lexicon: Lexicon, matched_df: DataFrame) -> Lexicon:
    """Fit each context factor as the smoothed ratio of observed toxic matches to those expected from term weights."""
    exact_matches_df = matched_df.select("toxic", F.inline("matches")).filter(
        "edits = 0"
    )
    totals_df = exact_matches_df.groupBy("context").agg(
        F.count_if("toxic"), F.sum("weight")
    )
    factors = dict(lexicon.context_factors)
    for context, observed, expected in totals_df.collect():
        # Term weights are already close to 1, so the labels cannot show how much a context should increase them.
        if observed < expected or factors[context] < 1:
            factors[context] = round(
                (observed + _DEFAULT_STRENGTH * factors[context])
                / (expected + _DEFAULT_STRENGTH),
                6,
            )
    return replace(lexicon, context_factors=factors)


def _fit_calibration(lexicon: Lexicon, matched_df: DataFrame) -> Lexicon:
    """Fit the calibration by ridge logistic regression on binned features. Log scaling keeps the number of bins small."""
    factors = F.create_map(
        *(F.lit(item) for entry in lexicon.context_factors.items() for item in entry)
    )
    weights = F.transform(
        "matches",
        lambda match: F.least(match["weight"] * factors[match["context"]], F.lit(1.0)),
    )
    binned_features = (
        F.round(4 * feature) / 4
        for feature in _calibration_features(weights, F.col("n_chars"))
    )
    bins = np.array(
        matched_df.groupBy(*binned_features)
        .agg(F.count("*"), F.count_if("toxic"))
        .collect(),
        float,
    ).reshape(-1, 6)
    bins = bins[~np.isnan(bins).any(axis=1)]
    (log_odds, *_, n_texts, n_toxic), features, coefs = (
        bins.T,
        bins[:, 1:4],
        np.zeros(3),
    )
    # Using an upper bound on the Hessian guarantees that every step decreases the loss.
    inv_hessian_bound = np.linalg.inv(features.T * n_texts @ features / 4 + np.eye(3))
    for _ in range(500):
        expected = n_texts * (1 + np.tanh((log_odds + features @ coefs) / 2)) / 2
        coefs += inv_hessian_bound @ (features.T @ (n_toxic - expected) - coefs)
    return replace(lexicon, calibration=coefs.round(6).tolist())


class _TokenizedTexts:
    """A batch of texts as lowercased words, each with a text index, a span in ``points`` and an index into ``distinct``."""

    def __init__(self, texts: pa.Array, fold_table: np.ndarray):
        self.points, self.offsets = to_code_points(pad_texts(texts, " ", " "))
        folded = fold_table.take(self.points, mode="clip")
        starts, ends = find_true_runs(folded != SPACE)
        gaps = ends[:-1][starts[1:] - ends[:-1] == 1]
        if len(mask_positions := gaps[np.isin(self.points[gaps], _MASK_CODE_POINTS)]):
            folded[mask_positions] = self.points[mask_positions]
            starts, ends = find_true_runs(folded != SPACE)
        self.starts, self.ends = starts, ends
        self.texts = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, self.offsets))
        )
        words = pc.ascii_split_whitespace(
            pa.array([from_code_points(folded).strip()])
        ).flatten()[: len(starts)]
        encoded = words.dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def context(self, word_idx: int) -> str:
        text_idx = self.texts[word_idx]
        left_idx = word_idx - _WINDOW_WORDS - 1
        right_idx = word_idx + _WINDOW_WORDS + 1
        start = max(self.offsets[text_idx], self.ends[left_idx] if left_idx >= 0 else 0)
        end = min(
            self.offsets[text_idx + 1],
            (
                self.starts[right_idx]
                if right_idx < len(self.starts)
                else len(self.points)
            ),
        )
        before = from_code_points(self.points[start : self.starts[word_idx]])
        after = from_code_points(self.points[self.ends[word_idx] : end])
        return next(
            name
            for name, patterns in _CONTEXT_PATTERNS.items()
            if all(map(re.search, patterns, (before, after)))
        )


class _LexiconMatcher:
    def __init__(self, lexicon: Lexicon, fold_table: np.ndarray):
        self._lexicon = lexicon
        self._terms = list(lexicon.weights)
        self._trie = TermTrie(self._terms)
        self._folding = fold_table
        self._type = to_arrow_type(DataType.fromDDL(f"array<{_MATCH_TYPE}>"))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        lexicon = self._lexicon
        words = _TokenizedTexts(texts, self._folding)
        term_indices, edits = self._trie.nearest(words.distinct)
        matched_codes = np.flatnonzero(term_indices >= 0)
        words_by_code = dict(
            zip(
                matched_codes.tolist(),
                words.distinct.take(matched_codes).to_pylist(),
                strict=True,
            )
        )
        term_indices[
            [code for code, word in words_by_code.items() if word in lexicon.harmless]
        ] = -1

        matches = [[] for _ in range(len(texts))]
        for word_idx in np.flatnonzero(term_indices[words.codes] >= 0).tolist():
            code, text_idx, context = (
                words.codes.item(word_idx),
                words.texts.item(word_idx),
                words.context(word_idx),
            )
            term = self._terms[term_indices[code]]
            n_edits = edits.item(code)
            weight = min(
                lexicon.weight(term, n_edits) * lexicon.context_factors[context], 1.0
            )
            start = words.starts.item(word_idx) - words.offsets.item(text_idx) - 1
            matches[text_idx].append(
                (start, words_by_code[code], term, n_edits, context, weight)
            )
        return [pa.array(matches, self._type)]
