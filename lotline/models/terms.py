"""A classifier over term arrays, with helpers that extract terms from text and numbers."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.functions.sql import let
from lotline.runtime import checkpoint
from lotline.sources.store import Store

# Feature hashing keeps the model size per label fixed, regardless of vocabulary size.
N_FEATURES = 1 << 15
MAX_MODEL_BYTES = 256 << 20
# Kept small because most hash buckets are empty.
_SMOOTHING = 0.02


def text_terms(text: str) -> Column:
    """Return the lowercased unigrams and bigrams of a text. Long numbers are masked, keeping only their length."""
    words = rf"""
        transform(regexp_extract_all(lower(coalesce({text}, '')), r'\p{{L}}+|\d+', 0),
                  word -> IF(word RLIKE r'\A\d{{3}}', repeat('#', length(word)), word))"""
    bigrams = "transform(words, (word, i) -> concat(word, ' ', coalesce(get(words, i + 1), '')))"
    return F.expr(let("words", words, f"concat(words, {bigrams})"))


def log_bin_sql(number: str, bins_per_doubling: int = 1) -> str:
    """Return SQL that bins a number on a signed log scale, with 0, 1 and 2 in separate bins."""
    return f"CAST(signum({number}) * ceil({bins_per_doubling} * log2(2D * greatest(abs(double({number})), 1))) AS int)"


def labelled_terms(**values: str) -> Column:
    """Return a 'name=value' term for each SQL expression. Null values also produce a term."""
    return F.array(
        *(
            F.expr(f"concat_ws('=', '{name}', string({value}))")
            for name, value in values.items()
        )
    )


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True
    ).transform(df)


@dataclass(frozen=True)
class TermClassifier:
    """Naive Bayes classifier over a ``terms`` column, fit in one pass. ``model`` is None with under two ``labels``."""

    labels: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def fit(cls, examples: DataFrame) -> "TermClassifier":
        """Fit on rows with ``terms``, a string ``label`` and a ``count`` used as sample weight, keeping every label.

        Raises ``ValueError`` if there are so many labels that the model would exceed ``MAX_MODEL_BYTES``.
        """
        examples = checkpoint(
            _with_features(examples).select("features", "label", "count")
        )
        max_labels = MAX_MODEL_BYTES // (8 * N_FEATURES)
        top_labels = (
            examples.groupBy("label")
            .sum("count")
            .orderBy(F.desc("sum(count)"), "label")
            .take(max_labels + 1)
        )
        labels = [row.label for row in top_labels]
        if len(labels) > max_labels:
            raise ValueError(
                f"There are more than {max_labels} labels, and their model would not fit in memory."
            )
        if len(labels) < 2:
            return cls(labels, None)
        label_index = F.array_position(F.lit(labels), F.col("label")) - 1
        indexed = examples.withColumn("label", label_index)
        return cls(
            labels, NaiveBayes(weightCol="count", smoothing=_SMOOTHING).fit(indexed)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` label, which is null only if the training set was empty."""
        if self.model is None:
            return df.withColumn("predicted", F.get(self._label_array(), 0))
        label = F.get(self._label_array(), F.col("prediction").cast("int"))
        return self.model.transform(_with_features(df)).select(
            *df.columns, label.alias("predicted")
        )

    def _label_array(self) -> Column:
        return F.lit(self.labels).cast("array<string>")

    def save(self, store: Store) -> None:
        if self.model is not None:
            self.model.write().overwrite().save(store.path("weights"))
        store.write(
            "labels",
            store.spark.range(1, numPartitions=1).select(
                self._label_array().alias("labels")
            ),
        )

    @classmethod
    def load(cls, store: Store) -> "TermClassifier":
        labels = (
            store.read("labels", StructType.fromDDL("labels array<string>"))
            .first()
            .labels
        )
        return cls(
            labels,
            NaiveBayesModel.load(store.path("weights")) if len(labels) > 1 else None,
        )
