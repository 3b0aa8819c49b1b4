"""URL filtering with allow/block rules and a boosted-tree fallback, using only built-in Spark functions.

A URL's *host* runs from its first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. Its *path* runs from
there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.boosting import BoostedTrees, Booster
from lotline.operators.frames import with_costly_column
from lotline.operators.lookup import Lookup
from lotline.runtime import materialize_with_metrics

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
_CHAR_FREQUENCY_SQL = "(length(url) - length(replace(url, c, ''))) / length(url)"
# Each feature is scaled to stay below a few hundred for any URL, then truncated to an integer.
_LEXICAL_FEATURES = {
    "length": "8 * log2(1 + length(url))",
    "host_length": "8 * log2(1 + length(host))",
    "path_length": "8 * log2(1 + length(path))",
    "host_depth": "8 * log2(1 + regexp_count(host, '[.]'))",
    "path_depth": "8 * log2(1 + regexp_count(path, '/[^/]'))",
    "host_dashes": "8 * log2(1 + regexp_count(host, '-'))",
    "digit_ratio": "64 * regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"""16 * aggregate(array_distinct(regexp_extract_all(url, '(?s).', 0)), 0D,
                                  (bits, c) -> bits - {_CHAR_FREQUENCY_SQL} * log2({_CHAR_FREQUENCY_SQL}))""",
    "parameters": "8 * log2(1 + regexp_count(regexp_extract(url, '^[^?#]*([^#]*)'), '[?&][^&]'))",
}
# URL parts that are target-encoded by block rate: host suffixes, and the path's first directory and extension.
_HOST_SUFFIX_EXPRS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "site": "substring_index(host, '.', -3)",
    "folder": "regexp_extract(path, '^/([^/]*)/')",
    "extension": "regexp_extract(path, '[.]([^./]*)$')",
}
# Limits target leakage: the block rate of a rarer suffix would mostly reflect the training URL's own label.
_MIN_URLS_PER_SUFFIX = 10


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` verdict for paths with the prefix ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict!r}.")


@dataclass(frozen=True)
class UrlModel:
    suffix_statistics: Sequence[Lookup]
    base_rate: float
    trees: BoostedTrees


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the longest matching ``rule`` and its ``verdict``, or nulls.

    Ties are broken by the longer host, then by rule order.
    """
    host, path = F.col("host"), F.col("path")
    matched = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path).alias("rule")
        verdict = F.lit(rule.verdict).alias("verdict")
        matched = matched.when(is_match, F.struct(name, verdict))
    return pages.withColumns(_host_and_path()).withColumns(
        {"rule": matched["rule"], "verdict": matched["verdict"]}
    )


def train(labelled: DataFrame, booster: Booster | None = None) -> UrlModel:
    """Train on all rows with a ``url`` and a ``verdict``. With no training examples, the model allows every URL."""
    examples = labelled.select(
        "url", (F.col("verdict") == "block").alias("label")
    ).dropna()
    examples, metrics = materialize_with_metrics(
        examples.withColumns(_host_and_path()), rate=F.expr("avg(int(label))")
    )
    base_rate, statistics = metrics["rate"] or 0.0, []
    for name, suffix in _HOST_SUFFIX_EXPRS.items():
        smoothed_rate = ((F.count_if("label") + base_rate) / (F.count("*") + 1)).alias(
            f"{name}_share"
        )
        rates = examples.groupBy(F.expr(suffix).alias(name)).agg(
            smoothed_rate, F.count("*").alias("n_urls")
        )
        statistics.append(
            Lookup.build(
                rates.filter(F.col("n_urls") >= _MIN_URLS_PER_SUFFIX).drop("n_urls"),
                name,
            )
        )
    return UrlModel(
        statistics,
        base_rate,
        (booster or Booster()).fit(_with_features(examples, statistics, base_rate)),
    )


def judge(pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()) -> DataFrame:
    """Add the ``apply_rules`` columns and the model's ``block_score`` (0 to 1) to every row.

    If no rule matches, the ``verdict`` is ``block`` for scores above 0.5. A null URL is scored as an empty string.
    """
    with_rules = apply_rules(pages.drop("block_score"), rules)
    urls = with_rules.select(
        F.struct("*").alias("page"),
        F.coalesce("url", F.lit("")).alias("url"),
        "host",
        "path",
    )
    featurized = _with_features(urls, model.suffix_statistics, model.base_rate)
    scored = featurized.select("page.*", model.trees.probability().alias("block_score"))
    return scored.withColumn(
        "verdict", F.expr("coalesce(verdict, if(block_score > 0.5, 'block', 'allow'))")
    )


def _host_and_path() -> dict[str, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def _with_features(
    urls: DataFrame, suffix_statistics: Sequence[Lookup], base_rate: float
) -> DataFrame:
    joined = with_suffixes = urls.withColumns(
        {name: F.expr(suffix) for name, suffix in _HOST_SUFFIX_EXPRS.items()}
    )
    features = list(_LEXICAL_FEATURES.values())
    for name, lookup in zip(_HOST_SUFFIX_EXPRS, suffix_statistics, strict=True):
        joined = lookup.join(joined, key_source=with_suffixes)
        features.append(f"32 * coalesce({name}_share, {base_rate}D)")
    return with_costly_column(
        joined,
        "features",
        F.array(*(F.expr(f"int({feature})") for feature in features)),
    )
