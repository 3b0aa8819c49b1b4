"""Anomaly scoring of permits against others with the same code, to detect data entry errors."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotline.models.terms import log_bin_sql
from lotline.operators.city import PERMIT_KEY
from lotline.operators.frames import number_rows, union_all
from lotline.operators.lookup import Lookup
from lotline.runtime import checkpoint

# Each feature's value and peer group within a permit code. Density is grouped by size, as large buildings are
# legitimately dense.
ANOMALY_FEATURES = {
    "dwellings": ("dwellings", "0"),
    "valuation_per_dwelling": ("try_divide(valuation, abs(dwellings))", "0"),
    "density": ("duac", log_bin_sql("dwellings")),
}
# Peer groups smaller than this are unreliable, so they fall back to the distribution pooled across all codes.
PEER_COUNT_THRESHOLD = 5
# A code may be this many bits rarer than the most frequent code before it contributes to the score.
_ORDINARY_CODE_BITS = 4


def _binned_features() -> Column:
    """Return an array with each feature's name (``figure``), peer group (``peers``) and log-scale bin (``step``)."""
    return F.array(
        *(
            F.expr(
                f"struct('{name}' AS figure, {peer_group} AS peers, {log_bin_sql(value)} AS step)"
            )
            for name, (value, peer_group) in ANOMALY_FEATURES.items()
        )
    )


def _build_surprisal_lookup(permits: DataFrame) -> Lookup:
    """Build a lookup with each code's own surprisal and a map from binned feature hash to surprisal, in bits.

    The maps stay small because the bins are logarithmic.
    """
    binned = permits.select("permit_type", F.inline(_binned_features())).dropna()
    histogram = checkpoint(binned.groupBy(*binned.columns).count())
    pooled_window = Window.partitionBy("figure", "peers")
    peer_window = Window.partitionBy("permit_type", "figure", "peers")
    pooled = histogram.groupBy("figure", "peers", "step").agg(
        F.sum("count").alias("count")
    )
    pooled = Lookup.build(
        pooled.select("*", _surprisal_bits(pooled_window).alias("pooled")).drop(
            "count"
        ),
        *pooled.columns[:3],
    )
    bits = F.when(
        F.sum("count").over(peer_window) < PEER_COUNT_THRESHOLD, F.col("pooled")
    ).otherwise(_surprisal_bits(peer_window))

    codes = permits.groupBy("permit_type").agg(F.count("*").alias("n_permits"))
    code_surprisal = F.log2(codes.agg(F.max("n_permits")).scalar() / F.col("n_permits"))
    codes = codes.select(
        "permit_type",
        F.greatest(code_surprisal - _ORDINARY_CODE_BITS, F.lit(0)).alias("code_bits"),
    )
    entries = "collect_list(struct(xxhash64(figure, peers, step), bits)) FILTER (WHERE figure IS NOT NULL)"
    by_code = union_all(pooled.join(histogram).withColumn("bits", bits), codes).groupBy(
        "permit_type"
    )
    return Lookup.build(
        by_code.agg(
            F.expr(f"map_from_entries({entries}) AS rarities"),
            F.max("code_bits").alias("code_bits"),
        ),
        "permit_type",
    )


def _surprisal_bits(window: WindowSpec) -> Column:
    return F.log2(F.max("count").over(window) / F.col("count"))


def rank_by_anomaly_score(permits: DataFrame) -> DataFrame:
    """Add the anomaly ``score``, its ``main_reason`` and ``suspect_rank`` (1 is the most anomalous permit).

    Each feature is binned on a log2 scale. Its surprisal is the number of bits by which its bin is rarer than the most
    frequent bin in the peer group, and the score is their sum (Goldstein and Dengel, "Histogram-based Outlier
    Score", 2012). Missing features contribute zero, and a very rare code adds its own surprisal.
    """
    bits = "coalesce(try_element_at(rarities, xxhash64(observed[{}])), 0D)"
    surprisals = F.array(
        *(
            F.expr(f"struct({bits.format(i)} AS bits, '{name}' AS figure)")
            for i, name in enumerate(ANOMALY_FEATURES)
        ),
        F.expr("struct(coalesce(code_bits, 0D) AS bits, 'code' AS figure)"),
    )
    enriched = (
        _build_surprisal_lookup(permits)
        .join(permits)
        .withColumn("observed", _binned_features())
        .withColumn("surprises", surprisals)
    )
    scored = enriched.selectExpr(
        *permits.columns,
        "round(aggregate(surprises.bits, 0D, (total, bits) -> total + bits), 6) AS score",
        "IF(array_max(surprises).bits > 0, array_max(surprises).figure, NULL) AS main_reason",
    )
    with_sort_key = checkpoint(scored).withColumn("ordinariness", -F.col("score"))
    ranked = number_rows(
        with_sort_key, [], ["ordinariness", *PERMIT_KEY], "suspect_rank"
    )
    return ranked.select("suspect_rank", *scored.columns)
