"""Join a large, possibly skewed DataFrame to a lookup table with few rows per key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lotline.functions.sql import quoted
from lotline.runtime import Saver, checkpoint_observed, get_shuffle_partitions

BROADCAST_LIMIT_CONF = "spark.lotline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Keys are counted in this many hash buckets per shuffle partition. Buckets are salted into splits of at most
# _SKEW_FACTOR times the average, so a split fills a quarter of a partition and the table grows by about 1/8 at most.
_BUCKETS_PER_PARTITION = 32
_SKEW_FACTOR = 8
# Prefilter a large lookup table by the input's join keys if it has at least this many bytes per input row.
_KEY_PREFILTER_THRESHOLD = 150
# Bloom filters use 64-bit words and are capped at the broadcast limit. A saturated filter lets most rows pass.
_WORD_BYTES = 24
_MAX_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table with its join keys and measured size, reusable across joins."""

    table: DataFrame
    keys: tuple[str, ...]
    n_bytes: int

    @classmethod
    def build(
        cls, table: DataFrame, *keys: str, save: Saver = checkpoint_observed
    ) -> "Lookup":
        saved, metrics = save(table, n_bytes=estimate_table_bytes(table))
        return cls(saved, keys, metrics["n_bytes"])

    @classmethod
    def of_keys(cls, df: DataFrame, *keys: str) -> "Lookup":
        """Build a lookup of the distinct keys in ``df``, for semi and anti joins."""
        return cls.build(df.select(*keys).distinct(), *keys)

    @property
    def is_empty(self) -> bool:
        return self.n_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= self._broadcast_limit

    @property
    def _broadcast_limit(self) -> int:
        return int(
            self.table.sparkSession.conf.get(
                BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)
            )
        )

    @property
    def _key_hash(self) -> Column:
        return F.xxhash64(
            *(
                F.col(key).cast(self.table.schema[key].dataType.simpleString())
                for key in self.keys
            )
        )

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        key_source: DataFrame | None = None,
        masks: tuple[str, str] | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table, broadcasting it if small and otherwise shuffling with skewed keys salted.

        The salted join counts the keys of ``df`` first. If ``df`` is expensive to compute twice, pass a cheaper
        ``key_source`` that has all its keys with a similar distribution. Input with nondeterministic values, such
        as sums of doubles, must be checkpointed first.

        ``masks`` names a bitmask column in the input and one in the table. Pairs that share no bit may be dropped.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), list(self.keys), how)
        return self._salted_join(
            df, how, df if key_source is None else key_source, masks
        )

    def join_sparse(self, df: DataFrame) -> DataFrame:
        """Left join input with a low match rate. Most unmatched rows skip the shuffle, at the cost of an extra scan."""
        n_words = 0 if self.fits_broadcast else self._sieve_words(self.table.count())
        if not n_words:
            return self.join(df)
        bloom_filter, might_match = self._sieve(self.table, n_words)
        joined = self.join(df.join(bloom_filter, might_match, "left_semi"))
        return joined.unionByName(
            df.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
        )

    def _sieve_words(self, n_keys: int) -> int:
        """Return the Bloom filter size in words, or 0 if ``n_keys`` would saturate the largest allowed filter."""
        n_words = max(min(n_keys + 1, self._broadcast_limit // _WORD_BYTES), 0)
        return n_words if n_keys <= n_words * _MAX_KEYS_PER_WORD else 0

    def _sieve(
        self, source: DataFrame, n_words: int, masks: tuple[str, str] | None = None
    ) -> tuple[DataFrame, Column]:
        """Build a Bloom filter on the keys of ``source`` and its join condition, which allows a few false positives."""
        word_index = F.pmod(self._key_hash, F.lit(n_words))
        key_bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(F.hash(self._key_hash), F.lit(64)),
        )
        build_mask, probe_mask = map(F.col, masks) if masks else (key_bit, key_bit)
        words = source.groupBy(word_index.alias("_word_no")).agg(
            F.bit_or(build_mask).alias("_word")
        )
        return F.broadcast(words), (word_index == F.col("_word_no")) & (
            probe_mask.bitwiseAND(F.col("_word")) != 0
        )

    def _salted_join(
        self,
        df: DataFrame,
        how: str,
        key_source: DataFrame,
        masks: tuple[str, str] | None,
    ) -> DataFrame:
        """Salt skewed keys to spread them across tasks, replicating their lookup rows for each salt value."""
        n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        bucket = F.pmod(self._key_hash, F.lit(n_buckets)).alias("_bucket")
        counts, metrics = checkpoint_observed(
            key_source.groupBy(bucket).count(), n_rows=F.sum("count")
        )
        n_rows = metrics["n_rows"] or 0
        split_size = _SKEW_FACTOR * max(n_rows / n_buckets, 1)
        # At most n_buckets / _SKEW_FACTOR buckets can be skewed, regardless of data volume.
        skewed_buckets = F.broadcast(
            counts.filter(F.col("count") > split_size).select(
                "_bucket", F.ceil(F.col("count") / split_size).alias("_ways")
            )
        )

        table = self.table
        if n_rows * _KEY_PREFILTER_THRESHOLD <= self.n_bytes and (
            n_words := self._sieve_words(n_rows)
        ):
            # For small inputs, such as a streaming micro-batch, prefilter to avoid shuffling most of the table.
            table = table.join(*self._sieve(key_source, n_words, masks), "left_semi")

        def add_salt(join_side: DataFrame, salt: Column) -> DataFrame:
            bucketed = join_side.select("*", bucket).join(
                skewed_buckets, "_bucket", "left"
            )
            return bucketed.select(*map(quoted, join_side.columns), salt)

        n_salts = F.coalesce("_ways", F.lit(1))
        # Derive the salt from the row's values so that partitioning is deterministic across task retries.
        salted = add_salt(df, F.pmod(_row_hash(df), n_salts).alias("_salt"))
        replicated = add_salt(
            table, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns except maps, which Spark cannot hash. A prefix of each string is enough for salting."""
    hashable = (
        field for field in df.schema if "map<" not in field.dataType.simpleString()
    )
    columns = {
        quoted(field.name): isinstance(field.dataType, StringType) for field in hashable
    }
    return F.xxhash64(
        *(
            F.substring(name, 1, 200) if is_string else name
            for name, is_string in columns.items()
        )
    )


def estimate_table_bytes(table: DataFrame) -> Column:
    """Build an aggregate for a table's uncompressed size, since file sizes and plan estimates can be far off."""
    row_size_sql = " + ".join(
        _value_size_sql(quoted(field.name), field.dataType) for field in table.schema
    )
    return F.expr(f"coalesce(sum({row_size_sql}), 0)")


def _fixed_width_bytes(dtype: DataType) -> int | None:
    if isinstance(dtype, StructType):
        sizes = [_fixed_width_bytes(field.dataType) for field in dtype]
        return None if None in sizes else 16 + sum(sizes)
    return (
        None if isinstance(dtype, (StringType, BinaryType, ArrayType, MapType)) else 8
    )


def _value_size_sql(expr: str, dtype: DataType) -> str:
    if fixed_width := _fixed_width_bytes(dtype):
        return f"{fixed_width}L"
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _value_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(dtype, StructType):
        size_sql = " + ".join(
            _value_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in dtype
        )
    elif not isinstance(dtype, ArrayType):
        size_sql = f"octet_length({expr})"
    elif fixed_width := _fixed_width_bytes(dtype.elementType):
        size_sql = f"array_size({expr}) * {fixed_width}L"
    else:
        size_sql = f"aggregate({expr}, 0L, (so_far, item) -> so_far + {_value_size_sql('item', dtype.elementType)})"
    return f"16L + coalesce({size_sql}, 0)"
