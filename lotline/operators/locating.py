"""Assign coordinates to permits by matching them to parcels and address points."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.addresses import street_keys
from lotline.functions.geometry import interior_point
from lotline.operators.frames import union_all, with_costly_column
from lotline.operators.lookup import Lookup
from lotline.operators.spatial_join import filter_valid_points
from lotline.runtime import Saver, checkpoint, checkpoint_observed, run_in_parallel

# The ``notes`` value for each lookup, in priority order: geocode against parcels, full address against address
# points, geocode against address points, and house number plus street (townhouses and condos).
BY_PARCEL, BY_ADDRESS, BY_ADDRESS_PARCEL, BY_STREET = LOOKUPS = (
    "geocode",
    "fulladdr",
    "a.parcelid",
    "TH/C",
)

LOCATION_COLUMNS = ("notes", "match_fid", "x", "y")
LOCATION_SCHEMA = "notes string, match_fid bigint, x double, y double"

_IS_PARCEL_MATCH_SQL = f"(_match_geocode.rank <=> {LOOKUPS.index(BY_PARCEL)})"


def _min_fid_match_sql(lookup_name: str, fid_col: str = "fid") -> str:
    """Build a SQL aggregate for the match with the lowest fid. Fixed-width fields let Spark use hash aggregation."""
    return f"""named_struct(
        'rank', {LOOKUPS.index(lookup_name)}, 'match_fid', min({fid_col}), 'x', min_by(x, {fid_col}), 'y', min_by(y, {fid_col}))"""


def get_parcel_points(parcels: DataFrame) -> DataFrame:
    """Return valid parcels with their geometry replaced by an interior point ``x``, ``y``."""
    with_point = with_costly_column(
        parcels, "point", interior_point("geometry")
    ).filter("point IS NOT NULL")
    return with_point.select("*", "point.x", "point.y").drop("geometry", "point")


@dataclass(frozen=True)
class Gazetteer:
    """Coordinate lookups keyed by parcel id, by full address, and by house number and street.

    Each lookup is deduplicated to the best match per key, so joins never fan out. The two lookups by parcel id
    share one join.
    """

    by_parcel_id: Lookup
    by_address: Lookup
    by_street: Lookup | None

    @classmethod
    def build(
        cls,
        parcels: DataFrame,
        addresses: DataFrame,
        street_lookup: bool = True,
        save: Saver = checkpoint_observed,
    ) -> "Gazetteer":
        points = filter_valid_points(addresses)
        with_parcel_id = union_all(
            get_parcel_points(parcels).selectExpr(
                "parcelid AS geocode", "fid AS parcel_fid", "x", "y"
            ),
            points.selectExpr("parcelid AS geocode", "fid", "x", "y"),
        )
        geocode_match_sql = f"""
            IF(min(parcel_fid) IS NULL, {_min_fid_match_sql(BY_ADDRESS_PARCEL)}, {_min_fid_match_sql(BY_PARCEL, "parcel_fid")})"""
        with_address = points.withColumnRenamed("fulladdress", "address")
        with_street = points.withColumn("_street", F.struct("addnum", "roadname"))

        def build_lookup(
            features: DataFrame, has_key: str, key: str, match_sql: str
        ) -> Lookup:
            matches = (
                features.filter(has_key)
                .groupBy(key)
                .agg(F.expr(match_sql).alias(f"_match_{key}"))
            )
            return Lookup.build(matches, key, save=save)

        def build_street_lookup() -> Lookup | None:
            has_key = "addnum IS NOT NULL AND roadname != ''"
            return (
                build_lookup(
                    with_street, has_key, "_street", _min_fid_match_sql(BY_STREET)
                )
                if street_lookup
                else None
            )

        return cls(
            *run_in_parallel(
                parcels.sparkSession,
                lambda: build_lookup(
                    with_parcel_id, "geocode != ''", "geocode", geocode_match_sql
                ),
                lambda: build_lookup(
                    with_address,
                    "address != ''",
                    "address",
                    _min_fid_match_sql(BY_ADDRESS),
                ),
                build_street_lookup,
            )
        )

    def locate(self, permits: DataFrame) -> DataFrame:
        """Add ``LOCATION_COLUMNS`` by matching on ``geocode`` and ``address``. Unmatched rows get nulls."""
        joined = self.by_parcel_id.join(permits)
        if self.by_address.fits_broadcast:
            joined = self._try_addresses(joined)
        else:
            # Most rows match a parcel and can skip the shuffles of the address joins.
            joined = checkpoint(joined)
            joined = union_all(
                joined.filter(_IS_PARCEL_MATCH_SQL),
                self._try_addresses(joined.filter(f"NOT {_IS_PARCEL_MATCH_SQL}")),
            )
        best = joined.withColumn(
            "_best",
            F.least(*(name for name in joined.columns if name.startswith("_match_"))),
        )
        notes = F.get(F.lit(list(LOOKUPS)), "_best.rank").alias("notes")
        return best.select(
            *permits.columns, notes, "_best.match_fid", "_best.x", "_best.y"
        )

    def _try_addresses(self, df: DataFrame) -> DataFrame:
        joined = self.by_address.join(df)
        if self.by_street is None:
            return joined
        is_unmatched = F.expr("_match_geocode IS NULL AND _match_address IS NULL")
        keyed = with_costly_column(
            joined, "_street", F.when(is_unmatched, street_keys("address"))
        )
        if self.by_street.fits_broadcast:
            return self.by_street.join(keyed)
        keyed = checkpoint(keyed)
        return union_all(
            keyed.filter("_street IS NULL"),
            self.by_street.join(keyed.filter("_street IS NOT NULL")),
        )

    def with_address_point(self, df: DataFrame) -> DataFrame:
        """Inner join on the full address, adding the matched point as ``addr_fid``, ``addr_x`` and ``addr_y``."""
        matched = self.by_address.join(df, "inner").withColumnRenamed(
            "_match_address", "point"
        )
        point_exprs = (
            "point.match_fid AS addr_fid",
            "point.x AS addr_x",
            "point.y AS addr_y",
        )
        return matched.selectExpr(*df.columns, *point_exprs)


def get_unlocated_rows(located: DataFrame) -> DataFrame:
    """Return the rows that matched no lookup, without the location columns."""
    return located.filter("notes IS NULL").drop(*LOCATION_COLUMNS)
