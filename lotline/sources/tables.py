"""Input tables and their schemas. Each table is a ``<name>.parquet`` file or directory under the data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotline.functions.geometry import POINT_TYPE, SHAPE_TYPE
from lotline.sources import files

SCHEMAS = {
    "city_lines": """
        line_id bigint, source_file string, received_at timestamp_ntz, permit_number string, geocode string,
        permit_issued_date timestamp_ntz, address string, subtype string, number_of_dwellings string,
        construction_type string, description string, valuation bigint""",
    "county_lines": """
        line_id bigint, source_file string, received_at timestamp_ntz, source_system string, permit_id string,
        geo_code string, issued_date string, property_address string, type_of_work string, description string,
        property_city string, contractor string""",
    "override_lines": "line_id bigint, source_file string, received_at timestamp_ntz, line_text string",
    "workbooks": "source_file string, received_at timestamp_ntz, content binary",
    "sheet_rows": "source_file string, row_no bigint, cells array<string>",
    "parcels": f"fid bigint, parcelid string, geocode string, geometry {SHAPE_TYPE}",
    "addrs": f"fid bigint, fulladdress string, parcelid string, addnum int, roadname string, geometry {POINT_TYPE}",
    "condos": f"fid bigint, name string, geometry {SHAPE_TYPE}",
    "annexations": f"fid bigint, name string, annexed_on date, geometry {SHAPE_TYPE}",
    "region_shapes": f"fid bigint, layer string, name string, geometry {SHAPE_TYPE}",
    "source_features": f"""
        record_id bigint, layer string, fid bigint, edited_at timestamp_ntz, srid int, parcelid string, geocode string,
        fulladdress string, addnum int, roadname string, name string, geometry {SHAPE_TYPE}, position_xy {POINT_TYPE}""",
}

# A Parquet row group is read by a single task, and a file up to this size may contain only one row group.
_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_repartitioned(
    spark: SparkSession, path: str, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Read a table for compute-heavy processing, repartitioning it if it is a single small file."""
    return repartition_single_file(read_table(spark, path, name), path, keys)


def repartition_single_file(
    df: DataFrame, path: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Repartition a table across all cores if it is one small file, which a single task might have to read.

    Partitions by the first column by default. Pass a downstream aggregation's grouping keys to avoid a second shuffle.
    """
    size = files.file_size(df.sparkSession, path)
    if size is None or size > _ROW_GROUP_BYTES:
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *(keys or df.columns[:1])
    )
