"""Generate a small, dense synthetic town, sampling from short lists of edge-case and malformed values.

Vertices and points lie on a coarse grid, so that points on edges, shared edges and distance ties are common.
"""

import math
import random
from datetime import date, datetime
from pathlib import Path

from tests.builders import (
    append_rows,
    box,
    city_line,
    county_line,
    override_line,
    point,
    ring,
    write_tables,
)

GRID_STEP = 25
GEOCODES = [f"08{number:015d}" for number in range(40)]
ROADS = ["ELM", "OLD MILL", "CAÑON", "E", "ST ANN", "WAY", "O'NEIL CREEK"]
EDGE_CASE_FILE_NAMES = ["a.b/city_2015.v2.xlsx", "2016/city.xlsx", "city_20151.xlsx"]
COUNTY_DESCRIPTIONS = [
    "New SFR",
    "DUPLEX",
    "2400 sf duplex",
    "transfer shed",
    "multi-family",
    "multiple sfr",
    "barn",
]
ANNEXATION_DAYS = [None, date(2015, 3, 1), date(2014, 12, 30)]
REGION_LAYERS = ["nhoods", "council_dists"]

INVALID_SHAPES = {
    "missing": [None],
    "empty": [[], [[]], [[[]]], [None], [[box(0, 0, 9, 9)], [None]]],
    "bad_coordinate": [
        [[ring((0, 0), (9, 0), (math.nan, 9))]],
        [[ring((0, 0), (9, math.inf), (0, 9))]],
        [[ring((0, None), (9, 0), (0, 9))]],
        [[[point(0, 0), None, point(0, 0)]]],
    ],
    "short_ring": [[[ring((0, 0), (9, 9))]], [[box(0, 0, 9, 9), [point(1, 1)]]]],
    "open_ring": [[[box(0, 0, 9, 9)[:-1]]]],
    "no_area": [
        [[ring((0, 0), (4, 4), (9, 9))]],
        [[box(0, 0, 9, 9), box(0, 0, 9, 9)]],
        [[box(0, 0, 9, 9)], [box(20, 0, 21, 1), box(20, 0, 25, 5)]],
    ],
}


def random_shape(rng: random.Random, extent: int = 30, size: int = 4) -> list:
    """Return a random usable shape: simple, rotated, concave, with a hole, multipart, self-intersecting or many-sided."""
    polygons = rng.choice(
        [
            [[box(0, 0, 2, 1)]],
            [[box(0, 0, 1, 1)]],
            [[ring((1, 0), (2, 1), (1, 2), (1, 2), (0, 1))]],
            [[ring((0, 0), (3, 0), (3, 2), (2, 2), (2, 1), (1, 1), (1, 2), (0, 2))]],
            [[box(0, 0, 3, 3), box(1, 1, 2, 2)]],
            [[box(0, 0, 1, 1)], [box(1, 1, 3, 2)]],
            [[box(0, 0, 2, 2)], [box(1, 1, 3, 3)]],
            [[ring((0, 0), (4, 0), (1, 2), (2, 2))]],
            [
                [
                    ring(
                        *((k % 2 / 2, k / 8) for k in range(17)),
                        *((2 + k % 3 / 2, k / 8) for k in range(16, -1, -1)),
                    )
                ]
            ],
        ]
    )
    x = rng.randrange(-extent, extent)
    y = rng.randrange(-extent, extent)
    scale = rng.randint(1, size)
    winding = rng.choice([1, -1])
    return [
        [
            [
                point(
                    (x + v["x"] * scale) * GRID_STEP, (y + v["y"] * scale) * GRID_STEP
                )
                for v in vertices[::winding]
            ]
            for vertices in polygon
        ]
        for polygon in polygons
    ]


def random_point(rng: random.Random, extent: int = 30) -> dict:
    return point(
        rng.randrange(-extent, extent) * GRID_STEP,
        rng.randrange(-extent, extent) * GRID_STEP,
    )


def write_town(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    invalid_shapes = [shape for shapes in INVALID_SHAPES.values() for shape in shapes]

    def pick(*values):
        return rng.choice(values)

    def random_geocode() -> str | None:
        valid = rng.choice(GEOCODES)
        malformed = [valid[1:], f"{valid}.0", f" {valid}", f"08-{valid[2:]}"]
        return pick(*[valid] * 6, *[GEOCODES[0]] * 4, None, "", *malformed, "REMOVE")

    def random_address() -> str | None:
        street = f"{rng.randrange(1, 12)} {pick('', '', 'N ')}{rng.choice(ROADS)}"
        edge_cases = [None, "", "LOT 7", "5", "5 UNIT 2"]
        edge_cases += [
            f"{street} MSTR",
            f"{street}x rd",
            f"0{street}\xa0Ave., #4",
            f"{street}\n",
        ]
        return pick(
            *[f"{street} ST"] * 6,
            f"{street.lower()}  st apt 2",
            street[:-1],
            *edge_cases,
        )

    def random_timestamp() -> datetime:
        return datetime(
            rng.randrange(2013, 2017),
            pick(1, 3, 4, 12),
            pick(1, 2, 30),
            pick(0, 23),
            pick(0, 59),
        )

    def random_shapes(count: int, **shape_kwargs) -> list:
        valid = [random_shape(rng, **shape_kwargs) for _ in range(count)]
        return rng.sample(
            all_shapes := [*valid, *valid[:3], *valid[:1] * 3, *invalid_shapes],
            len(all_shapes),
        )

    def random_name() -> str | None:
        return pick("Aspen", "aspen", "Aspen ", "Birch", "Côte", "", None)

    city_lines = [
        city_line(
            pick(*[f"P{rng.randrange(300)}"] * 12, "P0", "p0", "", None),
            pick(
                *"11112223",
                "4",
                "24",
                "0",
                "-1",
                " 2 ",
                "2.9",
                "-0.5",
                "two",
                "1\n",
                "+1",
                "",
                "1234567890",
                None,
            ),
            source_file=pick(*EDGE_CASE_FILE_NAMES, f"city_2014_{rng.randrange(90)}"),
            received_at=pick(*[random_timestamp()] * 150, datetime(2018, 1, 1)),
            geocode=random_geocode(),
            permit_issued_date=pick(*[random_timestamp()] * 20, None),
            address=random_address(),
            subtype=pick(
                *["BNSFR - x"] * 4,
                "BNRDX",
                "BNCON y",
                "BO/S/C",
                "BNCSE z",
                " BNCOP",
                "bnsfr",
                "",
                None,
            ),
            construction_type=pick(
                "Commercial Construction", "Residential Construction", None
            ),
            description=pick(None, "", ' "a", \\b\r\n', "\\N", "façade"),
            valuation=pick(None, -5, 10**12, 250_000),
        )
        for _ in range(900)
    ]
    county_lines = [
        county_line(
            pick(*COUNTY_DESCRIPTIONS, "NA", None),
            source_system=pick("legacy", "current"),
            permit_id=pick(*[f"C{rng.randrange(120)}"] * 8, "n/a", "", None),
            geo_code=pick(*[random_geocode()] * 9, "nan"),
            issued_date=pick(
                *(
                    random_timestamp().strftime(fmt)
                    for fmt in ("%Y-%m-%d", " %Y-%m-%d %H:%M:%S ", "%m/%d/%Y") * 3
                ),
                *(
                    "3/7/2016",
                    "42436",
                    "2/30/2015",
                    "2015-3-7",
                    "42436.5",
                    "",
                    "N/A",
                    None,
                ),
            ),
            property_address=random_address(),
            type_of_work=pick(*["New Construction"] * 9, "new construction", None),
            property_city=pick(*["Missoula", "BONNER"] * 5, "Bonner ", "na", None),
        )
        for _ in range(400)
    ]
    override_lines = [
        override_line(
            pick(
                *[
                    f"P{rng.randrange(60)} ,\t{random_address() or ''},\t{random_geocode() or ''}"
                ]
                * 6,
                " ",
                ",\t,\t",
                "P1,\tx",
            )
            + pick("", "\r")
        )
        for _ in range(60)
    ]

    def random_address_point() -> dict:
        return {
            "fulladdress": random_address(),
            "parcelid": random_geocode(),
            "addnum": pick(*[rng.randrange(1, 12)] * 9, None),
            "roadname": pick(*ROADS, "elm", "", None),
            "geometry": pick(
                *[random_point(rng)] * 9,
                None,
                point(math.nan, 0),
                point(0, None),
                point(-math.inf, 0),
            ),
        }

    def random_source_feature(record_id: int, shape: list | None) -> dict:
        attributes = random_address_point()
        is_geographic = record_id % 3 == 0
        corner = (pick(-114, -114, -109.5, 47, 181), pick(46.875, 46.875, 44.25, 90))
        lot = [
            [
                ring(
                    corner,
                    (corner[0] + 2**-11, corner[1] + 2**-13),
                    (corner[0] + 2**-13, corner[1] + 2**-11),
                )
            ]
        ]
        return attributes | {
            "record_id": record_id,
            "layer": pick(
                "parcels", "parcels", "addrs", "addrs", "condos", "nhoods", "roads"
            ),
            "fid": rng.randrange(40, 90),
            "edited_at": pick(None, datetime(2017, 1, 1), random_timestamp()),
            "srid": pick(4269, 4326) if is_geographic else pick(*[2256] * 6, 0, None),
            "name": random_name(),
            "geometry": lot if is_geographic else shape,
            "position_xy": point(*corner) if is_geographic else attributes["geometry"],
        }

    cell_values = [
        "Permit Id",
        "permit_id",
        "Geocode",
        "GEO CODE",
        " Address",
        "a,b",
        "x",
        "",
        None,
        None,
    ]
    sheet_rows = [
        {
            "source_file": file,
            "row_no": row_no,
            "cells": rng.choices(cell_values, k=rng.randrange(6)),
        }
        for file in [
            f"city_x/{prefix}_{number}.xlsx"
            for prefix in ("city", "county", "other")
            for number in range(6)
        ]
        for row_no in rng.sample(range(1, 10), 7)
    ]
    write_tables(
        data_dir,
        sheet_rows=sheet_rows + sheet_rows[::3],
        parcels=[
            {
                "fid": fid,
                "parcelid": random_geocode(),
                "geocode": random_geocode(),
                "geometry": shape,
            }
            for fid, shape in enumerate(random_shapes(45))
        ],
        addrs=[random_address_point() | {"fid": fid} for fid in range(120)],
        condos=[
            {"fid": fid, "name": random_name(), "geometry": shape}
            for fid, shape in enumerate(random_shapes(40, size=7))
        ],
        annexations=[
            {
                "fid": fid,
                "name": random_name(),
                "annexed_on": pick(*ANNEXATION_DAYS),
                "geometry": shape,
            }
            for fid, shape in enumerate(random_shapes(8, size=12))
        ],
        region_shapes=[
            {
                "fid": fid,
                "layer": pick(*REGION_LAYERS) if shape else "wards",
                "name": random_name(),
                "geometry": shape,
            }
            for fid, shape in enumerate(random_shapes(16, size=20))
        ],
        source_features=[
            random_source_feature(record_id, shape)
            for record_id, shape in enumerate(random_shapes(150))
        ],
    )
    # Shuffle each table and split it into three files to simulate out-of-order arrival and duplicates across files.
    for table, rows in {
        "city_lines": city_lines + city_lines[::7],
        "county_lines": county_lines,
        "override_lines": override_lines,
    }.items():
        rng.shuffle(rows)
        for offset in range(3):
            append_rows(data_dir, table, rows[offset::3])
    return str(data_dir)
