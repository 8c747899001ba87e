"""Generators for small input tables covering the edge cases the jobs must handle.

All data is synthetic. Invalid values and malformed lines are intentional.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta

from plumbline.sources.tables import ATTRIBUTES
from tests.support.files import to_line_records, save

NON_FINITE = [math.nan, math.inf, -math.inf]
PLACES = [
    *[("Israel", "Hot")] * 6,
    ("Israel", "Shared"),
    ("israel", "Shared"),
    ("Israel ", " padded "),
    ("", ""),
    ("007", "NA"),
    ("Cór/va=th%20", 'say "hi", \\ then\nleave\r\nnow\r'),
    ("Cór/va=th%20", "\\"),
    ("\U0001f30d" * 100, "x" * 600),
    ("None", '"'),
    ("__HIVE_DEFAULT_PARTITION__", '#\t\\"'),
]
EDGE_CASE_CSV_FIELDS = [
    *["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", '""', '"NA"'],
    *["inf", "-inf", "Infinity", "three", '"12,4"'],
    *[
        " 7",
        "7 ",
        "7d",
        "0x7",
        "+7",
        "7.",
        ".5",
        ".",
        "7.0",
        '"7"',
        "7e0",
        "70E-1",
        "1e999",
        "-0.0",
        "٧",
        "1_0",
    ],
    *[
        "9223372036854775808",
        "7.0000000000000000000000000000000000000001",
        "2147483648",
        "0e-5",
        "1e-5",
    ],
    *[
        "2023-02-31",
        "2023-2-3",
        "2023-02-03 ",
        "2024-02-29",
        'a"b',
        '"a"b',
        '"open',
        '"a""b"',
    ],
]


def generate_house(rng: random.Random) -> dict:
    """Generate valid house attributes. A third of houses share a location and a third lie on a grid, forcing distance ties."""
    sqft_above = rng.randrange(600, 3000)
    sqft_basement = rng.choice([0, 0, 300, 700])
    grid_point = (43 + rng.randrange(12) / 16, -22 + rng.randrange(12) / 16)
    lat, lon = rng.choice(
        [(43.25, -21.5), grid_point, (rng.gauss(43, 2), rng.gauss(-21, 2))]
    )
    return {
        "bedrooms": rng.randrange(1, 6),
        "bathrooms": rng.randrange(2, 14) / 4,
        "sqft_living": sqft_above + sqft_basement,
        "sqft_above": sqft_above,
        "sqft_basement": sqft_basement,
        "floors": rng.choice([1.0, 1.5, 2.0]),
        "waterfront": int(rng.random() < 0.02),
        "view_score": rng.randrange(5),
        "grade": rng.randrange(4, 13),
        "yr_built": rng.randrange(1900, 2020),
        "yr_renovated": rng.choice([0] * 9 + [1899]),
        "lat": lat,
        "lon": lon,
        "sqft_lot15": rng.randrange(500, 20000),
    }


def generate_sale(rng: random.Random, row_id: int, **overrides) -> dict:
    """Generate a valid sale whose ``house_id`` equals its ``row_id``, then apply ``overrides``."""
    attributes = generate_house(rng)
    price = (
        150.0 * attributes["sqft_living"]
        + 20_000 * attributes["grade"]
        + rng.randrange(40_000)
    )
    return {
        "row_id": row_id,
        "house_id": row_id,
        "sale_date": "20230101",
        "price": price,
        **attributes,
        **overrides,
    }


def generate_reading(
    rng: random.Random, start_date: date = date(2019, 1, 1), days: int = 1000
) -> dict:
    """Generate a valid temperature reading. The data is skewed: over a third of readings belong to one city."""
    (country, city), obs_date = rng.choice(PLACES), start_date + timedelta(
        rng.randrange(days)
    )
    temp = (
        12
        - 9 * math.cos(obs_date.timetuple().tm_yday / 58)
        + rng.gauss(0, 1) * rng.choice([1] * 20 + [3, 8])
    )
    date_fields = {
        "obs_date": obs_date,
        "obs_year": obs_date.year,
        "obs_month": obs_date.month,
        "obs_day": obs_date.day,
    }
    return {"country": country, "city": city, **date_fields, "temp_c": temp}


def _corrupt_house(rng, row):
    if rng.random() < 0.15:
        name = rng.choice(
            [name for name in row if name not in ("row_id", "listing_id", "listed_at")]
        )
        edge_values = {float: [-1.0, 0.0, *NON_FINITE], int: [-1, 0, 2030]}.get(
            type(row[name]), []
        )
        row[name] = rng.choice([None, *edge_values])
    return row


def _corrupt_reading(rng, row):
    if rng.random() < 0.08:
        edge_values = {
            "temp_c": [50.0, -50.0, 49.99, -99.0, *NON_FINITE],
            "obs_day": [0, 31, 32],
            "obs_month": [0, 2, 13],
        }
        name = rng.choice(list(row))
        row[name] = rng.choice([None, *edge_values.get(name, [])])
    return row


def _generate_sales(rng, count):
    ids = rng.sample(range(-50, 10 * count), count)
    return [
        _corrupt_house(
            rng,
            generate_sale(
                rng, i, house_id=rng.choice([0, 0, i, i, i, rng.randrange(60)])
            ),
        )
        for i in ids
    ]


def _add_redeliveries(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_timestamp(rng):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=rng.randrange(6))


def _generate_listings(rng):
    house_ids = [0, None, *range(80)]
    listings = [
        _corrupt_house(
            rng,
            {
                "listing_id": i,
                "listed_at": _generate_timestamp(rng),
                "house_id": rng.choice(house_ids),
                **generate_house(rng),
            },
        )
        for i in range(200)
    ]
    return _add_redeliveries(rng, listings)


def _generate_readings(rng):
    rows = [_corrupt_reading(rng, generate_reading(rng)) for _ in range(4000)]
    rows += [
        generate_reading(rng, date(2020, 3, 1), 34)
        | {"country": "Spring", "city": "Only"}
        for _ in range(400)
    ]
    rows += [
        generate_reading(rng) | {"country": "Flat", "city": "Even", "temp_c": 21.3}
        for _ in range(80)
    ]
    rows += [
        generate_reading(rng) | {"country": "Single"},
        generate_reading(rng) | {"country": "Dead", "temp_c": -99.0},
    ]
    rng.shuffle(rows)
    return [{"row_id": 3 * i - 100, **row} for i, row in enumerate(rows)]


def _generate_feed_messages(rng):
    messages = [
        {
            "message_id": i,
            "received_at": _generate_timestamp(rng),
            **_corrupt_reading(rng, generate_reading(rng, date(2021, 6, 1), 300)),
        }
        for i in range(1200)
    ]
    return _add_redeliveries(rng, messages)


def _generate_csv_lines(rng, rows):
    columns = [name for name in rows[0] if name != "row_id"]

    def generate_field(value):
        if rng.random() < 0.015:
            return rng.choice(EDGE_CASE_CSV_FIELDS)
        text = "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.02
            else text
        )

    def generate_file(header, num_rows):
        lines = [
            ",".join(
                generate_field(row.get(name.strip('"'), "a, b")) for name in header
            )
            for row in rng.sample(rows, num_rows)
        ]
        lines = [
            rng.choice([line] * 40 + ["", line + ",", line.rpartition(",")[0]])
            for line in lines
        ]
        return [",".join(header), *lines]

    files = [
        generate_file(columns, 250),
        generate_file([f'"{name}"' for name in reversed(columns)], 120),
        generate_file([*columns, "remarks", columns[2], "Zed"], 120),
        generate_file(columns[1:], 5),
        generate_file(
            [name.upper() if name == columns[3] else name for name in columns], 5
        ),
        generate_file(columns, 0) + [""],
        generate_file(['"broken', *columns], 5),
        generate_file([""], 0) + ["1,2"],
        generate_file(columns, 1)
        + [",".join(['"' + 'long ""text"", ' * 5000 + '"'] * len(columns))],
    ]
    lines = to_line_records(files) + [
        {"row_id": 0, "file_id": 99, "line_no": 2, "line_text": "no,header"}
    ]
    rng.shuffle(lines)
    return lines


def _generate_fit_samples(rng):
    def generate_dataset(size, make_features):
        return [
            (features := make_features(), 3 + sum(features) + rng.gauss(0, 1))
            for _ in range(size)
        ]

    def make_collinear_features():
        value = float(rng.randrange(50))
        return [value, 2 * value, rng.random()]

    datasets = [
        generate_dataset(
            900, lambda: [rng.gauss(0, 1), rng.gauss(500, 100), rng.gauss(0, 0.01)]
        ),
        generate_dataset(30, lambda: [rng.gauss(0, 1) for _ in range(60)]),
        generate_dataset(60, make_collinear_features),
        generate_dataset(60, lambda: rng.choice([[1.0, 0.0], [0.0, 1.0]])),
        generate_dataset(9, lambda: [0.0]),
        [([2.0], 4.0), ([2.0], 5.0), ([2.0], 6.0), ([3.0, 4.0], 25.0)],
        [
            (None, 1.0),
            ([], 1.0),
            ([None], 1.0),
            ([math.nan], 1.0),
            ([math.inf], 1.0),
            ([1.0], None),
            ([1.0], math.nan),
        ],
    ]
    rows = [
        (dataset_id, *sample)
        for dataset_id, samples in enumerate(datasets)
        for sample in samples
    ]
    rng.shuffle(rows)
    return [
        dict(zip(("sample_id", "dataset_id", "features", "y"), (i, *row)))
        for i, row in enumerate(rows)
    ]


def _generate_curve_points(rng):
    def generate_curve(size, make_x, x_scale):
        return [
            (x := make_x(), math.sin(x / x_scale) + rng.gauss(0, 0.1))
            for _ in range(size)
        ]

    curves = [
        generate_curve(3000, lambda: rng.uniform(1950, 2025), 15),
        generate_curve(200, lambda: 1.7e9 + rng.randrange(1000), 200),
        generate_curve(100, lambda: rng.uniform(-1e-6, 1e-6), 1e-6),
        generate_curve(40, lambda: rng.choice([1.0, 2.0, 5000.0]), 1),
        generate_curve(8, lambda: 7.0, 1),
        *(generate_curve(size, rng.random, 1) for size in (1, 2, 3, 5, 6, 12)),
        [(None, 1.0), (1.0, None), (math.nan, 1.0), (1.0, math.inf)],
    ]
    rows = [
        (curve_id, *point) for curve_id, points in enumerate(curves) for point in points
    ]
    rng.shuffle(rows)
    return [
        dict(zip(("point_id", "curve_id", "x", "y"), (i, *row)))
        for i, row in enumerate(rows)
    ]


def _generate_price_models():
    models = [
        (True, ["grade", "bathrooms", "yr_renovated"], [1000.0, 50000.0, 7.5, 2.0]),
        (False, list(reversed(ATTRIBUTES)), [float(i) for i in range(len(ATTRIBUTES))]),
        (True, ["grade", "grade"], [1.0, 2.0, 3.0]),
        (True, [], [400000.0]),
        (False, [], []),
        (True, ["Grade"], [1.0, 2.0]),
        (True, [None], [1.0, 2.0]),
        (True, None, [1.0]),
        (True, ["grade"], None),
        (True, ["grade"], [1.0]),
        (False, ["grade"], [1.0, 2.0]),
        (False, ["grade"], [None]),
        (False, ["grade"], [math.inf]),
    ]
    columns = ("model_id", "include_intercept", "feature_names", "coefs")
    return [dict(zip(columns, (i, *model))) for i, model in enumerate(models)]


def _generate_temp_models():
    models = [
        ("Israel", [2.0, 0.2, -0.0005]),
        ("Israel", [1e7, 0.2, -0.0005]),
        ("", [10.0, 0.0]),
        ("Nowhere", [1.0] + [0.0] * 11 + [1e-30]),
        (None, [5.0, 0.01]),
        *(
            ("Israel", coefs)
            for coefs in (
                None,
                [],
                [1.0],
                [1.0, None],
                [1.0, math.nan],
                [math.inf, 1.0],
            )
        ),
    ]
    return [
        {"model_id": i, "country": country, "coefs": coefs}
        for i, (country, coefs) in enumerate(models)
    ]


def write_edge_case_tables(data_dir) -> str:
    rng = random.Random(7)
    tables = {
        "house_sales": _generate_sales(rng, 700),
        "house_listings": _generate_listings(rng),
        "house_csv": _generate_csv_lines(rng, _generate_sales(rng, 600)),
        "price_models": _generate_price_models(),
        "city_temps": _generate_readings(rng),
        "temp_feed": _generate_feed_messages(rng),
        "temp_csv": _generate_csv_lines(rng, _generate_readings(rng)),
        "temp_models": _generate_temp_models(),
        "fit_samples": _generate_fit_samples(rng),
        "curve_points": _generate_curve_points(rng),
    }
    for name, rows in tables.items():
        save(data_dir, name, rows)
    return str(data_dir)
