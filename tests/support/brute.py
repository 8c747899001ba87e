"""Brute-force reference implementations of the jobs, using lists of dictionaries. They share no code with the library."""

import hashlib
import math
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np

ATTRIBUTE_COLUMNS = """bedrooms bathrooms sqft_living sqft_above sqft_basement floors waterfront view_score grade yr_built
    yr_renovated lat lon sqft_lot15""".split()
NON_NEGATIVE_COLUMNS = ["bedrooms", "bathrooms", "floors", "sqft_living", "sqft_lot15"]
NEIGHBOUR_MEAN_COLUMNS = ["grade", "view_score", "waterfront"]
FEATURE_COLUMNS = [name for name in ATTRIBUTE_COLUMNS if name != "yr_renovated"] + [
    f"{name}_closest15" for name in NEIGHBOUR_MEAN_COLUMNS
]
NULL_TOKENS = {"", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"}
DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def present(value) -> bool:
    return value is not None and (not isinstance(value, float) or math.isfinite(value))


def group_rows(rows, *keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def column(rows, name) -> np.ndarray:
    return np.array([row[name] for row in rows], dtype=float)


def shuffle_rows(rows, id_col="row_id", seed="42"):
    return sorted(
        rows, key=lambda row: hashlib.md5(f"{seed}:{row[id_col]}".encode()).hexdigest()
    )


def split(rows, id_col="row_id", percent=75, seed="42"):
    shuffled = shuffle_rows(rows, id_col, seed)
    train_size = int(percent / 100 * len(rows))
    return shuffled[:train_size], shuffled[train_size:]


def build_design_matrix(rows, features) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(rows)), *(column(rows, name) for name in features)]
    )


def solve_least_squares(matrix, labels) -> np.ndarray:
    return np.linalg.pinv(matrix, rcond=1e-12) @ labels


def fit_design_matrix(matrix, prices, features=FEATURE_COLUMNS) -> np.ndarray:
    """Fit least-squares coefficients to a design matrix.

    If ``sqft_living`` equals ``sqft_above + sqft_basement`` in every row, the three collinear columns are first
    rotated into two, which ``pinv`` solves more accurately.
    """
    area_cols = ["sqft_living", "sqft_above", "sqft_basement"]
    rotation = np.eye(matrix.shape[1])
    if set(area_cols) <= set(features):
        area_indices = [features.index(name) + 1 for name in area_cols]
        if not (matrix[:, area_indices] @ [1, -1, -1]).any():
            rotation[area_indices, area_indices[0]] = np.array([2, 1, 1]) / math.sqrt(6)
            rotation[area_indices, area_indices[1]] = np.array([0, 1, -1]) / math.sqrt(
                2
            )
            rotation = np.delete(rotation, area_indices[2], axis=1)
    return rotation @ solve_least_squares(matrix @ rotation, prices)


def fit_price_model(rows, features=FEATURE_COLUMNS) -> np.ndarray:
    return fit_design_matrix(
        build_design_matrix(rows, features), column(rows, "price"), features
    )


def price_residuals(rows, coefs, features=FEATURE_COLUMNS) -> np.ndarray:
    return column(rows, "price") - build_design_matrix(rows, features) @ coefs


def _solve_linear_system(matrix, rhs):
    rows = [[*row, value] for row, value in zip(matrix, rhs)]
    for i in range(len(rows)):
        rows[i] = pivot = [value / rows[i][i] for value in rows[i]]
        rows = [
            row if row is pivot else [a - row[i] * b for a, b in zip(row, pivot)]
            for row in rows
        ]
    return np.array([row[-1] for row in rows])


class PolynomialFit:
    """Least-squares polynomial fit, solved from the normal equations with 400-digit precision."""

    def __init__(self, x, y, degree):
        with localcontext(prec=400):
            points_by_x = group_rows(
                ({"x": xi, "y": Decimal(yi)} for xi, yi in zip(x, y)), "x"
            )
            counts = np.array([Decimal(len(points)) for points in points_by_x.values()])
            y_sums = np.array(
                [sum(point["y"] for point in points) for points in points_by_x.values()]
            )
            vandermonde = np.vander(
                np.array([Decimal(xi) for xi in points_by_x]),
                degree + 1,
                increasing=True,
            ) + Decimal(0)
            if len(points_by_x) > degree:
                self.exact = _solve_linear_system(
                    (vandermonde.T * counts) @ vandermonde, vandermonde.T @ y_sums
                )
            else:
                self.exact = vandermonde.T @ _solve_linear_system(
                    vandermonde @ vandermonde.T, y_sums / counts
                )
        self.coefs = self.exact.astype(float)

    def __call__(self, x) -> np.ndarray:
        with localcontext(prec=400):
            predictions = {
                xi: float(np.polyval(self.exact[::-1], Decimal(xi)))
                for xi in set(map(float, x))
            }
        return np.array([predictions[xi] for xi in x])


def is_valid(sale) -> bool:
    return (
        all(present(value) for name, value in sale.items() if name != "house_id")
        and all(sale[name] > 0 for name in NON_NEGATIVE_COLUMNS)
        and sale["yr_renovated"] <= sale["yr_built"]
        and (sale["sqft_living"] - 5 * sale["bathrooms"] - 30) / sale["bedrooms"] >= 5
    )


def filter_geolocated_rows(rows, id_col="row_id"):
    return sorted(
        (row for row in rows if present(row["lat"]) and present(row["lon"])),
        key=lambda row: row[id_col],
    )


def find_nearest_neighbours(queries, targets, k, own_first=True):
    """Yield the indices and distances of the k nearest targets for each query. Targets must be sorted by ID."""
    lat = column(targets, "lat")
    lon = column(targets, "lon")
    for query_index, query in enumerate(queries):
        squared_distances = (lat - query["lat"]) ** 2 + (lon - query["lon"]) ** 2
        if own_first:
            squared_distances[query_index] = -1
        candidates = np.flatnonzero(
            squared_distances <= np.partition(squared_distances, k - 1)[k - 1]
        )
        neighbour_indices = candidates[
            np.argsort(squared_distances[candidates], kind="stable")[:k]
        ]
        yield neighbour_indices, np.sqrt(
            np.maximum(squared_distances[neighbour_indices], 0)
        )


def add_neighbour_means(rows, id_col="row_id", k=15):
    rows = [
        row | {f"{name}_closest15": None for name in NEIGHBOUR_MEAN_COLUMNS}
        for row in rows
    ]
    points = filter_geolocated_rows(rows, id_col)
    values = build_design_matrix(points, NEIGHBOUR_MEAN_COLUMNS)[:, 1:]
    for point, (neighbour_indices, _) in zip(
        points, find_nearest_neighbours(points, points, k) if len(points) >= k else []
    ):
        for name, mean in zip(
            NEIGHBOUR_MEAN_COLUMNS, values[neighbour_indices].mean(axis=0)
        ):
            point[f"{name}_closest15"] = None if math.isnan(mean) else mean
    return rows


def prepare_training(sales, k=15):
    sales_by_house = group_rows(
        (sale for sale in sales if is_valid(sale) and sale["house_id"] is not None),
        "house_id",
    )
    houses = [
        min(group, key=lambda sale: sale["row_id"])
        | {"price": column(group, "price").mean()}
        for group in sales_by_house.values()
    ]
    return add_neighbour_means(houses, k=k)


def prepare_scoring(rows, id_col="row_id", k=15):
    rows = [
        {name: value if present(value) else None for name, value in row.items()}
        for row in rows
    ]
    return add_neighbour_means(
        [
            row | {name: 0 for name in NON_NEGATIVE_COLUMNS if (row[name] or 0) < 0}
            for row in rows
        ],
        id_col,
        k,
    )


def filter_scorable_rows(rows):
    return [
        row for row in rows if all(row[name] is not None for name in FEATURE_COLUMNS)
    ]


def split_sales(sales):
    def is_test_eligible(sale):
        return (
            sale["house_id"] is not None
            and present(sale["price"])
            and (sale["sqft_lot15"] or 0) >= 0
        )

    train, test = split([sale for sale in sales if is_test_eligible(sale)])
    return train + [sale for sale in sales if not is_test_eligible(sale)], test


def run_trial(train_sales, test_rows, pct, repetition):
    """Fit on a sample of houses and return the house count, test MSE and residual variance."""
    sampled_house_ids = {
        sale["house_id"]
        for sale in split(train_sales, percent=pct, seed=f"42:{pct}:{repetition}")[0]
    }
    houses = prepare_training(
        [sale for sale in train_sales if sale["house_id"] in sampled_house_ids]
    )
    if len(houses) < 15 or not test_rows:
        return len(houses), None, None
    residuals = price_residuals(test_rows, fit_price_model(houses))
    return len(houses), np.mean(residuals**2), np.var(residuals)


def clean_readings(rows):
    return [
        row | {"day_of_year": row["obs_date"].timetuple().tm_yday}
        for row in rows
        if None not in row.values()
        if abs(row["temp_c"]) < 50
        and 1 <= row["obs_day"] <= 31
        and 1 <= row["obs_month"] <= 12
    ]


def fit_seasonal_curve(readings, degree=5) -> PolynomialFit:
    return PolynomialFit(
        column(readings, "day_of_year"), column(readings, "temp_c"), degree
    )


def seasonal_residuals(readings, curve) -> np.ndarray:
    return column(readings, "temp_c") - curve(column(readings, "day_of_year"))


def seasonal_mse(readings, curve) -> float:
    return np.mean(seasonal_residuals(readings, curve) ** 2)


def get_groups_with_min_coverage(readings, *keys) -> dict:
    """Return the groups with readings on at least 30 distinct days of the year."""
    return {
        key: group
        for key, group in group_rows(readings, *keys).items()
        if len(group_rows(group, "day_of_year")) >= 30
    }


def parse_csv_line(line):
    """Parse a CSV line into fields one character at a time. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state = "start"
            fields.append("")
        elif char == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + (
                char if state == "closed" else ""
            )
        elif char == '"' or state == "closed":
            return None
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return None if state == "quoted" else fields


def parse_csv_files(lines):
    """Yield the ID, header column names and non-empty data lines of each file."""
    for file_id, file_lines in group_rows(lines, "file_id").items():
        header = next(
            (line["line_text"] for line in file_lines if line["line_no"] == 1), ""
        )
        yield file_id, (header and parse_csv_line(header)) or [], [
            x for x in file_lines if x["line_no"] != 1 and x["line_text"]
        ]


def parse_csv_value(text, data_type):
    if text in NULL_TOKENS:
        return None
    if data_type == "string":
        return text
    if data_type == "date":
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
                else None
            )
        except ValueError:
            return None
    if not DECIMAL_PATTERN.fullmatch(text):
        return None
    if data_type == "double":
        return float(text) if math.isfinite(float(text)) else None
    number = Fraction(text)
    limit = 2 ** (63 if data_type == "bigint" else 31)
    return int(number) if number.denominator == 1 and -limit <= number < limit else None


def parse_csv_rows(lines, schema: str, allow_gaps=True):
    column_types = dict(declaration.split() for declaration in schema.split(", "))
    for _, header, data_lines in parse_csv_files(lines):
        for line in data_lines if set(column_types) <= set(header) else []:
            fields = parse_csv_line(line["line_text"])
            if fields is not None and len(fields) <= len(header):
                fields += [""] * (len(header) - len(fields))
                if allow_gaps or not NULL_TOKENS & set(fields):
                    values = {
                        name: parse_csv_value(fields[header.index(name)], data_type)
                        for name, data_type in column_types.items()
                    }
                    yield {"row_id": line["row_id"], **values}
