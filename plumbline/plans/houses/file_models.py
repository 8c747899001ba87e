"""Fit one price model per raw file, using the file's numeric columns as features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import csv_fields
from plumbline.operators.least_squares import factorize, solve_factors
from plumbline.plans.houses.preparation import DROPPED_COLUMNS, LABEL
from plumbline.runtime import materialize, run_concurrently
from plumbline.sources.deliveries import infer_types, split_lines
from plumbline.sources.reports import Reports
from plumbline.sources.tables import read_table

NON_FEATURE_COLUMNS = (LABEL, "house_id", *DROPPED_COLUMNS)


def fit_models_per_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one model per file to ``file_models``, and report ``left_out_columns`` and ``unfitted_files`` with reasons.

    Returns one row per coefficient, with its feature name and column number; the intercept is column 0.
    """
    lines = read_table(spark, data_dir, "house_csv")
    reports = Reports.at(spark, out_dir, "file-models")
    exclusion_reason = F.when(
        F.col("column_name").isin(*NON_FEATURE_COLUMNS), "not_a_feature"
    ).otherwise(
        F.expr(
            "CASE WHEN inferred_type = 'string' THEN 'not_numeric' WHEN n_values = 0 THEN 'no_values' END"
        )
    )
    column_profiles = materialize(
        infer_types(lines).withColumn("reason", exclusion_reason)
    )
    file_schemas = column_profiles.groupBy("file_id").agg(
        F.expr("count(*) AS n_names"),
        F.expr(f"min(if(column_name = '{LABEL}', column_no, NULL)) AS label_no"),
        F.expr(
            "sort_array(collect_list(if(reason IS NULL, struct(column_no, column_name), NULL))) AS used"
        ),
    )
    fits = solve_factors(
        factorize(
            _parse_valid_samples(lines, file_schemas),
            F.col("features"),
            "y",
            ["file_id"],
        ),
        ["file_id"],
    )
    fits_with_names = fits.join(file_schemas, "file_id").selectExpr(
        "file_id",
        "used.column_no AS column_nos",
        "used.column_name AS feature_names",
        "coefs",
        "n",
        "mse",
    )
    models = reports.write("file_models", fits_with_names)
    excluded_columns = column_profiles.filter("reason IS NOT NULL").select(
        "file_id", "column_no", "column_name", "reason"
    )
    unfitted_files = (
        lines.select("file_id")
        .distinct()
        .join(models, "file_id", "anti")
        .join(file_schemas, "file_id", "left")
    )
    failure_reason = "CASE WHEN n_names IS NULL THEN 'no_header' WHEN label_no IS NULL THEN 'no_label' ELSE 'no_samples' END"
    run_concurrently(
        spark,
        lambda: reports.write("left_out_columns", excluded_columns),
        lambda: reports.write(
            "unfitted_files",
            unfitted_files.selectExpr("file_id", f"{failure_reason} AS reason"),
        ),
    )
    return models.selectExpr("*", "posexplode(coefs) AS (place, coef)").selectExpr(
        "file_id",
        "if(place = 0, 0, column_nos[place - 1]) AS column_no",
        "if(place = 0, 'intercept', feature_names[place - 1]) AS term",
        "coef",
        "n",
        "mse",
    )


def _parse_valid_samples(lines: DataFrame, file_schemas: DataFrame) -> DataFrame:
    """Parse well-formed lines into samples, keeping those whose label and features are all finite numbers."""
    labelled_schemas = file_schemas.filter("label_no IS NOT NULL").selectExpr(
        "file_id", "n_names", "label_no", "used.column_no"
    )
    valid_lines = split_lines(lines, labelled_schemas).filter(
        "array_size(fields) <= n_names"
    )
    label_expr, feature_expr = (
        csv_fields.as_double(f"get(fields, {position} - 1)")
        for position in ("label_no", "number")
    )
    # The inline() generator blocks pushdown of the filter below, which would otherwise cast the fields twice.
    sample_expr = f"inline(array(struct({label_expr} AS y, transform(column_no, number -> {feature_expr}) AS features)))"
    return valid_lines.selectExpr("file_id", sample_expr).filter(
        "y IS NOT NULL AND forall(features, value -> value IS NOT NULL)"
    )
