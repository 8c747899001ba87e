"""Build packed training sequences from raw documents: filter toxic text, deduplicate, redact, mix and pack.

Each stage writes Parquet that the next stage reads, so losing an executor only recomputes part of one stage.
All stages except the last preserve their input columns, regardless of name, including any nulls.
Text is never truncated, null text is treated as empty, and empty input produces empty output.
"""

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.names import unique_column_name
from plumbline.llm import jobs
from plumbline.llm.mixing import mix_documents
from plumbline.llm.packing import pack
from plumbline.llm.personal_data import fit_span_classifier
from plumbline.llm.simhash import drop_near_duplicates
from plumbline.session import build_session
from plumbline.sources.reports import Reports
from plumbline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows scored as toxic. Rows with no words are kept, and duplicate rows get the same outcome."""
    model = jobs.train_toxicity_model(spark, sf_dir)
    likelihoods_col = unique_column_name("likelihoods", docs)
    scored_df = model.with_likelihoods(docs, likelihoods_col)
    return scored_df.filter(
        model.score(scored_df[likelihoods_col]) < jobs.TOXIC_SCORE
    ).drop(likelihoods_col)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate group. Identical rows and blank texts count as duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. All rows and nulls are preserved."""
    return fit_span_classifier(docs).redact(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Drops blank texts and treats null as its own source."""
    return mix_documents(docs, jobs.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Returns each chunk's token ``ids`` and sequence position."""
    packed_df = pack(jobs.tokenize_with_checksums(docs), jobs.SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a table named after it to ``out_dir`` or the shared directory."""
    reports = Reports.at(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = reports.write(name, stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("input", help="the folder with the tables documents and labels")
    parser.add_argument("output", help="the folder for each stage's table")
    options = parser.parse_args(argv)
    if "TOKENIZER_DIR" not in os.environ:
        parser.error(
            "TOKENIZER_DIR must name the folder of the vocabulary that the last stage needs"
        )
    reports = Reports(build_session(), options.output)
    run(reports.spark, options.input, options.output)
    for name, _ in STAGES:
        print(f"{reports.path(name)}: {reports.read(name).count():,} rows")


if __name__ == "__main__":
    main()
