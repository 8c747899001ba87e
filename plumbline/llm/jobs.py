"""Jobs that run the corpus operators with production settings on a directory of tables.

``documents`` has ``doc_id``, ``text`` and ``source``. ``labels`` has 0/1 ``quality`` and ``toxic`` labels for a subset
of the documents. ``embeddings`` has ``vec_id`` and ``embedding``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.licenses import scan_licenses
from plumbline.llm.mixing import MixConfig, plan_mix
from plumbline.llm.packing import pack
from plumbline.llm.personal_data import fit_span_classifier
from plumbline.llm.personal_data_rules import BASE_KINDS
from plumbline.llm.quality_classifier import fit_quality
from plumbline.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    QUALITY_METRICS,
    ablate,
    apply_policy,
    compute_quality_metrics,
)
from plumbline.llm.simhash import cluster_near_duplicates
from plumbline.llm.tokenizing import Vocabulary, tokenize_documents
from plumbline.llm.toxicity import ToxicityModel, fit_toxicity
from plumbline.llm.vector_search import build_index
from plumbline.llm.words import limit_arrow_batch_size
from plumbline.runtime import ensure_min_partitions
from plumbline.sources.reports import Reports
from plumbline.sources.tables import read_table

# Hold out 20% of the documents from training to evaluate classifier accuracy.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
TOXIC_SCORE, QUALITY_SCORE = 0.5, 0.3
SEQUENCE_TOKENS = 4096
NEIGHBOURS, QUERY_STEP = 5, 50
MIX_CONFIG = MixConfig(weights=(5, 2, 1), max_repeats=3)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity language models on the labelled documents, excluding the holdout set."""
    return fit_toxicity(
        _read_repartitioned_documents(spark, data_dir),
        load_training_labels(spark, data_dir),
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with a CRC-32 of their token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.

    Tokenization uses the most non-JVM memory, so this calls `limit_arrow_batch_size`, which persists for the session.
    """
    limit_arrow_batch_size(docs.sparkSession)
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces = tokenize_documents(
        docs, Vocabulary(path, end_id=1, drops_white_space=True), SEQUENCE_TOKENS
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match, with coverage and offsets. Documents with no match get a row of nulls."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.inline_outer("licenses")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the two per-word log-likelihoods it is derived from."""
    scored = train_toxicity_model(spark, data_dir).transform(
        _read_repartitioned_documents(spark, data_dir)
    )
    return _select_predictions(
        scored, TOXIC_SCORE, "toxic_log_likelihood", "ordinary_log_likelihood"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality."""
    docs = _read_repartitioned_documents(spark, data_dir)
    return _select_predictions(
        fit_quality(docs, load_training_labels(spark, data_dir)).transform(docs),
        QUALITY_SCORE,
    )


def judge_by_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``rule_ledger`` and ``rule_ablation``, and return the metrics with the base and current policy results."""
    evaluated = apply_policy(
        _write_quality_reports(spark, data_dir, out_dir)[0], CURRENT_POLICY
    )
    base_metrics = list(QUALITY_METRICS)[:5]
    extra_metrics = list(QUALITY_METRICS)[5:]
    result_cols = [
        (~BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "policy_version",
        "failed_rules",
    ]
    return evaluated.select("doc_id", *base_metrics, *result_cols, *extra_metrics)


def ablate_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report what each rule of each policy filters out of the corpus, both in total and exclusively."""
    return _write_quality_reports(spark, data_dir, out_dir)[1]


def plan_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a training sequence and offset, with a checksum instead of its token ids."""
    return pack(
        tokenize_with_checksums(
            _read_repartitioned_documents(spark, data_dir), tokenizer_dir
        ).drop("ids"),
        SEQUENCE_TOKENS,
    )


def find_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: base span counts by kind, the base spans' SHA-256, all spans as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents")
    with_spans = (
        fit_span_classifier(docs)
        .transform(docs)
        .withColumn("base", F.expr("filter(spans, span -> span.base)"))
    )

    def format_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = (
        f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in BASE_KINDS
    )
    digest = f"sha2({format_spans('base')}, 256) AS base_sha256"
    return with_spans.selectExpr(
        "doc_id", *counts, digest, f"{format_spans('spans')} AS spans"
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for the data mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(_read_repartitioned_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"), "doc_id")


def _write_quality_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    reports = Reports.at(spark, out_dir, "quality-rules")
    metrics = reports.write(
        "rule_ledger",
        compute_quality_metrics(_read_repartitioned_documents(spark, data_dir)),
    )
    return metrics, reports.write(
        "rule_ablation", ablate(metrics, [BASE_POLICY, CURRENT_POLICY])
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        F.expr(HOLDOUT_CONDITION).alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )
