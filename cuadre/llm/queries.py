"""Queries that run each corpus operator with production settings on a dataset folder's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from cuadre.llm.minhash import SimilarityConfig
from cuadre.llm.mixing import MixConfig, build_mix_plan
from cuadre.llm.near_duplicates import near_duplicate_groups
from cuadre.llm.packing import default_tokenizer_path, tokenize_into_pieces, pack_pieces
from cuadre.llm.quality_classifier import score_quality, train_quality_model
from cuadre.llm.quality_rules import SIGNALS, evaluate_quality
from cuadre.llm.secret_scan import BASE_RULES, find_secrets
from cuadre.llm.sharding import shard_manifest
from cuadre.llm.substrings import remove_repeated_passages
from cuadre.llm.top_k import top_k_search
from cuadre.llm.words import WHITE_SPACE

NUM_SHARDS = 16
MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and rule results for its language and source."""
    evaluated_df = evaluate_quality(read_table(spark, folder, "documents"))
    return evaluated_df.select(
        "doc_id", *SIGNALS[:5], "base_failed", "kept", "failed_rules"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to near-duplicate groups at 85% similarity over three-word shingles."""
    config = SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicate_groups(read_table(spark, folder, "documents"), config)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shuffled shards, balanced by row count."""
    return shard_manifest(
        read_table(spark, folder, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    plan = build_mix_plan(read_table(spark, folder, "documents"), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours by inner product of every 100th embedding, excluding itself."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10, scale=1024)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word passages and return word counts and a hash of the remaining text."""
    cleaned_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), window_words=35
    )
    normalized_text = regexp_replace(
        "text", f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE}&&[^ ]]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier and score all documents, holding out a third for evaluation."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each piece's position in 2,048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, folder, "documents"), default_tokenizer_path()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return find_secrets(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
