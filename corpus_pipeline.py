"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Empty input produces empty output in every stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32

from cuadre import files, scratch
from cuadre.llm.mixing import mix_documents
from cuadre.llm.near_duplicates import drop_near_duplicates
from cuadre.llm.packing import default_tokenizer_path, tokenize_into_pieces, pack_pieces
from cuadre.llm.quality_rules import filter_quality
from cuadre.llm.queries import MIX_CONFIG, read_table
from cuadre.llm.secret_scan import redact_secrets
from cuadre.session import session_settings

# Keep Arrow batches small: each is held off-heap twice, by the JVM and by Python.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty or fail the quality rules for their language and source."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id.

    Duplicate rows are kept once. Texts without words and rows without an id are never treated
    as duplicates.
    """
    with session_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. No rows are dropped, and null texts stay null."""
    return _refresh_char_counts(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its word budget.

    Upsampled copies keep the original id. Texts without words are dropped.
    """
    with session_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return _refresh_char_counts(mix_documents(docs, MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    Each copy of a document is packed independently. A null or empty text yields one end token.
    """
    chunks = tokenize_into_pieces(docs, default_tokenizer_path())
    with session_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on a dataset's ``documents``, keeping only the result in scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    with files.own_folder(
        spark, scratch.get_shared_folder(spark), "corpus_stages"
    ) as temp_dir:
        docs = _through(STAGES[:-1], docs, sf_dir, temp_dir)
        return _through(STAGES[-1:], docs, sf_dir, scratch.new_folder(spark, "corpus"))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work_folder: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output under ``work_folder``.

    Rerunning with the same folder resumes after the last completed stage.
    """
    return _through(STAGES, read_table(spark, sf_dir, "documents"), sf_dir, work_folder)


def _through(
    stages: Sequence[tuple], docs: DataFrame, sf_dir: str, work_folder: str
) -> DataFrame:
    """Run the stages in order, checkpointing each to Parquet and reusing completed checkpoints."""
    spark = docs.sparkSession
    for name, stage in stages:
        success_markers = files.glob_paths(spark, f"{work_folder}/{name}/*/_SUCCESS")
        if success_markers:
            stage_dir = success_markers[0].removesuffix("/_SUCCESS")
        else:
            stage_dir = f"{work_folder}/{name}/{files.unique_name('attempt')}"
            stage(spark, docs, sf_dir).write.parquet(stage_dir, compression="zstd")
        docs = spark.read.parquet(stage_dir)
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
