"""Reports for cleaning counterparty master data: name variants, entity resolution, fuzzy matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    xxhash64,
)

from cuadre.functions.documents import in_category
from cuadre.functions.text import normalize_name
from cuadre.models.counterparties import select_canonical_names, count_name_variants
from cuadre.operators.components import connected_components
from cuadre.operators.joins import salted_join
from cuadre.operators.ordered import add_running_totals
from cuadre.operators.similarity import (
    NGRAM_SIZE,
    TILE_SIZE,
    explode_tile_ids,
    find_similar_keys,
    repartition_for_parallelism,
    tile_count,
)
from cuadre.scratch import checkpoint
from cuadre.vocabulary import TRADE

ENTITY_MAP = "map_tercero_entidad"

# Common tax id formatting: spaces, dots as thousands separators, and a hyphenated check digit.
_TAX_ID_FORMATTING_PATTERN = r"[ .]|-[0-9] *\z"


def _to_unit_document_counts(classified: DataFrame) -> DataFrame:
    """Add a document count of 1 to each row, so single-pass reports can skip pre-aggregation."""
    return classified.withColumn("documents", lit(1))


def counterparty_name_variants(classified: DataFrame) -> DataFrame:
    """Rank the name variants of each tax id that has more than one.

    The variant with ``place`` 1 is the canonical name used in the dimension.
    """
    variants = count_name_variants(
        _to_unit_document_counts(classified),
        F.min("fecha_emision").alias("first_date"),
        F.max("fecha_emision").alias("last_date"),
    )
    ranked = add_running_totals(
        variants,
        ["nit"],
        [desc("documents"), "nombre"],
        running={"place": lit(1)},
        overall={"all_documents": col("documents")},
    )
    return ranked.filter("documents < all_documents").selectExpr(
        "nit",
        "int(place) AS place",
        "nombre",
        "documents",
        "documents / all_documents AS share",
        "first_date",
        "last_date",
    )


def mistyped_tax_ids(classified: DataFrame) -> DataFrame:
    """List customer and supplier ids with padding, dots or a check digit, and their normalized form.

    The models treat each variant as a separate counterparty. ``plain_documents`` counts the
    documents under the normalized id, so a value above 0 means the history is split across ids.
    """
    stripped_id = regexp_replace("nit", _TAX_ID_FORMATTING_PATTERN, "")
    normalized_id = regexp_extract(stripped_id, r"\A0*([1-9][0-9]*)\z", 1)
    tax_ids = (
        classified.filter(in_category(*TRADE))
        .groupBy(col("nit_tercero").alias("nit"))
        .agg(count("*").alias("documents"), F.max("fecha_emision").alias("last_date"))
        .withColumn("plain_nit", normalized_id)
        .filter("plain_nit <> ''")
    )
    normalized_doc_count = expr(
        "sum(if(nit = plain_nit, documents, 0)) OVER (PARTITION BY plain_nit)"
    )
    return tax_ids.select(
        "nit",
        "plain_nit",
        "documents",
        "last_date",
        normalized_doc_count.alias("plain_documents"),
    ).filter("nit <> plain_nit")


def resolve_counterparty_identities(classified: DataFrame) -> DataFrame:
    """Map each tax id to its entity, the connected component of ids linked by shared names.

    The entity id is the component's smallest tax id. Ids that share a name are linked to the
    smallest of them rather than pairwise, so a common name adds only one edge per id.
    """
    variants = checkpoint(
        count_name_variants(_to_unit_document_counts(classified)).select(
            "nit", "documents", normalize_name("nombre").alias("key")
        )
    )
    non_empty_variants = variants.filter("key <> ''")
    shared_names = (
        non_empty_variants.groupBy("key")
        .agg(F.min("nit").alias("anchor"), F.max("nit").alias("last"))
        .filter("anchor < last")
    )
    edges = salted_join(
        non_empty_variants, shared_names, ["key"], spread_by="nit", how="inner"
    )
    components = connected_components(edges.select("nit", "anchor")).toDF("nit", "root")

    entity_map = checkpoint(
        variants.unionByName(components, allowMissingColumns=True)
        .groupBy("nit")
        .agg(
            expr("coalesce(max(root), nit) AS entity_id"),
            F.sum("documents").alias("documents"),
        )
    )
    entity_totals = entity_map.groupBy("entity_id").agg(
        count("*").alias("entity_ids"), F.sum("documents").alias("entity_documents")
    )
    with_totals = salted_join(entity_map, entity_totals, ["entity_id"], spread_by="nit")
    return with_totals.select("nit", *entity_totals.columns)


def similar_counterparty_names(
    classified: DataFrame, threshold: float = 0.8, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find pairs of tax ids with similar canonical names, as candidates for merging.

    The similarity search runs once per distinct name. Matches are then expanded to id pairs by
    tile, so a name shared by many ids is distributed across tasks. Exact matches are always found.
    """
    canonical_names = select_canonical_names(_to_unit_document_counts(classified))
    tax_ids = checkpoint(
        canonical_names.select("nit", "nombre", normalize_name("nombre").alias("key"))
    )
    tax_ids = tax_ids.filter(length("key") >= NGRAM_SIZE)
    key_counts = checkpoint(tax_ids.groupBy("key").count())

    exact_matches = key_counts.filter("count > 1").selectExpr(
        "key AS key_a", "key AS key_b", "1D AS similarity"
    )
    pairs = exact_matches.unionByName(
        find_similar_keys(key_counts, threshold, tile_size)
    )

    tiles_per_key = key_counts.select(
        "key", tile_count("count", tile_size).alias("tiles")
    )
    tiled_ids = salted_join(
        tax_ids, tiles_per_key, ["key"], spread_by="nit", how="inner"
    ).select("key", pmod(xxhash64("nit"), "tiles").alias("tile"), "nit", "nombre")

    def suffix_columns(df: DataFrame, side: str) -> DataFrame:
        return df.toDF(*(f"{name}_{side}" for name in df.columns))

    for side in "ab":
        pairs = pairs.join(suffix_columns(tiles_per_key, side), f"key_{side}")
        pairs = pairs.withColumn(f"tile_{side}", explode_tile_ids(f"tiles_{side}"))
    for side in "ab":
        join_keys = [f"key_{side}", f"tile_{side}"]
        pairs = repartition_for_parallelism(pairs, *join_keys).join(
            repartition_for_parallelism(suffix_columns(tiled_ids, side), *join_keys),
            join_keys,
        )

    return pairs.filter("key_a <> key_b OR nit_a < nit_b").selectExpr(
        "least(nit_a, nit_b) AS nit_a",
        "greatest(nit_a, nit_b) AS nit_b",
        "if(nit_a < nit_b, nombre_a, nombre_b) AS nombre_a",
        "if(nit_a < nit_b, nombre_b, nombre_a) AS nombre_b",
        "similarity",
    )
