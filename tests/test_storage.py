"""Tests for scratch space, lookups, the landing folder and the bronze table."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cuadre import files, schemas, scratch
from cuadre.models import silver
from cuadre.models.staging import to_bronze
from cuadre.plans import ingest, load
from cuadre.quality.reconcile import ReconciliationError
from cuadre.sources import lookups
from cuadre.sources.bronze import ensure_bronze_table, read_bronze
from cuadre.sources.catalog import (
    open_table,
    replace_folder,
    replace_table,
    create_scratch_layer,
    get_table_location,
)
from cuadre.sources.landing import read_inherited_landing, read_landing, write_landing
from tests.builders import (
    SALT,
    make_arrow_table,
    make_document,
    make_df,
    load_time,
    table,
    with_pseudonyms,
)
from tests.compare import assert_same_rows, get_physical_plan, get_file_mtimes
from tests.golden import GOLDEN_ROWS, LANDING_ROWS


@pytest.fixture
def bronze_table(spark):
    return f"{create_scratch_layer(spark, 'bronze')}.documentos"


def test_snapshot_is_written_under_checkpoint_dir_and_removed_on_exit(spark):
    with scratch.snapshot(spark.range(3), "numbers") as snapshot_df:
        path, *_ = snapshot_df.inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in path
        assert snapshot_df.count() == 3
    assert not files.exists(spark, path)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_previous_output_can_be_overwritten(spark, tmp_path):
    replace_folder(spark.range(5), str(tmp_path))
    assert replace_folder(spark.range(2), str(tmp_path)).count() == 2
    with pytest.raises(ValueError, match="saved over"):
        ingest.profile_exports(spark, str(tmp_path), f"{tmp_path}/")

    source_file = tmp_path / "export.xlsx"
    source_file.write_text("keep")
    for path in (tmp_path, source_file):
        with pytest.raises(FileExistsError):
            replace_folder(spark.range(1), str(path))
    assert source_file.read_text() == "keep"


def test_lookups_round_trip_through_csv(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " Crédito ",
        'a, "b"',
        "two\nlines",
        "back\\slash\\",
        "#1",
        "null",
        '""',
    ]
    rows = [(str(i), text, text, i or None) for i, text in enumerate(texts)]
    labels_df = table(spark, schemas.LABELS.toDDL(), rows)
    lookups.export_lookup(labels_df, str(tmp_path), lookups.LABELS)
    assert_same_rows(
        lookups.load_lookup(spark, str(tmp_path), lookups.LABELS), labels_df
    )


def test_handwritten_lookup_keeps_codes_as_strings_and_requires_matching_header(
    spark, tmp_path
):
    path = tmp_path / "forma_pago.csv"
    path.write_text("codigo,forma_pago\r\n01,Crédito\r\n", encoding="utf-8-sig")
    assert lookups.load_lookup(spark, str(tmp_path), lookups.TERMS).collect() == [
        ("01", "Crédito")
    ]
    path.write_text("forma_pago,codigo\nContado,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        lookups.load_lookup(spark, str(tmp_path), lookups.TERMS).collect()


@pytest.mark.parametrize("read", [read_landing, read_inherited_landing])
def test_reading_empty_landing_folder_raises(spark, tmp_path, read):
    (tmp_path / "anio=2026" / "mes=01").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="No landed months"):
        read(spark, str(tmp_path))


def test_inherited_landing_supports_mixed_types_and_column_orders(spark, tmp_path):
    rows = [
        make_document("A", folio="007"),
        make_document("B", total=0.5),
        make_document("C", iva=None),
    ]
    int_columns_per_month = (["total", "iva"], ["iva"], [])
    for month, (row, int_columns) in enumerate(
        zip(rows, int_columns_per_month, strict=True), 1
    ):
        arrow_table = make_arrow_table([row, row], schemas.LANDING).select(
            schemas.LANDING.names[:: (-1) ** month]
        )
        fields = [
            f.with_type(pa.int64()) if f.name in int_columns else f
            for f in arrow_table.schema
        ]
        partition_dir = tmp_path / "anio=2026" / f"mes={month:02}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            arrow_table.cast(pa.schema(fields)), partition_dir / "rows.parquet"
        )
    (tmp_path / "anio=2026" / "mes=04").mkdir()
    assert_same_rows(
        read_inherited_landing(spark, str(tmp_path)),
        make_df(spark, rows * 2, schemas.LANDING),
    )


def test_bad_date_quarantines_entire_file(spark, tmp_path):
    def make_export_rows(file_name, load_number, *rows):
        metadata = {"archivo": file_name, "cargado_en": load_time(load_number)}
        return [
            row | metadata | {"fila": row_number}
            for row_number, row in enumerate(rows, 2)
        ]

    rows = [
        *make_export_rows(
            "old", 1, make_document("A"), make_document("B", day="2026-02-01")
        ),
        *make_export_rows("new", 2, make_document("C", day="2026-02-09", total=None)),
        *make_export_rows(
            "bad", 3, make_document("D"), make_document("E", fecha_emision=None)
        ),
    ]
    landing_dir = str(tmp_path / "landing")
    quarantine_dir = str(tmp_path / "quarantine")
    for _ in range(2):
        summary_df = ingest.land_export_rows(
            make_df(spark, rows, schemas.EXPORT_ROWS), landing_dir, quarantine_dir
        )
        assert {row.archivo: tuple(row)[2:] for row in summary_df.collect()} == {
            "old": (True, 2, 0, 1, 1, 119),
            "new": (True, 1, 0, 1, 0, 0),
            "bad": (False, 2, 1, 0, 0, 0),
        }
    quarantined_df = spark.read.parquet(quarantine_dir).select("cufe_cude", "reason")
    assert dict(quarantined_df.collect()) == dict.fromkeys(
        "DE", "1 bad issue dates, the first in row 3"
    )


def test_bronze_load_is_idempotent_and_preserves_landing_files(
    spark, tmp_path, bronze_table
):
    write_landing(make_df(spark, LANDING_ROWS), str(tmp_path))
    landing_mtimes = get_file_mtimes(tmp_path)
    for _ in range(2):
        assert_same_rows(
            load.load_bronze(spark, str(tmp_path), bronze_table, SALT),
            make_df(spark, GOLDEN_ROWS),
        )
    assert get_file_mtimes(tmp_path) == landing_mtimes
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode", None) is None

    location = Path(get_table_location(spark, bronze_table).removeprefix("file:"))
    for name in get_file_mtimes(location):
        sort_keys = pq.read_table(
            location / name, columns=["grupo", "tipo_de_documento"]
        ).to_pylist()
        assert sort_keys == sorted(sort_keys, key=lambda row: tuple(row.values()))


def test_load_fails_reconciliation_when_bronze_and_landing_differ(
    spark, tmp_path, bronze_table
):
    load.write_bronze_months(
        make_df(spark, [make_document("stray", day="2020-06-01")]), bronze_table
    )
    write_landing(make_df(spark, LANDING_ROWS), str(tmp_path))
    with pytest.raises(ReconciliationError, match="2020-06: 0 rows landed, 1 stored"):
        load.load_bronze(spark, str(tmp_path), bronze_table, SALT)


def test_reload_recovers_from_partial_write_and_preserves_other_partitions(
    spark, bronze_table
):
    load.write_bronze_months(make_df(spark, GOLDEN_ROWS), bronze_table)
    january_dir = f"{get_table_location(spark, bronze_table)}/periodo=2026-01-01"
    january_mtimes = get_file_mtimes(january_dir)
    batch = [
        make_document("N1", "payslip", "2026-02-28", nit=None),
        make_document("N2", day="2026-08-01"),
    ]

    # Simulate an earlier attempt that was interrupted after writing its first month.
    load.write_bronze_months(
        to_bronze(make_df(spark, batch[:1], schemas.LANDING), SALT), bronze_table
    )
    reloaded_df = load.reload_months(
        make_df(spark, batch, schemas.LANDING), bronze_table, SALT
    )

    unchanged_rows = [row for row in GOLDEN_ROWS if row["periodo"].month != 2]
    assert_same_rows(
        reloaded_df, make_df(spark, [*unchanged_rows, *map(with_pseudonyms, batch)])
    )
    assert get_file_mtimes(january_dir) == january_mtimes


def test_read_bronze_recovers_partitions_after_table_is_dropped(spark, bronze_table):
    with pytest.raises(FileNotFoundError):
        read_bronze(spark, bronze_table)
    load.write_bronze_months(make_df(spark, GOLDEN_ROWS), bronze_table)
    spark.sql(f"DROP TABLE {bronze_table}")
    assert_same_rows(read_bronze(spark, bronze_table), make_df(spark, GOLDEN_ROWS))


def test_silver_view_over_bucketed_table_avoids_shuffle(spark, bronze_table):
    ensure_bronze_table(spark, bronze_table, buckets=3)
    load.write_bronze_months(make_df(spark, GOLDEN_ROWS[:1]), bronze_table)
    spark.sql(f"DROP TABLE {bronze_table}")
    bronze_df = load.reload_months(
        make_df(spark, LANDING_ROWS[1:], schemas.LANDING), bronze_table, SALT
    )
    assert_same_rows(bronze_df, make_df(spark, GOLDEN_ROWS))

    view_df = spark.sql(silver.documents_view_sql(bronze_table))
    assert_same_rows(
        view_df, silver.build_silver_documents(make_df(spark, GOLDEN_ROWS))
    )
    assert "Exchange" not in get_physical_plan(view_df)


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    table_name = f"{create_scratch_layer(spark, 'gold')}.numbers"
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('broken')) AS id"
    )
    for replace, target, read in (
        (replace_table, table_name, spark.table),
        (replace_folder, str(tmp_path), spark.read.parquet),
    ):
        for row_count in (1, 2, 3):
            replace(spark.range(row_count), target)
        with pytest.raises(Exception, match="broken"):
            replace(failing_df, target)
        assert read(target).count() == 3
    spark.sql(f"DROP TABLE {table_name}")
    assert (
        replace_table(
            open_table(spark, table_name).filter("id > 0"), table_name
        ).count()
        == 2
    )


def test_write_to_externally_created_table_preserves_other_partitions(
    spark, bronze_table
):
    make_df(spark, GOLDEN_ROWS).write.partitionBy("periodo").saveAsTable(bronze_table)
    new_row = make_document("N", day="2026-02-01")
    bronze_df = load.write_bronze_months(make_df(spark, [new_row]), bronze_table)
    unchanged_rows = [row for row in GOLDEN_ROWS if row["periodo"].month != 2]
    assert_same_rows(bronze_df, make_df(spark, [*unchanged_rows, new_row]))
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode", None) is None
