"""Test quarantine, null marker reporting and previews with deliberately invalid rows."""

import pytest

from cartlens.jobs.ingest import run_marker_ingest
from cartlens.jobs.quarantine import run_quarantine
from cartlens.operators.frames import literal_table
from cartlens.operators.profiling import preview_cells
from cartlens.sources.catalog import Catalog
from cartlens.sources.schemas import RAW_SCHEMAS
from cartlens.sources.storage import MissingInputError
from tests.comparison import assert_rows
from tests.shop import NAN, Shop, day
from tests.test_passes import attach_read_counter


def test_quarantine_routes_each_row_once_and_overwrites_on_rerun(
    spark, tmp_path, empty
):
    shop = Shop()
    shop.add("shop_orders", "fine", "c", None, day(1), None, None, day(1), copies=2)
    shop.add(
        "shop_orders", "early", "c", "Shipped", day(2), None, None, day(1), copies=2
    )
    shop.add("shop_orders", "undated", None, "shipped", "pending", None, None, day(1))
    shop.add("order_items", "fine", 1, price=0.0, freight_value=NAN)
    shop.add("order_items", "unpriced", 1, price=NAN, freight_value=-0.01)
    shop.add("sellers", "fine", "7", None, "QA").add("sellers", "odd", "", None, "QA\n")
    output_dir = tmp_path / "out"

    def read_output(outcome: str, table: str):
        return spark.read.parquet(str(output_dir / outcome / f"{table}.parquet"))

    report_df = run_quarantine(spark, shop.save(tmp_path / "raw"), str(output_dir))
    status_df = report_df.filter("column_name = 'order_status'")
    assert report_df.count() == 23
    assert_rows(status_df, [("shop_orders", "order_status", 5, 2, 3, 2)])
    assert_rows(read_output("passed", "sellers"), [("fine", "7", None, "QA")])
    expected_failures = {
        "shop_orders": [
            *[("early", ["order_status", "order_delivered_customer_date"])] * 2,
            ("undated", ["customer_id", "order_purchase_timestamp"]),
        ],
        "order_items": [("unpriced", ["price", "freight_value"])],
        "sellers": [("odd", ["seller_zip_code_prefix", "seller_state"])],
    }
    for table, expected in expected_failures.items():
        assert_rows(
            [(row[0], row[-1]) for row in read_output("quarantined", table).collect()],
            expected,
        )

    with pytest.raises(ValueError, match="its own input"):
        run_quarantine(spark, str(output_dir / "passed"), str(output_dir))
    assert (
        run_quarantine(spark, empty, str(output_dir)).filter("row_count > 0").isEmpty()
    )


@pytest.fixture
def exports(tmp_path):
    """Return a function that writes one CSV per raw table, with a header and any given records."""

    def write_exports(**records: str) -> str:
        for name, schema in RAW_SCHEMAS.items():
            header = ",".join(schema.names)
            (tmp_path / f"{name}.csv").write_text(f"{header}\n{records.get(name, '')}")
        return str(tmp_path)

    return write_exports


def test_null_markers_require_exact_field_match(spark, tmp_path, exports):
    source_dir = exports(
        geolocation='#N/A,NA,1.5,"NA",na\n1,-2.5,NaN, NA,\n2,4,"NA",NA today,NA\n'
    )
    catalog = Catalog(spark, source_dir, null_tokens=["NA", "#N/A"])
    report_df = run_marker_ingest(spark, catalog, str(tmp_path / "out"))
    expected = [
        ("geolocation_zip_code_prefix", 3, 1, 1, None, None),
        ("geolocation_lat", 3, 1, 1, -2.5, 4.0),
        ("geolocation_lng", 3, 1, 2, 1.5, 1.5),
        ("geolocation_city", 3, 1, 1, None, None),
        ("geolocation_state", 3, 1, 2, None, None),
    ]
    assert_rows(report_df.filter("row_count > 0").drop("table_name"), expected)


def test_ingest_counts_null_markers_and_writes_in_single_pass(spark, tmp_path, exports):
    source_dir = exports(sellers="s1,NA,x,NA\ns2,1,y,\n")
    sellers_df, read_counter = attach_read_counter(
        Catalog(spark, source_dir).csv_cells("sellers")
    )

    class InstrumentedCatalog(Catalog):
        def csv_cells(self, name: str):
            return sellers_df if name == "sellers" else super().csv_cells(name)

    catalog = InstrumentedCatalog(spark, source_dir, null_tokens=["NA"])
    report_df = run_marker_ingest(spark, catalog, str(tmp_path / "out"))
    counts_df = report_df.filter("marker_count > 0").select(
        "column_name", "marker_count", "null_count"
    )
    assert_rows(counts_df, [("seller_zip_code_prefix", 1, 1), ("seller_state", 1, 2)])
    assert read_counter.value == 2


@pytest.mark.parametrize("block", ["1k", "1m"])
def test_null_markers_are_counted_in_keys_duplicates_and_multiline_records(
    spark, settings, tmp_path, exports, block
):
    settings({"spark.sql.files.maxPartitionBytes": block})
    source_dir = exports(sellers='NA,,"NA\nNA",NULL\n,,,\n' * 100)
    (tmp_path / "products.csv").write_text("")
    catalog = Catalog(spark, source_dir, null_tokens=["NA", "NULL"])
    report_df = run_marker_ingest(spark, catalog, str(tmp_path / "out"))
    expected = [
        ("sellers", "seller_id", 200, 100, 200, None, None),
        ("sellers", "seller_zip_code_prefix", 200, 0, 200, None, None),
        ("sellers", "seller_city", 200, 0, 100, None, None),
        ("sellers", "seller_state", 200, 100, 200, None, None),
    ]
    assert_rows(report_df.filter("row_count > 0"), expected)
    empty_table_counts_df = report_df.filter("row_count = 0").select(
        "marker_count", "null_count"
    )
    assert_rows(empty_table_counts_df, [(0, 0)] * 48)


def test_ingest_preserves_text_without_null_markers_and_requires_csv(
    spark, tmp_path, exports, empty
):
    report_df = run_marker_ingest(
        spark, exports(sellers="s,1,null,NA\n"), str(tmp_path / "out")
    )
    assert_rows(
        report_df.filter("row_count > 0").select("marker_count", "null_count"),
        [(0, 0)] * 4,
    )
    with pytest.raises(MissingInputError, match="must be a CSV export"):
        run_marker_ingest(spark, empty, str(tmp_path / "out"))


def test_preview_sorts_nulls_last_and_preserves_duplicates(spark):
    rows = [("a", NAN), ("Z", 2.0), (None, 0.5), ("a", 10.0), ("Z", 2.0)]
    preview_df = preview_cells(
        {"t": literal_table(spark, rows, "name string, size double")}, count=2
    )
    rows_by_position = {
        ("head", 1): rows[1],
        ("head", 2): rows[1],
        ("tail", 1): rows[2],
    }
    expected = [
        ("t", *position, *cell)
        for position, (name, size) in (
            rows_by_position | {("tail", 2): ("a", None)}
        ).items()
        for cell in [("name", 1, name, None), ("size", 2, None, size)]
    ]
    assert_rows(preview_df, expected)
