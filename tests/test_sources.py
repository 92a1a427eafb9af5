"""Test CSV I/O, the catalog, scratch directories and incrementally written tables."""

import csv
import random
import tempfile
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.operators.frames import literal_table
from cartlens.sources import csv_files
from cartlens.sources.batched_tables import AppendTable, UpsertTable, AggregateTable
from cartlens.sources.catalog import Catalog
from cartlens.sources.csv_files import read_csv_table, write_csv
from cartlens.sources.saved_fact import read_fact_csv
from cartlens.sources.schemas import FACT_COLUMNS
from cartlens.sources.scratch import CHECKPOINT_SETTING, scratch_scope, stage
from cartlens.sources.storage import MissingInputError, read_table, write_table
from tests.comparison import assert_rows
from tests.shop import EDGE_CASE_STRINGS, Shop

NOTES_SCHEMA = "id int, before string, after string"
NOTE_ROWS = [
    (i, before, after)
    for i, (before, after) in enumerate(
        (a, b) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS
    )
]
EXPECTED_NOTE_ROWS = [
    (i, before or None, after or None) for i, before, after in NOTE_ROWS
]


@pytest.fixture(params=["one block", "many blocks"])
def read_notes(request, spark, settings):
    """Return a notes CSV reader, parametrized to use one or many input splits per file."""
    if request.param == "many blocks":
        settings({"spark.sql.files.maxPartitionBytes": 40_000})
    return lambda path: read_csv_table(spark, path, StructType.fromDDL(NOTES_SCHEMA))


def simulate_partial_write(output_dir: Path) -> None:
    """Simulate an interrupted write by creating a data file without a success marker."""
    output_dir.mkdir(parents=True)
    pd.DataFrame({"k": ["stale"], "v": [0]}).to_parquet(output_dir / "part-0.parquet")


def test_csv_round_trip_preserves_edge_case_strings(spark, read_notes, tmp_path):
    write_csv(
        literal_table(spark, NOTE_ROWS, NOTES_SCHEMA).repartition(2), tmp_path / "notes"
    )
    assert_rows(read_notes(tmp_path / "notes"), EXPECTED_NOTE_ROWS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_csv_written_by_stdlib(read_notes, tmp_path, line_end):
    with open(tmp_path / "notes.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "before", "after"), *NOTE_ROWS]
        )
    assert_rows(read_notes(tmp_path / "notes.csv"), EXPECTED_NOTE_ROWS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_only_leading_quote_starts_quoted_field(read_notes, tmp_path, line_end):
    raw_to_parsed = {
        'a 32" screen': 'a 32" screen',
        'say ""hi""': 'say ""hi""',
        '"two\nlines"': "two\nlines",
        '"windows\r\n\r\nlines"': "windows\r\n\r\nlines",
        '"looks like\n7,""a"",record,"': 'looks like\n7,"a",record,',
        '"\n"': "\n",
    }
    rng = random.Random(2)
    rows = [(i, *rng.choices(list(raw_to_parsed), k=2)) for i in range(5000)]
    text = line_end.join(["id,before,after", *(f"{i},{a},{b}" for i, a, b in rows)])
    (tmp_path / "notes.csv").write_bytes(text.encode("utf-8-sig"))
    expected = [(i, raw_to_parsed[a], raw_to_parsed[b]) for i, a, b in rows]
    assert_rows(read_notes(tmp_path / "notes.csv"), expected)


def test_unclosed_quote_fails_at_record_size_limit(read_notes, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MOST_RECORD_BYTES", 1000)
    (tmp_path / "notes.csv").write_text(
        'id,before,after\n1,a,"b\n' + "2,a,b\n" * 20_000
    )
    with pytest.raises(ValueError, match="a quoted field spans"):
        read_notes(tmp_path / "notes.csv")


def test_null_tokens_are_configurable(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("id,before,after\nNA,NULL,NAN\n2,,NA\n")
    schema = StructType.fromDDL(NOTES_SCHEMA)
    notes_df = read_csv_table(
        spark, tmp_path / "notes.csv", schema, null_tokens=["NA", "NULL"]
    )
    assert notes_df.schema == schema
    assert_rows(notes_df, [(None, None, "NAN"), (2, None, None)])


def test_csv_round_trip_preserves_random_special_characters(
    spark, read_notes, tmp_path
):
    # Fuzz the round trip with deliberately malformed text.
    rng = random.Random(1)
    alphabet = (
        '",\\\n\r\t #a' + "".join(map(chr, [0, 0x2028, 0xFEFF, 0xFFFE, 0xFFFF])) + "01"
    )
    rows = [
        (i, *("".join(rng.choices(alphabet, k=4)) for _ in range(2)))
        for i in range(3000)
    ]
    write_csv(
        literal_table(spark, rows, NOTES_SCHEMA).repartition(2), tmp_path / "notes"
    )
    assert_rows(read_notes(tmp_path / "notes"), rows)


def test_csv_output_is_readable_by_stdlib(spark, tmp_path):
    write_csv(
        literal_table(spark, NOTE_ROWS, NOTES_SCHEMA).coalesce(1), tmp_path / "notes"
    )
    (part_file,) = (tmp_path / "notes").glob("*.csv")
    with open(part_file, encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["id", "before", "after"]
    assert records == [
        [str(i), before or "", after or ""] for i, before, after in NOTE_ROWS
    ]


def test_reads_single_line_records_without_trailing_newline(read_notes, tmp_path):
    text = 'id,before,after\r\n1,01015,"a,""b"""\r\n2,32",NA'
    (tmp_path / "notes.csv").write_bytes(text.encode("utf-8-sig"))
    assert_rows(
        read_notes(tmp_path / "notes.csv"), [(1, "01015", 'a,"b"'), (2, '32"', "NA")]
    )


@pytest.mark.parametrize(
    "text",
    [
        'id,after,before\n1,"a\nb",c\n',
        'id,before,after\none,"a\nb",c\n',
        'id,before,after\n1,"a\nb",c,d\n',
        "id,after,before\n1,a,b\n",
        'id,before,after\n1,a,"never closed\n2,a,b\n',
        'id,before,after\n1,a,"closed" too early\n',
    ],
)
def test_malformed_csv_raises(read_notes, tmp_path, text):
    # Each input is deliberately malformed.
    (tmp_path / "notes.csv").write_text(text)
    with pytest.raises(Exception, match="(?i)header|malformed"):
        read_notes(tmp_path / "notes.csv").collect()


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text("n,x,word\n1,2.5,a\n")
    inferred_df = read_csv_table(spark, tmp_path / "t.csv")
    assert inferred_df.dtypes == [("n", "int"), ("x", "double"), ("word", "string")]


def test_fact_csv_rejects_invalid_purchase_timestamp(spark, tmp_path):
    def round_trip(**fields: str):
        pd.DataFrame([fields], columns=FACT_COLUMNS).to_csv(
            tmp_path / "fact.csv", index=False
        )
        return read_fact_csv(spark, tmp_path / "fact.csv")

    assert (
        round_trip(order_id="o1", order_approved_at="pending").first().order_approved_at
        is None
    )
    with pytest.raises(PySparkException, match="Unreadable time"):
        round_trip(order_id="o1", order_purchase_timestamp="pending").count()


def test_catalog_reports_all_missing_inputs(spark, tmp_path):
    override_dir = Shop().add("sellers", "s1").save(tmp_path / "elsewhere")
    catalog = Catalog(
        spark, tmp_path, paths={"sellers": f"{override_dir}/sellers.parquet"}
    )
    assert catalog["sellers"].count() == 1
    with pytest.raises(MissingInputError) as exc_info:
        catalog.require_all()
    assert f"{tmp_path}/shop_orders.csv" in str(exc_info.value)
    assert "geolocation" in str(exc_info.value) and "sellers" not in str(exc_info.value)
    with pytest.raises(ValueError, match="vendors"):
        Catalog(spark, tmp_path, paths={"vendors": "vendors.csv"})


def test_read_table_rejects_partial_write(spark, tmp_path):
    simulate_partial_write(tmp_path / "table")
    with pytest.raises(MissingInputError, match="not written to the end"):
        read_table(spark, tmp_path / "table")


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_write_only_overwrites_previous_job_output(spark, tmp_path, write):
    (tmp_path / "output" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        write(spark.range(3), tmp_path / "output")
    (tmp_path / "output" / "notes.txt").write_text("not a job's")
    for path in (tmp_path / "output", tmp_path / "output" / "notes.txt", tmp_path):
        with pytest.raises(FileExistsError):
            write(spark.range(3), path)
    assert (tmp_path / "output" / "notes.txt").exists()


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(stage(spark.range(3)))
    with scratch_scope(spark):
        inner_dir = get_table_dir(stage(spark.range(3)))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    assert outer_dir.parent == Path(
        urlparse(checkpoint_dir or tempfile.gettempdir()).path
    )
    assert checkpoint_dir or spark.sparkContext.getCheckpointDir() is None


def test_append_table_ignores_uncommitted_and_replayed_batches(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    table.write(literal_table(spark, [("a", 1)], "k string, v long"), 0)
    simulate_partial_write(tmp_path / "batch=1")
    assert_rows(table.read(), [("a", 1)])
    for value in (2, 3):
        table.write(literal_table(spark, [("b", value)], "k string, v long"), 1)
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_upsert_table_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, "k", snapshot_every=3)
    with pytest.raises(MissingInputError):
        table.read()
    latest_by_key = {}
    for batch_id, keys in enumerate([["a", None, "b"], ["a"], [], [None, "c"], ["c"]]):
        table.write(
            literal_table(spark, [(k, batch_id) for k in keys], "k string, v long"),
            batch_id,
        )
        latest_by_key |= dict.fromkeys(keys, batch_id)
        assert_rows(table.read(), latest_by_key.items())
    assert table.superseded() == [
        f"{tmp_path}/batch={batch_id}" for batch_id in range(3)
    ]


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, "id", snapshot_every=1)
    for batch_id, size in enumerate([100_000, 1, 1, 50_000]):
        table.write(spark.range(size), batch_id)
    assert sorted(path.name for path in tmp_path.glob("snapshot=*")) == [
        "snapshot=0",
        "snapshot=3",
    ]


def test_aggregate_table_applies_each_batch_once_across_snapshots(spark, tmp_path):
    table = AggregateTable(
        spark, tmp_path, "k", {"n": F.sum, "last": F.max}, snapshot_every=2
    )
    for batch_id in [0, 1, 1, 2, 0]:
        rows = [("a", 1, batch_id), (None, 10, -batch_id)]
        table.write(literal_table(spark, rows, "k string, n long, last int"), batch_id)
    assert_rows(table.read(), [("a", 3, 2), (None, 30, 0)])


def test_small_multiline_files_are_read_without_shuffle_or_staging(
    spark, tmp_path, capsys
):
    write_csv(
        literal_table(spark, NOTE_ROWS, NOTES_SCHEMA).coalesce(1),
        tmp_path,
        rows_per_file=100,
    )
    assert len(list(tmp_path.glob("*.csv"))) == 3
    notes_df = read_csv_table(spark, tmp_path, StructType.fromDDL(NOTES_SCHEMA))
    notes_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "FileScan parquet" not in plan
    assert_rows(notes_df, EXPECTED_NOTE_ROWS)


def test_small_large_and_empty_files_are_read_together(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    for name, count in {"small": 2, "large": 300}.items():
        (tmp_path / f"{name}.csv").write_text(
            "id,before,after\n" + f'1,"a\nb",{name}\n' * count
        )
    (tmp_path / "empty.csv").touch()
    notes_df = read_csv_table(spark, tmp_path, StructType.fromDDL(NOTES_SCHEMA))
    assert_rows(notes_df, [(1, "a\nb", "small")] * 2 + [(1, "a\nb", "large")] * 300)
