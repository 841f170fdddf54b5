"""CSV ingestion. All file contents, including malformed records, are synthetic test data."""

import csv
import io
import random

import pytest

from marketlake import schemas
from marketlake.operators.frames import literal_rows
from marketlake.plans.ingest.csv_loads import (
    compute_category_coverage,
    load_category_seed,
    load_review_files,
)
from marketlake.sources import Lake
from tests.support import assert_rows, stop_at_publication

BOM = "\N{BYTE ORDER MARK}"
COLUMNS = schemas.TABLES["raw_reviews"].names
HEADER = ",".join(COLUMNS)


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    return export_dir


@pytest.mark.parametrize("split_bytes", [2**27, 30_000])
def test_edge_case_text_round_trips_through_csv(spark, exports, configure, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng = random.Random(3)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "#",
        "ñ",
        "📦",
        "NULL",
        "x" * 12_000,
    ]
    fragments += ["\r", "\0", "\t"]
    expected = []
    for i in range(24):
        file_name, line_ending = f"export {i}+%41.csv", ["\n", "\r\n"][i % 2]
        records = [
            ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in COLUMNS]
            for _ in range(i)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        writer.writerows([COLUMNS, *records[:3], [], *records[3:], *records[:1]])
        body = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
        content = rng.choice(["", BOM]) + body
        (exports / file_name).write_bytes(content.encode())
        expected += [
            (file_name, *(field or None for field in row))
            for row in records + records[:1]
        ]
    assert_rows(load_review_files(spark, exports), expected)


@pytest.mark.parametrize("start", ["", "\n", "\r\n", f"{BOM}\r\n\n", f"{BOM}\n"])
def test_handles_blank_lines_and_mixed_line_endings(spark, exports, start):
    content = f'{start}{HEADER}\r\n1,,,,,x\n\r\n2,,,,,"y"\r\n3,,,,,\r\n\n\r\n'
    (exports / "a.csv").write_bytes(content.encode())
    loaded_df = load_review_files(spark, exports).select(
        "review_id", "review_creation_date"
    )
    assert_rows(loaded_df, [("1", "x"), ("2", "y"), ("3", None)])


def test_malformed_records_are_quarantined(spark, exports, lake_dir):
    (exports / "a.csv").write_text(f"{HEADER}\nshort,row\nr1,o1,5,,,\nlong,,,,,,\n")
    (exports / "b.csv").write_text(f'{HEADER}\nr2,"never closed,5,,,\n')
    (exports / "empty.csv").write_text("")
    loaded_df = load_review_files(spark, exports, lake_dir)
    assert_rows(loaded_df, [("a.csv", "r1", "o1", "5", None, None, None)])
    quarantine_df = Lake(spark, lake_dir).read("quarantine/review_exports")
    malformed_df = quarantine_df.where("file_name = 'a.csv'").select("malformed_record")
    assert_rows(malformed_df, [("short,row",), ("long,,,,,,",)])


@pytest.mark.parametrize("damage", ["noise", "cut short", "too wide", "not text"])
def test_corrupt_files_do_not_affect_valid_files(spark, exports, damage):
    rng = random.Random(5)
    bodies = {
        "noise": [bytes(rng.choices(b'"",,\r\na\\', k=size)) for size in range(60)],
        "cut short": [b"\r", b'r,"open', b'r,"open\r', b'"'],
        "too wide": [b"," * 300_000],
        "not text": [rng.randbytes(5_000)],
    }
    for i, body in enumerate(bodies[damage]):
        (exports / f"headed {i}.csv").write_bytes(f"{HEADER}\r\n".encode() + body)
        (exports / f"bare {i}.csv").write_bytes(body)
    (exports / "sound.csv").write_text(f"{HEADER}\nr1,,,,,")
    loaded_df = load_review_files(spark, exports).where("file_name = 'sound.csv'")
    assert_rows(loaded_df.select("review_id"), [("r1",)])


def test_each_file_is_loaded_exactly_once_across_crashes_and_reruns(
    spark, exports, lake_dir
):
    (exports / "a.csv").write_text(f"{HEADER}\nr1,,,,,")
    load_review_files(spark, exports, lake_dir)
    (exports / "b.csv").write_text(f"{HEADER}\nr2,,,,,\nbad")
    with stop_at_publication(2):
        load_review_files(spark, exports, lake_dir)
    for _ in range(2):
        loaded_df = load_review_files(spark, exports, lake_dir)
        assert_rows(
            loaded_df.select("file_name", "review_id"),
            [("a.csv", "r1"), ("b.csv", "r2")],
        )
    assert Lake(spark, lake_dir).read("quarantine/review_exports").count() == 1


def test_category_seed_overwrites_lookup_unless_malformed(spark, exports, lake_dir):
    seed_path = exports / "categories.csv"
    header = BOM + ",".join(schemas.TABLES["category_names"].names)
    for body in ("old,gone", "juguetes,toys\nlibros,books"):
        seed_path.write_bytes(f"{header}\n{body}".encode())
        load_category_seed(spark, seed_path, lake_dir)
    seed_path.write_bytes(f"{header}\nlonely".encode())
    with pytest.raises(ValueError, match="lonely"):
        load_category_seed(spark, seed_path, lake_dir)

    categories = ["juguetes", "juguetes", "JUGUETES", None]
    products_df = literal_rows(spark, zip(categories), "product_category_name string")
    coverage_df = compute_category_coverage(
        Lake(spark, lake_dir).table("category_names"), products_df
    )
    assert_rows(coverage_df, [("juguetes", "toys", 2), ("libros", "books", 0)])


def test_preserves_carriage_returns_and_literal_quotes_in_fields(spark, exports):
    records = ['\rr1,,,5" disk,,"x\r"', 'r2,,,,,"\r"\r']
    (exports / "a.csv").write_bytes("\n".join([HEADER, *records, ""]).encode())
    loaded_df = load_review_files(spark, exports).select(*COLUMNS[::3], COLUMNS[-1])
    assert_rows(loaded_df, [("\rr1", '5" disk', "x\r"), ("r2", None, "\r")])


def test_quarantines_very_wide_record_and_lists_hidden_files(spark, exports, lake_dir):
    (exports / "a.csv").write_text(f"{HEADER}\n{',' * 300_000}\nr1,,,,,")
    for file_name in ("_b.csv", ".c.csv"):
        (exports / file_name).write_text(f"{HEADER}\nr2,,,,,")
    (exports / "_SUCCESS").touch()
    assert_rows(
        load_review_files(spark, exports, lake_dir).select("review_id"), [("r1",)]
    )
    lake = Lake(spark, lake_dir)
    assert_rows(lake.read("quarantine/review_exports"), [("a.csv", "," * 300_000)])
    assert_rows(
        lake.read("quarantine/hidden_review_exports"), [("_b.csv",), (".c.csv",)]
    )
