import csv
import io
import random
from collections import Counter

import pytest

from acequia.plans import staging
from acequia.plans.steps import ingest_steps
from acequia.schemas import REGISTRY_COLUMNS, SAMPLE_COLUMNS
from acequia.sources.csv_files import read_csv, read_typed_csv
from tests import brute_force
from tests.odd_rows import CSV_FILES
from tests.support import assert_rows_equal, load, settings


@pytest.fixture
def tiny_scan_blocks(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 97}):
        yield


def random_file(seed):
    """Generate synthetic CSV bytes with embedded quotes, commas and line breaks. Some records exceed a scan block."""
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(["nombre", "municipio"])
    for _ in range(40):
        lengths = rng.choices(
            [0, 1, 3, 8, 150], [3, 6, 6, 4, 1], k=rng.choice([1, 2, 2, 2, 3])
        )
        writer.writerow(
            "".join(rng.choices(['"', ",", "\n", "\r\n", "ñ", "a"], k=size))
            for size in lengths
        )
    return buffer.getvalue().encode(["utf-8", "latin-1"][seed % 2])


def test_read_csv_directory_matches_csv_module(
    spark, tmp_path, either_size, tiny_scan_blocks
):
    contents = [*CSV_FILES[1:], *map(random_file, range(4))]
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents, 1)
    ]
    for file in files:
        (tmp_path / f"entrega {file['file_id']:02}.csv").write_bytes(file["content"])
    columns = ["nombre", "municipio", "telefono", "fin", "absent"]
    assert_rows_equal(
        read_csv(spark, str(tmp_path), columns),
        brute_force.stage_file_records(files, columns),
    )


def test_malformed_quote_handling_matches_csv_module(
    spark, tmp_path, either_size, tiny_scan_blocks
):
    # Synthetic, deliberately malformed CSV. The last line closes any unterminated quote.
    rng = random.Random(9)
    bodies = [
        "".join(rng.choices(['"', ",", "\n", "\r\n", "a"], k=400)) for _ in range(5)
    ]
    files = [
        {"file_id": n, "content": f'a,b,c\n{text}a"\n'.encode()}
        for n, text in enumerate(bodies)
    ]
    for file in files:
        (tmp_path / f"{file['file_id']}.csv").write_bytes(file["content"])
    assert_rows_equal(
        read_csv(spark, str(tmp_path), "abc", r"(\d+)"),
        brute_force.stage_file_records(files, "abc"),
    )


def test_read_csv_defaults_to_union_of_all_headers(spark, tmp_path):
    (tmp_path / "m_10.csv").write_text("B,A\n1,2\n")
    (tmp_path / "m_9.csv").write_text("b,c\n3,4\n")
    df = read_csv(spark, str(tmp_path), id_pattern=r"(\d+)")
    assert df.columns == ["file_id", "record_no", "b", "a", "c"]
    assert_rows_equal(df, [(10, 1, "1", "2", None), (9, 1, "3", None, "4")])


def test_missing_file_raises_and_preserves_staging_table(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text("Municipio\nx\n")
    for _ in range(2):
        assert (
            staging.extract(
                warehouse, "stg_new", staging.CsvFiles(f"{tmp_path}/a.csv")
            ).count()
            == 1
        )
    with pytest.raises(FileNotFoundError):
        staging.extract(warehouse, "stg_new", staging.CsvFiles(f"{tmp_path}/b.csv"))
    assert warehouse.read("stg_new").count() == 1


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
@pytest.mark.parametrize(
    "job, table, columns",
    [
        (staging.extract_samples_csv, "sample_files", SAMPLE_COLUMNS),
        (staging.extract_registry_csv, "registry_files", REGISTRY_COLUMNS),
    ],
)
def test_extract_jobs_stage_source_files(spark, request, folder, job, table, columns):
    folder = request.getfixturevalue(folder)
    assert_rows_equal(
        job(spark, folder),
        brute_force.stage_file_records(load(folder, table).to_pylist(), columns),
    )


def test_file_audit_reports_every_file(spark, odd_tables, either_size):
    expected = []
    for table in ("sample_files", "registry_files"):
        files = load(odd_tables, table).to_pylist()
        for file in files:
            encoding, columns, records = brute_force.parse_csv(file["content"])
            width_diffs = [len(record) - len(columns) for record in records]
            counts = (
                sum(n <= 0 for n in width_diffs),
                sum(n > 0 for n in width_diffs),
                sum(n < 0 for n in width_diffs),
            )
            first_file_id = min(
                other["file_id"]
                for other in files
                if other["content"] == file["content"]
            )
            duplicate_of = None if first_file_id == file["file_id"] else first_file_id
            expected.append(
                (table, file["file_id"], encoding, len(columns), *counts, duplicate_of)
            )
    assert_rows_equal(staging.csv_file_audit(spark, odd_tables), expected)


def test_schema_inference_uses_all_records(spark, odd_tables, either_size):
    expected = []
    for file in load(odd_tables, "sample_files").to_pylist():
        columns, records = brute_force.kept_records(file["content"])
        for index, name in enumerate(columns):
            values = [record[index] for record in records if record[index] is not None]
            expected.append(
                (
                    file["file_id"],
                    index + 1,
                    name,
                    len(values),
                    brute_force.infer_type(values),
                )
            )
    assert_rows_equal(staging.csv_infer_schema(spark, odd_tables), expected)


def test_read_typed_csv_infers_types_across_all_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b,c\n1,2,3\n")
    (tmp_path / "2.csv").write_text("a,b,c\nNA, 2.5 ,ND\n")
    df = read_typed_csv(spark, str(tmp_path)).drop("file_id", "record_no")
    assert df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "string")]
    assert_rows_equal(df, [(1, 2.0, "3"), (None, 2.5, "ND")])


def test_ingest_keeps_columns_dropped_by_staging(spark, odd_tables):
    files = load(odd_tables, "sample_files").to_pylist()
    df = ingest_steps.csv_ingest(spark, odd_tables)
    assert set(df.columns[2:]) == {
        name for file in files for name in brute_force.parse_csv(file["content"])[1]
    }
    assert_rows_equal(df, brute_force.stage_file_records(files, df.columns[2:]))


def test_records_include_detected_encoding(spark, odd_tables):
    files = load(odd_tables, "registry_files").to_pylist()
    encodings = {
        file["file_id"]: brute_force.parse_csv(file["content"])[0] for file in files
    }
    records = brute_force.stage_file_records(
        files, ["nombre", "departamento_prestacion"]
    )
    assert_rows_equal(
        ingest_steps.csv_mixed_encoding(spark, odd_tables),
        [(*row, encodings[row[0]]) for row in records],
    )


def test_normalize_headers_lists_every_raw_header(spark, odd_tables):
    expected = Counter(
        (table, raw_header, brute_force.header(raw_header))
        for table in ("sample_files", "registry_files")
        for content in load(odd_tables, table)["content"].to_pylist()
        for raw_header in brute_force.parse_csv(content, rename=str)[1]
    )
    assert_rows_equal(
        ingest_steps.normalize_headers(spark, odd_tables),
        [(*key, count) for key, count in expected.items()],
    )
