"""Tests for releases, delimited files, workspaces, snapshot tables and runtime helpers."""

import csv
import itertools
import json
import types
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, raise_error, when

from cohortmill.operators.quality import GrainError
from cohortmill.plans.analysis.description import table_one
from cohortmill.plans.analysis.files import analytic_set_file_roundtrip
from cohortmill.plans.analysis.imports import external_export_import
from cohortmill.plans.statements import load_statement
from cohortmill.runtime import materialize, get_shared_folder, create_isolated_session
from cohortmill.sources.current_table import SnapshotTable
from cohortmill.sources.delimited import read_delimited, write_delimited
from cohortmill.sources.release import Release, ReleaseError
from cohortmill.sources.workspace import Workspace
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    parse_date,
    read_table,
    collect_sorted_rows,
    run_sql,
    settings,
)

# Synthetic strings that exercise quoting, escaping, encoding and null handling.
EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        " ",
        " padded ",
        "\t",
        "05",
        "null",
        "\\N",
        "text",
        "#note",
        "a,b|c",
        '"',
        '""',
        '"quoted"',
        'a"b',
    ],
    *[
        "\\",
        '\\"',
        "ends in \\",
        "\n",
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\r",
        "end\r",
        '",\n"',
        "naïve 握力 🙂",
    ],
    *["\N{ZERO WIDTH NO-BREAK SPACE}mark", "nul\x00byte", "long " * 8000],
]


@pytest.mark.parametrize("separator", [",", "|"])
def test_delimited_roundtrip_is_lossless(spark, tmp_path, separator):
    numbers = [0.1 + 0.2, -0.0, 1e-300, 1.7976931348623157e308, None]
    rows = [
        (text, numbers[i % 5], parse_date("1899-12-31", i), text)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = spark.createDataFrame(
        [*rows, (None,) * 4], "text string, number double, date date, last string"
    )
    write_delimited(df, str(tmp_path / "copy"), separator)
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path / "copy"), df.schema, separator)
    ) == collect_sorted_rows(df)


def test_read_delimited_supports_crlf_and_custom_null_marker(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(
        b'"PATID","AGE","NOTE"\r\n"007",61,"a\r\nb"\r\n"008",,\r\n'
    )
    df = read_delimited(
        spark,
        str(tmp_path / "windows.csv"),
        "patid string, age int, note string",
        line_end="\r\n",
    )
    assert collect_sorted_rows(df) == [("007", 61, "a\r\nb"), ("008", None, None)]
    assert read_delimited(spark, str(tmp_path / "windows.csv"), line_end="\r\n").dtypes[
        1
    ] == ("AGE", "int")
    (tmp_path / "marked.csv").write_text("age,sex\nNA,NA\n")
    df = read_delimited(
        spark, str(tmp_path / "marked.csv"), "age int, sex string", null_marker="NA"
    )
    assert collect_sorted_rows(df) == [(None, None)]


def test_read_delimited_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="swapped.csv"):
        read_delimited(spark, str(tmp_path / "swapped.csv"), "a int, b int").collect()


def test_exports_preserve_all_columns_and_overwrite_on_rerun(
    spark, messy_release, tmp_path
):
    source_df = Release(spark, messy_release)["analytic_set"]
    for _ in range(2):
        assert (
            analytic_set_file_roundtrip(spark, messy_release, tmp_path).count()
            == 3 * source_df.count()
        )
    for name, separator in {"analytic_set_csv": ",", "analytic_set_pipe": "|"}.items():
        assert collect_sorted_rows(
            read_delimited(spark, str(tmp_path / name), source_df.schema, separator)
        ) == collect_sorted_rows(source_df)


def test_release_reads_csv_tables(spark, messy_release, tmp_path):
    write_delimited(
        Release(spark, messy_release)["analytic_set"],
        str(tmp_path / "analytic_set.csv"),
    )
    assert_tables_equal(
        table_one(spark, tmp_path), run_sql(messy_release, load_statement("table_one"))
    )


@pytest.mark.parametrize(
    "style",
    [
        {"lineterminator": "\r\n"},
        {"na_rep": "NA"},
        {"sep": "|"},
        {
            "index": True,
            "na_rep": "NA",
            "lineterminator": "\r\n",
            "quoting": csv.QUOTE_NONNUMERIC,
        },
    ],
)
def test_release_detects_csv_dialect(spark, messy_release, tmp_path, style):
    pdf = (
        read_table(messy_release, "analytic_set")
        .convert_dtypes()
        .rename(columns=str.upper)
    )
    pdf.to_csv(tmp_path / "analytic_set.csv", **{"index": False, **style})
    assert_tables_equal(
        table_one(spark, tmp_path), run_sql(messy_release, load_statement("table_one"))
    )


def test_config_overrides_detected_null_marker(spark, tmp_path):
    (tmp_path / "demographic.csv").write_text("patid,race\nNA,?\n")
    assert collect_sorted_rows(Release(spark, tmp_path)["demographic"]) == [("NA", "?")]
    session = spark.newSession()
    session.conf.set("spark.cohortmill.text.null_marker", "?")
    assert collect_sorted_rows(Release(session, tmp_path)["demographic"]) == [
        ("NA", None)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("separator", "escape", "label_header", "label"),
    [(",", '"', [""], ["1"]), ("|", "\\", [], ["1"]), ("|", "\\", [], [])],
)
def test_external_export_import_preserves_values(
    spark, tmp_path, separator, escape, label_header, label, line_end
):
    def format_field(value: object) -> str:
        if not isinstance(value, str):
            return "NA" if value is None else str(value)
        return (
            '"'
            + "".join(
                escape + char if char in (escape, '"') else char for char in value
            )
            + '"'
        )

    texts = [
        *EDGE_CASE_STRINGS[::-1],
        "NA",
        " NA",
        *map("".join, itertools.product('"\\,| \r\na', repeat=3)),
    ]
    rows = [
        (text, parse_date("2020-01-01", i) if i % 3 else None, text)
        for i, text in enumerate(texts)
    ]
    lines = [
        [*label_header, "PATID", "DEATH_DATE", "Free.Text"],
        *([*label, *row] for row in rows),
    ]
    (tmp_path / "export").write_bytes(
        "".join(
            separator.join(map(format_field, line)) + line_end for line in lines
        ).encode()
    )
    imported_df = external_export_import(
        spark, tmp_path / "export", tmp_path / "out", "death", separator, escape
    )
    assert imported_df.dtypes == [
        ("patid", "string"),
        ("death_date", "date"),
        ("Free.Text", "string"),
    ]
    assert imported_df.collect() == [
        tuple(None if value == "NA" else value for value in row) for row in rows
    ]
    assert Release(spark, tmp_path / "out")["death"].count() == len(rows)


def test_missing_columns_are_reported_instead_of_null_filled(spark, tmp_path):
    table = make_arrow_table("demographic", [{"patid": "a"}]).drop_columns(
        ["race", "sex"]
    )
    pq.write_table(table, tmp_path / "demographic.parquet")
    release = Release(spark, tmp_path)
    assert release["demographic"].columns == ["patid", "birth_date", "hispanic"]
    release.require({"demographic": ["patid"]})
    with pytest.raises(
        ReleaseError, match="lacks death, demographic.sex, demographic.race"
    ):
        release.require({"demographic": ["patid", "sex", "race"], "death": ["patid"]})


def test_release_conforms_columns_to_declared_schema(spark, tmp_path):
    raw_df = spark.sql(
        "SELECT 1 AS extra, TIMESTAMP_NTZ '2020-02-29 23:59:00' AS DEATH_DATE, 'a' AS PATID"
    )
    raw_df.write.parquet(str(tmp_path / "death"))
    deaths_df = Release(spark, tmp_path)["death"]
    assert deaths_df.columns == ["patid", "death_date"] and collect_sorted_rows(
        deaths_df
    ) == [("a", parse_date("2020-02-29"))]


def test_workspace_overwrites_tables_and_validates_unique_keys(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    workspace.save("numbers", spark.range(5))
    workspace.mark_finished("numbers", "abc")
    assert workspace.is_finished("numbers", "abc") and not workspace.is_finished(
        "numbers", "other"
    )
    with pytest.raises(GrainError):
        workspace.save("numbers", spark.range(1).union(spark.range(1)), unique=["id"])
    assert workspace.load("numbers").count() == 2 and not workspace.is_finished(
        "numbers", "abc"
    )


def test_previous_table_is_preserved_on_failure_and_archived_on_success(
    spark, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    original_df = workspace.save("numbers", spark.range(3))
    with pytest.raises(Exception, match="stop"):
        workspace.save(
            "numbers",
            spark.range(2).select(
                when(col("id") == 1, raise_error("stop")).otherwise(1)
            ),
        )
    assert collect_sorted_rows(workspace.load("numbers")) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(
        workspace.save("numbers", original_df.filter("id > 1"))
    ) == [(2,)]
    (archived_path,) = (tmp_path / "_superseded").iterdir()
    assert pq.read_table(archived_path).num_rows == 3 and workspace.names() == [
        "numbers"
    ]


def test_missing_part_file_invalidates_completion_marker(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    workspace.save("numbers", spark.range(0, 4, numPartitions=2))
    workspace.mark_finished("numbers", "abc")
    next((tmp_path / "numbers").glob("part-*")).unlink()
    assert not workspace.is_finished("numbers", "abc")


def test_workspace_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Workspace(spark, tmp_path).save("notes", spark.range(1))
    assert (tmp_path / "notes" / "keep.txt").exists()


@pytest.mark.parametrize("name", ["", "..", "../other", "/data", "a b"])
def test_workspace_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="table name"):
        Workspace(spark, tmp_path).save(name, spark.range(1))


def test_snapshot_table_loads_are_idempotent_and_atomic(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    assert table.read() is None
    for load_id in ["a", "b", "c", "d", "b", "a"]:
        table.apply(
            load_id,
            lambda current_df: (
                spark.range(1)
                if current_df is None
                else current_df.union(spark.range(1))
            ),
        )
    failing_df = spark.range(0, 8, numPartitions=8).select(
        when(col("id") == 7, raise_error("stop")).otherwise(1)
    )
    with pytest.raises(Exception, match="stop"):
        table.apply("e", lambda current_df: current_df.union(failing_df))
    assert (table.loads(), table.read().count()) == (["a", "b", "c", "d"], 4)
    table.apply("e", lambda current_df: current_df.union(current_df))
    assert table.read().count() == 8


def test_isolated_session_inherits_config_without_modifying_parent(spark):
    timezone_key = "spark.sql.session.timeZone"
    partitions_key = "spark.sql.files.minPartitionNum"
    with settings(spark, {timezone_key: "Asia/Tokyo"}):
        session = create_isolated_session(
            spark, {timezone_key: "UTC", partitions_key: "3"}
        )
    assert (session.conf.get(timezone_key), session.conf.get(partitions_key)) == (
        "Asia/Tokyo",
        "3",
    )
    assert (
        spark.conf.get(partitions_key) is None
        and SparkSession.builder.getOrCreate().conf.get(partitions_key) is None
    )


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(types.SimpleNamespace(conf={}, sparkContext=context))
