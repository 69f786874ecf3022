"""End-to-end CLI tests, from synthetic raw files to output tables."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from radiolake import cli
from radiolake.catalog import JOBS
from radiolake.plans.ingest.loose_files import import_files, import_rasters
from radiolake.sources import files
from radiolake.sources.exports import STUDY_FIELDS
from radiolake.sources.incremental import SumTable, open_table
from radiolake.sources.tables import read_results, write_results
from radiolake.streaming.jobs import STREAMS
from tests.support.archives import (
    make_arrow_table,
    timestamp_at,
    make_raster_row,
    read_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.encoders import encode_dicom, encode_png

PIXELS = np.array([[1, 2], [3, 4]], np.uint8)


@pytest.fixture
def loose(tmp_path):
    # The third and fourth data lines of full.csv, and broken.png, are intentionally malformed.
    contents = {
        "full.csv": b"\xef\xbb\xbfImage Index,and,so,on\n"
        b'a b.png,"Mass, ""left""|Pneumonia",0,7,58,F,PA,2000,2100,0.14,0.15,\n'
        b"b.png,No Finding,1,7,,F,AP,2000,2100,0.14,0.15,\n"
        b"c.png,Edema,1,7,old,F,AP,2000,2100,0.14,0.15,\n"
        b"d.png,Edema\n",
        "sample.csv": b"Image Index,\r\nb.png,Edema,1,7,058Y,F,AP,2000,2100,0.14,0.15\r\n",
        "image root/images_001/images/a b.png": encode_png(PIXELS),
        "image root/images_002/images/broken.png": encode_png(PIXELS)[:-3],
        "image root/drafts/b.png": encode_png(PIXELS),
        "dicom/ward/1.dcm": encode_dicom(PIXELS, position="AP"),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return tmp_path


def test_reads_raw_files(spark, loose):
    first_row = (
        "a b.png",
        'Mass, "left"|Pneumonia',
        0,
        7,
        58,
        "F",
        "PA",
        2000,
        2100,
        0.14,
        0.15,
    )
    assert (
        files.read_studies(spark, loose / "full.csv").select(*STUDY_FIELDS).first()
        == first_row
    )
    assert (
        files.read_sample_studies(spark, loose / "sample.csv").first().age_text
        == "058Y"
    )
    scans = [
        ("a b.png", "images_001/images/a b.png"),
        ("broken.png", "images_002/images/broken.png"),
    ]
    assert_same_rows(
        files.list_images(spark, loose / "image root").drop("length"), scans
    )
    decoded = (2, 2, 1, "uint8", PIXELS.tobytes())
    assert_same_rows(
        files.read_images(spark, loose / "image root"),
        [(*scans[0], *decoded, None), (*scans[1], *[None] * 5, "truncated")],
    )
    assert_same_rows(
        files.read_dicom(spark, loose / "dicom").drop("sent_at"),
        [("ward/1.dcm", None, "DX", "CHEST", "AP", *decoded)],
    )


def test_read_dicom_accepts_custom_reader(spark, loose):
    dicom_df = files.read_dicom(
        spark,
        loose / "dicom",
        lambda _: ("CT", None, None, np.ones((1, 1, 1), "int16")),
    )
    assert_same_rows(dicom_df.select("modality", "dtype"), [("CT", "int16")])


def test_import_then_query(spark, loose, output):
    path_args = ["--archive", str(loose / "archive"), "--output", output.path]
    inputs = {
        "studies_csv": "full.csv",
        "sample_csv": "sample.csv",
        "image_root": "image root",
        "dicom_root": "dicom",
    }
    cli.main(
        [
            "run",
            "import_files",
            *path_args,
            *(f"--set={k}={loose / v}" for k, v in inputs.items()),
        ]
    )
    row_counts = [
        ("studies", 2),
        ("sample_studies", 1),
        ("png_files", 3),
        ("dicom_files", 1),
    ]
    assert_same_rows(read_results(output / "result").drop("columns"), row_counts)
    assert_same_rows(
        read_results(output / "studies_quarantine").select("status"),
        [("bad_number",), ("field_count",)],
    )

    cli.main(["run", "reconcile_files", *path_args])
    assert_same_rows(read_results(output / "result"), [(2, 2, 2, 1, 1, 1, 1)])
    cli.main(["run", "random_study_sample", *path_args, "--set", "n=1"])
    assert read_results(output / "result").count() == 1


def test_images_are_imported_incrementally_then_decoded(spark, loose):
    root = loose / "image root"
    archive = str(loose / "archive")
    (root / "images_002" / "images" / "a b.png").write_bytes(encode_png(PIXELS + 1))
    for folder_glob, expected_count in [
        ("images_00[2-9]", 2),
        ("images*", 3),
        ("", 4),
        ("", 4),
    ]:
        summary_df = import_files(spark, archive, image_root=root, folders=folder_glob)
        assert summary_df.first().row_count == expected_count
    import_rasters(spark, archive)
    assert_same_rows(
        read_rows(archive, "rasters"), [make_raster_row("a b.png", PIXELS)]
    )


def test_import_rejects_conflicting_duplicates(spark, tmp_path):
    (tmp_path / "full.csv").write_text("a.png,Edema,,,,,,,,,,\na.png,Mass,,,,,,,,,,")
    with pytest.raises(ValueError, match="a.png is listed with different values"):
        import_files(
            spark, str(tmp_path / "archive"), studies_csv=str(tmp_path / "full.csv")
        )


def test_stream_command(spark, awkward_archive, tmp_path, output):
    (tmp_path / "inbox").mkdir()
    delivery = make_arrow_table(
        "dicom_files", [("1.dcm", timestamp_at(), encode_dicom(PIXELS))]
    )
    pq.write_table(delivery, tmp_path / "inbox" / "1.parquet")
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("inbox", "output", "restart")
    ]
    for _ in range(2):
        cli.main(
            ["stream", "screen_dicom_stream", *path_args, "--archive", awkward_archive]
        )
    verdicts = open_table(output / "verdicts")
    assert_same_rows(verdicts.read().select("path", "status"), [("1.dcm", "scored")])
    assert verdicts.last_commit == 0 and (tmp_path / "restart" / "commits").exists()


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *JOBS,
        *STREAMS,
    ]


def test_run_rejects_unknown_parameter():
    with pytest.raises(SystemExit, match="colour"):
        cli.main(["run", "image_stats", "--archive", "anywhere", "--set", "colour=red"])


@pytest.mark.parametrize(
    ("job", "parameter"),
    [
        ("early_stop", "patience=7"),
        ("fit_dense_head", "hidden_units=[1024, 512, 256]"),
        ("import_run", "run_id=(required)"),
    ],
)
def test_describe_lists_job_parameters(capsys, job, parameter):
    cli.main(["describe", job])
    assert parameter in capsys.readouterr().out


def test_show_reads_incremental_and_plain_tables(spark, output, capsys):
    df = spark.createDataFrame([("a", 21)], "key string, n bigint")
    totals = SumTable(output / "totals", ["key"])
    for _ in range(2):
        totals.commit(df)
        write_results(df, output / "plain")
    for table, n in (("totals", 42), ("plain", 21)):
        cli.main(["show", (output / table).path])
        assert capsys.readouterr().out.count(f"|  a| {n}|") == 1
