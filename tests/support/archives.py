"""Builders for small test archives. All patients, findings, files and scores are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from radiolake.sources.archive import SCHEMAS
from tests.support.encoders import (
    IMPLICIT,
    RUN_LENGTH,
    encode_dicom,
    element,
    encode_png,
    encode_dicom_sequence,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}
FINDINGS = [
    *["No Finding"] * 12,
    *["Infiltration", "Effusion|Infiltration", "Atelectasis", "Edema|Edema", "Hernia"]
    * 2,
    *[
        "Pneumonia",
        "Edema|Pneumonia",
        "Pneumonia|Edema",
        "No Finding|Pneumonia|Mass|Effusion",
    ],
    *[
        "Pneumonia_Old",
        " Pneumonia ",
        "pneumonia",
        "no finding",
        "|Mass||",
        "",
        None,
        "?",
    ],
    *["Ödem", "Ödem", "Ａ|\U0001f600", "Consolidation", 'a.b`c"\\', "all"],
]
AGES = [None, -1, 0, 17, 18, 19, 20, 26, 34, 50, 58, 77, 98, 100, 101, 119, 120, 414]
AGE_TEXTS = [
    *[
        "058Y",
        "61",
        "018Y",
        "240M",
        "216M",
        "119Y",
        "033Y",
        None,
        "",
        " 052Y",
        "047y",
        "1000Y",
    ],
    *["017Y", "215M", "011M", "000D", "999D", "120Y", "058Y\n", "０４５Y", "Y"],
]


def timestamp_at(hours: float = 0) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=float(hours))


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts, or tuples in schema order. Missing columns are null."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_archive(directory: Path, **tables: list) -> str:
    """Write an archive and return its path. Omitted tables are empty; the model defaults to the toy network."""
    directory.mkdir(parents=True, exist_ok=True)
    tables.setdefault("model_layers", toy_network())
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def read_rows(archive: str, name: str) -> list[dict]:
    return pq.read_table(f"{archive}/{name}.parquet", partitioning=None).to_pylist()


def make_raster_row(image_id: str, pixels, dtype: str = "uint8") -> tuple:
    pixels = np.atleast_3d(np.asarray(pixels, dtype))
    return image_id, *pixels.shape, dtype, pixels.tobytes()


def toy_network() -> list[tuple]:
    """Return the layer rows of a random network for 224 x 224 x 3 input, in reverse order."""
    rng = np.random.default_rng(7)
    layer_specs = [
        ("backbone", "pool", 8, 0, 0, "none"),
        ("backbone", "conv", 3, 3, 4, "relu"),
        ("backbone", "pool", 2, 0, 0, "none"),
        ("backbone", "conv", 3, 4, 3, "relu"),
        ("backbone", "pool", 3, 0, 0, "none"),
        ("head", "flatten", 0, 0, 0, "none"),
        ("head", "dropout", 0, 0, 0, "none"),
        ("head", "dense", 0, 48, 6, "relu"),
        ("head", "dense", 0, 6, 1, "sigmoid"),
    ]
    rows = []
    for i, (section, layer_type, size, n_inputs, n_outputs, activation) in enumerate(
        layer_specs
    ):
        weights = rng.normal(
            0.02, 0.25, n_inputs * n_outputs * (9 if layer_type == "conv" else 1)
        )
        metadata = (
            f"{layer_type}_{i}",
            10 * i,
            section,
            layer_type,
            size,
            n_inputs,
            n_outputs,
        )
        rows.append(
            (
                *metadata,
                activation,
                weights.tolist(),
                rng.normal(0, 0.1, n_outputs).tolist(),
            )
        )
    return rows[::-1]


def build_edge_case_tables() -> dict[str, list]:
    rng = np.random.default_rng(1)
    image_ids = [f"{i:03d}.png" for i in range(236)] + [
        "a b.png",
        "ä.png",
        "A.png",
        "a.png",
    ]
    studies = [_make_study(image_id, rng, "age", AGES) for image_id in image_ids]
    sample = [
        _make_study(image_id, rng, "age_text", AGE_TEXTS)
        for image_id in [*image_ids[100:], "stray.png"]
    ]
    return {
        "studies": studies + studies[:3] + studies[:1] * 100,
        "sample_studies": sample + sample[:5],
        "metadata_files": _make_exports(image_ids, rng),
        "png_files": _make_png_files(image_ids, rng),
        "rasters": _make_rasters(image_ids[110:], rng),
        "dicom_files": _make_dicom_files(rng),
        "image_features": _make_features(studies, rng),
        "predictions": _make_predictions(image_ids, rng),
        "epoch_logs": _make_epoch_logs(rng),
    }


def _pick(rng, values):
    return values[rng.integers(len(values))]


def _make_study(image_id, rng, age_column, ages) -> dict:
    return {
        "image_id": image_id,
        "finding_labels": _pick(rng, FINDINGS),
        "follow_up": _pick(rng, [0, 1, 414, None]),
        "patient_id": _pick(rng, [*range(40), 414, None, None, *[99] * 20]),
        age_column: _pick(rng, ages),
        "gender": _pick(rng, ["M", "F", "M", "F", "m", "", None]),
        "view_position": _pick(rng, ["PA", "AP", "PA", "ap", None]),
    }


def _random_pixels(rng, channels=1, lo=0, hi=256, size_limit=9) -> np.ndarray:
    return rng.integers(
        lo, hi, (rng.integers(1, size_limit), rng.integers(1, size_limit), channels)
    )


def _make_rasters(image_ids, rng) -> list[tuple]:
    edge_cases = [
        ([[0, 20, 21], [100, 100, 130], [130, 249, 250]], "uint8"),
        (np.zeros((3, 4)), "uint8"),
        (np.full((2, 2), 255), "uint8"),
        ([[77]], "uint8"),
        ([[0, 100, 200]], "uint8"),
        ([[-32768, 32767, 30]], "int16"),
        ([[65535, 0], [25, 40000]], "uint16"),
        (rng.integers(0, 256, (224, 224)), "uint8"),
        (rng.integers(-900, 900, (700, 5)), "int16"),
        (rng.integers(0, 256, (230, 460, 3)), "uint8"),
    ]
    pixel_specs = [(1, 0, 256, "uint8")] * 4 + [
        (3, 0, 256, "uint8"),
        (4, 0, 600, "uint16"),
        (3, -99, 300, "int16"),
    ]
    random_images = [
        (_random_pixels(rng, *spec[:3]), spec[3])
        for spec in (_pick(rng, pixel_specs) for _ in image_ids)
    ]
    rows = [
        make_raster_row(image_id, *image)
        for image_id, image in zip(image_ids[8:], edge_cases + random_images)
    ]
    invalid_rasters = [
        (2, 2, 1, "uint8", b"abc"),
        (0, 2, 1, "uint8", b""),
        (-1, -1, 1, "uint8", b"a"),
        (1, 1, 2, "uint8", b"ab"),
        (1, 1, 1, "float32", b"abcd"),
        (2**31 - 1, 2**31 - 1, 4, "int16", b"ab"),
        (None, 1, 1, "uint8", b"a"),
        (1, 1, 1, None, None),
    ]
    return rows + [
        (image_id, *row) for image_id, row in zip(image_ids, invalid_rasters)
    ]


def _make_png_files(image_ids, rng) -> list[tuple]:
    def make_png() -> bytes:
        pixels = _random_pixels(
            rng, _pick(rng, [1, 1, 1, 3, 4]), *_pick(rng, [(0, 256), (15, 40)])
        )
        return encode_png(pixels, rng.integers(0, 5, 3).tolist())

    files = {
        f"images_2/images/{image_id}": make_png()
        for image_id in [*image_ids[:90], *image_ids[95:150], *image_ids[158:]]
    }
    # Deliberately corrupt files, and duplicate image IDs whose paths sort before or after the original.
    corrupt = [
        None,
        b"",
        b"<html>",
        make_png()[:-9],
        encode_png(np.zeros((4, 4))),
        encode_png([[255]]),
    ] * 3
    files |= {
        f"images_1/rescans/{image_id}": content
        for image_id, content in zip(image_ids[5::13], corrupt)
    }
    files |= {
        f"images_{1 + 2 * (i % 2)}/again/{image_id}": make_png()
        for i, image_id in enumerate(image_ids[::7])
    }
    unmatched_paths = [
        "images_0/091.png",
        "drafts/images/092.png",
        "images_0/a/b/093.png",
        "images_0/a/094.PNG",
    ]
    files |= {
        path: make_png()
        for path in [*unmatched_paths, "Images_0/a/090.png", "images/a/orphan.png"]
    }
    return [
        (path, path.split("/")[0], timestamp_at(i), len(content or b"?"), content)
        for i, (path, content) in enumerate(files.items())
    ]


def _make_dicom_files(rng) -> list[tuple]:
    def make_image(dtype="uint8", channels=1):
        return _random_pixels(
            rng, channels, -200 if dtype == "int16" else 0, 250
        ).astype(dtype)

    nested_modality = element(0x0008, 0x0060, "CS", b"DX")
    # The last five are deliberately unreadable.
    contents = [
        encode_dicom(make_image()),
        encode_dicom(make_image("uint16"), position="AP", syntax=IMPLICIT),
        encode_dicom(
            make_image("int16"),
            extra=encode_dicom_sequence(element(0x0008, 0x0060, "CS", b"CT")),
        ),
        encode_dicom(make_image(channels=3)),
        encode_dicom(np.full((3, 3), 9, np.uint8)),
        encode_dicom(rng.integers(0, 4096, (500, 300)).astype("uint16")),
        encode_dicom(make_image(), body_part="RIBCAGE"),
        encode_dicom(make_image(), modality="CT"),
        encode_dicom(make_image(), position="XX"),
        encode_dicom(make_image(), modality="dx", body_part="", position=None),
        encode_dicom(
            make_image(),
            modality=None,
            extra=encode_dicom_sequence(nested_modality, delimited=False),
        ),
        encode_dicom(make_image(), syntax=RUN_LENGTH),
        encode_dicom(make_image())[:-1],
        b"not an image",
        b"",
        None,
    ]
    rows = [
        (f"in/{i}.dcm", timestamp_at(5 * i), content)
        for i, content in enumerate(contents)
    ]
    redelivered = [
        ("in/0.dcm", timestamp_at(90), None),
        ("in/1.dcm", timestamp_at(-3), contents[7]),
        ("in/14.dcm", timestamp_at(99), contents[0]),
    ]
    return rows + redelivered + rows[2:3] * 12


def _make_features(studies, rng) -> list[tuple]:
    def make_vector(study) -> list[float]:
        has_pneumonia = "Pneumonia" in (study["finding_labels"] or "").split("|")
        return (
            rng.normal(0.6 * has_pneumonia, 1, 32) * np.linspace(0.2, 3, 32)
        ).tolist()

    invalid_vectors = [
        None,
        [],
        [1.0] * 31,
        [1.0] * 33,
        *([0.0] * 31 + [value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [(study["image_id"], make_vector(study)) for study in studies[12:]]
    rows += [
        (study["image_id"], values)
        for study, values in zip(studies, [[0.0] * 32, *invalid_vectors])
    ]
    return rows + rows[:4] + [("orphan.png", [0.5] * 32)]


def _make_predictions(image_ids, rng) -> list[tuple]:
    def make_run(run_id, count, score_fn, labels=(0, 0, 1)):
        true_labels = (_pick(rng, labels) for _ in range(count))
        candidate_ids = [*image_ids, None, "unknown.png"]
        return [
            (
                run_id,
                _pick(rng, candidate_ids),
                y,
                score_fn(y),
                timestamp_at(rng.integers(-2, 60)),
            )
            for y in true_labels
        ]

    boundary_scores = [0.0, 0.32, 0.35, 0.5, 1.0]
    invalid_scores = [None, math.nan, -1.0, 1.5, math.inf]
    rows = [
        *make_run(1, 900, lambda y: rng.beta(2 + y, 3)),
        *make_run(2, 300, lambda y: 0.5 + 1e-6 * rng.normal(y)),
        *make_run(3, 200, lambda y: _pick(rng, boundary_scores[y:])),
        *make_run(4, 30, lambda y: 0.4),
        *make_run(5, 20, lambda y: rng.random(), labels=[0]),
        *make_run(6, 20, lambda y: rng.random(), labels=[1]),
        *make_run(7, 1, lambda y: 0.9),
        *make_run(8, 60, lambda y: 0.1 + 0.8 * y + 0.05 * rng.random()),
        *make_run(
            9,
            90,
            lambda y: _pick(rng, boundary_scores + invalid_scores),
            [0, 1, None, -1, 2],
        ),
        *make_run(10, 3, lambda y: math.nan),
        (1, None, 0, 0.999, timestamp_at()),
        *[
            (-11, "000.png", 0, 0.25, timestamp_at()),
            (-11, "000.png", 1, 0.45, timestamp_at()),
        ],
    ]
    return rows + rows[:40]


def _make_epoch_logs(rng) -> list[tuple]:
    losses = [0.5, 0.5, 0.6, 0.7, 0.0, None, math.nan, math.inf, -math.inf]
    rows = []
    for run_id in range(40):
        epochs = [
            epoch
            for epoch in range(1, 400 if run_id == 0 else 2 + run_id % 19)
            if rng.random() < 0.9
        ]
        for hour, epoch in enumerate([*epochs, *epochs[2:5]]):
            metrics = [
                _pick(rng, [*losses, *rng.uniform(0.1, 1, 9).tolist()])
                for _ in range(4)
            ]
            metrics[2] = {0: rng.random() - epoch / 50, 9: None}.get(run_id, metrics[2])
            rows.append((run_id, epoch, timestamp_at(hour), *metrics))
    return [rows[i] for i in rng.permutation(len(rows))] + rows[:20]


def _make_exports(image_ids, rng) -> list[tuple]:
    def make_csv_line(layout: str) -> str:
        age = _pick(
            rng,
            (
                ["45", "17", "120", "", "-3"]
                if layout == "full"
                else ["045Y", "011M", "n/a", ""]
            ),
        )
        labels = _pick(
            rng, ["Edema", "Edema|Mass", '"Mass, ""left"""', "", '""', "Hernia|Hernia"]
        )
        fields = [
            _pick(rng, [*image_ids[:25], "new.png", '"new 2.png"']),
            labels,
            "1",
            "7",
            age,
            "F",
            "PA",
        ]
        return ",".join(
            [*fields, "2000", "2100", "0.14", "1", *[""] * (layout == "full")]
        )

    # Deliberately malformed lines.
    malformed_lines = [
        "x.png,Edema,1",
        ",Edema,1,7,45,F,PA,2000,2100,0.14,0.14",
        'x.png,"open,1,7,45,F,PA,2000,2100,0.14,0.14',
        'x.png,a"b,1,7,45,F,PA,2000,2100,0.14,0.14',
        *(
            f"x.png,Edema,{value},7,45,F,PA,2000,2100,0.14,0.14"
            for value in ("+1", " 1", "1.0", "2147483648")
        ),
        *(
            f"x.png,Edema,1,7,45,F,PA,2000,2100,{value},0.14"
            for value in (".5", "5.", "1e3", "NaN")
        ),
        "",
        " ",
    ]
    rows = [
        ("empty.csv", "full", timestamp_at(), ""),
        ("header.csv", "sample", timestamp_at(), "﻿header\n"),
    ]
    for i in range(12):
        layout, line_ending = ("full", "sample")[i % 2], ("\n", "\r\n", "\n")[i % 3]
        lines = [make_csv_line(layout) for _ in range(9)]
        if i < 2:
            lines[4:4] = [
                line + "," * bool(line and layout == "full") for line in malformed_lines
            ]
        content = line_ending.join(["﻿header", *lines]) + line_ending * (i % 4 > 0)
        rows.append((f"{layout}/{i}.csv", layout, timestamp_at(i // 5), content))
    return rows
