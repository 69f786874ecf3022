"""Naive reference implementations that share no code with the library under test."""

import csv
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import numpy as np

from tests.support.archives import read_rows
from tests.support.encoders import (
    EXPLICIT,
    IMPLICIT,
    UNDEFINED_LENGTH,
    png_filter_predictor,
)

INPUT_SIZE = 224
CONTRAST_LABELS = {"Atelectasis", "Consolidation", "Edema", "Effusion", "Infiltration"}
AFFINE_PARAM_NAMES = ("rotation", "shear", "shift_y", "shift_x", "zoom_y", "zoom_x")


def labels(text: str | None) -> set[str]:
    return set((text or "").split("|")) - {""}


def years(text: str | None) -> int | None:
    match = re.fullmatch("([0-9]{1,3})([YMD]?)", text or "")
    return int(match[1]) // {"M": 12, "D": 365}.get(match[2], 1) if match else None


def is_adult(age: int | None) -> bool:
    return age is None or 18 <= age <= 119


def studies(archive: str) -> dict[str, dict]:
    """Return study rows by image ID, with a binary pneumonia ``label`` added."""
    rows = read_rows(archive, "studies")
    return {
        r["image_id"]: r | {"label": int("Pneumonia" in labels(r["finding_labels"]))}
        for r in rows
    }


def cohort_members(archive: str) -> set[tuple[str, str]]:
    members = set()
    for row in read_rows(archive, "sample_studies"):
        findings = labels(row["finding_labels"])
        if is_adult(years(row["age_text"])):
            cohorts = (
                {"Pneumonia"} if "Pneumonia" in findings else findings & CONTRAST_LABELS
            )
            members |= {(cohort, row["image_id"]) for cohort in cohorts}
    return members


def vectors(archive: str) -> dict[str, np.ndarray]:
    features = {
        r["image_id"]: np.array(r["features"] or [], float)
        for r in read_rows(archive, "image_features")
    }
    return {
        image_id: x
        for image_id, x in features.items()
        if len(x) == 32 and np.isfinite(x).all()
    }


def load_scores_by_run(archive: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the labels and scores of valid predictions, grouped by run ID."""
    runs = defaultdict(list)
    for row in read_rows(archive, "predictions"):
        if (
            row["label"] in (0, 1)
            and row["score"] is not None
            and 0 <= row["score"] <= 1
        ):
            runs[row["run_id"]].append((row["label"], row["score"]))
    return {run_id: tuple(map(np.array, zip(*rows))) for run_id, rows in runs.items()}


def pairwise_auc(y_true, scores) -> float | None:
    y_true = np.asarray(y_true)
    scores = np.asarray(scores)
    diffs = scores[y_true == 1][:, None] - scores[y_true == 0]
    return float((np.sign(diffs).mean() + 1) / 2) if diffs.size else None


def log_loss(y_true, scores) -> float:
    scores = np.clip(scores, 1e-7, 1 - 1e-7)
    return float(
        -np.mean(
            y_true * np.log(scores) + (1 - np.asarray(y_true)) * np.log(1 - scores)
        )
    )


def fit_ridge_logistic(
    features: np.ndarray, y_true: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the weights and intercept using gradient descent with momentum."""
    design = np.column_stack([features, np.ones(len(y_true))])
    learning_rate = 1 / (np.linalg.norm(design, 2) ** 2 / (4 * len(y_true)) + penalty)
    params = velocity = np.zeros(design.shape[1])
    for _ in range(5_000):
        gradient = (
            design.T @ (1 / (1 + np.exp(-design @ params)) - y_true) / len(y_true)
        )
        velocity = 0.98 * velocity - learning_rate * (
            gradient + penalty * np.append(params[:-1], 0)
        )
        params = params + velocity
    return params


def parse_export_lines(archive: str) -> list[dict]:
    """Return each data line with its file's columns, ``status`` and eleven typed ``values``."""
    lines = []
    for file in read_rows(archive, "metadata_files"):
        for line_no, text in enumerate(
            file["content"].replace("\r\n", "\n").split("\n"), start=1
        ):
            if line_no > 1 and text:
                status, values = _parse_line(text, file["layout"])
                lines.append(
                    file | {"line_no": line_no, "status": status, "values": values}
                )
    return lines


def deduplicate_export_lines(archive: str) -> dict[str, dict]:
    valid_lines = [
        line for line in parse_export_lines(archive) if line["status"] == "ok"
    ]
    valid_lines.sort(
        key=lambda line: (line["exported_at"], line["path"], line["line_no"])
    )
    return {line["values"][0]: line for line in valid_lines}


def _parse_line(text: str, layout: str) -> tuple[str, list]:
    field_pattern = '("([^"]|"")*"|[^",]*)'
    field_count = 12 if layout == "full" else 11
    if not re.fullmatch(",".join([field_pattern] * field_count), text):
        return "field_count", [None] * 11
    values = [value or None for value in next(csv.reader([text]))][:11]
    if values[0] is None:
        return "no_image", [None] * 11
    limits = {
        2: 2**31,
        3: 2**63,
        4: 2**31,
        7: 2**31,
        8: 2**31,
        9: math.inf,
        10: math.inf,
    }
    for i, limit in limits.items():
        if i == 4 and layout == "sample":
            values[i] = years(values[i])
        elif values[i] is not None:
            pattern, cast = (
                (r"-?[0-9]+(\.[0-9]+)?", float) if i > 8 else ("-?[0-9]+", int)
            )
            if (
                not re.fullmatch(pattern, values[i])
                or not -limit <= cast(values[i]) < limit
            ):
                return "bad_number", [None] * 11
            values[i] = cast(values[i])
    return "ok", values


def rasters(archive: str) -> dict[str, np.ndarray]:
    images = {}
    for row in read_rows(archive, "rasters"):
        shape = row["height"] or 0, row["width"] or 0, row["channels"]
        has_valid_shape = min(shape[:2]) > 0 and shape[2] in (1, 3, 4)
        if has_valid_shape and row["dtype"] in ("uint8", "uint16", "int16"):
            if (
                len(row["data"] or b"")
                == math.prod(shape) * np.dtype(row["dtype"]).itemsize
            ):
                images[row["image_id"]] = np.frombuffer(
                    row["data"], row["dtype"]
                ).reshape(shape)
    return images


def decode_png(content: bytes | None) -> np.ndarray | None:
    if not content or content[1:4] != b"PNG" or content[-8:-4] != b"IEND":
        return None
    width, height, _, colour = struct.unpack(">IIBB", content[16:26])
    channels = {0: 1, 2: 3, 6: 4}[colour]
    offset = 8
    compressed = b""
    while offset < len(content):
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        compressed += content[offset + 8 : offset + 8 + size] * (chunk_type == b"IDAT")
        offset += size + 12
    stream = iter(zlib.decompress(compressed))
    rows = [[0] * (width + 1) * channels]
    for _ in range(height):
        filter_type, row = next(stream), [0] * channels
        for i in range(width * channels):
            predicted = (
                png_filter_predictor(
                    filter_type, row[i], rows[-1][i + channels], rows[-1][i]
                )
                if filter_type
                else 0
            )
            row.append((next(stream) + predicted) % 256)
        rows.append(row)
    return np.array(rows, np.uint8)[1:, channels:].reshape(height, width, channels)


@cache
def scans(archive: str) -> dict[str, np.ndarray | None]:
    """Return each scan's decoded pixels by path, with None for unreadable files."""
    files = read_rows(archive, "png_files")
    path_pattern = re.compile(r"images[^/]*/[^/]*/[^/]*\.png")
    return {
        f["path"]: decode_png(f["content"])
        for f in files
        if path_pattern.fullmatch(f["path"])
    }


def load_grey_images(archive: str) -> dict[str, np.ndarray]:
    """Return greyscale pixels by image ID, skipping images whose file is unreadable."""
    decoded = scans(archive)
    images = {
        path.split("/")[2]: decoded[path] for path in sorted(decoded, reverse=True)
    }
    return {
        image_id: pixels[:, :, 0]
        for image_id, pixels in images.items()
        if pixels is not None
    }


def parse_dicom_record(content: bytes | None) -> tuple | None:
    """Return (modality, body part, patient position, pixels), or None for an unreadable file."""
    syntax = re.search(rb"\x02\x00\x10\x00UI..([0-9.]+)", content or b"", re.DOTALL)
    if (
        not syntax
        or content[128:132] != b"DICM"
        or syntax[1].decode() not in (EXPLICIT, IMPLICIT)
    ):
        return None
    try:
        tags, _ = _parse_dicom_dataset(content, 132, syntax[1].decode() == EXPLICIT)
        channels, height, width, bits, signed = (
            struct.unpack("<H", tags[0x28, tag])[0]
            for tag in (0x2, 0x10, 0x11, 0x100, 0x103)
        )
        data = tags[0x7FE0, 0x10]
        size = height * width * channels * bits // 8
    except (struct.error, KeyError):
        return None
    if not size or len(data) != size + size % 2:
        return None
    pixels = np.frombuffer(data[:size], f"<{'ui'[signed]}{bits // 8}").reshape(
        height, width, channels
    )
    tag_values = (
        tags.get(tag, b"") for tag in ((0x8, 0x60), (0x18, 0x15), (0x18, 0x5100))
    )
    return *(value.decode().rstrip(" ") or None for value in tag_values), pixels


def _parse_dicom_dataset(content: bytes, at: int, explicit: bool) -> tuple[dict, int]:
    tags = {}
    while at < len(content):
        tag = struct.unpack_from("<HH", content, at)
        header_fmt = "<4xI"
        if tag[0] != 0xFFFE and (explicit or tag[0] == 2):
            header_fmt = (
                "<8xI"
                if content[at + 4 : at + 6] in b"OB OW SQ UN UT".split()
                else "<6xH"
            )
        (size,) = struct.unpack_from(header_fmt, content, at)
        at += struct.calcsize(header_fmt)
        if tag in ((0xFFFE, 0xE00D), (0xFFFE, 0xE0DD)):
            break
        if size == UNDEFINED_LENGTH:
            _, at = _parse_dicom_dataset(content, at, explicit)
        else:
            (tags[tag],), at = struct.unpack_from(f"{size}s", content, at), at + size
    return tags, at


def reject_reasons(record: tuple | None) -> list[str]:
    if record is None:
        return ["unreadable"]
    passed = record[0] == "DX", record[1] == "CHEST", record[2] in ("PA", "AP")
    return [
        rule
        for rule, ok in zip(["modality", "body_part", "patient_position"], passed)
        if not ok
    ]


def get_latest_deliveries(archive: str) -> dict[str, dict]:
    deliveries = sorted(
        read_rows(archive, "dicom_files"), key=lambda row: row["sent_at"]
    )
    return {
        row["path"]: row | {"record": parse_dicom_record(row["content"])}
        for row in deliveries
    }


def screen_record(archive: str, record: tuple | None) -> tuple:
    """Return the screening status, score and verdict for a parsed DICOM record."""
    if reject_reasons(record):
        return "unreadable" if record is None else "rejected", None, None
    score = predict_probability(archive, resize_bilinear(z_scores(record[3][:, :, 0])))
    return "scored", score, "positive" if score > 0.32 else "negative"


def tissue_histogram(image: np.ndarray) -> Counter:
    return Counter(level for level in image.ravel().tolist() if 20 < level < 250)


def mode(counts: Counter) -> int | None:
    return min(counts, key=lambda level: (-counts[level], level), default=None)


def cohort_tissue_histograms(archive: str) -> dict[str, list[Counter]]:
    """Return the tissue intensity histograms of readable PNG files, grouped by cohort."""
    images = load_grey_images(archive)
    histograms = defaultdict(list)
    for cohort, image_id in cohort_members(archive):
        if image_id in images:
            histograms[cohort].append(tissue_histogram(images[image_id]))
    return histograms


def otsu(image: np.ndarray) -> tuple:
    values = image.astype(np.int64).ravel()

    def between_class_variance(level: int) -> Fraction:
        dark = values[values <= level]
        light = values[values > level]
        mean_diff = Fraction(int(dark.sum()), len(dark)) - Fraction(
            int(light.sum()), len(light)
        )
        return len(dark) * len(light) * mean_diff**2

    threshold = max(
        np.unique(values)[:-1].tolist(), key=between_class_variance, default=None
    )
    return threshold, None if threshold is None else float(np.mean(values > threshold))


def z_scores(image: np.ndarray) -> np.ndarray:
    return (image - image.mean()) / (image.std() or 1)


def resize_nearest(pixels: np.ndarray) -> np.ndarray:
    rows, columns = (
        [(2 * i + 1) * n // (2 * INPUT_SIZE) for i in range(INPUT_SIZE)]
        for n in pixels.shape[:2]
    )
    return pixels[np.ix_(rows, columns)]


def sample(image: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Sample an image by bilinear interpolation, as the weighted sum of four neighbours."""
    rows = rows.clip(0, len(image) - 1)
    columns = columns.clip(0, image.shape[1] - 1)
    padded = np.pad(image.astype(float), (0, 1))
    result = 0
    for row in (np.floor(rows), np.floor(rows) + 1):
        for column in (np.floor(columns), np.floor(columns) + 1):
            weight = (1 - abs(rows - row)) * (1 - abs(columns - column))
            result = result + weight * padded[row.astype(int), column.astype(int)]
    return result


def resize_bilinear(image: np.ndarray) -> np.ndarray:
    for axis, length in enumerate(image.shape):
        if length > INPUT_SIZE:
            sigma = (length / INPUT_SIZE - 1) / 2
            radius = int(4 * sigma + 0.5)
            kernel = np.exp(-(np.arange(-radius, radius + 1) ** 2) / (2 * sigma**2))
            padded = np.pad(
                image,
                [(radius, radius) if dim == axis else (0, 0) for dim in (0, 1)],
                "edge",
            )
            image = np.apply_along_axis(
                np.convolve, axis, padded, kernel / kernel.sum(), "valid"
            )
    rows, columns = np.indices((INPUT_SIZE, INPUT_SIZE)) + 0.5
    return sample(
        image,
        rows * image.shape[0] / INPUT_SIZE - 0.5,
        columns * image.shape[1] / INPUT_SIZE - 0.5,
    )


def warp(
    image: np.ndarray, rotation, shear, shift_y, shift_x, zoom_y, zoom_x
) -> np.ndarray:
    (height, width), theta, shear_rad = (
        image.shape,
        math.radians(rotation),
        math.radians(shear),
    )
    rows, columns = np.indices(image.shape)
    rows = rows - (height - 1) / 2
    columns = columns - (width - 1) / 2
    y = zoom_y * rows - zoom_x * columns * math.sin(shear_rad) + shift_y * height
    x = zoom_x * columns * math.cos(shear_rad) + shift_x * width
    return sample(
        image,
        y * math.cos(theta) - x * math.sin(theta) + (height - 1) / 2,
        y * math.sin(theta) + x * math.cos(theta) + (width - 1) / 2,
    )


def apply_augmentation(image: np.ndarray, params: dict) -> np.ndarray:
    warped = warp(image, *(params[name] for name in AFFINE_PARAM_NAMES))
    return (np.fliplr(warped) if params["flipped"] else warped) / 255


@cache
def network(folder: str) -> list[dict]:
    return sorted(
        read_rows(folder, "model_layers"), key=lambda layer: layer["layer_no"]
    )


def run_layers(layers: list[dict], image: np.ndarray) -> np.ndarray:
    values = np.dstack([image] * 3)
    for layer in layers:
        weights = np.array(layer["weights"])
        size = layer["size"]
        if layer["kind"] == "pool":
            side = len(values) // size
            cropped = values[: side * size, : side * size]
            values = cropped.reshape(side, size, side, size, -1).max((1, 3))
        elif layer["kind"] == "conv":
            side, padded = len(values), np.pad(values, [(1, 1), (1, 1), (0, 0)])
            kernel = weights.reshape(3, 3, layer["inputs"], layer["outputs"])
            shifted = (
                padded[i : i + side, j : j + side] @ kernel[i, j]
                for i, j in np.ndindex(3, 3)
            )
            values = sum(shifted) + layer["bias"]
        elif layer["kind"] == "dense":
            values = (
                values.ravel() @ weights.reshape(layer["inputs"], -1) + layer["bias"]
            )
        elif layer["kind"] == "normalize":
            values = values.ravel() * weights + layer["bias"]
        if layer["activation"] != "none":
            values = (
                values.clip(0)
                if layer["activation"] == "relu"
                else 1 / (1 + np.exp(-values))
            )
    return values.ravel()


def predict_probability(folder: str, image: np.ndarray) -> float:
    """Score a greyscale image with the network in the folder's ``model_layers`` table."""
    return float(run_layers(network(folder), image)[0])


def daily_intake(archive: str) -> list[tuple]:
    files = {
        (row["path"], row["sent_at"]): row["content"]
        for row in read_rows(archive, "dicom_files")
    }
    daily_counts = defaultdict(Counter)
    for (_, sent_at), content in files.items():
        daily_counts[sent_at.date()].update(
            ["received", *(reject_reasons(parse_dicom_record(content)) or ["eligible"])]
        )
    metrics = (
        "received",
        "unreadable",
        "eligible",
        "modality",
        "body_part",
        "patient_position",
    )
    return [
        (day, *(counts[name] for name in metrics))
        for day, counts in daily_counts.items()
    ]


def current_verdicts(archive: str) -> list[tuple]:
    deliveries = get_latest_deliveries(archive).items()
    return [
        (path, row["sent_at"], *screen_record(archive, row["record"]))
        for path, row in deliveries
    ]


def exported_label_totals(archive: str) -> list[tuple]:
    entries = [line["values"] for line in deduplicate_export_lines(archive).values()]
    findings = [
        label for entry in entries if is_adult(entry[4]) for label in labels(entry[1])
    ]
    return list(Counter(findings).items())


def cohort_modes(archive: str) -> list[tuple]:
    pooled = {
        cohort: (len(histograms), sum(histograms, Counter()))
        for cohort, histograms in cohort_tissue_histograms(archive).items()
    }
    return [
        (cohort, size, counts.total(), mode(counts))
        for cohort, (size, counts) in pooled.items()
    ]
