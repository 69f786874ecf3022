"""Training jobs for the dense classifier head.

All three jobs write the per-epoch ``history``, ``checkpoints`` and the best ``model``. When rerun
with the same ``output_dir``, they resume from the latest checkpoint, or fail if the images, their
content or the settings have changed. The backbone comes from the archive's network, or from the
model in ``model_dir``. Extra keyword arguments are passed to ``TrainingSettings``.
"""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.metrics import apply_threshold
from radiolake.operators import curves, sampling, transforms
from radiolake.operators.arrow import PIXEL_COLUMNS
from radiolake.operators.ordering import first_per_key
from radiolake.operators.sampling import TRAIN, UNUSED, VALIDATION
from radiolake.operators.scoring import (
    BroadcastLayers,
    extract_features,
    feature_score,
    score_images,
)
from radiolake.operators.training import Examples, TrainingSettings, fit_classifier
from radiolake.plans.inference.models import scoring_model
from radiolake.plans.populations import labelled_images
from radiolake.protocol import INPUT_SIZE, VALIDATION_THRESHOLD
from radiolake.sources.archive import Archive
from radiolake.sources.features import load_feature_vectors
from radiolake.sources.locations import Location, resolve_output_folder
from radiolake.sources.models import Model, save_model
from radiolake.sources.scans import (
    measure_image_files,
    readable,
    select_scans,
    unreadable,
)
from radiolake.sources.tables import (
    cached,
    checksum,
    materialize,
    get_latest_version,
    read_parquet,
    repartition_if_few_files,
    write_results,
)

# Columns checksummed to verify that two runs use the same images; ``file_hash`` covers the content.
_IMAGE_IDENTITY = ("image_id", "label", "split", "file_hash")
# Run the frozen layers inside the training workers only if the cluster has at most this many cores
# per worker; a larger cluster would sit mostly idle.
MAX_CORES_PER_WORKER = 2


def fit_dense_head(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Train the head on the balanced splits' stored features and score every labelled vector.

    Features are read from the archive, or from the ``extract_features`` output in ``features_dir``.
    Images with a missing or invalid vector are written to ``unusable_images``.
    """
    archive = Archive(spark, archive_dir)
    settings = TrainingSettings(**settings)
    output = resolve_output_folder(spark, output_dir, "fit_dense_head")
    splits = sampling.balanced_splits(labelled_images(archive), seed=settings.seed)
    vectors, feature_dim = load_feature_vectors(archive, features_dir)
    images = materialize(
        splits.join(vectors, "image_id", "left"), "examples", ["split"]
    )
    write_results(
        images.filter(F.isnull("features")).drop("features"), output / "unusable_images"
    )

    usable_df = images.filter(F.isnotnull("features"))
    train_df, val_df = (
        usable_df.filter(F.col("split") == name) for name in (TRAIN, VALIDATION)
    )
    base_model = Model([], "features", VALIDATION_THRESHOLD, (feature_dim,))
    data_checksum = checksum(
        train_df.union(val_df), "image_id", "label", "split", "features"
    )
    examples = Examples(
        train_df,
        lambda epoch: train_df,
        val_df,
        (feature_dim,),
        train_df.count(),
        data_checksum,
    )
    model, best = fit_classifier(base_model, 0, examples, output, settings)
    save_model(model, output / "model")
    score = feature_score(BroadcastLayers(spark, model.layers)).alias("score")
    scored_df = repartition_if_few_files(usable_df).select(
        "image_id", "label", "split", score
    )
    return scored_df.withColumn("best_epoch", F.lit(best.epoch))


def train_pneumonia_classifier(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Train the head on a frozen backbone, using PNG files with new augmentations each epoch.

    Returns the ``validation_scores`` of the reloaded best checkpoint. Also writes their ROC,
    precision-recall and F1 ``curve_points``, the ``unusable_images``, and the decoded ``images``,
    which a resumed run reads instead of decoding the files again.
    """
    archive = Archive(spark, archive_dir)
    output = resolve_output_folder(spark, output_dir, "train_pneumonia_classifier")
    backbone = scoring_model(spark, archive_dir, model_dir).without_head()
    return _train_on_images(archive, backbone, 0, output, TrainingSettings(**settings))


def finetune_last_convolution(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Train like ``train_pneumonia_classifier``, also fine-tuning the last convolutional layer."""
    archive = Archive(spark, archive_dir)
    output = resolve_output_folder(spark, output_dir, "finetune_last_convolution")
    backbone = scoring_model(spark, archive_dir, model_dir).without_head()
    reversed_kinds = [layer.kind for layer in reversed(backbone.layers)]
    if "conv" not in reversed_kinds:
        raise ValueError(
            "the backbone has no convolution that can learn; ONNX graphs stay frozen"
        )
    n_unfrozen = 1 + reversed_kinds.index("conv")
    return _train_on_images(
        archive, backbone, n_unfrozen, output, TrainingSettings(**settings)
    )


def _train_on_images(
    archive: Archive,
    backbone: Model,
    n_unfrozen: int,
    output: Location,
    settings: TrainingSettings,
) -> DataFrame:
    archive.check("studies", "png_files")
    spark = archive.spark
    base_model = replace(
        backbone, preparation="rescale", threshold=VALIDATION_THRESHOLD
    )
    frozen = BroadcastLayers(
        spark,
        base_model.layers[: len(base_model.layers) - n_unfrozen],
        base_model.graph,
    )
    shape = frozen.grey_predictor()(np.zeros((1, INPUT_SIZE, INPUT_SIZE, 1))).shape[1:]

    images = _load_decoded_sets(archive, output, settings.seed)
    train_df, val_df = (
        repartition_if_few_files(images.filter(F.col("split") == name))
        for name in (TRAIN, VALIDATION)
    )
    pixels_df = train_df.select("image_id", "label", *PIXEL_COLUMNS)

    def augment_and_extract(epoch: int, df: DataFrame = pixels_df) -> DataFrame:
        params = transforms.random_augmentation_params(epoch, settings.seed)
        preprocess = transforms.chain(
            transforms.to_float32(), transforms.training_input(params)
        )
        return extract_features(df, frozen, preprocess)

    train_features, val_features = (
        extract_features(df, frozen, transforms.validation_levels())
        for df in (train_df, val_df)
    )
    n_train = images.filter(F.col("split") == TRAIN).count()
    examples = Examples(
        train_features,
        augment_and_extract,
        val_features,
        shape,
        n_train,
        checksum(images, *_IMAGE_IDENTITY),
    )
    with cached(train_df):
        if _pixels_are_cheaper(pixels_df, shape, settings.workers_for(n_train)):
            examples = examples._replace(
                for_epoch=lambda epoch: pixels_df, in_worker=augment_and_extract
            )
        model, best = fit_classifier(base_model, n_unfrozen, examples, output, settings)
    save_model(model, output / "model")

    preprocess = transforms.PREPARATIONS[model.preparation]()
    network = BroadcastLayers(spark, model.layers, model.graph)
    scored_df = score_images(val_df, network, score=preprocess).select(
        "image_id",
        "label",
        "score",
        apply_threshold("score", model.threshold).alias("predicted"),
        F.lit(best.epoch).alias("best_epoch"),
        F.lit(best.val_loss).alias("val_loss"),
    )
    scores = write_results(scored_df, output / "validation_scores")
    curve_points = curves.f1_curve(
        curves.roc_curve(curves.score_curve(scores, ["best_epoch"]))
    )
    write_results(curve_points, output / "curve_points")
    return scores


def _pixels_are_cheaper(
    images: DataFrame, feature_shape: tuple[int, ...], workers: int
) -> bool:
    """Return whether to send workers images instead of features. Both yield the same model."""
    if (
        images.sparkSession.sparkContext.defaultParallelism
        > MAX_CORES_PER_WORKER * workers
    ):
        return False
    feature_bytes = math.prod(feature_shape) * np.dtype(np.float32).itemsize
    return bool(images.agg(F.avg(F.octet_length("data")) < feature_bytes).first()[0])


def _load_decoded_sets(archive: Archive, output: Location, seed: int) -> DataFrame:
    """Load the readable images of both balanced splits, in greyscale and downscaled to input size.

    The first run decodes them into ``images``. Later runs only verify that the files are unchanged.
    """
    splits = sampling.balanced_splits(labelled_images(archive), seed=seed)
    files = archive.read("png_files").withColumn("file_hash", F.xxhash64("content"))
    preprocess = transforms.chain(
        transforms.to_greyscale(), transforms.shrink_nearest()
    )
    with cached(splits.filter(F.col("split") != UNUSED)) as selected_df:
        decoded_df = measure_image_files(
            selected_df, files, preprocess, keep=["file_hash"]
        )
        if latest_version := get_latest_version(output / "images"):
            images = read_parquet(latest_version, decoded_df.schema)
            file_hashes = first_per_key(
                select_scans(files, "file_hash"), ["image_id"], ["path"]
            )
            current_df = selected_df.join(file_hashes, "image_id", "left")
            if checksum(current_df, *_IMAGE_IDENTITY) != checksum(
                images, *_IMAGE_IDENTITY
            ):
                raise ValueError(
                    f"{output.path} belongs to a run with other data or settings"
                )
        else:
            images = write_results(decoded_df, output / "images", ["split"])
    write_results(unreadable(images, "split"), output / "unusable_images")
    return readable(images).drop("path", "error")
