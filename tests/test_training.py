"""Tests for dense head training: gradients, averaging, checkpoints, resuming and held-out accuracy."""

import pickle
import threading
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark import TaskContext

from radiolake.kernels import descent
from radiolake.kernels.network import Layer, forward
from radiolake.operators import parameters, training
from radiolake.operators.training import TrainingSettings
from radiolake.plans.inference.screening import screen_dicom
from radiolake.plans.training import networks, splits
from radiolake.sources import scans
from radiolake.sources.journal import TrainingJournal
from radiolake.sources.locations import get_shared_folder
from radiolake.sources.models import Model, load_model
from radiolake.sources.tables import materialize, read_results
from tests.support import slow
from tests.support.archives import read_rows, write_archive
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.encoders import encode_png
from tests.support.failures import Stopped

SMALL_SETTINGS = {"hidden_units": (8, 4), "epochs": 4, "learning_rate": 0.01}


def small_network() -> list[Layer]:
    rng = np.random.default_rng(0)

    def make_weighted_layer(kind, size, activation, *shape):
        weights = rng.normal(0, 0.4, shape)
        bias = rng.normal(0, 0.1, shape[1])
        return Layer(kind, "head", kind, size, activation, weights, bias)

    return [
        make_weighted_layer("conv", 3, "relu", 18, 3),
        Layer("pool", "head", "pool", 2),
        Layer("flatten", "head", "flatten"),
        make_weighted_layer("normalize", 0, "none", 1, 12),
        Layer("dropout", "head", "dropout"),
        make_weighted_layer("dense", 0, "relu", 12, 5),
        make_weighted_layer("dense", 0, "sigmoid", 5, 1),
    ]


def small_batch(size=6):
    return np.random.default_rng(1).normal(size=(size, 5, 5, 2)), np.arange(size) % 2


def loss_and_gradient(flat_params, dropout=0.5):
    layers, gradient, (inputs, labels) = (
        small_network(),
        np.zeros_like(flat_params),
        small_batch(),
    )
    views = (
        descent.unflatten_parameters(layers, values)
        for values in (flat_params, gradient)
    )
    scores = descent.backpropagate(
        *views, inputs, labels, dropout, np.random.default_rng(2)
    )
    return slow.log_loss(labels, scores), gradient


def test_gradients_match_finite_differences():
    flat_params = descent.flatten_parameters(small_network()).astype(np.float64)
    numerical_gradient = [
        (
            loss_and_gradient(flat_params + step)[0]
            - loss_and_gradient(flat_params - step)[0]
        )
        / 2e-6
        for step in 1e-6 * np.eye(len(flat_params))
    ]
    assert_allclose(loss_and_gradient(flat_params)[1], numerical_gradient, atol=1e-8)


def test_optimizer_steps_match_reference_adam():
    expected = descent.flatten_parameters(small_network()).astype(np.float64)
    m = 0
    v = 0
    for step in range(1, 6):
        gradient = loss_and_gradient(expected, dropout=0.0)[1]
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        expected -= 0.01 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    layers = small_network()
    adam_state = descent.init_adam_state(small_network())
    for num_batches in (2, 3):
        state, steps, num_examples, *_ = descent.train_on_batches(
            layers,
            adam_state,
            [small_batch()] * num_batches,
            0.01,
            0.0,
            np.random.default_rng(),
        )
        layers = descent.unflatten_parameters(layers, state[0])
        adam_state = descent.AdamState(state[1:], steps)
        assert num_examples == 6 * num_batches
    assert_allclose(state[0], expected, atol=1e-5)


def test_epoch_result_is_independent_of_block_size_and_partitioning(
    spark, output, monkeypatch
):
    monkeypatch.setattr(training, "MIN_STEPS_PER_WORKER", 1)
    rows = [
        (str(i), int(y), x.ravel().tolist())
        for i, (x, y) in enumerate(zip(*small_batch(200)))
    ]
    examples_df = spark.createDataFrame(
        rows, "image_id string, label int, features array<float>"
    )
    settings = TrainingSettings(
        workers=5, steps_per_round=3, batch_size=8, learning_rate=0.01
    )
    folders_before = get_shared_folder(spark).names()

    def run_single_epoch(df, settings, block_size: int) -> tuple:
        monkeypatch.setattr(parameters, "BLOCK_PARAMETERS", block_size)
        initial_state = parameters.store_initial_parameters(
            small_network(), output / f"start-{block_size}"
        )
        target_dir = output / f"end-{block_size}"
        rounds = training.deal_rounds(
            df, 200, 1, settings, output / f"rounds-{block_size}"
        )
        state, *metrics = training.train_epoch(
            rounds, (5, 5, 2), 200, initial_state, 1, settings, target_dir
        )
        return descent.flatten_parameters(parameters.collect_layers(state)), *metrics

    first_weights, *first_metrics = run_single_epoch(examples_df, settings, 1_000)
    second_weights, *second_metrics = run_single_epoch(
        examples_df.repartition(3), settings, 10
    )
    assert_allclose(first_weights, second_weights, atol=1e-6)
    assert first_metrics == pytest.approx(second_metrics)

    _, loss, _ = run_single_epoch(
        examples_df, replace(settings, learning_rate=0.0, dropout=0.0), 50
    )
    inputs, labels = small_batch(200)
    assert loss == pytest.approx(
        slow.log_loss(labels, forward(small_network(), inputs)[:, 0])
    )
    assert get_shared_folder(spark).names() == folders_before


def test_each_shard_receives_weights_in_its_own_task_without_shuffle(
    spark, output, capsys
):
    sharded_df = materialize(
        spark.range(40).selectExpr("id", "int(id % 4) shard"), "rows", ["shard"]
    )
    state = parameters.store_initial_parameters(small_network(), output)

    def describe_shard(shard, layers, adam_state, batches):
        ids = [value for batch in batches for value in batch["id"].to_pylist()]
        partition_id = TaskContext.get().partitionId()
        weights = descent.flatten_parameters(layers).tobytes()
        yield pa.record_batch(
            {"shard": [shard], "ids": [ids], "w": [weights], "task": [partition_id]}
        )

    schema = "shard long, ids array<long>, w binary, task long"
    result_df = parameters.map_shards(
        sharded_df, 5, ["id"], state, describe_shard, schema
    )
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    rows = sorted(result_df.collect())
    weights = descent.flatten_parameters(small_network()).tobytes()
    assert [row[:3] for row in rows] == [
        (i, list(range(i, 40, 4)), weights) for i in range(4)
    ]
    assert len({row.task for row in rows}) == 4


def test_block_average_is_weighted_by_example_count(spark, output, monkeypatch):
    monkeypatch.setattr(parameters, "BLOCK_PARAMETERS", 9)
    size = len(descent.flatten_parameters(small_network()))
    example_counts = [5.0, 1.0, 4.0]
    states = np.random.default_rng(3).normal(size=(3, 3, size)).astype(np.float32)
    updates = pa.Table.from_batches(
        block
        for shard, (state, count) in enumerate(zip(states, example_counts))
        for block in parameters.to_update_blocks(
            state, count, examples=count, loss=0.5, correct=1.0, shard=np.int32(shard)
        )
    )
    architecture = parameters.strip_weights(small_network())
    averaged = parameters.average_updates(
        spark.createDataFrame(updates), architecture, output
    )
    rows = collect_rows(averaged.blocks.orderBy("block"))
    expected = np.average(states, 0, example_counts)
    moments = np.hstack(
        [np.frombuffer(row["moments"], "<f4").reshape(2, -1) for row in rows]
    )
    assert_allclose(
        descent.flatten_parameters(parameters.collect_layers(averaged)),
        expected[0],
        atol=1e-6,
    )
    assert_allclose(moments, expected[1:], atol=1e-6)
    totals = [rows[-1][name] for name in ("steps", *parameters.TOTAL_COLUMNS)]
    assert totals == pytest.approx([4.2, 10, 1.5, 3])
    assert len(averaged.blocks.inputFiles()) == 8


def test_updates_are_compressed_losslessly(spark, output):
    state = np.random.default_rng(5).normal(0, 0.03, (3, 200_000)).astype(np.float32)
    limits = np.finfo(np.float32)
    state[:, :4] = 0, limits.smallest_subnormal, limits.min, np.inf
    metadata = {"examples": 1.0, "loss": 0.5, "correct": 1.0, "shard": np.int32(0)}
    updates = pa.Table.from_batches(parameters.to_update_blocks(state, 1, **metadata))
    assert updates.nbytes < 0.87 * state.nbytes

    architecture = parameters.strip_weights(small_network())
    averaged = parameters.average_updates(
        spark.createDataFrame(updates), architecture, output
    )
    blocks = [
        row["weights"] + row["moments"]
        for row in collect_rows(averaged.blocks.orderBy("block"))
    ]
    stored_state = np.hstack(
        [np.frombuffer(block, "<f4").reshape(3, -1) for block in blocks]
    )
    assert stored_state.tobytes() == state.tobytes()


def test_rounds_are_shuffled_only_to_avoid_small_files(
    spark, output, monkeypatch, capsys
):
    write_parquet = training.write_parquet
    settings = TrainingSettings(workers=2, steps_per_round=16)

    def explain_and_write(df, *args):
        df.explain()
        write_parquet(df, *args)

    def partition_into_rounds(num_partitions: int) -> tuple[bool, list]:
        ids_df = spark.range(0, 3_000, numPartitions=num_partitions)
        examples_df = ids_df.selectExpr(
            "string(id) image_id", "id % 2 label", "array(float(id)) features"
        )
        rounds = training.deal_rounds(
            examples_df, 3_000, 1, settings, output / str(num_partitions)
        )
        assert sum(len(round_df.inputFiles()) for round_df in rounds) <= 24
        return "Exchange" in capsys.readouterr().out, [
            sorted(round_df.collect()) for round_df in rounds
        ]

    monkeypatch.setattr(training, "write_parquet", explain_and_write)
    has_shuffle, (unshuffled, shuffled) = zip(
        partition_into_rounds(4), partition_into_rounds(40)
    )
    assert has_shuffle == (False, True)
    assert (
        unshuffled == shuffled
        and len(unshuffled) == 3
        and sum(map(len, unshuffled)) == 3_000
    )


def test_block_momentum_matches_reference_nesterov_steps(spark, output, monkeypatch):
    monkeypatch.setattr(parameters, "BLOCK_PARAMETERS", 50)
    state = parameters.store_initial_parameters(small_network(), output / "0")
    expected = descent.flatten_parameters(small_network())
    velocity = 0.0
    rng = np.random.default_rng(4)
    for step in (1, 2, 3):
        shard_states = rng.normal(size=(2, 3, len(expected))).astype(np.float32)
        updates = pa.Table.from_batches(
            block
            for shard, shard_state in enumerate(shard_states)
            for block in parameters.to_update_blocks(
                shard_state,
                step,
                examples=1.0,
                loss=0.5,
                correct=1.0,
                shard=np.int32(shard),
            )
        )
        state = parameters.apply_momentum_update(
            state, spark.createDataFrame(updates), 0.7, output / str(step)
        )
        delta = shard_states[:, 0].mean(axis=0) - expected
        velocity = 0.7 * velocity + delta
        expected = expected + delta + 0.7 * velocity
        assert_allclose(
            descent.flatten_parameters(parameters.collect_layers(state)),
            expected,
            atol=1e-5,
        )


def test_block_momentum_scales_with_worker_count_unless_set_explicitly():
    defaults = [
        TrainingSettings().momentum_for(workers) for workers in (1, 8, 32, 128, 4_096)
    ]
    assert defaults == [0, 0, 0.5, 0.75, 0.9]
    assert TrainingSettings(block_momentum=0.0).momentum_for(32) == 0
    with pytest.raises(ValueError, match="block_momentum"):
        TrainingSettings(block_momentum=1.0)


def fit_parity_task(output, size: int, **settings) -> float:
    """Fit a classifier to the sign of a product of three features and return its validation loss."""

    def generate_examples(size: int, seed: int):
        features = np.random.default_rng(seed).normal(size=(size, 8)).astype(np.float32)
        labels = (features[:, :3].prod(axis=1) > 0).astype(np.int32)
        data = {
            "image_id": np.arange(size).astype(str),
            "label": labels,
            "features": [*features],
        }
        return materialize(output.spark.createDataFrame(pa.table(data)), "examples")

    train_df = generate_examples(size, seed=1)
    base_model = Model([], "features", 0.5, (8,))
    datasets = training.Examples(
        train_df,
        lambda epoch: train_df,
        generate_examples(4_096, 0),
        (8,),
        size,
        "made up",
    )
    run_settings = replace(
        TrainingSettings(hidden_units=(64, 32), dropout=0.0, epochs=1), **settings
    )
    return training.fit_classifier(base_model, 0, datasets, output, run_settings)[
        1
    ].val_loss


def test_quadrupling_training_data_reduces_validation_loss(output):
    losses = [fit_parity_task(output / str(size), size) for size in (32_768, 131_072)]
    assert losses[1] < losses[0] - 0.1


def test_32_workers_converge_as_well_as_8_with_a_quarter_of_the_steps_or_rounds(output):
    loss_8_workers, *losses_32_workers = (
        fit_parity_task(
            output / f"{workers}-{steps}",
            131_072,
            epochs=2,
            workers=workers,
            steps_per_round=steps,
        )
        for workers, steps in [(8, 128), (32, 32), (32, 128)]
    )
    assert max(losses_32_workers) < loss_8_workers < 0.3


def test_resuming_from_checkpoint_restores_block_momentum(output):
    def loss(run_name: str, **overrides) -> float:
        return fit_parity_task(
            output / run_name,
            1_024,
            block_momentum=0.8,
            learning_rate=0.01,
            **overrides,
        )

    first_epoch_loss = loss("resumed", epochs=1)
    assert (
        first_epoch_loss
        > loss("resumed", epochs=2)
        == pytest.approx(loss("whole", epochs=2))
    )


def test_next_epoch_is_prefetched_during_training_and_cleaned_up_on_interruption(
    spark, output, monkeypatch
):
    deal_rounds = training.deal_rounds
    train_epoch = training.train_epoch
    epoch_ready = {epoch: threading.Event() for epoch in (1, 2, 3)}
    staged_counts = []

    def count_staged_epochs() -> int:
        return sum(
            name.startswith("rounds-") for name in get_shared_folder(spark).names()
        )

    def stage_rounds_and_notify(*args):
        rounds = deal_rounds(*args)
        epoch_ready[args[2]].set()
        return rounds

    def train_after_prefetch(*args):
        assert epoch_ready[args[4] + 1].wait(60)
        staged_counts.append(count_staged_epochs())
        if args[4] == 2:
            raise Stopped
        return train_epoch(*args)

    monkeypatch.setattr(training, "deal_rounds", stage_rounds_and_notify)
    monkeypatch.setattr(training, "train_epoch", train_after_prefetch)
    with pytest.raises(Stopped):
        fit_parity_task(output, 256, epochs=5)
    assert staged_counts == [2, 2] and count_staged_epochs() == 0


def test_weights_are_collected_to_driver_only_for_checkpoints(
    spark, output, monkeypatch
):
    result_sizes = []

    def track_result_size(action):
        def wrapper(df):
            result_sizes.append(len(pickle.dumps(result := action(df))))
            return result

        return wrapper

    dataframe_cls = type(spark.range(0))
    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, track_result_size(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", None)
    fit_parity_task(
        output, 4_096, hidden_units=(512, 512), workers=4, steps_per_round=8
    )
    # Across four rounds, the weights are collected only twice: once to save and once to reload.
    assert [size // 2**20 for size in result_sizes if size > 10_000] == [1, 1]


def read_history(spark, run_dir) -> list[dict]:
    return collect_rows(spark.read.parquet(f"{run_dir}/history").orderBy("epoch"))


def checkpoint_epochs(run_dir) -> list[int]:
    return sorted(
        int(path.name.split("-")[1]) for path in Path(run_dir, "checkpoints").iterdir()
    )


def check_training_artifacts(spark, run_dir, best_epoch):
    losses = [row["val_loss"] for row in read_history(spark, run_dir)]
    improved_epochs = [
        i + 1 for i, loss in enumerate(losses) if loss < min(losses[:i], default=np.inf)
    ]
    assert checkpoint_epochs(run_dir) == improved_epochs
    assert best_epoch == improved_epochs[-1]
    assert len(losses) == min(10, best_epoch + 7)
    return min(losses)


def columns(rows, *names):
    return [np.array([row[name] for row in rows]) for name in names]


def test_dense_head_separates_held_out_images(spark, data_dir, output):
    archive = str(data_dir / "sf0.1")
    scored_rows = collect_by_key(
        networks.fit_dense_head(spark, archive, output.path), "image_id"
    )
    split_rows = collect_by_key(splits.balanced_splits(spark, archive), "image_id")
    assert scored_rows.keys() == split_rows.keys() & slow.vectors(archive).keys()
    assert all(
        split_rows[image_id].items() <= row.items()
        for image_id, row in scored_rows.items()
    )
    assert read_results(output / "unusable_images").count() == len(split_rows) - len(
        scored_rows
    )

    held_out_rows = [row for row in scored_rows.values() if row["split"] != "train"]
    assert slow.pairwise_auc(*columns(held_out_rows, "label", "score")) >= 0.8
    validation_rows = [row for row in held_out_rows if row["split"] == "validation"]
    best_loss = check_training_artifacts(
        spark, output.path, validation_rows[0]["best_epoch"]
    )
    assert slow.log_loss(*columns(validation_rows, "label", "score")) == pytest.approx(
        best_loss
    )
    widths = [
        len(layer.bias) for layer in load_model(output / "model").layers if layer.learns
    ]
    assert widths == [1024, 512, 256, 1]


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (networks.train_pneumonia_classifier, []),
        (networks.finetune_last_convolution, ["conv_3"]),
    ],
)
def test_classifier_learns_from_pixels(spark, data_dir, output, job, changed):
    archive = str(data_dir / "sf0.1")
    rows = collect_rows(job(spark, archive, output.path))
    labels, scores, predictions, losses = columns(
        rows, "label", "score", "predicted", "val_loss"
    )
    assert slow.pairwise_auc(labels, scores) >= 0.8
    assert (predictions == (scores > 0.35)).all()
    assert_allclose(losses, slow.log_loss(labels, scores), rtol=1e-7)
    assert (
        check_training_artifacts(spark, output.path, rows[0]["best_epoch"]) == losses[0]
    )
    assert read_results(output / "curve_points").count() == len(set(scores))

    layer_pairs = zip(
        slow.network(archive), slow.network(f"{output.path}/model/version=1")
    )
    backbone_pairs = [
        (old, new) for old, new in layer_pairs if old["section"] == "backbone"
    ]
    assert [old["layer_name"] for old, new in backbone_pairs if old != new] == changed


def test_saved_model_reproduces_scores_and_supports_dicom_screening(
    spark, awkward_archive, output
):
    scored_rows = collect_by_key(
        networks.finetune_last_convolution(
            spark, awkward_archive, output.path, **SMALL_SETTINGS
        ),
        "image_id",
    )
    model_path = f"{output.path}/model/version=1"
    grey_images = slow.load_grey_images(awkward_archive)
    validation_df = splits.balanced_splits(spark, awkward_archive).filter(
        "split = 'validation'"
    )
    assert (
        scored_rows.keys()
        == collect_by_key(validation_df, "image_id").keys() & grey_images.keys()
    )
    for image_id, row in scored_rows.items():
        assert row["score"] == pytest.approx(
            slow.predict_probability(
                model_path, slow.resize_nearest(grey_images[image_id]) / 255
            )
        )

    deliveries = slow.get_latest_deliveries(awkward_archive)
    screening_rows = collect_rows(
        screen_dicom(spark, awkward_archive, model_dir=f"{output.path}/model").dropna()
    )
    assert screening_rows
    for row in screening_rows:
        expected_score = slow.predict_probability(
            model_path,
            slow.resize_nearest(deliveries[row["path"]]["record"][3][:, :, 0]) / 255,
        )
        assert row["score"] == pytest.approx(expected_score)
        assert row["verdict"] == ("positive" if expected_score > 0.35 else "negative")


def test_rounds_store_small_images_instead_of_features(
    spark, awkward_archive, monkeypatch
):
    deal_rounds = training.deal_rounds
    round_layouts = []

    def record_round_layout(*args):
        rounds = deal_rounds(*args)
        round_layouts.append(
            (len(rounds) > 1, {"data", "features"} & set(rounds[0].columns))
        )
        return rounds

    def finetune_and_score(cores_per_worker: int) -> dict:
        monkeypatch.setattr(networks, "MAX_CORES_PER_WORKER", cores_per_worker)
        settings = SMALL_SETTINGS | {
            "epochs": 2,
            "workers": 2,
            "batch_size": 4,
            "steps_per_round": 4,
        }
        scored_df = networks.finetune_last_convolution(
            spark, awkward_archive, **settings
        )
        return dict(scored_df.select("image_id", "score").collect())

    monkeypatch.setattr(training, "deal_rounds", record_round_layout)
    monkeypatch.setattr(training, "MIN_STEPS_PER_WORKER", 1)
    assert finetune_and_score(spark.sparkContext.defaultParallelism) == pytest.approx(
        finetune_and_score(0)
    )
    assert round_layouts == [(True, {"data"})] * 2 + [(True, {"features"})] * 2


def test_frozen_backbone_model_trains_and_validates_on_materialized_shards(
    spark, awkward_archive, monkeypatch, capsys
):
    map_shards = parameters.map_shards
    input_file_sets = []

    def map_shards_and_explain(df, *args, **kwargs):
        input_file_sets.append(frozenset(df.inputFiles()))
        result_df = map_shards(df, *args, **kwargs)
        result_df.explain()
        return result_df

    monkeypatch.setattr(parameters, "map_shards", map_shards_and_explain)
    networks.train_pneumonia_classifier(
        spark, awkward_archive, **SMALL_SETTINGS | {"epochs": 2}
    )
    assert "Exchange" not in capsys.readouterr().out
    # Each epoch reads its own training files, and both share the same validation files.
    assert len(input_file_sets) == 4 and len(set(input_file_sets)) == 3


def test_early_stopping_triggers_after_patience_epochs(spark, awkward_archive, output):
    plateau_settings = SMALL_SETTINGS | {
        "learning_rate": 0.0,
        "epochs": 10,
        "patience": 2,
        "batch_size": 1_000,
    }
    scored_df = networks.fit_dense_head(
        spark, awkward_archive, output.path, **plateau_settings
    )
    assert scored_df.first().best_epoch == 1
    assert [row["epoch"] for row in read_history(spark, output.path)] == [1, 2, 3]
    assert checkpoint_epochs(output.path) == [1]


def write_perturbed_archive(archive: str, target_dir: Path) -> str:
    """Copy an archive with the same IDs and labels, replacing readable PNGs and negating features."""
    png_rows = read_rows(archive, "png_files")
    feature_rows = read_rows(archive, "image_features")
    for png_row in png_rows:
        if slow.decode_png(png_row["content"]) is not None:
            png_row["content"] = encode_png([[1, 2], [3, 4]])
    for row in feature_rows:
        row["features"] = row["features"] and [
            value and -value for value in row["features"]
        ]
    studies = read_rows(archive, "studies")
    return write_archive(
        target_dir, studies=studies, png_files=png_rows, image_features=feature_rows
    )


@pytest.mark.parametrize(
    "job", [networks.fit_dense_head, networks.train_pneumonia_classifier]
)
def test_resumed_run_matches_uninterrupted_run(
    spark, awkward_archive, tmp_path, monkeypatch, job
):
    def run(run_name, archive=awkward_archive, **settings):
        return job(
            spark, archive, str(tmp_path / run_name), **SMALL_SETTINGS | settings
        )

    expected = collect_rows(run("whole"))
    log = TrainingJournal.log
    train_epoch = training.train_epoch
    trained_epochs = []

    def stop_in_third_epoch(journal, metrics):
        if metrics.epoch == 3:
            raise Stopped
        log(journal, metrics)

    def train_epoch_spy(*args):
        trained_epochs.append(args[4])
        return train_epoch(*args)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(TrainingJournal, "log", stop_in_third_epoch)
        run("stopped")
    last_checkpoint_epoch = checkpoint_epochs(tmp_path / "stopped")[-1]
    monkeypatch.setattr(training, "train_epoch", train_epoch_spy)
    monkeypatch.setattr(scans, "_decode", None)
    for _ in range(2):
        assert_same_rows(run("stopped"), expected)
        assert trained_epochs == list(range(last_checkpoint_epoch + 1, 5))
    assert_same_rows(
        read_history(spark, tmp_path / "stopped"),
        read_history(spark, tmp_path / "whole"),
    )
    with pytest.raises(ValueError, match="other data or settings"):
        run("stopped", seed=1)
    with pytest.raises(ValueError, match="other data or settings"):
        run("stopped", write_perturbed_archive(awkward_archive, tmp_path / "changed"))
