"""Run the jobs from a shell or a scheduler. For a cluster, install the package and spark-submit its __main__.py."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from pixelyard.functions.paths import IMAGE_ROOT, PREPARED_FOLDER
from pixelyard.functions.pictures import build_jar
from pixelyard.learning.loaders import LOADERS
from pixelyard.learning.models import ModelInput
from pixelyard.learning.network import NetworkSettings
from pixelyard.operators.ranking import best_run
from pixelyard.operators.splits import DEFAULT_SPLIT_RULE, SplitRule
from pixelyard.plans import normalize, prepare, release, score, sync, train
from pixelyard.queries import evaluation, images, serving, streams, tracking, training
from pixelyard.schemas import ENVIRONMENTS, LABELS, SINGLE_MODEL
from pixelyard.session import build_session
from pixelyard.sources.file_tree import read_label_folders
from pixelyard.sources.inputs import read_table, stream_table
from pixelyard.sources.registry import ArtifactSource, NetworkFiles
from pixelyard.sources.workspace import Workspace
from pixelyard.streaming.prepare import preprocess_new_files
from pixelyard.streaming.serving import deploy, served_predictions_table

Command = Callable[[SparkSession, Namespace], DataFrame | None]

QUERIES = {
    name: function
    for module in (images, tracking, serving, evaluation, streams, training)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _workspace(spark: SparkSession, args: Namespace) -> Workspace:
    return Workspace(spark, args.workspace, args.env)


def _load_versions_and_artifacts(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, ArtifactSource]:
    registry = _workspace(spark, args).registry
    if args.loader is None:
        return registry.versions.read(), registry.saved()
    input_spec = ModelInput(args.framework, *args.input_size)
    return registry.versions.read(), NetworkFiles(
        LOADERS[args.loader], input_spec, args.model_root
    )


def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split, decode and write the images in the label folders, and show the counts per label."""
    split_rule = SplitRule(args.test_size, args.val_size, args.seed)
    size = args.resize and tuple(args.resize)
    output = (args.output or args.images).replace("{env}", args.env)
    options = (
        args.labels,
        split_rule,
        size,
        prepare.Rewriting(args.upright, args.reencode),
    )
    if args.incremental:
        report = preprocess_new_files(
            spark, args.env, args.images, output, f"{output}/_incremental", *options
        )
        return report.groupBy("label", "split", "status").count()
    result = prepare.preprocess_folders(spark, args.env, args.images, output, *options)
    skipped = result.files.filter(result.files.status != prepare.WRITTEN)
    if not skipped.isEmpty():
        print("Not written:")
        skipped.show(args.rows, truncate=False)
    print(f"Prepared in {result.root}/{PREPARED_FOLDER}")
    return result.counts


def _normalize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Auto-orient every image under a folder, convert it to three channels and re-encode it to match its extension."""
    return (
        normalize.normalize_folder(spark, args.input, args.output)
        .groupBy("status", "orientation")
        .count()
    )


def _sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy new and updated files in the label folders from dev to prod."""
    return (
        sync.sync_folders(spark, args.images, args.labels)
        .groupBy("label", "action", "write_error")
        .count()
    )


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize an empty workspace from existing tracking and registry tables, without copying them."""
    workspace = _workspace(spark, args)
    workspace.tracking.adopt(args.tables)
    workspace.registry.adopt(args.tables)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preprocess the Cat and Dog folders; train, log and register models; then score the Test split."""
    labelled = read_label_folders(spark, args.images, args.env, LABELS)
    predictions = train.train_release_score(
        labelled, args.workspace, args.job_id, args.env
    )
    return predictions.groupBy(
        "model_name", "version", "label", "predicted_label"
    ).count()


def _train_network(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the neural classifier on the Cat and Dog folders, and log the run."""
    workspace, params = _workspace(spark, args), {}
    if args.like_run:
        logged_params = workspace.tracking.params().filter(
            col("run_id") == args.like_run
        )
        if not (params := dict(logged_params.drop("run_id").collect())):
            raise SystemExit(f"No settings are logged for run {args.like_run}")
    settings = NetworkSettings.from_params(params | dict(args.set))
    train.train_network(
        read_label_folders(spark, args.images, args.env, LABELS),
        workspace,
        settings,
        args.epochs,
    )
    return (
        workspace.results.read()
        .orderBy(desc("start_time"))
        .select("run_id", "exp_name", "test_acc", "model_uri")
    )


def _release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Log the training results, and register each experiment's best run."""
    results = read_table(spark, args.tables, "training_results")
    return release.release_best_models(
        results, args.workspace, args.job_id, args.env, args.metric, args.ascending
    )


def _register(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the ONNX models in a folder under one model name, and list its versions."""
    registry = _workspace(spark, args).registry
    rejected = registry.register_folder(args.folder, args.model, args.framework)
    if not rejected.isEmpty():
        print("Not registered:")
        rejected.show(args.rows, truncate=False)
    return (
        registry.versions.read()
        .filter(col("model_name") == args.model)
        .orderBy(desc("version"))
    )


def _purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Purge soft-deleted runs from the tracking store, except those referenced by a model version."""
    workspace = _workspace(spark, args)
    return (
        release.purge_deleted_runs(
            workspace.tracking, workspace.registry.versions.read()
        )
        .groupBy("action")
        .count()
    )


def _best_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the best active run across the given experiments (all by default)."""
    store = _workspace(spark, args).tracking
    names = args.experiments or None
    return best_run(
        store.experiments(),
        store.runs(),
        store.metrics(),
        args.metric,
        names,
        args.ascending,
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a model's logged requests, and write one response per request."""
    requests = read_table(spark, args.tables, "score_requests")
    return score.score_batches(
        requests,
        *_load_versions_and_artifacts(spark, args),
        args.output,
        args.model,
        args.version,
    )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Score a model's request stream, resuming from the deployment's last checkpoint."""
    requests = stream_table(spark, args.tables, "score_requests")
    models = _load_versions_and_artifacts(spark, args)
    root = _workspace(spark, args).folder("deployments")
    deploy(
        requests,
        *models,
        args.model,
        args.deployment,
        root,
        args.version,
        args.interval,
    ).awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact workspace stores and stopped deployments into one commit each; list superseded folders for cleanup."""
    workspace = _workspace(spark, args)
    served = (
        served_predictions_table(spark, workspace.folder(f"deployments/{name}"))
        for name in args.deployments
    )
    for store in (
        workspace.tracking,
        workspace.registry.versions,
        workspace.registry.artifacts,
        *served,
    ):
        store.compact()
        for folder in store.commits.superseded():
            print(folder)


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query over a folder of tables."""
    result = QUERIES[args.name](spark, args.tables)
    return result.write.parquet(args.output) if args.output else result


def _build_jar(spark: SparkSession, args: Namespace) -> None:
    """Compile the image UDFs into a JAR, for clusters without a JDK."""
    Path(args.path).write_bytes(build_jar(spark))


_OPTIONS = {
    "--env": {"choices": ENVIRONMENTS, "default": "dev"},
    "--images": {
        "default": IMAGE_ROOT,
        "help": "the folder of the label folders; may hold {env}",
    },
    "--labels": {"nargs": "+", "default": LABELS},
    "--workspace": {
        "required": True,
        "help": "the folder that holds each environment's store and registry",
    },
    "--tables": {"required": True, "help": "a folder of <name>.parquet tables"},
    "--job-id": {
        "required": True,
        "help": "give the same id again to resume a stopped job",
    },
    "--metric": {"default": "test_acc"},
    "--ascending": {"action": "store_true", "help": "lower is better"},
    "--model": {"default": SINGLE_MODEL},
    "--version": {"type": int, "help": "the latest by default"},
    "--loader": {
        "choices": sorted(LOADERS),
        "help": "for a model that is neither in the registry nor ONNX",
    },
    "--model-root": {
        "default": "",
        "help": "with --loader: the folder to which model URIs are relative",
    },
    "--framework": {
        "default": "pytorch",
        "help": "keras takes batches, channels last; any other one picture",
    },
    "--input-size": {
        "type": int,
        "nargs": 3,
        "default": (200, 200, 3),
        "metavar": ("HEIGHT", "WIDTH", "CHANNELS"),
    },
}
_MODEL_OPTIONS = (
    "--model",
    "--version",
    "--loader",
    "--model-root",
    "--framework",
    "--input-size",
)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pixelyard", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, *options: str) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    command = add_command("prepare", _prepare, "--env", "--images", "--labels")
    command.add_argument(
        "--output", help="where Preprocessed goes; beside the label folders by default"
    )
    command.add_argument(
        "--test-size", type=float, default=DEFAULT_SPLIT_RULE.test_size
    )
    command.add_argument("--val-size", type=float, default=DEFAULT_SPLIT_RULE.val_size)
    command.add_argument("--seed", type=int, default=DEFAULT_SPLIT_RULE.seed)
    command.add_argument("--resize", type=int, nargs=2, metavar=("HEIGHT", "WIDTH"))
    command.add_argument(
        "--incremental", action="store_true", help="handle only files not seen before"
    )
    command.add_argument(
        "--upright", action="store_true", help="turn JPEGs as their EXIF tags say"
    )
    command.add_argument(
        "--reencode",
        action="store_true",
        help="encode every file as its extension says",
    )

    command = add_command("normalize", _normalize)
    command.add_argument("input")
    command.add_argument("output")

    add_command("sync", _sync, "--images", "--labels")
    add_command("adopt", _adopt, "--workspace", "--env", "--tables")
    add_command("train", _train, "--workspace", "--env", "--images", "--job-id")

    command = add_command(
        "train-network", _train_network, "--workspace", "--env", "--images"
    )
    command.add_argument(
        "--like-run",
        metavar="RUN_ID",
        help="start from the settings logged for this run",
    )
    command.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("SETTING", "VALUE")
    )
    command.add_argument("--epochs", type=int, default=train.NETWORK_EPOCHS)

    add_command(
        "release",
        _release,
        "--workspace",
        "--env",
        "--tables",
        "--job-id",
        "--metric",
        "--ascending",
    )
    add_command(
        "register", _register, "--workspace", "--env", "--model", "--framework"
    ).add_argument("folder")
    add_command("purge", _purge, "--workspace", "--env")

    command = add_command(
        "best-run", _best_run, "--workspace", "--env", "--metric", "--ascending"
    )
    command.add_argument("experiments", nargs="*")

    command = add_command(
        "score", _score, "--workspace", "--env", "--tables", *_MODEL_OPTIONS
    )
    command.add_argument("--output", required=True)

    command = add_command(
        "serve", _serve, "--workspace", "--env", "--tables", *_MODEL_OPTIONS
    )
    command.add_argument("--deployment", required=True)
    command.add_argument(
        "--interval", help="such as '10 seconds'; without it, stop once nothing is left"
    )

    add_command("compact", _compact, "--workspace", "--env").add_argument(
        "deployments", nargs="*"
    )

    command = add_command("query", _query, "--tables")
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, show the result",
    )

    add_command("build-jar", _build_jar).add_argument("path")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        result.show(args.rows, truncate=80)
