"""Input table schemas and constants shared across jobs."""

IMAGE_STRUCT = "struct<height: int, width: int, channels: int, data: binary>"
HISTORY_STRUCT = "struct<accuracy: array<double>, val_accuracy: array<double>, loss: array<double>, val_loss: array<double>>"

TABLE_SCHEMAS = {
    "image_files": "path string, modified_at timestamp_ntz, content binary",
    "image_arrays": f"image_id bigint, label string, image {IMAGE_STRUCT}",
    "training_results": (
        f"run_id string, exp_name string, start_time timestamp_ntz, history {HISTORY_STRUCT}, "
        "test_acc double, params map<string, string>, model_uri string"
    ),
    "experiments": "experiment_id string, exp_name string, created_at timestamp_ntz",
    "runs": (
        "run_id string, experiment_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "status string, lifecycle_stage string, model_uri string"
    ),
    "run_params": "run_id string, param_name string, param_value string",
    "run_metrics": "run_id string, metric_name string, step bigint, metric_value double, logged_at timestamp_ntz",
    "model_versions": "model_name string, version int, run_id string, model_uri string, registered_at timestamp_ntz",
    # If a file omits the bias column, its models have no bias term.
    "model_artifacts": (
        "model_uri string, framework string, height int, width int, channels int, "
        "weights array<array<float>>, bias array<float>"
    ),
    "saved_networks": "model_uri string, model_name string, framework string, saved_at timestamp_ntz, content binary",
    "score_requests": "request_id bigint, caller_id bigint, model_name string, sent_at timestamp_ntz, payload string",
    "score_replies": "request_id bigint, replied_at timestamp_ntz, body string",
}

ENVIRONMENTS = ("dev", "prod")

# Class 0 and class 1 of the classifier.
CAT, DOG = LABELS = ("Cat", "Dog")

TRAIN, VALIDATION, TEST = SPLITS = ("Train", "Validation", "Test")

# Hyperparameters logged for every run. The "bath_norm" spelling matches the stored runs.
PARAMS = (
    "model_type",
    "img_size",
    "augment",
    "optimizer",
    "dropout",
    "dense_units",
    "bath_norm",
)

# Maps each per-epoch metric to its source field in the training history.
EPOCH_METRICS = {
    "train_acc": "accuracy",
    "val_acc": "val_accuracy",
    "train_loss": "loss",
    "val_loss": "val_loss",
}

# The two deployed services: one takes a single image per request, the other a batch.
SINGLE_MODEL, BATCH_MODEL = DEPLOYED_MODELS = ("torch-catdog-model", "tf-catdog-model")

# Models from this framework take channels-last batches (NHWC); all others take one channels-first image (CHW).
BATCH_FRAMEWORK = "keras"
