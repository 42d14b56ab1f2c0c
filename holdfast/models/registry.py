"""Saving, loading and applying churn models."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from holdfast.models.classifier import Classifier
from holdfast.models.logistic import LogisticModel
from holdfast.sources.schemas import require_columns
from holdfast.sources.workspace import Workspace

Model = LogisticModel | Classifier

_MODEL_CLASSES = {
    model_class.__name__: model_class for model_class in (LogisticModel, Classifier)
}


def save_model(workspace: Workspace, name: str, model: Model, **notes: Any) -> None:
    """Save the model's artifacts, then commit it as current by writing a JSON document with its input columns."""
    metadata = model.save(workspace, f"models/{name}")
    workspace.save(
        f"models/{name}",
        {
            "kind": type(model).__name__,
            "notes": notes,
            "features": model.columns,
            **metadata,
        },
    )


def save_alias(workspace: Workspace, name: str, alias: str, **notes: Any) -> None:
    """Register `alias` for the model currently saved as `name`, without copying its artifacts."""
    workspace.save(
        f"models/{alias}", workspace.load(f"models/{name}") | {"notes": notes}
    )


def load_model(workspace: Workspace, name: str) -> Model:
    return load_model_with_notes(workspace, name)[0]


def load_model_with_notes(
    workspace: Workspace, name: str
) -> tuple[Model, dict[str, Any]]:
    document = workspace.load(f"models/{name}")
    return _MODEL_CLASSES[document["kind"]].load(workspace, document), document["notes"]


def with_churn_probability(
    df: DataFrame, model: Model, output_column: str = "churn_probability"
) -> DataFrame:
    require_columns(df, model.columns, "the model's input")
    return model.with_probability(df, output_column)


def predict_with_models(
    df: DataFrame, models: Mapping[str, Model], keep_columns: Sequence[str]
) -> DataFrame:
    """Score `df` with every model in one scan, returning `keep_columns`, `model_name` and `churn_probability`."""
    for name, model in models.items():
        df = with_churn_probability(df, model, name)
    return df.unpivot(
        list(keep_columns), list(models), "model_name", "churn_probability"
    )
