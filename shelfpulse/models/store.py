"""Save and load trained models in the warehouse, alongside their evaluation metrics tables."""

from typing import TypeVar
from uuid import uuid4

from pyspark.ml.util import MLReadable, MLWritable

from shelfpulse.sources.warehouse import Warehouse, Write

Model = TypeVar("Model", bound=MLReadable)


def save_model(
    warehouse: Warehouse, name: str, model: MLWritable, *writes: Write
) -> None:
    """Save `model` to a new directory and mark it as current in the same commit as `writes`."""
    model_dir = f"trained/{name}/{uuid4().hex[:12]}"
    model.save(f"{warehouse.root}/{model_dir}")
    warehouse.commit(*writes, marks={f"model_{name}": model_dir})


def load_model(warehouse: Warehouse, name: str, model_class: type[Model]) -> Model:
    model_dir = warehouse.mark(f"model_{name}")
    if model_dir is None:
        raise KeyError(f"No model {name} has been saved to {warehouse.root}")
    return model_class.load(f"{warehouse.root}/{model_dir}")
