"""Publish fitted models atomically so that scoring never reads a partially written model."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel

from casemart.storage.store import Store


def publish_model(store: Store, name: str, model: PipelineModel | None) -> None:
    """Publish ``model`` as the current version of ``name``. None records that there was no training data."""
    with store.publishing() as txn:
        path = None
        if model is not None:
            path = f"models/{name}/{uuid.uuid4().hex}"
            model.save(f"{store.folder}/{path}")
        txn.notes.setdefault("models", {})[name] = path


def load_model(store: Store, name: str) -> PipelineModel | None:
    """Load the latest model published under ``name``."""
    model_paths = store.current().notes.get("models", {})
    if name not in model_paths:
        raise FileNotFoundError(
            f"no model {name!r} has been published in {store.folder}"
        )
    return (
        PipelineModel.load(f"{store.folder}/{model_paths[name]}")
        if model_paths[name]
        else None
    )
