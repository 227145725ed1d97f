"""Structured logging of job metrics and diagnostics."""

import json
import logging
from typing import Any

from pyspark.sql import Observation

LOGGER = logging.getLogger("areascore")


def log_metrics(topic: str, *, level: int = logging.INFO, **figures: object) -> None:
    """Log metrics as JSON on one line, and attach ``topic`` and ``figures`` to the log record."""
    metrics_json = json.dumps(figures, default=str, ensure_ascii=False)
    LOGGER.log(
        level, "%s %s", topic, metrics_json, extra={"topic": topic, "figures": figures}
    )


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return a completed query's metrics, or ``{}`` if Spark pruned the observed plan as empty."""
    return observation.get if observation._jo.getRow().size() else {}
