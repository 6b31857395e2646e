"""Look up a job of ``clickwise.plans`` by name."""

from __future__ import annotations

import importlib

MODULES = ("categories", "pageflow", "sessions", "ingest", "quality", "activity", "products", "reports", "approx")


def job(name: str):
    for mod in MODULES:
        m = importlib.import_module(f"clickwise.plans.{mod}")
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)
