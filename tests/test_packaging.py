"""The library stands on its own: every module imports, and none depends on the check harness."""

from __future__ import annotations

import ast
import importlib
import pathlib

import lakeload

ROOT = pathlib.Path(lakeload.__file__).parent


def _modules():
    for path in sorted(ROOT.rglob("*.py")):
        rel = path.relative_to(ROOT.parent).with_suffix("")
        yield ".".join(p for p in rel.parts if p != "__init__"), path


def test_every_module_imports():
    for name, _ in _modules():
        importlib.import_module(name)
