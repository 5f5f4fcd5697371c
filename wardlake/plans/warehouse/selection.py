"""Select models to build by name, owner or tag (optionally with ancestors and descendants), or by change detection."""

from __future__ import annotations

import graphlib
import hashlib
import inspect
from collections.abc import Collection, Iterator, Mapping, Sequence
from types import CodeType, FunctionType, ModuleType

from wardlake.plans.warehouse.models import Model


def find_ancestors(models: Sequence[Model]) -> dict[str, set[str]]:
    """Map each model to its transitive dependencies. Raise an error on a cycle or a duplicate model name."""
    names = {model.name for model in models}
    if len(names) < len(models):
        raise ValueError("Two models have the same name")
    parents = {model.name: names.intersection(model.inputs) for model in models}
    ancestors = {}
    for name in graphlib.TopologicalSorter(parents).static_order():
        ancestors[name] = parents[name].union(
            *(ancestors[parent] for parent in parents[name])
        )
    return ancestors


def _match_selectors(models: Sequence[Model], selectors: Collection[str]) -> set[str]:
    ancestors = find_ancestors(models)
    selected = set()
    for selector in selectors:
        label = selector.removeprefix("+").removesuffix("+")
        if label.startswith("tag:"):
            matches = {
                model.name
                for model in models
                if label.removeprefix("tag:") in model.tags
            }
        elif not (
            matches := {
                model.name for model in models if label in (model.name, model.owner)
            }
        ):
            raise ValueError(f"There is no model or owner named {label}")
        selected |= matches
        if selector.startswith("+"):
            selected.update(*(ancestors[name] for name in matches))
        if selector.endswith("+"):
            selected.update(name for name in ancestors if ancestors[name] & matches)
    return selected


def select_models(
    models: Sequence[Model], select: Collection[str] = (), exclude: Collection[str] = ()
) -> list[Model]:
    """Return the models matching any selector in ``select`` (all if empty) and none in ``exclude``.

    A selector is a model name, an owner or ``tag:<tag>``. A leading ``+`` adds all ancestors. A trailing ``+`` adds
    all descendants, but not their other parents. An unused tag matches nothing.
    """
    selected = (
        _match_selectors(models, select) if select else {model.name for model in models}
    )
    selected -= _match_selectors(models, exclude)
    return [model for model in models if model.name in selected]


def _walk_code_objects(code: CodeType) -> Iterator[CodeType]:
    yield code
    for nested_code in filter(inspect.iscode, code.co_consts):
        yield from _walk_code_objects(nested_code)


def _canonicalize(value: object, packages: Collection[str], seen: set) -> object:
    """Convert a value to a form whose ``repr`` is stable across sessions, recursing into functions in ``packages``."""
    if isinstance(value, Mapping):
        value = list(value.items())
    if isinstance(value, (set, frozenset)):
        value = sorted(value, key=repr)
    if isinstance(value, (list, tuple)):
        return [_canonicalize(item, packages, seen) for item in value]
    if (
        not isinstance(value, FunctionType)
        or value.__module__.partition(".")[0] not in packages
        or value in seen
    ):
        return (
            value.__name__
            if isinstance(value, (FunctionType, ModuleType, type))
            else value
        )

    seen.add(value)
    code_objects = list(_walk_code_objects(value.__code__))
    names = sorted({name for code in code_objects for name in code.co_names})
    references = [
        value.__globals__[name] for name in names if name in value.__globals__
    ]
    references += [
        vars(module)[name]
        for module in filter(inspect.ismodule, references)
        for name in names
        if name in vars(module)
    ]
    constants = [
        const
        for code in code_objects
        for const in code.co_consts
        if not inspect.iscode(const) and const != value.__doc__
    ]
    closure_values = [cell.cell_contents for cell in value.__closure__ or ()]
    bytecode = [(code.co_code, code.co_names) for code in code_objects]
    return _canonicalize(
        [
            bytecode,
            constants,
            references,
            closure_values,
            value.__defaults__,
            value.__kwdefaults__,
        ],
        packages,
        seen,
    )


def definition(model: Model) -> str:
    """Hash a model's definition: its code, the helpers and constants it references, and its tests.

    Owner, tags, comments and formatting do not affect the hash. A new Python version changes every hash.
    """
    packages = {
        module.partition(".")[0] for module in (model.build.__module__, __name__)
    }
    parts = _canonicalize(
        [model.build, model.inputs, model.dataset, model.key, model.rules],
        packages,
        set(),
    )
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def find_changed_models(
    models: Sequence[Model], saved_hashes: Mapping[str, str]
) -> list[Model]:
    """Return the models whose ``definition`` hash differs from the saved one, plus their descendants."""
    changed = {
        model.name
        for model in models
        if definition(model) != saved_hashes.get(model.name)
    }
    ancestors = find_ancestors(models)
    return [
        model
        for model in models
        if model.name in changed or ancestors[model.name] & changed
    ]
