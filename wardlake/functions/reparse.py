"""Python fallback parser for JSON that Spark's parser rejects.

Besides malformed input, Spark rejects some valid JSON: strings over 20 million characters, numbers over a thousand
digits and, unless the session allows them, duplicate keys. Only rejected documents are sent here. They are split into
fragments that Spark can parse, with oversized strings passed as plain text, and reassembled with built-in functions.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    concat,
    element_at,
    lit,
    make_valid_utf8,
    map_from_arrays,
    size,
    to_variant_object,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StringType

# Conservative length limits that Spark's parser always accepts.
LONGEST_STRING = 5_000_000
LONGEST_NAME = 20_000
LONGEST_NUMBER = 500
# Spark's maximum variant size, and the maximum encoding overhead per value or key.
VARIANT_BYTES, VALUE_BYTES = 128 * 2**20, 24
# Each step builds one value. Its items are JSON strings or references to values near the top of the stack.
BUILD_STEP_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "string": pa.string(),
        "names": pa.list_(pa.string()),
        "items": pa.list_(pa.struct({"json": pa.string(), "from_end": pa.int32()})),
        "uses": pa.int32(),
    }
)


class RawNumber(str):
    """A JSON numeric literal, preserved verbatim."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _replace_surrogates(text: str) -> str:
    return text.encode(errors="replace").decode()


class VariantBuildPlan:
    """The ``steps`` Spark runs to build a variant from JSON. Only values with oversized strings or keys are split."""

    def __init__(self, text: str, number_sentinel: str | None):
        self.number_mark = number_sentinel
        self.steps = []
        self.parts = 0
        serialized = self._acceptable(
            json.loads(
                text,
                parse_int=RawNumber,
                parse_float=RawNumber,
                parse_constant=_reject_constant,
            )
        )
        if serialized is not None:
            self._add("whole", [serialized])
        elif len(text.encode()) + self.parts * VALUE_BYTES > VARIANT_BYTES:
            raise ValueError("The text may be more than a variant holds")

    def _add(self, kind: str, items: list[str | None], **extra_fields: object) -> None:
        stack_offsets = iter(range(-items.count(None), 0))
        operands = [
            {"from_end": next(stack_offsets)} if item is None else {"json": item}
            for item in items
        ]
        self.steps.append(
            {"kind": kind, "items": operands, "uses": items.count(None), **extra_fields}
        )

    def _number(self, written: str) -> str:
        if self.number_mark and not re.fullmatch(r"0|-?[1-9]\d{0,17}", written):
            return f'"{self.number_mark}{written}"'
        return (
            written
            if len(written) <= LONGEST_NUMBER
            else repr(float(written)).replace("inf", "1e999")
        )

    def _acceptable(self, value: object) -> str | None:
        """Serialize a value to JSON that Spark accepts. If that is impossible, add build steps and return ``None``."""
        self.parts += 1
        if isinstance(value, RawNumber):
            if not self.number_mark or len(value) <= LONGEST_STRING:
                return self._number(value)
            value = self.number_mark + value
        if isinstance(value, list):
            items = [self._acceptable(item) for item in value]
            return self._add("list", items) if None in items else f"[{','.join(items)}]"
        if isinstance(value, dict):
            fields = {_replace_surrogates(name): item for name, item in value.items()}
            items = [self._acceptable(item) for item in fields.values()]
            if None in items or max(map(len, fields), default=0) > LONGEST_NAME:
                return self._add("object", items, names=list(fields))
            return f"{{{','.join(f'{json.dumps(name)}:{item}' for name, item in zip(fields, items))}}}"
        if isinstance(value, str) and len(value) > LONGEST_STRING:
            return self._add("string", [], string=_replace_surrogates(value))
        return json.dumps(value)


def _apply_build_step(built: Column, step: Column) -> Column:
    """Pop a step's operands from the ``built`` stack and push the resulting value."""
    items = transform(
        step["items"],
        lambda item: coalesce(
            try_parse_json(item["json"]), element_at(built, item["from_end"])
        ),
    )
    value = (
        when(step["kind"] == "string", step["string"].cast("variant"))
        .when(step["kind"] == "list", to_variant_object(items))
        .when(
            step["kind"] == "object",
            to_variant_object(map_from_arrays(step["names"], items)),
        )
        .otherwise(items[0])
    )
    return concat(F.slice(built, 1, size(built) - step["uses"]), array(value))


def parse_variant(json_str: Column, number_sentinel: str | None = None) -> Column:
    """Parse a JSON string into a variant, returning null on failure.

    If ``number_sentinel`` is set, numbers that could lose their formatting are stored as strings with that prefix.
    """

    def plan_steps(text: str) -> list[dict] | None:
        try:
            return VariantBuildPlan(text, number_sentinel).steps
        except (ValueError, RecursionError):
            return None

    def plan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [plan_steps(text) if text else None for text in texts.to_pylist()],
            pa.list_(BUILD_STEP_TYPE),
        )

    steps = arrow_udf(plan_batch, from_arrow_type(pa.list_(BUILD_STEP_TYPE)))(
        make_valid_utf8(json_str)
    )
    return aggregate(
        steps,
        array(lit(None).cast("variant")),
        _apply_build_step,
        lambda built: element_at(built, -1),
    )


def parse_array_elements(json_str: Column) -> Column:
    """Split a JSON array of any size into raw element strings. Return null unless the input is exactly one array."""

    def split_array(text: str) -> list[str] | None:
        decoder = json.JSONDecoder(parse_int=str, parse_constant=_reject_constant)
        elements = []
        delimiter_pattern = re.compile(r"[ \t\n\r]*([\[,\]]?)[ \t\n\r]*")
        delimiter = delimiter_pattern.match(text)
        try:
            while delimiter[1] == ("," if elements else "["):
                end = decoder.raw_decode(text, delimiter.end())[1]
                elements.append(text[delimiter.end() : end])
                delimiter = delimiter_pattern.match(text, end)
        except (ValueError, RecursionError):
            return None
        return (
            elements
            if elements and delimiter[1] == "]" and delimiter.end() == len(text)
            else None
        )

    def split_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_array(text) if text else None for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    return arrow_udf(split_batch, ArrayType(StringType()))(make_valid_utf8(json_str))
