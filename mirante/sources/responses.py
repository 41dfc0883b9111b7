"""Read saved statistics API responses: JSON arrays whose first object maps keys to labels."""

from codecs import BOM_UTF8
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_filter,
    regexp_extract,
    size,
    startswith,
    substr,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from mirante.functions.text import base_name
from mirante.operators.lookups import lookup
from mirante.operators.ordered import number_files_by_arrival
from mirante.sources.json_arrays import plan_array_splits
from mirante.sources.tree import FileTree
from mirante.workspace import materialize

_FILE_NAME_REGEX = r"(?s)\At(\d{1,9})_n(\d{1,9})_.*\.json\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Map each label in the first element to its key. For duplicate labels, keep the key that sorts first.
_LABEL_MAP_EXPR = """map_from_entries(filter(_pairs, (pair, index) -> index = 0 OR pair.label != _pairs[index - 1].label))"""
_LABEL_PAIRS_EXPR = """array_sort(transform(
    filter(map_entries(get(_elements, 0)), entry -> entry.value IS NOT NULL),
    entry -> struct(entry.value AS label, entry.key AS key)))"""


def _add_response_metadata(files: DataFrame, is_utf8: Column) -> DataFrame:
    table, level = (
        regexp_extract(base_name("file_path"), _FILE_NAME_REGEX, group).try_cast("int")
        for group in (1, 2)
    )
    problem = when(isnull(table), "name lacks table or level").when(
        ~is_utf8, "not UTF-8"
    )
    columns = {
        "fetched_at": col("received_at"),
        "table_code": table,
        "territorial_level": level,
        "problem": problem,
    }
    files = materialize(files.withColumns(columns), "saved-answers")
    response_ids = number_files_by_arrival(
        files.where("problem IS NULL"), "response_id"
    )
    if "body" in files.columns:
        # Materialize the IDs so their size is known and they can be broadcast to the much larger bodies.
        return lookup(
            files,
            materialize(response_ids, "answer-numbers"),
            ["received_at", "file_path"],
        )
    return files.join(response_ids, ["received_at", "file_path"], "left")


def scan_saved_responses(tree: FileTree) -> DataFrame:
    """Read responses saved as ``t<table>_n<level>_*.json``.

    Request parameters come from the file name because the body does not include them. The file's modification time
    is used as ``fetched_at``, and ``response_id`` is assigned in that order. Files with an invalid name or invalid
    UTF-8 get a ``problem`` instead of an ID.
    """
    start = when(startswith("content", lit(BOM_UTF8)), len(BOM_UTF8) + 1).otherwise(1)
    body = try_validate_utf8(substr("content", start).cast("string"))
    return _add_response_metadata(
        tree.binaries().withColumn("body", body).drop("content"), isnotnull("body")
    )


def split_saved_responses(tree: FileTree) -> DataFrame:
    """Plan splits for saved responses of any size.

    Like ``scan_saved_responses``, but each response has the splits from ``plan_array_splits`` instead of a body.
    """
    return _add_response_metadata(plan_array_splits(tree), col("is_utf8"))


def _parse_strict_array(body_column: str) -> Column:
    """Parse the body as exactly one strict JSON array of objects, returning null if it is invalid.

    The parser stops after one value and ignores trailing content. To detect that, the body is wrapped in an outer
    array followed by a sentinel. The sentinel is a hash of the body, so the body cannot spoof it.
    """
    sentinel = xxhash64(body_column).cast("string")
    wrapped = concat(lit("["), body_column, lit(',[{"end":"'), sentinel, lit('"}]]'))
    parsed = array(
        from_json(wrapped, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS)
    )
    validated = F.filter(
        parsed,
        lambda outer: (size(outer) == 2) & (get(get(outer, 1), 0)["end"] == sentinel),
    )
    return get(get(validated, 0), 0)


def parse_responses(responses: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Parse each ``body`` and explode it into one row per data element.

    Adds ``element_no``, ``problem``, a column per name in ``labels``, and two maps keyed by label: ``fields`` for
    every label in the response, and ``other_fields`` for those not in ``labels``.

    Keys vary between responses, so fields are looked up by label; missing fields are null. Data elements are numbered
    from 1, offset by ``elements_before`` for a split response. A body that is not an array of objects produces a
    single row with its ``problem``.
    """
    parsed = responses.withColumn("_elements", _parse_strict_array("body")).withColumn(
        "_pairs", expr(_LABEL_PAIRS_EXPR)
    )
    problem = (
        when(isnull("body"), "no body")
        .when(
            isnull("_elements") | exists("_elements", isnull),
            "not a JSON array of objects",
        )
        .when(size("_elements") == 0, "no labels")
    )
    keys = transform(lit(list(labels.values())), lambda label: col("_legend")[label])
    validated = parsed.withColumns(
        {"problem": problem, "_legend": expr(_LABEL_MAP_EXPR)}
    )
    extra_labels = map_filter("_legend", lambda label, _: ~label.isin(*labels.values()))
    validated = validated.withColumns({"_keys": keys, "_unasked": extra_labels})
    passthrough_cols = [name for name in responses.columns if name != "body"]
    explode_expr = "posexplode_outer(if(problem IS NULL, _elements, NULL)) AS (element_no, _element)"
    elements = validated.selectExpr(
        *passthrough_cols, "problem", "_legend", "_keys", "_unasked", explode_expr
    )
    return elements.where("element_no > 0 OR problem IS NOT NULL").selectExpr(
        *passthrough_cols,
        (
            "int(element_no + elements_before) AS element_no"
            if "elements_before" in passthrough_cols
            else "element_no"
        ),
        "problem",
        *(f"_element[_keys[{index}]] AS {name}" for index, name in enumerate(labels)),
        "transform_values(_legend, (label, key) -> _element[key]) AS fields",
        "transform_values(_unasked, (label, key) -> _element[key]) AS other_fields",
    )
