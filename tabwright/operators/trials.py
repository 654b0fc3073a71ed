"""Parameter grids and trial logs, for any number of searches at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tabwright.functions.metrics import CONFUSION_CELLS, METRIC_EXPRS
from tabwright.functions.sql import literal, quote, quote_all
from tabwright.operators.lookup import Lookup
from tabwright.operators.ordering import window
from tabwright.operators.reshape import aggregate, select, with_columns
from tabwright.session import get_parallelism
from tabwright.sources.workspace import checkpoint

_COMBINATIONS_PER_CHUNK = 1 << 16
_VALUES_PER_LIST = 1 << 12

# Matches a confusion matrix as text: [[tn fp] [fn tp]], with spaces or newlines between numbers and around brackets.
_WHITESPACE_PATTERN = r"[ \n]*+"
_PAIR_PATTERN = rf"\[{_WHITESPACE_PATTERN}[0-9]{{1,18}}+[ \n]++[0-9]{{1,18}}+{_WHITESPACE_PATTERN}\]"
_CONFUSION_MATRIX_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}{_PAIR_PATTERN}{_WHITESPACE_PATTERN}{_PAIR_PATTERN}{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z"


def expand_param_grids(
    grids_df: DataFrame, param_types: Mapping[str, str]
) -> DataFrame:
    """Expand ``(search_id, param_name, param_value)`` rows into every parameter combination of each search.

    ``param_types`` maps names to SQL types; unknown names, missing values and values that do not fit the type are ignored.
    Combinations are indexed and repartitioned in chunks, so even a single huge grid is generated by many tasks.
    """
    list_columns = [f"_values{i}" for i in range(len(param_types))]
    size_sql = " * ".join(f"BIGINT(size({name}))" for name in list_columns)
    subgrids_df = with_columns(
        _split_into_subgrids(
            _get_valid_param_values(grids_df, param_types), list_columns
        ),
        {"_size": size_sql},
    ).filter("_size > 0")

    chunk_size = _COMBINATIONS_PER_CHUNK
    chunks_df = with_columns(
        subgrids_df, {"_first": f"explode(sequence(0L, _size - 1, {chunk_size}L))"}
    )
    indexed_df = with_columns(
        chunks_df.repartition(
            get_parallelism(grids_df.sparkSession), *chunks_df.columns
        ),
        {
            "_number": f"explode(sequence(_first, least(_first + {chunk_size}, _size) - 1))"
        },
    )
    param_exprs, quotient = [], "_number"
    for (name, sql_type), list_column in zip(param_types.items(), list_columns):
        param_exprs.append(
            f"CAST({list_column}[INT({quotient} % size({list_column}))] AS {sql_type}) AS {quote(name)}"
        )
        quotient = f"({quotient} div size({list_column}))"
    return indexed_df.selectExpr("search_id", *param_exprs)


def _get_valid_param_values(
    grids_df: DataFrame, param_types: Mapping[str, str]
) -> DataFrame:
    """Return the distinct valid ``(search_id, parameter, value)`` rows, with each parameter identified by its index."""
    when_clauses = " ".join(
        f"WHEN param_name = {literal(name)} AND try_cast(param_value AS {sql_type}) = param_value THEN {i}"
        for i, (name, sql_type) in enumerate(param_types.items())
    )
    values_df = grids_df.selectExpr(
        "search_id", f"CASE {when_clauses} END AS parameter", "param_value AS value"
    )
    return values_df.filter("parameter IS NOT NULL AND NOT isnan(value)").distinct()


def _split_into_subgrids(
    values_df: DataFrame, list_columns: Sequence[str]
) -> DataFrame:
    """Split each search's grid into subgrids, returning one row per subgrid with a short value list per parameter.

    A search normally fits in one row. If any list is too long, values are hashed into buckets, and a search has
    one row for each combination of one bucket per parameter.
    """
    lengths_df = aggregate(
        values_df, ["search_id", "parameter"], {"length": "count(1)"}
    )
    if lengths_df.filter(f"length > {_VALUES_PER_LIST}").isEmpty():
        agg_exprs = {
            name: f"array_sort(collect_list(IF(parameter = {i}, value, NULL)))"
            for i, name in enumerate(list_columns)
        }
        return aggregate(values_df, ["search_id"], agg_exprs)
    bucket_sql = f"pmod(xxhash64(value), ceil(length / {_VALUES_PER_LIST}))"
    hashed_df = with_columns(
        Lookup(lengths_df, ["search_id", "parameter"]).attach(values_df),
        {"piece": bucket_sql},
    )
    buckets_df = checkpoint(
        aggregate(
            hashed_df,
            ["search_id", "parameter", "piece"],
            {"own": "array_sort(collect_list(value))"},
        )
    )
    param_dfs = [
        buckets_df.filter(f"parameter = {i}").selectExpr("search_id", f"own AS {name}")
        for i, name in enumerate(list_columns)
    ]
    return reduce(lambda left, right: left.join(right, "search_id"), param_dfs)


def find_pending_combinations(
    grids_df: DataFrame, log: DataFrame, param_types: Mapping[str, str]
) -> DataFrame:
    """Return each search's combinations that are missing from the log. A logged trial counts regardless of its results."""
    join_keys = ["search_id", *param_types]
    return expand_param_grids(grids_df, param_types).join(
        select(log, *join_keys).distinct(), join_keys, "left_anti"
    )


def best_and_worst(
    rows: DataFrame, keys: Sequence[str], by: str, tie_breaker: str, k: int = 5
) -> DataFrame:
    """Return each group's top and bottom k rows by ``by`` descending, with their ``side`` and rank (``place``).

    Spark keeps only k rows per group in each task before the shuffle, so a large group is never sorted as a whole.
    """

    def get_top_k(order_by: Sequence[str], side: str) -> DataFrame:
        ranked_df = with_columns(
            rows,
            {
                "side": literal(side),
                "place": f"row_number() OVER ({window(keys, order_by)})",
            },
        )
        return ranked_df.filter(f"place <= {k}")

    best_df = get_top_k([f"{quote(by)} DESC", quote(tie_breaker)], "best")
    worst_df = get_top_k([quote(by), f"{quote(tie_breaker)} DESC"], "worst")
    group_sizes_df = aggregate(rows, keys, {"_size": "count(1)"})
    combined_df = best_df.unionByName(worst_df).unionByName(
        group_sizes_df, allowMissingColumns=True
    )
    size_sql = f"max(_size) OVER ({'PARTITION BY ' + ', '.join(quote_all(keys)) if keys else ''})"
    reranked_df = with_columns(
        combined_df,
        {"place": f"IF(side = 'worst', INT({size_sql} + 1 - place), place)"},
    )
    return reranked_df.filter("side IS NOT NULL").drop("_size")


def format_confusion_matrix(tn: int, fp: int, fn: int, tp: int) -> str:
    """Format a confusion matrix as the two aligned lines used in trial logs."""
    width = len(str(max(tn, fp, fn, tp)))
    return f"[[{tn:{width}} {fp:{width}}]\n [{fn:{width}} {tp:{width}}]]"


def parse_confusion_matrix(rows: DataFrame, column: str = "confusion") -> DataFrame:
    """Parse a confusion matrix string, adding a ``readable`` flag, the four counts and the recall ``rec``."""
    column_sql = quote(column)
    validated_df = with_columns(
        rows,
        {
            "readable": f"coalesce({column_sql} RLIKE {literal(_CONFUSION_MATRIX_PATTERN)}, false)"
        },
    )
    extracted_df = with_columns(
        validated_df,
        {
            "_numbers": f"IF(readable, regexp_extract_all({column_sql}, '[0-9]+', 0), NULL)"
        },
    )
    counts_df = with_columns(
        extracted_df,
        {cell: f"BIGINT(_numbers[{i}])" for i, cell in enumerate(CONFUSION_CELLS)},
    )
    return with_columns(counts_df, {"rec": METRIC_EXPRS["rec"]}).drop("_numbers")
