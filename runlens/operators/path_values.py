"""Value profiling for each JSON path. ``nodes`` is the output of ``walk``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.json_values import dict_size, list_size
from runlens.functions.sql import exprs
from runlens.operators.salting import join_lookup_table
from runlens.sources.workspace import repartition_across_cores, stage

# 2^14 registers give a standard error of 0.8% in at most 16 KB per path.
_SKETCH_BITS = 14
_PATHS_PER_BLOCK = 128


def path_value_ranges(nodes: DataFrame) -> DataFrame:
    """Compute the range and mean of the numbers, string lengths, list lengths and key counts at each path."""
    measure_sql = """
        CASE type WHEN 'str' THEN 'text_length' WHEN 'list' THEN 'list_length' WHEN 'dict' THEN 'key_count'
                  ELSE 'number' END"""
    amount_sql = f"""
        CASE type WHEN 'str' THEN length(text)
                  WHEN 'list' THEN {list_size("value")}
                  WHEN 'dict' THEN {dict_size("value")}
                  ELSE CAST(text AS double) END"""
    return (
        nodes.filter("type NOT IN ('bool', 'NoneType')")
        .selectExpr("key_path", f"{measure_sql} AS measure", f"{amount_sql} AS amount")
        .groupBy("key_path", "measure")
        .agg(
            *exprs(
                "count(*) AS n",
                "count_if(amount = 0) AS zeros",
                "min(amount) AS min_value",
                "max(amount) AS max_value",
                "avg(amount) AS mean_value",
            )
        )
    )


def identifier_catalog(nodes: DataFrame) -> DataFrame:
    """List every ``NAMESPACE.NAME`` string with its occurrence count, file count and paths."""
    identifiers = nodes.filter("type = 'str' AND text RLIKE '(?s)^[A-Z]+[.].'")
    return (
        identifiers.groupingSets(
            [["text", "file_path"], ["text", "key_path"]],
            "text",
            "file_path",
            "key_path",
        )
        .count()
        .groupBy("text")
        .agg(
            *exprs(
                "sum(count) FILTER (WHERE file_path IS NOT NULL) AS occurrences",
                "count(file_path) AS documents",
                "sort_array(collect_list(key_path)) AS key_paths",
            )
        )
        .selectExpr(
            "substring_index(text, '.', 1) AS namespace",
            "substr(text, instr(text, '.') + 1) AS name",
            "*",
        )
        .drop("text")
    )


def path_relationships(nodes: DataFrame) -> DataFrame:
    """Find ordered pairs of paths that share non-empty string values, and measure their overlap.

    ``containment`` is the fraction of distinct ``from_path`` values also found at ``to_path``; a value near 1
    suggests a foreign key. Values that occur at the same set of paths are pre-aggregated, so pairs are generated
    per path set rather than per value. Large sets are split into blocks so that each pair of blocks can run in
    a separate task.
    """
    strings = nodes.filter("type = 'str' AND text != ''")
    path_values = stage(
        strings.selectExpr("key_path", "text")
        .distinct()
        .selectExpr("key_path", "md5(text) AS value")
    )
    # Fingerprint each path set with two hash sums to avoid collecting it.
    digests = (
        f"sum(CAST(xxhash64({seed}, key_path) AS decimal(28))) AS digest_{seed}"
        for seed in (1, 2)
    )
    path_sets = (
        path_values.groupBy("value")
        .agg(*exprs(*digests, f"ceil(count(*) / {_PATHS_PER_BLOCK}) AS blocks"))
        .groupBy("digest_1", "digest_2", "blocks")
        .agg(*exprs("min(value) AS value", "count(*) AS count"))
    )
    blocks = stage(
        join_lookup_table(path_values, stage(path_sets), ["value"], "key_path")
        .groupBy(
            "value",
            "count",
            "blocks",
            F.expr("pmod(xxhash64(key_path), blocks) AS block"),
        )
        .agg(F.expr("collect_list(key_path) AS paths"))
    )
    value_counts = stage(
        blocks.selectExpr("explode(paths) AS path", "count")
        .groupBy("path")
        .sum("count")
    )

    replicated = blocks.selectExpr(
        "value",
        "count",
        "paths AS from_paths",
        "explode(sequence(0L, blocks - 1)) AS block",
    )
    overlaps = (
        repartition_across_cores(replicated, "value", "block")
        .join(blocks.select("value", "block", "paths"), ["value", "block"])
        .selectExpr("explode(from_paths) AS from_path", "paths", "count")
        .selectExpr(
            "from_path", "explode(array_remove(paths, from_path)) AS to_path", "count"
        )
        .groupBy("from_path", "to_path")
        .agg(F.expr("sum(count) AS shared_values"))
    )
    with_from_count = join_lookup_table(
        overlaps,
        value_counts.toDF("from_path", "from_values"),
        ["from_path"],
        "to_path",
    )
    return (
        join_lookup_table(
            with_from_count,
            value_counts.toDF("to_path", "to_values"),
            ["to_path"],
            "from_path",
        )
        .select("from_path", "to_path", "from_values", "to_values", "shared_values")
        .selectExpr("*", "shared_values / from_values AS containment")
    )


def approx_path_cardinality(nodes: DataFrame) -> DataFrame:
    """Estimate the number of distinct scalar values at each path, to distinguish identifiers from enums.

    Values are compared as text. Each task shuffles one HyperLogLog sketch per path instead of the raw values.
    """
    scalars = nodes.filter("type NOT IN ('dict', 'list', 'NoneType')")
    # Hash the values first because the sketch ignores empty strings.
    hashes = scalars.selectExpr("key_path", "xxhash64(text) AS hash")
    estimate_sql = (
        f"hll_sketch_estimate(hll_sketch_agg(hash, {_SKETCH_BITS})) AS approx_distinct"
    )
    return hashes.groupBy("key_path").agg(
        *exprs("count(*) AS occurrences", estimate_sql)
    )


def approx_frequent_values(
    nodes: DataFrame, min_share: float = 0.05, tolerance: float = 0.01
) -> DataFrame:
    """Find the scalar values, compared as text, that make up at least ``min_share`` of the values at a path.

    All such values are returned, and none below ``min_share - tolerance``. The count error is less than
    ``tolerance`` times the path's total. Each task shuffles one frequent-items sketch per path.
    """
    threshold = min_share - tolerance / 2
    # A sketch that tracks m items has an error below 3.5 / m of the total.
    top_k = int(1 / threshold) + 1
    max_items_tracked = int(7 / tolerance) + 1
    return (
        nodes.filter("type NOT IN ('dict', 'list')")
        .groupBy("key_path")
        .agg(
            *exprs(
                "count(*) AS path_total",
                f"approx_top_k(text, {top_k}, {max_items_tracked}) AS top",
            )
        )
        .selectExpr("key_path", "path_total", "inline(top) AS (value, approx_count)")
        .filter(f"approx_count >= {threshold} * path_total")
        .select("key_path", "value", "path_total", "approx_count")
    )
